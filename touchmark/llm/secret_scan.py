"""Secret scanning based on corpus-wide ownership frequency.

Regex patterns only generate candidates, which are then classified by ownership: a value found in
the repositories of many unrelated owners is an example copied from documentation, while a
random-looking value with a single owner is probably a live credential. Candidates are compared
by their SHA-256, so no secret is shuffled or stored. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.llm.frames import (
    join_skewed_groups,
    join_sparse_matches,
    document_key,
    unique_column_name,
    stash,
    sanitize_text,
)
from touchmark.llm.spans import bind, find_spans, replace_spans
from touchmark.scratch import pin

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

# Words commonly used as placeholders for real secrets.
_PLACEHOLDER_WORDS = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{6}"
)
_MIN_DISTINCT_CHARACTERS = 5


@dataclass(frozen=True)
class Detector:
    """A detection rule: capture ``group`` of ``pattern`` is a candidate if it has at least ``min_length`` characters.

    A ``speculative`` detector has no distinctive format to match. Its candidates must switch between uppercase,
    lowercase and digits as often as random text does, and are reported only if classified as live or shared.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    speculative: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
    Detector("opaque", "[A-Za-z0-9+/_-]{24,}", speculative=True),
)


@dataclass(frozen=True)
class OwnershipConfig:
    """The owner and repository columns, and the minimum counts for classifying a value as an example."""

    owner_col: str
    repository_col: str
    example_owners: int = 3
    example_repositories: int = 5


def find_candidates(
    docs: DataFrame,
    ownership: OwnershipConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per candidate: ``document``, ``owner``, ``repository``, span, ``secret_hash``, ``looks_live``."""
    candidates = bind(
        sanitize_text(text_col),
        lambda text: F.concat(
            *(_detect_candidates(text, detector) for detector in DETECTORS)
        ),
    )
    doc_candidates = docs.select(
        document_key(id_col, text_col).alias("document"),
        F.col(ownership.owner_col).alias("owner"),
        F.col(ownership.repository_col).alias("repository"),
        candidates.alias("candidates"),
    )
    # Use inline_outer: with a plain inline, Catalyst would evaluate the patterns again to filter out empty arrays.
    return doc_candidates.select(
        "document", "owner", "repository", F.inline_outer("candidates")
    ).filter("kind IS NOT NULL")


def ownership_frequency(candidates: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return one row per ``secret_hash`` with ``n_occurrences``, ``n_repositories``, ``n_owners`` and ``verdict``.

    A value that meets the owner and repository thresholds is an ``example``. Otherwise it is a ``placeholder``
    if it has too few distinct characters or a placeholder word, ``shared`` if it has several owners, or else ``live``.
    Only known owners count towards the thresholds: a null owner adds neither an owner nor a repository, and a
    null repository is not counted, so rows of unknown origin never cause a value to be classified as an example.
    """
    known_repository = F.when(F.isnotnull("owner"), F.col("repository"))
    owner_counts = candidates.groupBy("secret_hash", "looks_live", "owner").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct(known_repository).alias("repositories"),
    )
    secret_counts = owner_counts.groupBy("secret_hash", "looks_live").agg(
        F.sum("occurrences").alias("n_occurrences"),
        F.sum("repositories").alias("n_repositories"),
        F.count("owner").alias("n_owners"),
    )
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    verdict = (
        F.when(
            (n_owners >= ownership.example_owners)
            & (n_repositories >= ownership.example_repositories),
            EXAMPLE,
        )
        .when(~F.col("looks_live"), PLACEHOLDER)
        .when(n_owners > 1, SHARED)
        .otherwise(LIVE)
    )
    return secret_counts.withColumn("verdict", verdict).drop("looks_live")


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "secrets",
) -> DataFrame:
    """Add ``output_col``, an array of each text's findings sorted by start offset and then by ``DETECTORS`` order.

    A finding has its span, ``kind``, ``secret_hash``, ``verdict``, ``n_owners`` and ``n_repositories``. The span
    covers only the value; ``match_start`` is where the full match begins, such as the name in an assignment.
    Null and empty texts have no findings. There is no limit on text length or on the number of findings.
    Ids may be null or duplicated. Duplicate rows get the same findings and do not inflate the owner or
    repository counts. Empty input returns no rows.
    """
    candidates = pin(find_candidates(docs, ownership, id_col, text_col))
    classified = join_skewed_groups(
        candidates,
        pin(ownership_frequency(candidates, ownership)),
        "secret_hash",
        "n_occurrences",
    )
    is_speculative = F.col("kind").isin(
        [detector.kind for detector in DETECTORS if detector.speculative]
    )
    finding = F.struct(
        "start",
        "rank",
        "end",
        "kind",
        "secret_hash",
        "verdict",
        "n_owners",
        "n_repositories",
        "match_start",
    )
    key_col = unique_column_name(docs, f"{output_col}_key")
    findings_col = unique_column_name(docs, f"{output_col}_found")
    findings = (
        classified.filter(~is_speculative | F.col("verdict").isin(LIVE, SHARED))
        .groupBy(F.col("document").alias(key_col))
        .agg(
            F.transform(
                F.sort_array(F.collect_set(finding)), lambda x: x.dropFields("rank")
            ).alias(findings_col)
        )
    )
    joined = join_sparse_matches(
        docs.withColumn(key_col, document_key(id_col, text_col)),
        stash(findings),
        key_col,
    )
    return joined.withColumn(output_col, F.coalesce(findings_col, F.array())).drop(
        key_col, findings_col
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig,
    verdicts: Collection[str] = (LIVE, SHARED),
    replacement: str = "[SECRET]",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace findings whose verdict is in ``verdicts`` with ``replacement``. Keeps all rows; null texts stay null."""
    secrets_col = unique_column_name(docs, "secrets")
    spans = F.filter(
        secrets_col, lambda finding: finding["verdict"].isin(list(verdicts))
    )
    scanned = scan_secrets(docs, ownership, id_col, text_col, secrets_col)
    return scanned.withColumn(
        text_col, replace_spans(F.col(text_col), spans, replacement)
    ).drop(secrets_col)


def _detect_candidates(text: Column, detector: Detector) -> Column:
    def is_candidate(span: Column) -> Column:
        length = span["end"] - span["start"]
        char_class_runs = F.regexp_count(span["value"], F.lit("[A-Z]+|[a-z]+|[0-9]+"))
        is_random = (100 * char_class_runs >= 45 * length) & span["value"].rlike(
            "^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])"
        )
        return (length >= detector.min_length) & (
            is_random if detector.speculative else True
        )

    def build_candidate(span: Column) -> Column:
        value = span["value"]
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            F.lit(DETECTORS.index(detector)).alias("rank"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            span["match_start"].alias("match_start"),
            F.sha2(value, 256).alias("secret_hash"),
            (has_enough_distinct_chars & ~value.rlike(_PLACEHOLDER_WORDS)).alias(
                "looks_live"
            ),
        )

    return F.transform(
        F.filter(find_spans(text, detector.pattern, detector.group), is_candidate),
        build_candidate,
    )
