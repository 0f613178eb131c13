"""Quality rules as a ledger: measure each text once, and decide later.

The ledger holds every document's measurements and one bit per failed rule. A policy is a versioned
set of masks over those bits, so changing a policy or asking what one rule costs never reads the
texts again. Only built-in functions are used, and building the ledger needs no shuffle.

The thresholds follow Rae et al., "Scaling Language Models" (2021), without the rules that hold for
English alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.llm.frames import sanitize_text
from touchmark.llm.spans import bind

WORD = r"[^\x20\x09-\x0D]+"
# Windows are built by doubling, so their length is a power of two.
_WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A condition on the measurements, in SQL, and the bit that records it. A bit is never reassigned."""

    name: str
    bit: int
    fails_if: str


TOO_SHORT = Rule("too_short", 0, "n_words < 20")
REPEATED_WINDOWS = Rule("repeated_windows", 1, "100 * n_repeat_words > 30 * n_words")
DUPLICATE_LINES = Rule("duplicate_lines", 2, "100 * n_dup_lines > 30 * n_lines")
SYMBOLS = Rule("symbols", 3, "100 * n_symbols > 10 * n_words")
WORD_LENGTH = Rule(
    "word_length", 4, "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
)
FEW_LETTERS = Rule("few_letters", 5, "100 * n_letterless_words > 20 * n_words")
EXCESSIVE_UPPERCASE = Rule("shouting", 6, "100 * n_capitals > 40 * word_chars")
BULLETS = Rule("bullets", 7, "100 * n_bullet_lines > 90 * n_lines")
ELLIPSES = Rule("ellipses", 8, "100 * n_ellipsis_lines > 30 * n_lines")
UNFINISHED_LINES = Rule("unfinished_lines", 9, "100 * n_finished_lines < 12 * n_lines")

BASE_RULES = (TOO_SHORT, REPEATED_WINDOWS)
CONTENT_RULES = (
    DUPLICATE_LINES,
    SYMBOLS,
    WORD_LENGTH,
    FEW_LETTERS,
    EXCESSIVE_UPPERCASE,
)
LAYOUT_RULES = (BULLETS, ELLIPSES, UNFINISHED_LINES)
RULES = BASE_RULES + CONTENT_RULES + LAYOUT_RULES


def rule_bitmask(rules: Iterable[Rule]) -> int:
    return sum({1 << rule.bit for rule in rules})


@dataclass(frozen=True)
class Policy:
    """Keeps the documents that fail no ``fatal`` rule and at most ``tolerated`` of the ``minor`` ones."""

    version: str
    fatal: tuple[Rule, ...]
    minor: tuple[Rule, ...] = ()
    tolerated: int = 0

    def keeps(self, failed: Column, evaluated: Column) -> Column:
        """The verdict on a ledger's bits. The job fails if the ledger never evaluated one of the rules."""
        needed = rule_bitmask(self.fatal + self.minor)
        minor_failures = F.bit_count(failed.bitwiseAND(rule_bitmask(self.minor)))
        verdict = (failed.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )
        outdated = F.raise_error(
            f"Policy {self.version} needs a rule that the ledger lacks"
        )
        return F.when(evaluated.bitwiseAND(needed) == needed, verdict).otherwise(
            outdated
        )


BASE_POLICY = Policy("1", BASE_RULES)
CURRENT_POLICY = Policy("2", BASE_RULES + CONTENT_RULES, LAYOUT_RULES, tolerated=1)


def build_quality_metrics(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: its id, its measurements and the bits of ``evaluate_rules``.

    A null or blank text measures 0 throughout and is too short. A text of any length is measured whole.
    Ids are only carried along, so they may be null or repeated. Other columns are left out, and an empty
    table gives no rows.
    """
    text = sanitize_text(text_col)
    measured = docs.select(
        F.col(id_col).alias("id"),
        bind(F.regexp_extract_all(text, F.lit(WORD), 0), _measure_words).alias("words"),
        bind(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), _measure_lines
        ).alias("lines"),
    )
    return evaluate_rules(
        measured.select(F.col("id").alias(id_col), "words.*", "lines.*"), rules
    )


def evaluate_rules(measurements: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set ``failed_rules`` and ``evaluated_rules``. On a stored ledger, this tries new thresholds without the texts."""
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) < len(rules):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    bits = (F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules)
    return measurements.withColumns(
        {
            "failed_rules": sum(bits, F.lit(0).cast("long")),
            "evaluated_rules": F.lit(rule_bitmask(rules)).cast("long"),
        }
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the verdict ``kept`` and the ``policy_version`` that gave it."""
    kept = policy.keeps(F.col("failed_rules"), F.col("evaluated_rules"))
    return ledger.withColumns({"kept": kept, "policy_version": F.lit(policy.version)})


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """What each rule of each policy does, from one pass that counts the ledger's bit patterns.

    ``n_failed`` documents fail the rule. Without it, the policy would keep ``n_regained`` documents
    and ``regained_words`` words besides its ``n_kept``. ``always_with`` and ``ever_with`` are masks
    of the rules that all and any of the failing documents fail, or null if there are none.
    """
    failed = F.col("failed_rules")
    evaluated = F.col("evaluated_rules")
    bit = F.col("bit")
    patterns = ledger.groupBy(failed, evaluated).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    trials = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule_bitmask([rule])).cast("long").alias("bit"),
            policy.keeps(failed, evaluated).alias("kept"),
            policy.keeps(failed.bitwiseAND(~rule_bitmask([rule])), evaluated).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in policy.fatal + policy.minor
    ]
    fails = failed.bitwiseAND(bit) != 0
    regained = F.col("kept_without") & ~F.col("kept")

    def total(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        patterns.select("*", F.inline(F.array(*trials)))
        .groupBy("policy_version", "rule")
        .agg(
            total(F.col("kept"), "docs").alias("n_kept"),
            total(fails, "docs").alias("n_failed"),
            total(regained, "docs").alias("n_regained"),
            total(regained, "words").alias("regained_words"),
            F.bit_and(F.when(fails, failed)).alias("always_with"),
            F.bit_or(F.when(fails, failed)).alias("ever_with"),
        )
    )


def _counts(**values: Column) -> Column:
    return F.struct(*(value.cast("long").alias(name) for name, value in values.items()))


def _measure_words(words: Column) -> Column:
    def measure(spaced: Column) -> Column:
        return _counts(
            n_words=F.size(words),
            word_chars=F.length(spaced) - F.size(words),
            n_symbols=F.regexp_count(spaced, F.lit("[#*$%&|<>]")),
            n_capitals=F.regexp_count(spaced, F.lit(r"\p{Lu}")),
            n_letterless_words=F.regexp_count(spaced, F.lit(r" [^ \p{L}]++(?![^ ])")),
            n_repeat_words=bind(
                _sliding_windows(words, _WINDOW_WORDS), _count_repeated_window_words
            ),
        )

    return bind(F.concat_ws(" ", F.lit(""), words), measure)


def _measure_lines(lines: Column) -> Column:
    def measure(trimmed: Column) -> Column:
        def count(pattern: str, start: int, length: int) -> Column:
            return F.size(
                F.filter(
                    trimmed,
                    lambda line: F.substring(line, start, length).rlike(pattern),
                )
            )

        return _counts(
            n_lines=F.size(lines),
            n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
            n_bullet_lines=count("[-*•]", 1, 1),
            n_ellipsis_lines=count(r"(\.\.\.|…)\z", -3, 3),
            n_finished_lines=count("[.!?\"'。]", -1, 1),
        )

    return bind(
        F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\v\f\r"))), measure
    )


def _sliding_windows(words: Column, length: int) -> Column:
    """Every run of ``length`` words as one string."""
    if length == 1:
        return words

    def pair_up(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - length // 2, F.lit(0))
        fronts = F.slice(halves, 1, count)
        backs = F.slice(halves, length // 2 + 1, count)
        return F.zip_with(
            fronts, backs, lambda front, back: F.concat(front, F.lit(" "), back)
        )

    return bind(_sliding_windows(words, length // 2), pair_up)


def _count_repeated_window_words(windows: Column) -> Column:
    """Sorting brings equal windows together. Each then covers the words up to the next repeated one."""

    def repeated(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, at - 1)["window"], F.get(ordered, at + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        reaches = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(reaches, F.lit(0), lambda total, reach: total + reach)

    placed = F.transform(
        windows, lambda window, at: F.struct(window.alias("window"), at.alias("start"))
    )
    any_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        any_repeat, bind(bind(F.sort_array(placed), repeated), covered)
    ).otherwise(0)
