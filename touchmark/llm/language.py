"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from its most frequent words. A text is compressed
with every dictionary and assigned the language that gives the smallest output. Confidence is measured by two
margins: over the runner-up, and over an empty dictionary. A text is rejected if both are low, as it is too
short or in a language absent from the training data. A text that fits several languages well is only
mixed-language, so it is not rejected.

Labels whose dictionaries compress similarly, such as ``en`` and ``EN``, are merged into one language.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchmark.llm.batches import broadcast_model, map_texts, make_struct_array
from touchmark.llm.frames import unique_column_name, sanitize_text
from touchmark.scratch import pin

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Compress in chunks, because a long text would mostly match against itself rather than the dictionary.
_CHUNK_BYTES = 4096
# zstandard does not search the last bytes of its input and stores tiny inputs raw. This padding avoids both.
_PADDING_SUFFIX = b" " + bytes(24)
_SAMPLING_HASH_RANGE = 1 << 40
# A label is an alias of a larger one if its own dictionary saves less than _ALIAS_MARGIN relative to the larger
# label's dictionary, and that dictionary achieves at least _ALIAS_GAIN times the gain it has on its own texts.
_ALIAS_MARGIN, _ALIAS_GAIN = 0.02, 0.8

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language compression dictionaries, largest label first, and a mapping from alias to canonical label."""

    dictionaries: dict[str, bytes]
    aliases: dict[str, str] = field(default_factory=dict)


def train_language_id_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_bytes: int = 4 << 20,
    dictionary_bytes: int = 64 << 10,
) -> LanguageModel:
    """Build the dictionaries from a hash-based sample of about ``sample_bytes`` of text per language.

    Rows with no language label or no letters are ignored, and texts are deduplicated. Each
    dictionary lists words by document frequency, so a passage that happens to be sampled cannot
    bias predictions for documents that quote it. Empty input produces an empty model.
    To bound the model's size, ``ValueError`` is raised for more than ``MAX_LANGUAGES`` labels.

    To detect aliases, trial dictionaries are built from half of the sample and evaluated on the other half.
    A label indistinguishable from a larger one becomes its alias, and its texts are used to train that language.
    """
    labelled_df = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    labelled_df = labelled_df.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    labelled_df = labelled_df.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_HASH_RANGE))
    )
    stats_df = labelled_df.groupBy("lang").agg(
        F.sum(F.octet_length("text")).alias("size"), F.min("draw")
    )
    lang_stats = stats_df.orderBy(F.desc("size"), "lang").take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"Column {lang_col} names more than {MAX_LANGUAGES} languages")
    if not lang_stats:
        log.warning(
            "No text has a language in column %s, so the model knows none", lang_col
        )
        return LanguageModel({})
    thresholds = {
        lang: max(min_hash, _SAMPLING_HASH_RANGE * min(sample_bytes, size) // size)
        for lang, size, min_hash in lang_stats
    }
    raw_sample_df = labelled_df.filter(
        F.col("draw") <= _lookup_by_language(thresholds)
    ).distinct()
    normalized_col = map_texts("text", lambda: _normalize_letters, "string").alias(
        "letters"
    )
    sample_df = pin(
        raw_sample_df.select(
            "lang", normalized_col, (F.col("draw") % 2 == 0).alias("is_trial")
        )
    )
    aliases = _find_aliases(sample_df, list(thresholds), dictionary_bytes)
    merged_df = sample_df.withColumn(
        "lang",
        _lookup_by_language({lang: aliases.get(lang, lang) for lang in thresholds}),
    )
    return LanguageModel(
        _build_dictionaries(merged_df, list(thresholds), dictionary_bytes), aliases
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_margin: float = 0.02,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add a struct column ``output_col`` with each text's predicted ``lang``, its margins and a ``rejected`` flag.

    ``margin`` is the fraction of bytes saved relative to the runner-up, and ``gain`` relative to an empty
    dictionary. Both range from 0 to 1 and are equal for a single-language model. A text is rejected if both
    are below ``min_margin``. Ties resolve to the larger label, with margin 0. Null texts and texts without
    letters are labelled ``und`` and rejected, as are all texts if the model is empty. Each row is classified
    independently and without truncation. Empty input returns no rows.
    """
    get_model = broadcast_model(docs.sparkSession, model)
    schema = "struct<lang: string, margin: double, gain: double, rejected: boolean>"
    return docs.withColumn(
        output_col,
        map_texts(
            text_col, lambda: _Classifier(get_model(), min_margin).classify, schema
        ),
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_margin: float = 0.02,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that ``identify_language`` rejects, leaving the rest unchanged. An empty model drops no rows."""
    if not model.dictionaries:
        return docs
    result_col = unique_column_name(docs, "language")
    return (
        identify_language(docs, model, min_margin, text_col, result_col)
        .filter(f"NOT {result_col}.rejected")
        .drop(result_col)
    )


def _lookup_by_language(mapping: dict[str, object]) -> Column:
    return F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry))[
        F.col("lang")
    ]


def _build_dictionaries(
    sample_df: DataFrame, labels: list[str], max_bytes: int
) -> dict[str, bytes]:
    """Build a dictionary of the most frequent words for each of ``labels`` that appears in the sample."""
    words_df = sample_df.select(
        "lang", F.explode(F.array_distinct(F.split("letters", " "))).alias("word")
    )
    window = (
        Window.partitionBy("lang")
        .orderBy(F.desc("count"), "word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.sum(F.octet_length("word") + 1).over(window)
    ranked_df = words_df.groupBy("lang", "word").count().withColumn("offset", offset)
    # Put the most frequent words last, where back-references to them are shortest.
    sorted_words = F.sort_array(F.collect_list(F.struct("offset", "word")), asc=False)[
        "word"
    ]
    content = F.substring(
        F.array_join(sorted_words, " ").cast("binary"), -max_bytes, max_bytes
    )
    contents = dict(
        ranked_df.filter(F.zeroifnull("offset") < max_bytes)
        .groupBy("lang")
        .agg(content)
        .collect()
    )
    return {lang: bytes(contents[lang]) for lang in labels if lang in contents}


def _find_aliases(
    sample_df: DataFrame, labels: list[str], dictionary_bytes: int
) -> dict[str, str]:
    """Map each label that is an alias of an earlier one to that canonical label. Aliases are never chained."""
    trial_model = LanguageModel(
        _build_dictionaries(sample_df.filter("is_trial"), labels, dictionary_bytes)
    )
    get_model = broadcast_model(sample_df.sparkSession, trial_model)
    dict_labels = [*trial_model.dictionaries, None]
    sizes_col = map_texts(
        "letters", lambda: _Classifier(get_model()).measure, "array<long>"
    )
    holdout_df = sample_df.filter("NOT is_trial").select(
        "lang", sizes_col.alias("sizes")
    )
    totals_df = (
        holdout_df.select("lang", F.posexplode("sizes"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    # Compressed sizes keyed by (text label, dictionary label). None denotes the empty dictionary.
    sizes = {(lang, dict_labels[pos]): size for lang, pos, size in totals_df.collect()}

    def compute_gain(texts: str, dict_label: str) -> float:
        return 1 - sizes[texts, dict_label] / max(sizes[texts, None], 1)

    aliases, canonical_labels = {}, []
    for label in (label for label in labels if (label, None) in sizes):
        closest = min(
            canonical_labels,
            key=lambda candidate: sizes[label, candidate],
            default=None,
        )
        is_distinct = (
            sizes.get((label, label), sizes[label, None])
            < (1 - _ALIAS_MARGIN) * sizes[label, closest]
        )
        if (
            closest is not None
            and not is_distinct
            and compute_gain(label, closest)
            >= _ALIAS_GAIN * compute_gain(closest, closest)
            > 0
        ):
            aliases[label] = closest
            log.info(
                "Label %r compresses like %r and is merged into it", label, closest
            )
        elif label in trial_model.dictionaries:
            canonical_labels.append(label)
    return aliases


def _normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase, and replace each run of digits, punctuation and symbols with a space, as they are language-neutral."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r" ?[^\pL\pM ][^\pL\pM]*", " "
    )


class _Classifier:
    """Per-task classifier with one compressor per language, followed by an empty-dictionary baseline."""

    def __init__(self, model: LanguageModel, min_margin: float = 0) -> None:
        self._min_margin = min_margin
        self._languages = np.array(list(model.dictionaries) or [UNDETERMINED], object)
        self._is_trained = bool(model.dictionaries)
        self._compressors = [
            self._compressor(content) for content in [*model.dictionaries.values(), b""]
        ]

    def measure(self, normalized_texts: pa.Array) -> pa.Array:
        return pa.array(
            self._all_sizes(normalized_texts).T.tolist(), pa.list_(pa.int64())
        )

    def classify(self, texts: pa.Array) -> pa.Array:
        sizes = self._all_sizes(_normalize_letters(texts))
        lang_sizes = sizes[: len(self._languages)]
        baseline = sizes[-1]
        best, runner_up, *_ = *np.sort(lang_sizes, axis=0), baseline
        can_classify = (
            pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            & self._is_trained
        )
        margin, gain = (
            np.clip((other - best) / np.maximum(other, 1), 0, 1) * can_classify
            for other in (runner_up, baseline)
        )
        is_low_confidence = np.maximum(margin, gain) < self._min_margin
        lang = pa.array(
            np.where(
                can_classify, self._languages[lang_sizes.argmin(axis=0)], UNDETERMINED
            ),
            pa.string(),
        )
        return make_struct_array(
            lang=lang,
            margin=margin,
            gain=gain,
            rejected=~can_classify | is_low_confidence,
        )

    def _all_sizes(self, normalized_texts: pa.Array) -> np.ndarray:
        texts = normalized_texts.cast(pa.large_binary()).to_pylist()
        return np.array(
            [self._sizes(compressor, texts) for compressor in self._compressors]
        )

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        content = content.rjust(8) + b" "
        params = zstandard.ZstdCompressionParameters.from_level(
            5, source_size=_CHUNK_BYTES, dict_size=len(content), min_match=4
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    @staticmethod
    def _sizes(compressor: zstandard.ZstdCompressor, texts: list[bytes]) -> list[int]:
        """Return each text's compressed size in bytes, excluding per-chunk frame overhead."""
        overhead = len(compressor.compress(_PADDING_SUFFIX))
        return [
            sum(
                len(
                    compressor.compress(
                        b" " + text[start : start + _CHUNK_BYTES] + _PADDING_SUFFIX
                    )
                )
                - overhead
                for start in range(0, len(text), _CHUNK_BYTES)
            )
            for text in texts
        ]
