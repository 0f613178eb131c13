"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998) over stored counts.

The probability of word w after context h is ``(a(hw) - D(a(hw)) + discount_mass(h) * p(w | h')) / total(h)``,
where h' is h without its first word. The adjusted count ``a`` is the raw count at the highest order and at the
start of a text, and otherwise the continuation count (the number of distinct words preceding the n-gram).
``total`` sums ``a`` over the words following h, and ``discount_mass`` sums their discounts ``D``. Unigrams are
interpolated with a uniform distribution over the vocabulary plus one unknown word.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from touchmark.llm.ngrams.arrays import HashArrays
from touchmark.llm.ngrams.tokens import Sharding
from touchmark.sources.files import Folder

# Count columns per context: its total, and the number of successor words with a count of 1, 2, and 3 or more.
CONTEXT_COUNTS = 4

_METADATA_FILE = "model.json"
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class OrderSummary:
    """Statistics for one order: distinct n-grams, total count, counts-of-counts for 1 to 4, and size in bytes."""

    distinct: int = 0
    total: int = 0
    once: int = 0
    twice: int = 0
    thrice: int = 0
    four_times: int = 0
    size: int = 0

    @property
    def discounts(self) -> tuple[float, ...]:
        """Discounts for counts of 1, 2, and 3 or more, with fixed fallbacks for a too small or repetitive corpus."""
        count_of_counts = (None, self.once, self.twice, self.thrice, self.four_times)
        if not all(count_of_counts[1:]):
            return _FALLBACK_DISCOUNTS
        scale = self.once / (self.once + 2 * self.twice)
        estimates = tuple(
            k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
            for k in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class NgramModel:
    """Locations and summary statistics of a model's arrays. ``ngrams`` and ``summaries`` start with the unigrams.

    Common words store an id and a raw count, rare words only the count. N-grams store the adjusted count ``a`` and,
    below the highest order, context counts: ``total`` and the number of successors with ``a`` of 1, 2, and 3 or more.
    """

    sharding: Sharding
    common_words: HashArrays
    rare_words: HashArrays
    words: OrderSummary
    ngrams: list[HashArrays]
    summaries: list[OrderSummary]

    @property
    def tables(self) -> list[HashArrays]:
        """The arrays that grow with the corpus: rare words at index 0, and n-grams at index n."""
        return [self.rare_words, *self.ngrams]

    @property
    def size(self) -> int:
        """Total size of the tables in bytes."""
        return sum(summary.size for summary in (self.words, *self.summaries))


def save_model(spark: SparkSession, folder: str, model: NgramModel) -> None:
    Folder(spark, folder).write_note(_METADATA_FILE, json.dumps(asdict(model)))


def load_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model that ``train_model`` saved to ``folder``."""
    if not (metadata_json := Folder(spark, folder).read_note(_METADATA_FILE)):
        raise FileNotFoundError(f"{folder} holds no finished model")
    metadata = json.loads(metadata_json)
    return NgramModel(
        Sharding(**metadata["sharding"]),
        HashArrays(**metadata["common_words"]),
        HashArrays(**metadata["rare_words"]),
        OrderSummary(**metadata["words"]),
        [HashArrays(**arrays) for arrays in metadata["ngrams"]],
        [OrderSummary(**summary) for summary in metadata["summaries"]],
    )
