"""Tokenization and shard assignment for words and n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from touchmark.llm.ngrams.arrays import MappedArrays
from touchmark.llm.ngrams.tallies import downcast_to_32bit
from touchmark.llm.numeric import Columns
from touchmark.llm.words import GOLDEN_GAMMA, Words, mix64

# START is the start-of-text padding id. Common word ids begin at FIRST_WORD; all other words use their hash as id.
START, FIRST_WORD = 1, 2
_NGRAM_SHARDS_PER_WORD_SHARD = 8
_MAX_COMMON_SHARDS = 4


@dataclass(frozen=True)
class Sharding:
    """Partitioning scheme for the n-grams (``shards`` per order) and for the much smaller vocabulary.

    Up to ``common_words`` words, the most frequent in each word shard, get compact ids. They are the only part
    of a model that every worker needs. ``fan_out`` caps the number of downstream tasks a single task sends to.
    """

    shards: int
    common_words: int = 1 << 22
    fan_out: int = 1024

    @property
    def word_shards(self) -> int:
        return -(-self.shards // _NGRAM_SHARDS_PER_WORD_SHARD)

    @property
    def common_per_shard(self) -> int:
        return self.common_words // self.word_shards

    @property
    def common_shards(self) -> int:
        return min(self.word_shards, _MAX_COMMON_SHARDS)

    def locate(self, table: int, words: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and hash of each key in a model table. Table 0 holds rare words; the rest hold n-grams."""
        return (
            self.of_ngrams(words)
            if table
            else (words[0] % self.word_shards, words[0].astype(np.uint64))
        )

    def word_ids(self, shard: int, ranks: np.ndarray) -> np.ndarray:
        """Assign ids from per-shard frequency ranks, so common words get small ids without a global sort."""
        return FIRST_WORD + ranks * self.word_shards + shard

    def of_ngrams(self, words: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and hash of each n-gram.

        N-grams are co-located by their second-to-last word, so most of their contributions to the next lower
        order are aggregated before the shuffle. Common words are salted to avoid skew: the word of rank r
        accounts for at most 1/r of all tokens and is spread over 1/r of all shards.
        """
        hashes = np.zeros(len(words[0]), np.uint64)
        for word in words:
            hashes = mix64(hashes + word * GOLDEN_GAMMA)
        shard_keys = words[-2:][0]
        ranks = np.minimum(
            (np.maximum(shard_keys, FIRST_WORD) - FIRST_WORD) // self.word_shards,
            self.common_per_shard,
        )
        salts = (hashes * GOLDEN_GAMMA >> 32) * (self.shards // (ranks + 1) + 1) >> 32
        return ((shard_keys * GOLDEN_GAMMA >> 32) + salts) % self.shards, hashes


def to_block_order(words: Columns) -> Columns:
    """Move the last two words to the front, since blocks compress best when sorted by the shard key."""
    return [*words[-2:], *words[:-2]]


def to_natural_order(keys: Columns) -> Columns:
    return [*keys[2:], *keys[:2]]


class Tokens:
    """A tokenized batch of texts: split on ASCII whitespace, with A-Z lowercased and an end token after each text.

    Attributes:
        distinct: The hash of each distinct token.
        codes: Each token's index into ``distinct``.
        owners: The index of the text that each token belongs to.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts)
        self.codes, hashes = pd.factorize(
            np.insert(words.hashes(), words.firsts + words.counts, 0)
        )
        self.distinct = mix64(hashes)
        self.owners = np.repeat(np.arange(len(texts)), words.counts + 1)
        self._firsts = words.firsts + np.arange(len(texts))

    def look_up(
        self, common_vocab: MappedArrays, sharding: Sharding
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and training count of each distinct token. The count is 0 unless it is a common word."""
        ids, counts = common_vocab.find(
            self.distinct % sharding.common_shards, self.distinct
        )
        return np.where(counts > 0, ids, self.distinct), counts

    def shifted(self, values: np.ndarray, fill_value: object) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
        lagged = np.roll(values, 1)
        lagged[self._firsts] = fill_value
        return lagged

    def ngrams(self, ids: np.ndarray, order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each token, earliest word first, given the ids of the distinct tokens."""
        words = [downcast_to_32bit(ids)[self.codes]]
        while len(words) < order:
            words.insert(0, self.shifted(words[0], START))
        return words
