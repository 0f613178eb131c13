"""Bucket sequences by length to minimise padding, then batch each bucket under a fixed token budget.

Every sequence is padded to its bucket's upper bound. The optimal bounds are computed exactly by dynamic
programming over the length histogram. The histogram has one row per possible length and is the only data
collected to the driver.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.llm.batches import TextFunction, map_texts
from touchmark.llm.sharding import integer_divide
from touchmark.operators.ordering import number_rows
from touchmark.scratch import pin
from touchmark.sources.store import TableStore

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Splits exactly like SPLIT_PATTERN. The regex engine keeps a backtracking entry per whitespace character and
# fails at a million, so this variant consumes long whitespace runs in atomic blocks.
_LONG_RUN_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?>(?:\s(?=\s\s)){4096})*\s+(?!\S)"
)


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer. The first unused id is appended to every text as EOS and also serves as padding."""

    rank_file: bytes

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a tiktoken rank file, by default from ``TOKENIZER_DIR``. The file is only needed on the driver."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a tiktoken rank file, or set TOKENIZER_DIR")
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    @property
    def end_id(self) -> int:
        return max(self._ranks().values()) + 1

    def token_ids(self, text: Column | str) -> Column:
        """Encode ``text`` as token ids followed by EOS, without truncation. A null text yields only EOS."""
        return map_texts(text, self._prepare, "array<int>")

    def _ranks(self) -> dict[bytes, int]:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }

    def _prepare(self) -> TextFunction:
        ranks = self._ranks()
        encoding = tiktoken.Encoding(
            "ranks", pat_str=_LONG_RUN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

        def encode(text: str) -> list[int]:
            return [*encoding.encode_ordinary(text), encoding.n_vocab]

        return lambda texts: pa.array(
            [encode(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )


@dataclass(frozen=True)
class Batching:
    """Batching config: at most ``buckets`` padded lengths up to ``max_length``, and a ``token_budget`` per batch."""

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(
                "Packing needs a bucket, and a token budget that holds a sequence of the greatest length"
            )


def optimal_bucket_bounds(histogram: Mapping[int, int], num_buckets: int) -> list[int]:
    """Return at most ``num_buckets`` ascending upper bounds that minimise padding for a length histogram.

    Ties are broken in favour of smaller bounds, comparing the last bound first.
    """
    lengths = sorted(histogram)
    num_buckets = min(num_buckets, len(lengths))
    prefix_counts = np.array(
        [0, *accumulate(histogram[length] for length in lengths)], np.int64
    )
    # min_cost[k, j] is the minimum total padded size of the j shortest lengths using exactly k buckets.
    min_cost = np.full((num_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    backpointers = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        costs = min_cost[:-1, :end] + length * (
            prefix_counts[end] - prefix_counts[:end]
        )
        min_cost[1:, end], backpointers[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )
    bounds, end = [], len(lengths)
    for bucket in range(num_buckets, 0, -1):
        bounds.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return bounds[::-1]


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    batching: Batching = Batching(),
    id_col: str = "doc_id",
    text_col: str = "text",
    with_tokens: bool = False,
) -> DataFrame:
    """Tokenize documents, split them into sequences and assign each sequence to a batch.

    Returns one row per sequence with the document id, ``token_start``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and ``slot``.

    Texts longer than ``max_length`` are split rather than truncated. A null or empty text yields a single
    EOS token. Sequences are shuffled within each bucket using the seed, and only a bucket's last batch may be
    partial. Batch ids and slots are zero-based and contiguous. Document ids are passed through and may be
    null, and rows are not deduplicated. Empty input returns no rows.

    ``with_tokens`` adds the ``token_ids`` column required by ``build_padded_batches``. Token ids are staged in
    a Parquet table in the shared folder so that only the lengths are sorted, and are joined back afterwards.
    """
    tokenized = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(F.lit(batching.seed), id_col, text_col).alias("draw"),
        tokenizer.token_ids(text_col).alias("tokens"),
    )
    total = F.size("tokens")
    limit = F.lit(batching.max_length)

    def build_sequence(start: Column) -> Column:
        token_cols = (
            [F.slice("tokens", start + 1, limit).alias("token_ids")]
            if with_tokens
            else []
        )
        length = F.least(total - start, limit)
        return F.struct(
            start.cast("long").alias("token_start"),
            length.cast("long").alias("n_tokens"),
            *token_cols,
        )

    sequences = tokenized.select(
        "id",
        "draw",
        F.inline(F.transform(F.sequence(F.lit(0), total - 1, limit), build_sequence)),
    )
    if with_tokens:
        numbered = sequences.withColumn("row", F.monotonically_increasing_id())
        staged = TableStore(docs.sparkSession).replace("sequences", numbered)
        batched = (
            _place(staged.drop("token_ids"), batching)
            .join(staged.select("row", "token_ids"), "row")
            .drop("row")
        )
    else:
        batched = _place(pin(sequences), batching)
    return batched.withColumnRenamed("id", id_col)


def build_padded_batches(sequences: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per batch, with its padded ``input_ids`` (within the token budget) and unpadded ``lengths``."""
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("padded_length") - F.col("n_tokens")).cast("int")
    )
    rows = F.sort_array(
        F.collect_list(
            F.struct("slot", "n_tokens", F.concat("token_ids", padding).alias("ids"))
        )
    )
    return sequences.groupBy("batch_id", "bucket", "padded_length").agg(
        rows["ids"].alias("input_ids"), rows["n_tokens"].alias("lengths")
    )


def _place(sequences: DataFrame, batching: Batching) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` to materialized sequences, and drop ``draw``."""
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bounds = optimal_bucket_bounds(histogram, batching.buckets) or [batching.max_length]
    sizes = [
        sum(n for length, n in histogram.items() if low < length <= high)
        for low, high in pairwise([0, *bounds])
    ]
    capacities = [batching.token_budget // bound for bound in bounds]
    batch_counts = [-(-size // capacity) for size, capacity in zip(sizes, capacities)]

    def get_for_bucket(values: list[int]) -> Column:
        return F.lit(values).cast("array<long>")[F.col("bucket")]

    bucketed = sequences.withColumn(
        "bucket",
        F.size(F.filter(F.lit(bounds), lambda bound: bound < F.col("n_tokens"))),
    )
    numbered = number_rows(
        bucketed,
        ["bucket", F.xxhash64("draw", "token_start"), "id", "token_start"],
        "position",
    )
    offset = F.col("position") - get_for_bucket(list(accumulate(sizes, initial=1)))
    return numbered.select(
        *(name for name in bucketed.columns if name != "draw"),
        get_for_bucket(bounds).alias("padded_length"),
        (
            get_for_bucket(list(accumulate(batch_counts, initial=0)))
            + integer_divide(offset, get_for_bucket(capacities))
        ).alias("batch_id"),
        (offset % get_for_bucket(capacities)).cast("int").alias("slot"),
    )
