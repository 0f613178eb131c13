"""Build the count arrays of a Kneser-Ney model from a corpus, without pruning.

The first pass counts words and assigns short ids to the common ones. The second counts the highest-order
n-grams. For each order, every shard then writes its array and emits its contributions to the next
lower order. Counts are pre-aggregated before each shuffle, and shuffle files are released after each pass.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.llm.batches import iter_text_slices
from touchmark.llm.frames import sanitize_text
from touchmark.llm.ngrams.arrays import HashArrays, MappedArrays
from touchmark.llm.ngrams.model import (
    CONTEXT_COUNTS,
    NgramModel,
    OrderSummary,
    save_model,
)
from touchmark.llm.ngrams.routes import (
    MESSAGE_SCHEMA,
    Batches,
    ShuffleReader,
    ShuffleRoute,
    make_message_batch,
)
from touchmark.llm.ngrams.tallies import CountTable, iter_chunks
from touchmark.llm.ngrams.tokens import (
    START,
    Sharding,
    Tokens,
    to_block_order,
    to_natural_order,
)
from touchmark.llm.numeric import Columns, radix_argsort
from touchmark.scratch import new_scratch_path, release_shuffles


def train_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    text_col: str = "text",
    hash_bytes: int = 4,
    shard_bytes: int = 10 << 20,
    common_words: int = Sharding.common_words,
    fan_out: int = Sharding.fan_out,
) -> NgramModel:
    """Count all n-grams up to ``order`` and save the model to ``folder``, or to the shared scratch folder by default.

    A null or blank text counts as a single end token. Texts are neither truncated nor deduplicated.
    Empty input produces a model with an empty vocabulary.

    The arrays store ``hash_bytes`` of each n-gram's hash in addition to its bucket. With 4, the false positive
    rate for unseen n-grams is 1 in 2^28; 8 stores the full hash and takes about two thirds more space.

    The remaining settings bound per-task work and do not affect scores. There is one shard per
    ``shard_bytes`` of text, each worker memory-maps at most ``common_words`` words, and each task writes to
    at most ``fan_out`` shuffle partitions.
    """
    if order < 1 or hash_bytes not in (4, 8) or fan_out < 2:
        raise ValueError(
            "A model needs an order of at least 1, hashes of 4 or 8 bytes and a fan-out of at least 2"
        )
    spark = docs.sparkSession
    texts_df = docs.select(sanitize_text(text_col).alias("text"))
    folder, run_id = folder or new_scratch_path(spark), uuid.uuid4().hex
    corpus_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    sharding = Sharding(corpus_bytes // shard_bytes + 1, common_words, fan_out)

    common = HashArrays(f"{folder}/common-words-{run_id}", 2, 8)
    rare = HashArrays(f"{folder}/rare-words-{run_id}", 1, 8)
    word_summary = _store_unigrams(texts_df, sharding, common, rare)
    common.distribute(spark)
    widths = {
        length: 1 + CONTEXT_COUNTS * (length < order) for length in range(1, order + 1)
    }
    ngrams = [
        HashArrays(f"{folder}/{length}-grams-{run_id}", width, hash_bytes)
        for length, width in widths.items()
    ]
    model = NgramModel(
        sharding,
        common,
        rare,
        word_summary,
        ngrams,
        _store_ngrams(texts_df, sharding, common, ngrams),
    )
    save_model(spark, folder, model)
    return model


def _store_unigrams(
    texts_df: DataFrame, sharding: Sharding, common: HashArrays, rare: HashArrays
) -> OrderSummary:
    count_route = ShuffleRoute(
        sharding.word_shards,
        1,
        1,
        lambda keys: keys[0] % sharding.word_shards,
        sharding.fan_out,
    )
    common_route = ShuffleRoute(
        sharding.common_shards,
        1,
        2,
        lambda keys: keys[0] % sharding.common_shards,
        sharding.fan_out,
    )

    def count_words(batches: Batches) -> Batches:
        for hashes, counts in _iter_row_chunks(
            batches,
            lambda tokens: [tokens.distinct, np.bincount(tokens.codes).view("u8")],
        ):
            yield count_route.send(CountTable([hashes], [counts]))

    def rank_words(reader: ShuffleReader) -> Batches:
        (hashes,), (counts,) = reader.total()
        common_idx, rare_idx = np.split(
            radix_argsort([counts])[::-1], [sharding.common_per_shard]
        )
        ids = sharding.word_ids(
            reader.shard, np.arange(len(common_idx), dtype=np.uint64)
        )
        yield common_route.send(
            CountTable([hashes[common_idx]], [ids, counts[common_idx]])
        )
        yield _build_summary_batch(
            reader,
            0,
            counts,
            rare.write_shard(reader.shard, hashes[rare_idx], [counts[rare_idx]]),
        )

    def write_common_words(reader: ShuffleReader) -> Batches:
        (hashes,), ids_and_counts = reader.total()
        common.write_shard(reader.shard, hashes, ids_and_counts)
        yield make_message_batch(reader.notes)

    return _collect_summaries(
        common_route.deliver(
            count_route.deliver(
                texts_df.mapInArrow(count_words, MESSAGE_SCHEMA), rank_words
            ),
            write_common_words,
        )
    )[0]


def _store_ngrams(
    texts_df: DataFrame,
    sharding: Sharding,
    common: HashArrays,
    ngrams: list[HashArrays],
) -> list[OrderSummary]:
    def get_shard_ids(keys: Columns) -> np.ndarray:
        return sharding.of_ngrams(to_natural_order(keys))[0]

    routes = [
        ShuffleRoute(sharding.shards, n, arrays.width, get_shard_ids, sharding.fan_out)
        for n, arrays in enumerate(ngrams, 1)
    ]

    def build_messages(words: Columns, counts: Columns) -> pa.RecordBatch:
        return routes[len(words) - 1].send(CountTable(to_block_order(words), counts))

    def count_ngrams(batches: Batches) -> Batches:
        vocab = MappedArrays(common)
        for words in _iter_row_chunks(
            batches,
            lambda tokens: tokens.ngrams(
                tokens.look_up(vocab, sharding)[0], len(ngrams)
            ),
        ):
            yield build_messages(words, [np.ones(len(words[0]), np.uint32)])

    def reduce_shard(reader: ShuffleReader) -> Batches:
        keys, counts = reader.total()
        words = to_natural_order(keys)
        # N-grams near the start of a text are left-padded. They only pass their count to the shorter, unpadded n-gram.
        is_padded = (
            words[1] == START if len(words) > 1 else np.zeros(len(words[0]), bool)
        )
        unpadded_words, unpadded_counts = CountTable(words, counts).take(~is_padded)
        size_bytes = ngrams[len(words) - 1].write_shard(
            reader.shard, sharding.of_ngrams(unpadded_words)[1], unpadded_counts
        )
        adjusted_counts = unpadded_counts[0]
        yield _build_summary_batch(reader, len(words), adjusted_counts, size_bytes)
        if len(words) > 1:
            yield build_messages(
                words[1:],
                [
                    np.where(is_padded, counts[0], 1),
                    *[np.zeros_like(counts[0])] * CONTEXT_COUNTS,
                ],
            )
            successor_counts = [
                (np.minimum(adjusted_counts, 3) == freq).astype(np.uint8)
                for freq in (1, 2, 3)
            ]
            yield build_messages(
                unpadded_words[:-1],
                [np.zeros_like(adjusted_counts), adjusted_counts, *successor_counts],
            )

    messages_df = texts_df.mapInArrow(count_ngrams, MESSAGE_SCHEMA)
    for route in reversed(routes):
        messages_df = route.deliver(messages_df, reduce_shard)
    return _collect_summaries(messages_df)


def _iter_row_chunks(
    batches: Batches, extract_rows: Callable[[Tokens], Columns]
) -> Iterator[Columns]:
    return iter_chunks(
        extract_rows(Tokens(texts))
        for batch in batches
        for texts in iter_text_slices(batch["text"])
    )


def _build_summary_batch(
    reader: ShuffleReader, order: int, counts: np.ndarray, size_bytes: int
) -> pa.RecordBatch:
    """Return the upstream metadata messages, plus one with ``order`` and this shard's partial ``OrderSummary``."""
    stats = (
        order,
        np.count_nonzero(counts),
        counts.sum(),
        *((counts == freq).sum() for freq in (1, 2, 3, 4)),
        size_bytes,
    )
    return make_message_batch(
        [
            *reader.notes,
            {"shard": reader.shard, "note": json.dumps(list(map(int, stats))).encode()},
        ]
    )


def _collect_summaries(metadata_df: DataFrame) -> list[OrderSummary]:
    stats = F.from_json(F.col("note").cast("string"), "array<long>")
    sum_exprs = (F.sum(stats[i]) for i in range(1, len(fields(OrderSummary)) + 1))
    totals_df = metadata_df.groupBy(stats[0]).agg(*sum_exprs)
    summaries = [OrderSummary(*totals) for _, *totals in sorted(totals_df.collect())]
    release_shuffles(totals_df)
    return summaries
