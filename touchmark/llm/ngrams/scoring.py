"""Score texts with a stored model, using one of two strategies that give identical results.

A small enough model is memory-mapped in full by every worker, so no shuffle is needed. For a larger model,
the texts are split into chunks. Each chunk sends its distinct n-grams to the tasks that own their shards, which
memory-map only their own files, and is then scored from the returned counts. The lookup data is several times
larger than the texts, so chunks are processed in rounds, each releasing its shuffle files before the next starts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.llm.batches import (
    TextFunction,
    map_texts,
    make_struct_array,
    iter_text_slices,
)
from touchmark.llm.frames import (
    join_skewed_groups,
    digest,
    unique_column_name,
    sanitize_text,
)
from touchmark.llm.ngrams.arrays import MappedArrays
from touchmark.llm.ngrams.model import CONTEXT_COUNTS, NgramModel
from touchmark.llm.ngrams.routes import (
    MESSAGE_SCHEMA,
    Batches,
    ShuffleReader,
    ShuffleRoute,
)
from touchmark.llm.ngrams.tallies import CountTable
from touchmark.llm.ngrams.tokens import START, Tokens, to_block_order, to_natural_order
from touchmark.llm.numeric import Columns
from touchmark.operators.joins import union_by_name
from touchmark.scratch import pin, release_shuffles

_SCORES_SCHEMA = (
    "struct<n_tokens: long, n_known: long, unigram_log10_probability: double, "
    "log10_probability: double, perplexity: double>"
)
# Each slice accesses every shard of a memory-mapped model, so slices are larger than usual.
_SLICE_BYTES = 3 << 20
# Maximum number of lookup rounds. More rounds use less disk, but each one launches a task per shard.
_WAVES = 6

# Takes a table index and keys, and returns the count columns for those keys.
NgramLookup = Callable[[int, Columns], np.ndarray]


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    text_col: str = "text",
    into: str = "lm",
    max_mapped_bytes: int = 4 << 30,
    portion_bytes: int = 6 << 20,
) -> DataFrame:
    """Add a struct column ``into`` with each text's ``log10_probability`` and ``perplexity``.

    The struct also holds ``n_tokens``, ``n_known`` (tokens seen in training) and, as a baseline, the
    ``unigram_log10_probability`` with add-one smoothing. A null or blank text counts as a single end token.
    Each row is scored independently and without truncation, and empty input returns no rows. A model
    trained on no text assigns probability 1 to every text.

    A model of at most ``max_mapped_bytes``, with no more shards than its fan-out, is distributed to every
    executor, avoiding a shuffle. Otherwise only the common words are distributed: lookups are shuffled in
    chunks of ``portion_bytes`` of text, and the scores are joined back to the rows. For large inputs, only
    about a sixth of the lookup data is on disk at once.
    """
    spark = docs.sparkSession
    model.common_words.distribute(spark)
    if (
        model.size <= max_mapped_bytes
        and model.sharding.shards <= model.sharding.fan_out
    ):
        for arrays in model.tables:
            arrays.distribute(spark)
        return docs.withColumn(
            into,
            map_texts(
                text_col,
                partial(_broadcast_scorer, model),
                _SCORES_SCHEMA,
                _SLICE_BYTES,
            ),
        )
    key_col, scores_col, count_col = (
        unique_column_name(docs, f"{into}_{name}")
        for name in ("key", "found", "copies")
    )
    keyed_df = docs.withColumn(key_col, digest(text_col))
    scores_df = _ShuffledLookups(model).score(
        keyed_df.select(key_col, sanitize_text(text_col)).toDF("key", "text"),
        portion_bytes,
    )
    deduped_df = pin(
        scores_df.groupBy("key")
        .agg(F.first("scores"), F.count("*"))
        .toDF(key_col, scores_col, count_col)
    )
    return (
        join_skewed_groups(keyed_df, deduped_df, key_col, count_col)
        .withColumn(into, F.col(scores_col))
        .drop(key_col, scores_col, count_col)
    )


def _broadcast_scorer(model: NgramModel) -> TextFunction:
    common_words = MappedArrays(model.common_words)
    tables = [MappedArrays(arrays) for arrays in model.tables]

    def lookup_counts(table: int, words: Columns) -> np.ndarray:
        return tables[table].find(*model.sharding.locate(table, words))

    return lambda texts: _TextBatch(texts, model, common_words).score(lookup_counts)


class _TextBatch:
    """A batch of tokenized texts and the ``keys`` to look up in each model table to score them."""

    def __init__(
        self, texts: pa.Array, model: NgramModel, common_words: MappedArrays
    ) -> None:
        self._model, self._tokens = model, Tokens(texts)
        ids, self._counts = self._tokens.look_up(common_words, model.sharding)
        words = self._tokens.ngrams(ids, len(model.ngrams))
        higher_order_keys = (words[-length:] for length in range(2, len(words) + 1))
        self.keys = [
            [ids[self._counts == 0]],
            [np.insert(ids, len(ids), START)],
            *higher_order_keys,
        ]

    def score(self, lookup_counts: NgramLookup) -> pa.Array:
        tokens = self._tokens
        word_summary = self._model.words
        counts = self._counts.astype(np.float64)
        counts[counts == 0] = lookup_counts(0, self.keys[0])[0]
        unigram_log_probs = np.log10(
            (counts + 1) / (word_summary.total + word_summary.distinct + 1)
        )
        n_tokens = np.bincount(tokens.owners)
        log10_probability = np.bincount(
            tokens.owners, np.log10(self._probabilities(lookup_counts))
        )
        return make_struct_array(
            n_tokens=n_tokens,
            n_known=np.bincount(
                tokens.owners[(counts > 0)[tokens.codes]], minlength=len(n_tokens)
            ),
            unigram_log10_probability=np.bincount(
                tokens.owners, unigram_log_probs[tokens.codes]
            ),
            log10_probability=log10_probability,
            perplexity=10 ** (-log10_probability / n_tokens),
        )

    def _probabilities(self, lookup_counts: NgramLookup) -> np.ndarray:
        """Compute each token's probability. The n-gram ending at a token is the next token's context at order n + 1."""
        tokens = self._tokens
        unigrams = self._model.summaries[0]
        probability = 1 / (self._model.words.distinct + 1)
        context = [
            unigrams.total,
            unigrams.once,
            unigrams.twice,
            unigrams.distinct - unigrams.once - unigrams.twice,
        ]
        for order, summary in enumerate(self._model.summaries, 1):
            discounts, start_context = (
                np.array([0, *summary.discounts]),
                [0] * CONTEXT_COUNTS,
            )
            counts = lookup_counts(order, self.keys[order])
            if order == 1:
                start_context, counts = counts[1:, -1], [
                    column[tokens.codes] for column in counts.copy()
                ]
            total, *successor_counts = context
            discount_mass = sum(
                discount * count
                for discount, count in zip(discounts[1:], successor_counts)
            )
            discounted_counts = counts[0] - discounts[np.minimum(counts[0], 3)]
            probability = np.where(
                total > 0,
                (discounted_counts + discount_mass * probability)
                / np.maximum(total, 1),
                probability,
            )
            context = [
                tokens.shifted(column, start_value)
                for column, start_value in zip(counts[1:], start_context)
            ]
        return probability


class _ShuffledLookups:
    """Scores texts by shuffling lookup requests and responses as count tables.

    Keys are the zero-padded words followed by a request id, ``chunk_id * num_tables + table_index``.
    """

    def __init__(self, model: NgramModel) -> None:
        self._model = model
        self._tables = len(model.tables)

    def score(self, texts_df: DataFrame, portion_bytes: int) -> DataFrame:
        """Compute ``scores`` for each row of a DataFrame with ``key`` and ``text`` columns."""
        chunks_df = pin(
            texts_df.mapInArrow(
                partial(_serialize_chunks, portion_bytes),
                "task int, number int, note binary",
            )
        )
        num_tasks, max_chunks_per_task = (
            1 + (max_idx or 0)
            for max_idx in chunks_df.agg(F.max("task"), F.max("number")).first()
        )
        max_chunks = num_tasks * max_chunks_per_task
        chunk_id = F.col("number") * num_tasks + F.col("task")
        num_rounds = min(
            _WAVES,
            -(-max_chunks // texts_df.sparkSession.sparkContext.defaultParallelism),
        )
        scored_dfs = []
        for round_idx in range(num_rounds):
            round_df = chunks_df.where(chunk_id % num_rounds == round_idx).select(
                (chunk_id / num_rounds).cast("int").alias("shard"), "note"
            )
            scores_df = self._score_portions(
                round_df, -(-max_chunks // num_rounds), dict(texts_df.dtypes)["key"]
            )
            scored_dfs.append(pin(scores_df))
            release_shuffles(scores_df)
        return union_by_name(*scored_dfs)

    def _score_portions(
        self, chunks_df: DataFrame, count: int, key_type: str
    ) -> DataFrame:
        sharding = self._model.sharding
        request_route = ShuffleRoute(
            sharding.shards, self._tables, 0, self._shard_of, sharding.fan_out
        )
        response_route = ShuffleRoute(
            count, self._tables, 1 + CONTEXT_COUNTS, self._portion_of, sharding.fan_out
        )
        responses_df = request_route.deliver(
            chunks_df.mapInArrow(partial(self._ask, request_route), MESSAGE_SCHEMA),
            partial(self._answer, response_route),
        )
        messages_df = responses_df.unionByName(chunks_df, allowMissingColumns=True)
        return response_route.deliver(
            messages_df, self._finish, f"key {key_type}, scores {_SCORES_SCHEMA}"
        )

    def _ask(self, route: ShuffleRoute, batches: Batches) -> Batches:
        common_words = MappedArrays(self._model.common_words)
        for chunk_id, payload in (
            chunk for batch in batches for chunk in zip(*batch.columns)
        ):
            requests = []
            for table, words in enumerate(
                _TextBatch(
                    _opened(payload.as_py())["text"], self._model, common_words
                ).keys
            ):
                zeros = np.zeros(len(words[0]), np.uint32)
                padded_words = [*[zeros] * (self._tables - 1 - len(words)), *words]
                requests.append(
                    [
                        *to_block_order(padded_words),
                        zeros + (chunk_id.as_py() * self._tables + table),
                    ]
                )
            yield route.send(
                CountTable([np.concatenate(column) for column in zip(*requests)], [])
            )

    def _answer(self, route: ShuffleRoute, inbox: ShuffleReader) -> Batches:
        tables = [
            MappedArrays(arrays, is_distributed=False) for arrays in self._model.tables
        ]
        for requests in inbox.portions():
            counts = np.zeros((1 + CONTEXT_COUNTS, len(requests.keys[0])), np.uint64)
            for table, arrays in enumerate(tables):
                rows, shards, hashes = self._located(requests.keys, table)
                table_counts = arrays.find(shards, hashes)
                counts[: len(table_counts), rows] = table_counts
            yield route.send(CountTable(requests.keys, counts).take(counts.any(axis=0)))

    def _finish(self, inbox: ShuffleReader) -> Batches:
        keys, counts = inbox.total()

        def lookup_counts(table: int, words: Columns) -> np.ndarray:
            rows, _, response_hashes = self._located(keys, table)
            codes, uniques = pd.factorize(
                np.append(response_hashes, self._model.sharding.locate(table, words)[1])
            )
            table_counts = np.zeros(
                (self._model.tables[table].width, len(uniques)), np.result_type(*counts)
            )
            table_counts[:, codes[: len(rows)]] = [
                count[rows] for count in counts[: len(table_counts)]
            ]
            return table_counts[:, codes[len(rows) :]]

        for chunk in (_opened(message["note"]) for message in inbox.notes):
            text_batch = _TextBatch(
                chunk["text"], self._model, MappedArrays(self._model.common_words)
            )
            yield pa.record_batch(
                {"key": chunk["key"], "scores": text_batch.score(lookup_counts)}
            )

    def _shard_of(self, keys: Columns) -> np.ndarray:
        shards = np.zeros(len(keys[0]), np.uint64)
        for table in range(self._tables):
            rows, table_shards, _ = self._located(keys, table)
            shards[rows] = table_shards
        return shards

    def _portion_of(self, keys: Columns) -> np.ndarray:
        return keys[-1] // self._tables

    def _located(
        self, keys: Columns, table: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, shards and hashes of the keys that target ``table``."""
        rows = np.flatnonzero(keys[-1] % self._tables == table)
        words = to_natural_order(keys[:-1])[-max(table, 1) :]
        return rows, *self._model.sharding.locate(table, [word[rows] for word in words])


def _serialize_chunks(limit: int, batches: Batches) -> Batches:
    """Split a partition's rows into numbered chunks and serialize each as a compressed Arrow IPC stream."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    chunk_idx = 0
    for batch in batches:
        for texts in iter_text_slices(batch["text"], limit):
            sink = pa.BufferOutputStream()
            chunk = batch[: len(texts)]
            batch = batch[len(texts) :]
            with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
                writer.write_batch(chunk)
            chunk_key = pa.array(
                [TaskContext.get().partitionId(), chunk_idx], pa.int32()
            )
            yield pa.record_batch(
                {
                    "task": chunk_key[:1],
                    "number": chunk_key[1:],
                    "note": [sink.getvalue().to_pybytes()],
                }
            )
            chunk_idx += 1


def _opened(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()
