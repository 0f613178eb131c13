"""Tests that the sharded, memory-mapped n-gram model matches a reference Kneser-Ney implementation."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log10
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    reference_words,
    get_executed_plan,
    generate_text,
)
from tests.support import frame, collect_sorted_tuples
from touchmark.llm.ngrams import load_model, score_texts, scoring, train_model
from touchmark.llm.ngrams.arrays import HashArrays, MappedArrays
from touchmark.llm.ngrams.routes import ShuffleRoute
from touchmark.llm.ngrams.tallies import CountTable
from touchmark.llm.ngrams.tokens import FIRST_WORD, Sharding
from touchmark.llm.queries import language_model_scores, read_table

# Words never contain spaces, so these sentinel tokens cannot collide with real words.
START, END = " start", " end"


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        sequences = [(START, *reference_words(text), END) for text in texts]
        ngram_ends = (
            (tokens, end) for tokens in sequences for end in range(2, len(tokens) + 1)
        )
        raw_counts = Counter(
            tokens[end - n : end]
            for tokens, end in ngram_ends
            for n in range(1, min(order, end) + 1)
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.after = defaultdict(dict)
        for ngram, count in raw_counts.items():
            self.after[ngram[:-1]][ngram[-1]] = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
        self.discounts = [
            self._discounts(context_length) for context_length in range(order)
        ]

    def _discounts(self, context_length: int) -> list[float]:
        next_word_counts = (
            counts
            for context, counts in self.after.items()
            if len(context) == context_length
        )
        n = Counter(count for counts in next_word_counts for count in counts.values())
        if all(n[k] for k in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def probability(self, context: tuple, word: str) -> float:
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.after[()]) + 1)
        )
        if not (word_counts := self.after.get(context)):
            return lower_order_prob
        discounts = self.discounts[len(context)]
        count = word_counts.get(word, 0)
        total_discount = sum(
            discounts[min(word_count, 3)] for word_count in word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + total_discount * lower_order_prob
        ) / sum(word_counts.values())

    def score(self, text: str | None) -> float:
        tokens = (START, *reference_words(text), END)
        contexts = (
            tokens[max(i - self.order + 1, 0) : i] for i in range(1, len(tokens))
        )
        return sum(map(log10, map(self.probability, contexts, tokens[1:])))


TRAINING_TEXTS = [
    *(generate_text(seed, seed % 90) for seed in range(400)),
    *[generate_text(7, 7)] * 3,
    None,
    "sk " * 50,
]


@pytest.mark.parametrize("order, shard_bytes", [(1, 10**6), (3, 15_000), (4, 10**6)])
def test_scores_match_reference_model(spark, tmp_path, order, shard_bytes):
    texts = [
        *TRAINING_TEXTS[:12],
        *(generate_text(seed, 25).upper() for seed in range(900, 910)),
        "never seen sk",
        None,
    ]
    train_model(
        create_documents_df(spark, TRAINING_TEXTS).coalesce(2),
        order,
        str(tmp_path),
        shard_bytes=shard_bytes,
    )
    model = load_model(spark, str(tmp_path))
    reference = ReferenceNgramModel(TRAINING_TEXTS, order)
    scores = collect_sorted_tuples(
        score_texts(create_documents_df(spark, texts).coalesce(1), model),
        "doc_id",
        "lm.log10_probability",
    )
    np.testing.assert_allclose(
        [[0, *summary.discounts] for summary in model.summaries], reference.discounts
    )
    np.testing.assert_allclose(
        [score for _, score in scores],
        [reference.score(text) for text in texts],
        rtol=1e-10,
    )


@pytest.mark.parametrize("order, common_words, hash_bytes", [(3, 60, 8), (1, 0, 4)])
def test_multi_stage_counts_and_shuffled_lookups_match_reference_model(
    spark, monkeypatch, order, common_words, hash_bytes
):
    distributed_dirs = []
    monkeypatch.setattr(
        HashArrays,
        "distribute",
        lambda arrays, _: distributed_dirs.append(arrays.folder),
    )
    train_options = {
        "hash_bytes": hash_bytes,
        "shard_bytes": 17_000,
        "common_words": common_words,
        "fan_out": 3,
    }
    model = train_model(
        create_documents_df(spark, TRAINING_TEXTS).coalesce(2), order, **train_options
    )
    reference = ReferenceNgramModel(TRAINING_TEXTS, order)
    texts = [
        *TRAINING_TEXTS[:40],
        *(generate_text(seed, 25).upper() for seed in range(900, 910)),
        *["never seen sk", None, ""] * 2,
    ]
    scored_df = score_texts(
        create_documents_df(spark, texts).coalesce(2), model, portion_bytes=2500
    )
    scores_pdf = frame(scored_df.select("doc_id", "lm.*")).sort_values("doc_id")
    np.testing.assert_allclose(
        scores_pdf.log10_probability,
        [reference.score(text) for text in texts],
        rtol=1e-10,
    )
    assert list(scores_pdf.n_known) == [
        1 + sum(word in reference.after[()] for word in reference_words(text))
        for text in texts
    ]
    assert model.sharding.shards > 3**2 and set(distributed_dirs) == {
        model.common_words.folder
    }


def test_shuffled_and_memory_mapped_scoring_match_on_edge_cases(odd_docs, no_docs):
    model = train_model(odd_docs.filter("doc_id < 6"))
    shuffled_df = score_texts(
        odd_docs, model, into="key", max_mapped_bytes=model.size - 1
    )
    mapped_df = score_texts(odd_docs, model, into="key", max_mapped_bytes=model.size)
    assert "Exchange" in get_executed_plan(
        shuffled_df
    ) and "Exchange" not in get_executed_plan(mapped_df)
    assert shuffled_df.columns == mapped_df.columns and collect_sorted_tuples(
        shuffled_df
    ) == collect_sorted_tuples(mapped_df)
    assert score_texts(no_docs, model, max_mapped_bytes=0).isEmpty()


def test_shuffle_files_are_removed_after_training_and_each_lookup_batch(
    spark, monkeypatch
):
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    files_per_batch = []
    original_pin = scoring.pin
    docs_df = create_documents_df(spark, TRAINING_TEXTS).coalesce(1)
    model = train_model(docs_df, order=2)
    assert list_shuffle_files() <= initial_files

    def pin_and_record_shuffle_files(df):
        materialized_df = original_pin(df)
        if "scores" in df.columns:
            files_per_batch.append(list_shuffle_files() - initial_files)
        return materialized_df

    monkeypatch.setattr(scoring, "pin", pin_and_record_shuffle_files)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    batched_df = score_texts(docs_df, model, max_mapped_bytes=0, portion_bytes=40_000)
    assert (
        len(files_per_batch) > 1
        and all(files_per_batch)
        and sum(map(len, files_per_batch)) == len(set().union(*files_per_batch))
    )
    assert collect_sorted_tuples(batched_df) == collect_sorted_tuples(
        score_texts(docs_df, model)
    )


def test_shuffle_bytes_per_task_are_stable_across_shard_counts():
    word_ids = list(
        np.minimum(np.random.default_rng(1).zipf(1.2, (3, 1_000_000)), 10**6).astype(
            np.uint32
        )
        + 1
    )
    shuffle_bytes = {}
    for num_shards in (50, 3000, 100_000, 10_000_000):
        sharding = Sharding(num_shards)
        route = ShuffleRoute(
            num_shards,
            3,
            1,
            lambda keys, sharding=sharding: sharding.of_ngrams(keys)[0],
            sharding.fan_out,
        )
        blocks = route.send(CountTable(word_ids, [np.ones_like(word_ids[0])]))
        assert (
            len(blocks) <= sharding.fan_out
            and max(blocks["shard"].to_pylist()) < num_shards
        )
        shuffle_bytes[num_shards] = blocks.nbytes
    assert max(shuffle_bytes.values()) < 1.5 * shuffle_bytes[50]


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceNgramModel(TRAINING_TEXTS[:40], 3)
    for context in [(START,), (START, "sk"), ("sk", "ven"), ("never", "seen")]:
        assert sum(
            reference.probability(context, word) for word in [*reference.after[()], "?"]
        ) == pytest.approx(1)


def test_language_model_scores_on_sample(spark, sample):
    scores_pdf = frame(
        language_model_scores(spark, sample).join(
            read_table(spark, sample, "documents"), "doc_id"
        )
    )
    sequences = [[*reference_words(text), END] for text in scores_pdf.text]
    counts = Counter(
        token
        for tokens, held_out in zip(sequences, scores_pdf.held_out)
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert set(scores_pdf.train_tokens) == {counts.total()} and list(
        scores_pdf.n_tokens
    ) == list(map(len, sequences))
    assert list(scores_pdf.n_known) == [
        sum(token in counts for token in tokens) for tokens in sequences
    ]
    np.testing.assert_allclose(
        scores_pdf.base_score,
        [
            sum(log10((counts[t] + 1) / smoothed_total) for t in tokens)
            for tokens in sequences
        ],
    )
    assert (
        0
        > scores_pdf[scores_pdf.held_out].score.sum()
        > scores_pdf[scores_pdf.held_out].base_score.sum()
    )


def test_scoring_handles_edge_cases_and_empty_model(odd_docs, no_docs):
    model = train_model(odd_docs)
    scored_df = score_texts(odd_docs, model)
    scores_pdf = frame(scored_df.select("text", "lm.*"))
    assert (
        "Exchange" not in get_executed_plan(scored_df)
        and len(scores_pdf) == len(make_edge_case_rows())
        and (scores_pdf.perplexity > 1).all()
    )
    assert (
        list(scores_pdf.n_known)
        == list(scores_pdf.n_tokens)
        == [len(reference_words(text)) + 1 for text in scores_pdf.text]
    )
    assert score_texts(no_docs, model).isEmpty()
    assert set(
        collect_sorted_tuples(
            score_texts(odd_docs, train_model(no_docs)),
            "lm.n_known",
            "lm.log10_probability",
        )
    ) == {(0, 0.0)}


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            *[st.sampled_from([0, 1, 255, 2**40, 2**64 - 1])] * 3, st.integers(1, 2**40)
        ),
        min_size=1,
    )
)
def test_merging_blocks_sums_counts_by_key(rows):
    *keys, counts = np.array(rows, np.uint64).T
    blocks = [
        block
        for _, block in CountTable(keys, [counts]).blocks(np.arange(len(rows)) % 3)
    ]
    keys, (counts,) = CountTable.merge(blocks, 3, 1)
    expected = sum((Counter({row[:3]: row[3]}) for row in rows), Counter())
    assert list(zip(zip(*keys), counts)) == sorted(expected.items())


def test_frequent_word_does_not_cause_shard_skew():
    rng = np.random.default_rng(1)
    word_ids = np.where(
        rng.random((3, 300_000)) < 1 / 3,
        FIRST_WORD,
        rng.integers(3, 10**6, (3, 300_000)),
    )
    shard_ids, _ = Sharding(200).of_ngrams(
        np.unique(word_ids, axis=1).astype(np.uint64)
    )
    assert np.bincount(shard_ids.astype(int)).max() < 1.5 * len(shard_ids) / 200


def test_remote_arrays_are_copied_before_memory_mapping(spark, tmp_path):
    hashes = np.random.default_rng(1).integers(0, 2**64, 2000, np.uint64)
    HashArrays(str(tmp_path / "far-arrays"), 1, 4).write_shard(
        0, hashes[:1000], [np.arange(1, 1001, dtype=np.uint64)]
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./models", tmp_path.as_uri()
    )
    remote_arrays = HashArrays("viewfs://far/models/far-arrays", 1, 4)
    remote_arrays.distribute(spark)
    (actual,) = MappedArrays(remote_arrays).find(np.zeros(2000, np.uint64), hashes)
    assert actual.tolist() == [*range(1, 1001), *[0] * 1000]
