"""Tests that decontamination matches n-grams exactly, ignoring case and punctuation, and keeps clean documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    run_sql_definition_on_tables,
    create_documents_df,
    make_edge_case_rows,
    reference_words,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_tuples
from touchmark.llm import decontamination
from touchmark.llm.decontamination import (
    BenchmarkNgramIndex,
    with_benchmark_hits,
    redact_contaminated_spans,
    drop_contaminated,
    scan,
)
from touchmark.llm.queries import benchmark_contamination, read_table
from touchmark.llm.words import Words

BENCHMARK_SCHEMA = "item_id long, text string"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def generate_small_vocab_texts(seed: int, count: int, max_words: int) -> list[str]:
    """Generate texts from a vocabulary small enough that n-grams often repeat by chance."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(["a ", "A, ", "é1\n", "é1_"], k=rng.randint(5, max_words)))
        for _ in range(count)
    ]


def test_matches_sql_definition(spark, sample, tmp_path):
    items = [
        *enumerate(generate_small_vocab_texts(1, 14, 16)),
        (3, "rare"),
        (None, "unlisted"),
        (20, None),
        (21, "?!"),
    ]
    texts = [
        *generate_small_vocab_texts(2, 200, 60),
        "Rare.",
        "rarely",
        "unlisted",
        None,
        "",
    ]
    create_documents_df(spark, texts).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame(items, BENCHMARK_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    for data_dir in (str(tmp_path), sample):
        tables = {
            name: read_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        }
        expected = run_sql_definition_on_tables("benchmark_contamination", **tables)
        assert set(expected["contaminated"].to_pylist()) == {True, False}
        assert_same_rows(benchmark_contamination(spark, data_dir), expected)


def reference_hits(text: str | None, items: list[tuple[int, str]]) -> tuple:
    """Return the word count, matched word count, starts and ends of the merged spans, and matching item ids."""
    words = reference_words(text, WORD)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, reference_words(item_text, WORD)) for item_id, item_text in items
    ):
        for ngram in (
            item_words[pos : pos + 10] for pos in range(max(len(item_words) - 9, 1))
        ):
            for pos in (
                pos
                for pos in range(len(words))
                if words[pos : pos + len(ngram)] == ngram
            ):
                hit_positions.update(range(pos, pos + len(ngram)))
                matched_ids.add(str(item_id))
    starts, inclusive_ends = (
        sorted(pos for pos in hit_positions if pos + step not in hit_positions)
        for step in (-1, 1)
    )
    return (
        len(words),
        len(hit_positions),
        starts,
        [end + 1 for end in inclusive_ends],
        sorted(matched_ids),
    )


@pytest.mark.parametrize("parts_per_scan, stores_hits", [(20, False), (2, True)])
def test_partitioned_benchmark_matches_reference_without_materializing_text(
    spark, monkeypatch, parts_per_scan, stores_hits
):
    texts = [
        *generate_small_vocab_texts(2, 100, 60),
        *["left part, right part"] * 2,
        None,
    ]
    items = list(
        enumerate(["left part", *generate_small_vocab_texts(1, 14, 16), "right part"])
    )
    docs = create_documents_df(spark, texts).coalesce(1)
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA).coalesce(1)
    materialized_columns = []
    original_stash = decontamination.stash
    monkeypatch.setattr(
        decontamination,
        "stash",
        lambda df: materialized_columns.append(df.columns) or original_stash(df),
    )
    hits_df = with_benchmark_hits(
        docs, benchmark_df, broadcast_bytes=130, parts_per_scan=parts_per_scan
    )
    columns = "n_words", "n_hit", "spans.first_word", "spans.end_word", "items"
    expected = [
        (doc_id, *reference_hits(text, items)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(hits_df, "doc_id", *(f"hits.{name}" for name in columns))
        == expected
    )
    assert collect_sorted_tuples(hits_df) == collect_sorted_tuples(
        with_benchmark_hits(docs, benchmark_df)
    )
    assert bool(materialized_columns) == stores_hits and not any(
        "text" in names for names in materialized_columns
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.owners), np.uint64)
    )
    results = scan(
        [BenchmarkNgramIndex([("1", "one two")], 10)],
        pa.array(["two one", "two three", "so One-Two"]),
    ).to_pylist()
    assert [result["items"] for result in results] == [[], [], ["1"]]


def test_span_redaction_uses_code_point_offsets(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "zwölf boxkämpfer jagen viktor")], BENCHMARK_SCHEMA
    ).coalesce(1)
    docs = create_documents_df(
        spark,
        [
            "\ufeff😀 né: Zwölf Boxkämpfer,\njagen Viktor! 😀",
            "zwölf boxkämpfer",
            "jagen",
            None,
        ],
    )
    assert collect_sorted_tuples(
        redact_contaminated_spans(docs.coalesce(1), benchmark_df, window_words=3)
    ) == [
        (0, "\ufeff😀 né: […]! 😀"),
        (1, "zwölf boxkämpfer"),
        (2, "jagen"),
        (3, None),
    ]


def test_filters_edge_case_rows_without_shuffle(spark, odd_docs, no_docs):
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(5, 60_000)[-200:]), (2, generate_text(1, 120))],
        BENCHMARK_SCHEMA,
    ).coalesce(1)
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("EvalPython") == 1
    )
    assert collect_sorted_tuples(clean_df, "doc_id", "hits") == [
        (doc_id, "mine") for doc_id in (None, None, 2, 2, 3, 4, 5, 7, 8)
    ]
    assert drop_contaminated(odd_docs, benchmark_df.limit(0)).count() == len(
        make_edge_case_rows()
    )
    assert drop_contaminated(no_docs, benchmark_df).isEmpty()
