"""Tests that each pipeline stage handles the bad documents injected for it and leaves clean documents unchanged."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    reference_encoding,
    generate_text,
)
from tests.support import collect_sorted_tuples

BENCHMARK_QUESTION = generate_text(999, 30)


def run(spark, docs_df, folder):
    docs_df.coalesce(2).write.parquet(str(folder / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    )
    benchmark_df.coalesce(1).write.parquet(str(folder / "benchmark.parquet"))
    corpus_pipeline.run(spark, str(folder), str(folder / "out"))
    return [
        spark.read.parquet(str(folder / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]


def collect_doc_ids(df) -> set[int]:
    return {doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")}


def test_pipeline_filters_and_redacts_injected_documents(spark, tmp_path):
    clean_docs = {
        doc_id: (generate_text(doc_id, 300, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 10)
    }
    injected_docs = {
        100: ("1234 5678 !!!", "north"),
        101: (clean_docs[0][0].upper(), "north"),
        102: (f"{generate_text(102, 200)} {BENCHMARK_QUESTION}", "north"),
        # Fake credential, used only for this test.
        103: (f"{generate_text(103, 200)} token = 'm4deUpForTheTest'", "north"),
    }
    rows = [
        (doc_id, text, lang, "web", len(text))
        for doc_id, (text, lang) in (clean_docs | injected_docs).items()
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    *filtered_dfs, redacted_df, packed_df = stage_dfs = run(spark, docs_df, tmp_path)
    assert [collect_doc_ids(df) ^ set(clean_docs) for df in stage_dfs] == [
        {101, 102, 103},
        {102, 103},
        {103},
        {103},
        {103},
    ]
    assert (
        all(df.dtypes == docs_df.dtypes for df in [*filtered_dfs, redacted_df])
        and "batch_id" in packed_df.columns
    )
    redacted_text = f"{generate_text(103, 200)} token = '[SECRET]'"
    assert collect_sorted_tuples(redacted_df) == [
        *rows[: len(clean_docs)],
        (103, redacted_text, "north", "web", len(redacted_text)),
    ]
    batches = dict(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "out" / "batches")),
            "batch_id",
            "input_ids",
        )
    )
    encoding = reference_encoding()
    assignments = collect_sorted_tuples(
        packed_df, "doc_id", "batch_id", "slot", "n_tokens"
    )
    decoded = [
        (doc_id, encoding.decode(batches[batch_id][slot][: n_tokens - 1]))
        for doc_id, batch_id, slot, n_tokens in assignments
    ]
    assert decoded == collect_sorted_tuples(redacted_df, "doc_id", "text")


def test_pipeline_handles_edge_cases(spark, odd_docs, tmp_path):
    *filtered_dfs, packed_df = run(spark, odd_docs, tmp_path)
    assert all(df.dtypes == odd_docs.dtypes for df in filtered_dfs) and collect_doc_ids(
        packed_df
    ) == {None, 1, 2, 6}


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    assert all(df.isEmpty() for df in run(spark, no_docs, tmp_path))
