"""Tests for the utilities shared across operators and for the CLI."""

from __future__ import annotations

import re
from inspect import isfunction, signature
from itertools import accumulate
from operator import add

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, reference_words, generate_text
from tests.support import assert_same_rows, configured, frame, collect_sorted_tuples
from touchmark.llm import frames, queries
from touchmark.llm.__main__ import JOBS, main
from touchmark.llm.batches import iter_text_slices
from touchmark.llm.frames import (
    join_skewed_groups,
    join_sparse_matches,
    split_by_bloom_filter,
)
from touchmark.llm.spans import prefix_scan
from touchmark.llm.words import Words


@settings(deadline=None)
@given(st.lists(st.text("aAbÉ😀\0 \n\v\x1c\xa0", max_size=30), max_size=5))
def test_words_hashes_and_offsets_match_reference_split(texts):
    words = Words(pa.array(texts, pa.string()))
    expected_words = [word for text in texts for word in reference_words(text)]
    assert words.joined.decode() == "".join(f"{word} " for word in expected_words)
    assert (
        len(set(words.hashes()))
        == len(set(zip(expected_words, words.hashes(), strict=True)))
        == len(set(expected_words))
    )
    expected_spans = [
        match.span() for text in texts for match in re.finditer(r"[^ \n\v]+", text)
    ]
    assert list(zip(*words.code_points(*words.windows(1)))) == expected_spans


def test_slices_by_byte_limit_without_splitting_texts():
    texts = pa.array(["ab", "", "é", "far too long", "", "c"])
    assert [chunk.to_pylist() for chunk in iter_text_slices(texts, 4)] == [
        ["ab", "", "é"],
        ["far too long"],
        ["", "c"],
    ]


def test_prefix_scan_across_block_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 511, 512, 513, 1024)]
    df = spark.createDataFrame(
        [(values,) for values in arrays], "numbers array<int>"
    ).coalesce(1)
    expected = [list(accumulate(values, initial=0)) for values in arrays]
    assert [
        prefix_sums
        for (prefix_sums,) in collect_sorted_tuples(
            df.select(prefix_scan(F.col("numbers"), add))
        )
    ] == expected


def test_skewed_join_keeps_partitions_balanced_without_aqe(spark):
    skewed_df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 7)) AS key", "id"
    )
    counts_df = skewed_df.filter("key != 8").groupBy("key").count()
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = join_skewed_groups(skewed_df, counts_df, "key", "count")
        assert (
            frame(joined_df.withColumn("task", F.spark_partition_id()))
            .task.value_counts(normalize=True)
            .max()
            < 0.1
        )
        assert_same_rows(joined_df, skewed_df.join(counts_df, "key", "left"))


@pytest.mark.parametrize("words", [2, 1 << 21], ids=["crowded bitmap", "sparse bitmap"])
def test_sparse_join_matches_left_join(spark, monkeypatch, words):
    monkeypatch.setattr(frames, "_BITMAP_WORDS", words)
    df = spark.range(3000).selectExpr(
        "nullif(id % 2000, 7) AS key", "id AS bitmap_bits"
    )
    lookup_df = spark.range(0, 2500, 25).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        join_sparse_matches(df, lookup_df, "key"), df.join(lookup_df, "key", "left")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("id AS key")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("key % 10 = 0"), "key"
    )
    assert (
        unmatched_df.filter("key % 10 = 0").isEmpty()
        and 20_000 <= candidates_df.count() < 20_200
    )


def test_cli_exposes_all_table_level_jobs():
    query_functions = {
        name: job
        for name, job in vars(queries).items()
        if isfunction(job) and job.__module__ == queries.__name__
    }
    assert set(JOBS) == {
        name
        for name, job in query_functions.items()
        if "folder" in signature(job).parameters
    } - {"read_table"}


@pytest.mark.parametrize(
    "job", ["archived_pages", "quality_ablations", "document_runs"]
)
def test_cli_runs_job(spark, sample, tmp_path, job):
    main([job, "--source", sample, "--output", str(tmp_path)])
    assert not spark.read.parquet(str(tmp_path / job)).isEmpty()


def test_cli_writes_result_and_ledger_tables(spark, tmp_path):
    create_documents_df(spark, [generate_text(1, 50), "short"]).coalesce(
        1
    ).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "quality_verdicts",
            "--source",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    verdicts_df, ledger_df = (
        spark.read.parquet(f"{tmp_path}/out/quality_{name}")
        for name in ("verdicts", "ledger")
    )
    assert (
        collect_sorted_tuples(verdicts_df, "doc_id", "kept") == [(0, True), (1, False)]
        and ledger_df.count() == 2
    )
