"""Tests that the Feistel shuffle is bijective, deterministic, well mixed and balanced across shards."""

from __future__ import annotations

from collections import Counter
from math import isqrt
from struct import pack

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpora import create_documents_df, make_edge_case_rows
from tests.support import frame, collect_sorted_tuples
from touchmark.llm.queries import read_table, shuffled_shards
from touchmark.llm.sharding import Permutation, assign_shards, write_shards


def reference_position(index: int, size: int, seed: int = 0) -> int:
    """Apply eight Feistel rounds over the smallest square domain covering `size`, cycle-walking until in range."""
    radix = isqrt(size - 1) + 1
    while True:
        left, right = divmod(index, radix)
        for round_index in range(8):
            # Spark hashes multiple values by using the running hash as the seed for the next value.
            round_hash = 42
            for value in (pack("<q", seed), pack("<i", round_index), pack("<q", right)):
                round_hash = xxh64_intdigest(value, round_hash)
            left, right = right, (left + round_hash - (round_hash >> 63 << 64)) % radix
        if (index := left * radix + right) < size:
            return index


def test_sample_shards_match_reference_permutation(spark, sample):
    doc_ids = collect_sorted_tuples(read_table(spark, sample, "documents"), "doc_id")
    expected = [
        (doc_id, *divmod(reference_position(index, len(doc_ids)), 24))
        for index, (doc_id,) in enumerate(doc_ids)
    ]
    assert (
        collect_sorted_tuples(shuffled_shards(spark, sample), "doc_id", "slot", "shard")
        == expected
    )


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=3)
    permuted_df = spark.range(size, numPartitions=1).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    result_pdf = frame(
        permuted_df.withColumn("back", permutation.backward(F.col("position")))
    )
    assert sorted(result_pdf.position) == list(range(size)) and result_pdf.back.equals(
        result_pdf.id
    )


def test_permutation_supports_sizes_beyond_int32(spark):
    size = 3 * 10**10 + 1
    permutation = Permutation(size)
    permuted_df = spark.range(size - 500, size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    result_pdf = frame(
        permuted_df.withColumn("back", permutation.backward(F.col("position")))
    )
    assert result_pdf.position.between(0, size - 1).all() and result_pdf.back.equals(
        result_pdf.id
    )


def test_shuffle_is_balanced_mixed_and_independent_of_partitioning(spark):
    df = spark.range(5003).withColumnRenamed("id", "doc_id")
    assigned_pdf = frame(assign_shards(df, 7)).sort_values("doc_id", ignore_index=True)
    assert set(Counter(assigned_pdf.shard).values()) == {
        714,
        715,
    } and assigned_pdf.row_number.equals(assigned_pdf.doc_id)
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assigned_pdf.groupby("shard").slot
    )
    assert abs(np.corrcoef(assigned_pdf.doc_id, assigned_pdf.slot)[0, 1]) < 0.05
    assert abs(np.corrcoef(assigned_pdf.slot[1:], assigned_pdf.slot[:-1])[0, 1]) < 0.05
    assert (
        frame(assign_shards(df.repartition(3), 7))
        .sort_values("doc_id", ignore_index=True)
        .equals(assigned_pdf)
    )
    reseeded_pdf = frame(assign_shards(df, 7, seed=1)).sort_values(
        "doc_id", ignore_index=True
    )
    assert (reseeded_pdf.slot == assigned_pdf.slot).mean() < 0.01


def test_edge_cases_are_assigned_slots_and_written_in_order(
    odd_docs, no_docs, tmp_path
):
    assigned_df = assign_shards(odd_docs, 5)
    assert collect_sorted_tuples(assigned_df, "slot", "shard", "position") == [
        (*divmod(i, 5), "mine") for i in range(len(make_edge_case_rows()))
    ]
    write_shards(assigned_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == [0, 1, 2]
    assert assign_shards(no_docs, 5).isEmpty()


def test_record_size_and_checksum_use_utf8_bytes(spark, tmp_path):
    create_documents_df(spark, ["123456789", "é", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_tuples(
        shuffled_shards(spark, str(tmp_path)),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "grown_shard",
    ) == [
        (0, 17, 0xCBF43926, "rows", None),
        (1, 10, 0x0E048D3E, "rows", None),
        (2, 8, 0, "rows", None),
    ]
