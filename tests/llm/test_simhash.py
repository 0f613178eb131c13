"""Tests that SimHash fingerprints, similar pairs and near-duplicate groups match a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpora import create_documents_df, make_edge_case_rows, reference_words
from tests.support import configured, collect_sorted_tuples
from touchmark.llm import simhash
from touchmark.llm.queries import read_table, simhash_groups


def reference_fingerprint(text: str | None, width: int = 4) -> int:
    words = reference_words(text)
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_reference(spark, width):
    texts = [
        "One",
        "a b c",
        "A  b\tc\nd",
        "a b c d e",
        "x " * 40,
        *(text for _, text, *_ in make_edge_case_rows()),
    ]
    fingerprints_df = (
        create_documents_df(spark, texts)
        .coalesce(1)
        .select("doc_id", simhash.fingerprint("text", width))
    )
    assert collect_sorted_tuples(fingerprints_df) == [
        (doc_id, to_signed_int64(reference_fingerprint(text, width)))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "distance, block_rows", [(0, 2048), (1, 2048), (4, 2048), (4, 12), (7, 30)]
)
def test_finds_each_pair_within_hamming_distance_once(spark, distance, block_rows):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(150)
    ]
    fingerprints = {centre ^ mask for centre in centres for mask in flip_masks}
    expected_pairs = [
        sorted([to_signed_int64(a), to_signed_int64(b)])
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
    )
    assert sorted(
        map(
            sorted,
            simhash.find_similar_fingerprints(
                fingerprints_df, distance, block_rows
            ).collect(),
        )
    ) == sorted(expected_pairs)


def test_sample_groups_match_reference_connected_components(spark, sample):
    doc_ids, texts = zip(
        *collect_sorted_tuples(read_table(spark, sample, "documents"), "doc_id", "text")
    )
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    labels = np.array(doc_ids)
    while (
        (min_labels := np.where(adjacency, labels, max(doc_ids)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    assert len(set(labels)) < len(set(fingerprints)) < len(doc_ids)
    assert collect_sorted_tuples(simhash_groups(spark, sample)) == list(
        zip(doc_ids, (f"{value:016x}" for value in fingerprints), labels)
    )


def test_deduplication_keeps_one_row_per_group_on_edge_cases(odd_docs, no_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "key") == [
        (doc_id, "mine") for doc_id in (None, 1, 2, 2, 3, 6, 7, 8)
    ]
    assert simhash.drop_near_duplicates(no_docs).isEmpty()


def test_deduplication_avoids_shuffling_retained_rows_with_auto_broadcast_disabled(
    spark, sample
):
    docs_df = read_table(spark, sample, "documents")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        retained_ids, partition_ids = zip(
            *collect_sorted_tuples(
                simhash.drop_near_duplicates(docs_df), "doc_id", F.spark_partition_id()
            )
        )
    assert [(doc_id,) for doc_id in retained_ids] == collect_sorted_tuples(
        simhash_groups(spark, sample).select("component_id").distinct()
    )
    # Table scan partitions are numbered first, so higher partition IDs indicate shuffled rows.
    assert sum(
        partition_id >= docs_df.rdd.getNumPartitions() for partition_id in partition_ids
    ) < 0.01 * len(retained_ids)


def test_assigns_component_ids_to_edge_cases(odd_docs):
    labels = collect_sorted_tuples(
        simhash.near_duplicate_groups(odd_docs), "doc_id", "component_id"
    )
    assert labels == [
        (None, None),
        (None, 3),
        *zip([1, 1, 2, 2, 3, 4, 5, 6, 7, 8], [1, 1, 2, 2, 3, 3, 3, 6, 7, 8]),
    ]
