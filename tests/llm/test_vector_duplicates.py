"""Check similarity links and duplicate groups against a brute-force all-pairs reference, using synthetic embeddings."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tests.support import collect_sorted_tuples
from touchmark.llm.queries import embedding_groups, embedding_link_recall
from touchmark.llm.vectors import (
    CellIndex,
    drop_similar_vectors,
    duplicates,
    link_recall,
    similar_vector_groups,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    return spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        EMBEDDINGS_SCHEMA,
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_duplicate_groups(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = ids = np.arange(len(vectors))
    while (
        (min_ids := np.where(adjacency, component_ids, len(ids)).min(axis=1))
        < component_ids
    ).any():
        component_ids = min_ids
    return list(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, component_ids == ids)
    )


@pytest.mark.parametrize(
    "block_rows", [16_384, 20], ids=["whole cells", "cells in blocks"]
)
def test_unlimited_probes_count_every_link_once(spark, block_rows):
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(6, 6)))
    clusters = [
        centroid + std * rng.normal(size=(60, 6))
        for centroid, std in zip(centroids, [0, 0.02, 0.08, 0.15] * 2)
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                *clusters,
                rng.normal(size=(300, 6)),
                3 * clusters[2][:20],
                clusters[3][:20],
            ]
        )
    )
    labels = rng.choice([1, 1, 1, 2], len(vectors))
    index = CellIndex(probes=None, block_rows=block_rows)
    groups_df = similar_vector_groups(
        table(spark, vectors, labels), scope_col="label", index=index
    )
    assert collect_sorted_tuples(groups_df) == reference_duplicate_groups(
        vectors, labels
    )


def test_default_index_has_high_recall_and_no_false_positives_near_threshold(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(2000, 64)))
    orthogonal = rng.normal(size=(2000, 64))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    cosines = np.where(np.arange(2000) % 4, 0.9301, 0.9299)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    labels = np.zeros(4000, int)
    table(spark, vectors, labels).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = np.array(collect_sorted_tuples(embedding_groups(spark, str(tmp_path))))
    expected = np.array(reference_duplicate_groups(vectors, labels))
    assert (actual[:, 1] <= expected[:, 1]).all() and actual[
        :, 1
    ].sum() > 0.99 * expected[:, 1].sum() > 2900
    assert (actual == expected)[actual[:, 1] == expected[:, 1]].all()


def test_large_near_duplicate_cluster_is_linked_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 32))
    vectors[::3] = vectors[0] + 0.1 * rng.normal(size=(1000, 32))
    tile_sizes, original_tiles = [], duplicates._tiles

    def record_tile_sizes(*args):
        tiles_df = original_tiles(*args)
        tile_sizes.extend(
            size
            for (size,) in collect_sorted_tuples(
                tiles_df.groupBy("scope", "cell", "low", "high").count(), "count"
            )
        )
        return tiles_df

    monkeypatch.setattr(duplicates, "_tiles", record_tile_sizes)
    groups_df = similar_vector_groups(
        table(spark, vectors, np.zeros(3000, int)), index=CellIndex(block_rows=200)
    )
    assert collect_sorted_tuples(groups_df) == reference_duplicate_groups(
        vectors, np.zeros(3000)
    )
    assert max(tile_sizes) < 450 and sum(tile_sizes) < 3 * len(vectors)


def test_identical_vectors_form_one_group(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        "id AS vec_id", "array(1.5F, 2F) AS embedding"
    )
    counts_df = (
        similar_vector_groups(duplicates_df)
        .groupBy("n_links", "component_id", "kept")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [
        (199_999, 0, False, 199_999),
        (199_999, 0, True, 1),
    ]


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (None, [1e200, 1e199], 1),
        (2, [1e-200, -0.0], 1),
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0, 0.0], 1),
        (5, [2.0, 0.0, 0.1], 1),
        (None, [0.0, 1.0], 1),
        *((6 + i, [1.0, 0.0], None) for i in range(2)),
        *(
            (8 + i, invalid, 1)
            for i, invalid in enumerate(
                [None, [], [0.0, 0.0], [1.0, None], [nan, 0.0], [inf, 0.0]] * 2
            )
        ),
    ]
    conflicting_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "scope", "vector", "digest", "kept"], F.lit("mine")
    )
    df = (
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
        .coalesce(2)
        .withColumns(conflicting_columns)
    )
    assert collect_sorted_tuples(similar_vector_groups(df, scope_col="label")) == [
        (None, 0, None, True),
        (None, 3, 1, False),
        *[(1, 3, 1, True)] * 2,
        (2, 3, 1, False),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(6, 20)),
    ]
    deduplicated_df = drop_similar_vectors(df, scope_col="label")
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_tuples(deduplicated_df, "vec_id", "key") == [
        (vec_id, "mine") for vec_id in (None, 1, 3, 4, *range(6, 20))
    ]


def test_empty_input_returns_no_groups(spark):
    assert similar_vector_groups(
        spark.createDataFrame([], EMBEDDINGS_SCHEMA), scope_col="label"
    ).isEmpty()


@pytest.mark.parametrize("block_rows", [4096, 25], ids=["one tile", "many tiles"])
def test_recall_accounts_for_links_missed_by_index(spark, block_rows):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 4))[rng.integers(300, size=500)]
    labels = rng.choice([1, 1, 2], 500)
    link_counts = np.array(reference_duplicate_groups(vectors, labels))[:, 1]
    halved_counts_df = spark.createDataFrame(
        list(enumerate((link_counts // 2).tolist())), "vec_id long, n_links long"
    )
    unlinked_rows = [
        (None, [9.0], 1),
        (0, None, 1),
        (0, [nan] * 4, 1),
        (0, [0.0] * 4, 1),
        (0, vectors[0].tolist(), None),
    ]
    df = (
        table(spark, vectors, labels)
        .union(spark.createDataFrame(unlinked_rows, EMBEDDINGS_SCHEMA))
        .coalesce(2)
    )
    recall_df = link_recall(
        df,
        halved_counts_df,
        F.col("vec_id") % 4 == 0,
        scope_col="label",
        block_rows=block_rows,
    )
    exact_count = link_counts[::4].sum()
    found_count = (link_counts[::4] // 2).sum()
    assert collect_sorted_tuples(recall_df) == [
        (125, exact_count, found_count, found_count / exact_count)
    ]


def test_recall_is_one_for_empty_input(spark, tmp_path):
    spark.createDataFrame([], EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_sorted_tuples(embedding_link_recall(spark, str(tmp_path))) == [
        (0, 0, 0, 1.0)
    ]
