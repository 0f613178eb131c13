"""GNAT search matches brute-force search, and vector codes match a reference k-means implementation."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import get_executed_plan
from tests.support import collect_sorted_tuples
from touchmark.llm.queries import embedding_codes, read_table
from touchmark.llm.vectors import (
    codebook_table,
    decode_vectors,
    encode_vectors,
    load_codebooks,
    train_codebooks,
)
from touchmark.llm.vectors.gnat import Gnat

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_embedding_codes(rows: list[tuple]) -> list[tuple]:
    """Compute the expected ``embedding_codes`` result. Rows must be sorted by id and have equal-length vectors."""
    rows = [
        row
        for row in rows
        if row[1] is not None and all(x is not None and isfinite(x) for x in row[1])
    ]
    sub_dim = len(rows[0][1]) // 8
    codes = [""] * len(rows)
    errors = [0] * len(rows)
    centroid_values = []
    for start in range(0, 8 * sub_dim, sub_dim):
        subvectors = [
            [floor(4096 * x) for x in vector[start : start + sub_dim]]
            for _, vector, _ in rows
        ]
        codebook = subvectors[:16]
        for is_last in [False] * 6 + [True]:
            assignments = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(v, c)), i)
                    for i, c in enumerate(codebook)
                )
                for v in subvectors
            ]
            for index in () if is_last else {index for _, index in assignments}:
                members = [
                    subvector
                    for subvector, (_, nearest) in zip(subvectors, assignments)
                    if nearest == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        centroid_values += [value for centroid in codebook for value in centroid]
        for row, (squared_distance, index) in enumerate(assignments):
            codes[row], errors[row] = (
                f"{codes[row]}{index:02x}",
                errors[row] + squared_distance,
            )
    error_by_label = Counter()
    for (*_, label), error in zip(rows, errors):
        error_by_label[label] += error
    codebook_hash = sha256(",".join(map(str, centroid_values)).encode()).hexdigest()
    return [
        (row[0], code, error, error_by_label[row[2]], codebook_hash)
        for row, code, error in zip(rows, codes, errors)
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0),
    st.integers(1, 60),
    st.integers(1, 4),
    st.integers(2, 6),
    st.sampled_from([1, 7, 10**8 + 1]),
)
def test_gnat_matches_brute_force_with_many_ties(seed, count, dim, degree, step):
    rng = np.random.default_rng(seed)
    entries = rng.integers(-3, 4, (count, dim)) * step
    queries = rng.integers(-5, 6, (200, dim)) * step
    squared_distances = ((queries[:, None] - entries) ** 2).sum(axis=2)
    result = Gnat(entries, degree).nearest(queries)
    assert (result.indexes == squared_distances.argmin(axis=1)).all() and (
        result.squares == squared_distances.min(axis=1)
    ).all()


def test_gnat_resolves_collinear_ties_despite_sqrt_rounding():
    direction = np.array([1, 1, 1]) * 10_000_019
    for seed in range(30):
        entries = 2 * np.random.default_rng(seed).permutation(40)[:, None] * direction
        queries = np.arange(-3, 83)[:, None] * direction
        assert (
            Gnat(entries).nearest(queries).indexes
            == ((queries[:, None] - entries) ** 2).sum(2).argmin(1)
        ).all()


def test_gnat_prunes_most_entries_on_clustered_data():
    rng = np.random.default_rng(1)
    entries = rng.integers(-2000, 2000, (256, 4))
    queries = entries[rng.integers(0, 256, 1000)] + rng.integers(-50, 50, (1000, 4))
    assert Gnat(entries).nearest(queries).measured < 0.3 * len(entries) * len(queries)


def test_sample_codes_match_reference_kmeans(spark, sample):
    assert collect_sorted_tuples(
        embedding_codes(spark, sample)
    ) == reference_embedding_codes(
        collect_sorted_tuples(read_table(spark, sample, "embeddings"))
    )


@pytest.mark.parametrize("count", [5, 90])
def test_codes_match_reference_kmeans_with_invalid_vectors_and_ties(
    spark, tmp_path, count
):
    vectors = (
        np.random.default_rng(count)
        .choice([-1, -1e-9, 0, 1 / 4096, 0.5], (count, 16))
        .tolist()
    )
    rows = [
        (7 * i - 20, vector, i % 3 or None)
        for i, vector in enumerate([vectors[0], *vectors])
    ]
    rows += [
        (-30 - i, [invalid] + [0.0] * 15, 1)
        for i, invalid in enumerate([None, nan, inf, -inf])
    ] + [(-99, None, 2)]
    spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).repartition(3).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    stored_rows = collect_sorted_tuples(read_table(spark, str(tmp_path), "embeddings"))
    assert collect_sorted_tuples(
        embedding_codes(spark, str(tmp_path))
    ) == reference_embedding_codes(stored_rows)


def test_encode_decode_round_trips_variable_length_vectors(spark):
    rows = [(None, [0.5, -0.25, 3.0]), (1, [1.0]), (1, [1.0]), (2, [])]
    df = spark.createDataFrame(rows, "id long, vector array<double>").selectExpr(
        "*", "'mine' AS error"
    )
    codebooks = train_codebooks(df, parts=2, id_col="id", vector_col="vector")
    encoded_df = encode_vectors(df, codebooks, "vector")
    assert "Exchange" not in get_executed_plan(encoded_df) and set(
        collect_sorted_tuples(encoded_df, "compressed.error", "error")
    ) == {(0, "mine")}
    for vector, decoded in (
        decode_vectors(encoded_df, codebooks).select("vector", "embedding").collect()
    ):
        np.testing.assert_allclose(decoded, (vector + [0] * 4)[:4], atol=1 / 4096)
    assert collect_sorted_tuples(
        decode_vectors(spark.sql("SELECT binary(NULL) AS code"), codebooks, "code")
    ) == [(None, None)]


def test_empty_or_all_invalid_input_returns_no_codes(spark, tmp_path):
    for i, rows in enumerate([[], [(1, None, 1), (2, [nan] * 8, None)]]):
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).write.parquet(
            f"{tmp_path}/{i}/embeddings.parquet"
        )
        assert embedding_codes(spark, f"{tmp_path}/{i}").isEmpty()


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="lower the scale"):
        train_codebooks(spark.createDataFrame([(1, [1e30] * 8, 1)], EMBEDDINGS_SCHEMA))


def test_stored_codebooks_reproduce_codes(spark, sample, tmp_path):
    codes = collect_sorted_tuples(
        embedding_codes(spark, sample, str(tmp_path)), "vec_id", "code", "error"
    )
    codebooks_df = spark.read.parquet(str(tmp_path / "codebooks"))
    reencoded_df = encode_vectors(
        read_table(spark, sample, "embeddings"), load_codebooks(codebooks_df)
    )
    assert (
        collect_sorted_tuples(
            reencoded_df.selectExpr(
                "vec_id", "lower(hex(compressed.code))", "compressed.error"
            )
        )
        == codes
    )
    with pytest.raises(ValueError, match="one row for each part"):
        load_codebooks(codebooks_df.filter("part != 3"))


def test_empty_codebooks_round_trip(spark):
    codebooks = train_codebooks(spark.createDataFrame([], EMBEDDINGS_SCHEMA))
    assert (
        load_codebooks(codebook_table(spark, codebooks)).entries.shape
        == codebooks.entries.shape
    )
