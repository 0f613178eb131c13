"""Helpers for processing vector columns as matrices and aggregating k-means cluster sums across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VectorFunction = Callable[[pa.Array], pa.Array]
# Maps a batch of vectors to integer points and their cluster assignments.
AssignmentFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its elements are finite. The result is never null."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value.cast("double")) < float("inf")),
        F.lit(False),
    )


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``width``."""
    offsets = vectors.offsets.to_numpy()
    values = vectors.values.to_numpy(zero_copy_only=False)
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    if (lengths == width).all() and not vectors.null_count:
        return (
            values[offsets[0] : offsets[-1]]
            .reshape(len(vectors), width)
            .astype(np.float64)
        )
    matrix = np.zeros((len(vectors), width))
    rows, columns = np.nonzero(np.arange(width) < lengths[:, None])
    matrix[rows, columns] = values[offsets[rows] + columns]
    return matrix


def map_vectors(
    column: Column | str, make_mapper: Callable[[], VectorFunction], result_type: str
) -> Column:
    """Map each vector to a value with an Arrow UDF. Each task calls ``make_mapper`` once for its batch function."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(make_mapper(), batches)

    # The UDF is deterministic. The flag only stops Catalyst from duplicating the call in a downstream filter.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def cluster_totals(
    vectors: DataFrame,
    make_assigner: Callable[[], AssignmentFunction],
    n_clusters: int,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the sum and count of each cluster's points from the single-column DataFrame ``vectors``.

    Each task pre-aggregates its own points. The sums are integers, so the result does not depend on
    partitioning. At most ``n_clusters * (width + 1)`` totals are collected to the driver.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        assign = make_assigner()
        totals = np.zeros((width + 1, n_clusters), np.int64)
        for batch in batches:
            points, cluster_ids = assign(batch[0])
            for total, values in zip(totals, [*points.T, 1]):
                np.add.at(total, cluster_ids, values)
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"place": indices, "total": totals.ravel()[indices]})

    summed = (
        vectors.mapInArrow(aggregate_partition, "place long, total long")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros((width + 1, n_clusters), np.int64)
    totals.put(summed[0].to_numpy(), summed[1].to_numpy())
    return totals[:-1].T, totals[-1]
