"""Voronoi cells on the unit sphere, fitted by spherical k-means (Dhillon and Modha, 2001).

A vector's *primary cell* is that of its nearest centroid. Two matching vectors with different primary cells
lie on either side of the boundary between them, and at least one is within half the distance threshold of it.
A vector therefore also probes the cells whose boundary is that close, so unlimited probes find every match.

The *core* of a cell holds those of its vectors that lie within half the threshold angle of the centroid.
They all match each other and need no pairwise comparison.

Unit vectors are rounded to a fixed-point grid on which sums and products are exact. Centroids and cells are
therefore deterministic across partitionings and task retries.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.llm.batches import broadcast_model, make_struct_array
from touchmark.llm.vectors.matrices import cluster_totals, to_matrix
from touchmark.scratch import pin

CELL_ASSIGNMENT_SCHEMA = "struct<cells: array<int>, core: int>"
# Maximum number of dot products held in one matrix at a time.
MAX_DOT_PRODUCTS = 1 << 20

_GRID_SCALE = 1 << 24
# Upper bound on the cosine error from grid rounding, for vectors of up to a million dimensions.
_TOLERANCE = 1e-4
_SAMPLING_RANGE = 1 << 40
# Minimum rows for a block to justify its own task, and maximum vector components that fit in task memory.
_MIN_BLOCK_ROWS, _MAX_BLOCK_VALUES = 256, 1 << 22


@dataclass(frozen=True)
class CellIndex:
    """Configuration for fitting and searching cells.

    Attributes:
        probes: Maximum number of nearest cells a vector is assigned to. None probes every cell that may
            contain a match, so none is missed; in high dimensions that is a large share of all cells.
        cells: Number of cells. Defaults to the square root of the size of the largest scope, which balances
            the cost of assigning a vector to cells against that of comparing it with their members.
        max_centroid_values: Upper bound on cells times dimensions, which limits the data collected and broadcast.
        sample_per_cell: Approximate number of training vectors per cell, sampled by hash.
        passes: Number of k-means iterations over the sample.
        block_rows: Larger cells are split into blocks of about this size, which are compared pairwise.
            Defaults to twice the mean cell size of the largest scope, to balance the load across tasks.
    """

    probes: int | None = 3
    cells: int | None = None
    max_centroid_values: int = 1 << 22
    sample_per_cell: int = 64
    passes: int = 4
    block_rows: int | None = None

    def __post_init__(self) -> None:
        if any(value is not None and value < 1 for value in vars(self).values()):
            raise ValueError("All settings of a cell index must be positive")


@dataclass(frozen=True, eq=False)
class Cells:
    """Grid-rounded unit ``centroids`` for finding pairs with a cosine similarity of at least ``min_cosine``."""

    centroids: np.ndarray
    min_cosine: float
    probes: int | None
    block_rows: int

    def place(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's ``cells``, ascending, and ``core``: its primary cell, or null if outside that core."""
        return pa.concat_arrays(
            [self._place(chunk) for chunk in self._strips(self._directions(vectors))]
        )

    def assign(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit vectors as fixed-point integers, and their primary cells."""
        unit_vectors = self._directions(vectors)
        primary_cells = [
            (chunk @ self.centroids.T).argmax(axis=1)
            for chunk in self._strips(unit_vectors)
        ]
        return (unit_vectors * _GRID_SCALE).astype(np.int64), np.concatenate(
            primary_cells
        )

    def _directions(self, vectors: pa.Array) -> np.ndarray:
        return _snap_to_grid(to_unit_vectors(vectors, self.centroids.shape[1]))

    def _strips(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        return np.array_split(
            unit_vectors,
            len(unit_vectors) * len(self.centroids) // MAX_DOT_PRODUCTS + 1,
        )

    def _place(self, unit_vectors: np.ndarray) -> pa.Array:
        cosines = unit_vectors @ self.centroids.T
        primary_cells = cosines.argmax(axis=1)
        max_cosines = cosines.max(axis=1)
        num_probes = min(self.probes or len(self.centroids), len(self.centroids))
        sort_keys = -cosines
        sort_keys[np.arange(len(primary_cells)), primary_cells] = -np.inf
        cells = np.sort(
            np.argpartition(sort_keys, num_probes - 1, axis=1)[:, :num_probes], axis=1
        )
        centroid_distances = np.stack(
            [
                np.linalg.norm(
                    self.centroids[cell] - self.centroids[primary_cells], axis=1
                )
                for cell in cells.T
            ],
            1,
        )
        probe_radius = sqrt((1 - self.min_cosine) / 2)
        should_probe = (
            max_cosines[:, None] - np.take_along_axis(cosines, cells, 1)
            <= probe_radius * centroid_distances + 2 * _TOLERANCE
        )
        probed_cells = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(should_probe.sum(axis=1))),
            cells[should_probe].astype(np.int32),
        )
        is_outside_core = max_cosines < sqrt((1 + self.min_cosine) / 2) + _TOLERANCE
        return make_struct_array(
            cells=probed_cells,
            core=pa.array(primary_cells.astype(np.int32), mask=is_outside_core),
        )


def fit_cells(vectors: DataFrame, min_cosine: float, index: CellIndex) -> Cells:
    """Fit cells to rows with a ``scope`` and a finite, non-zero ``vector``. All scopes share the centroids.

    Duplicate vectors count once. The centroids have the dimension of the largest scope; vectors of
    another length are assigned using only the dimensions they share with the centroids.
    """
    scope_stats = vectors.groupBy("scope").agg(
        F.count("*").alias("size"), F.max(F.size("vector")).alias("width")
    )
    total_rows, largest_scope = scope_stats.agg(
        F.sum("size"), F.max(F.struct("size", "width"))
    ).first()
    if not total_rows:
        return Cells(np.ones((1, 1)), min_cosine, index.probes, _MIN_BLOCK_ROWS)
    num_cells = max(
        min(
            index.cells or isqrt(largest_scope.size),
            index.max_centroid_values // largest_scope.width,
        ),
        1,
    )
    sample_hash = F.pmod(F.xxhash64("vector"), F.lit(_SAMPLING_RANGE))
    sample_threshold = (
        _SAMPLING_RANGE
        * min(num_cells * index.sample_per_cell, total_rows)
        // total_rows
    )
    sample = pin(
        vectors.select("vector").filter(sample_hash < sample_threshold).distinct()
    )
    seeds = (
        sample.orderBy(sample_hash, "vector")
        .limit(num_cells)
        .toArrow()["vector"]
        .combine_chunks()
    )
    mean_cell_size = largest_scope.size * (index.probes or num_cells) // num_cells
    block_rows = index.block_rows or max(
        min(2 * mean_cell_size, _MAX_BLOCK_VALUES // largest_scope.width),
        _MIN_BLOCK_ROWS,
    )
    cells = Cells(
        _distinct_centroids(to_unit_vectors(seeds, largest_scope.width), min_cosine),
        min_cosine,
        index.probes,
        block_rows,
    )
    for _ in range(index.passes):
        cells = _update_centroids(cells, sample)
    return cells


def to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalise each vector, then truncate or zero-pad it to ``dim``. Null and zero vectors become zeros."""
    matrix = np.zeros((len(vectors), dim))
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        length_mask = lengths == length
        matrix[length_mask, :length] = _l2_normalize(
            to_matrix(vectors.filter(length_mask), length)
        )[:, :dim]
    return matrix


def _update_centroids(cells: Cells, sample: DataFrame) -> Cells:
    get_cells = broadcast_model(sample.sparkSession, cells)
    sums, _ = cluster_totals(sample, lambda: get_cells().assign, *cells.centroids.shape)
    return replace(
        cells, centroids=_distinct_centroids(sums.astype(np.float64), cells.min_cosine)
    )


def _distinct_centroids(sums: np.ndarray, min_cosine: float) -> np.ndarray:
    """Normalise the sums and drop any that match an earlier one, so cells do not split a group of duplicates."""
    sums = sums[sums.any(axis=1)]
    centroids = _snap_to_grid(
        _l2_normalize(sums if len(sums) else np.ones((1, sums.shape[1])))
    )
    chunk_size = MAX_DOT_PRODUCTS // len(centroids) + 1
    is_duplicate = [
        np.tril(
            centroids[start : start + chunk_size] @ centroids[: start + chunk_size].T
            >= min_cosine,
            start - 1,
        ).any(axis=1)
        for start in range(0, len(centroids), chunk_size)
    ]
    return centroids[~np.concatenate(is_duplicate)]


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row. Prescaling by a power of two is exact and avoids overflow and underflow when squaring."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def _snap_to_grid(matrix: np.ndarray) -> np.ndarray:
    return np.rint(matrix * _GRID_SCALE) / _GRID_SCALE
