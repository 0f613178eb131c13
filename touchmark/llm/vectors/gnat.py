"""A geometric near-neighbour access tree (Brin, "Near Neighbor Search in Large Metric Spaces", 1995).

Each node selects a few split points and assigns every other entry to the subtree of the nearest one. It
stores the minimum and maximum distance from each split point to each subtree. By the triangle inequality,
a query at distance d from a split point is at least ``max(low - d, d - high)`` from every entry in that
subtree, so the subtree is pruned if the current best match is strictly closer.

Squared distances are exact integers. Their square roots are inexact, so they are rounded in the direction
that prunes less. Entries at the best distance are therefore always visited, and ties are resolved using
the exact squared distances.
"""

from __future__ import annotations

import numpy as np

# Safety margins well above the combined rounding error of a cast to double, a square root and a sum.
_DOWN, _UP = 1 - 2.0**-40, 1 + 2.0**-40


class Gnat:
    """A nearest-neighbour index over the rows of the integer matrix ``entries``, optionally only ``row_ids``."""

    def __init__(
        self, entries: np.ndarray, degree: int = 4, row_ids: np.ndarray | None = None
    ) -> None:
        row_ids = np.arange(len(entries)) if row_ids is None else row_ids
        split_idx, sq_dists = _select_farthest_points(entries[row_ids], degree)
        assignments = sq_dists.argmin(axis=0)
        assignments[split_idx] = np.arange(len(split_idx))
        subtree_masks = [assignments == subtree for subtree in range(len(split_idx))]
        self._splits = row_ids[split_idx]
        self._points = entries[row_ids[split_idx]]
        # Indexed by [split point, subtree]. A subtree's distance range includes its own split point.
        self._low = (
            np.sqrt(
                np.stack(
                    [sq_dists[:, mask].min(axis=1) for mask in subtree_masks], axis=1
                )
            )
            * _DOWN
        )
        self._high = (
            np.sqrt(
                np.stack(
                    [sq_dists[:, mask].max(axis=1) for mask in subtree_masks], axis=1
                )
            )
            * _UP
        )
        child_row_ids = (
            np.setdiff1d(row_ids[mask], self._splits) for mask in subtree_masks
        )
        self._children = [
            Gnat(entries, degree, ids) if len(ids) else None for ids in child_row_ids
        ]

    def nearest(self, queries: np.ndarray) -> SearchResult:
        """Find the nearest entry for every row of the integer matrix ``queries`` in one traversal."""
        result = SearchResult(queries)
        self._visit(result, np.arange(len(queries)))
        return result

    def _visit(self, result: SearchResult, query_ids: np.ndarray) -> None:
        # Lower bound on the distance between each subtree and each query.
        bounds = np.zeros((len(self._splits), len(query_ids)))
        for i, (split, point) in enumerate(zip(self._splits, self._points)):
            is_candidate = bounds[i] <= result.radius[query_ids]
            distances = np.full(len(query_ids), np.nan)
            distances[is_candidate] = result.measure(
                query_ids[is_candidate], split, point
            )
            np.fmax(bounds, self._low[i, :, None] - distances * _UP, out=bounds)
            np.fmax(bounds, distances * _DOWN - self._high[i, :, None], out=bounds)
        for child, bound in zip(self._children, bounds):
            if child and len(remaining := query_ids[bound <= result.radius[query_ids]]):
                child._visit(result, remaining)


class SearchResult:
    """The nearest entries found for a batch of queries.

    Attributes:
        indexes: The index of each query's nearest entry. Ties resolve to the lowest index.
        squares: The squared distance to that entry.
        radius: The distance to that entry, rounded up.
        measured: The total number of distance computations.
    """

    def __init__(self, queries: np.ndarray) -> None:
        self._queries = np.ascontiguousarray(queries)
        self.indexes = np.zeros(len(queries), np.int64)
        self.squares = np.full(len(queries), np.iinfo(np.int64).max)
        self.radius = np.full(len(queries), np.inf)
        self.measured = 0

    def measure(
        self, query_ids: np.ndarray, index: int, entry: np.ndarray
    ) -> np.ndarray:
        """Return the distances from the given queries to ``entry``, updating any best matches that it improves."""
        sq_dists = _squared_distances(self._queries.take(query_ids, axis=0), entry)
        best = self.squares[query_ids]
        distances = np.sqrt(sq_dists)
        improved = np.flatnonzero(
            (sq_dists < best) | ((sq_dists == best) & (index < self.indexes[query_ids]))
        )
        ids = query_ids[improved]
        self.indexes[ids], self.squares[ids], self.radius[ids] = (
            index,
            sq_dists[improved],
            distances[improved] * _UP,
        )
        self.measured += len(query_ids)
        return distances


def _squared_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = points - point
    return np.einsum("ij,ij->i", differences, differences)


def _select_farthest_points(
    points: np.ndarray, count: int
) -> tuple[list[int], np.ndarray]:
    """Select up to ``count`` points farthest-first. Return their indices and squared distances to all points."""
    selected = [0]
    sq_dists = [_squared_distances(points, points[0])]
    while len(selected) < min(count, len(points)):
        min_sq_dists = np.min(sq_dists, axis=0)
        min_sq_dists[selected] = -1
        selected.append(int(min_sq_dists.argmax()))
        sq_dists.append(_squared_distances(points, points[selected[-1]]))
    return selected, np.array(sq_dists)
