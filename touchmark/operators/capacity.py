"""Assign each row to at most one of a few options, maximising total value subject to capacity constraints.

Each option has a price, and each row takes an option with the highest net gain (value minus price). At
the prices that minimise the dual of this transportation problem, such an assignment can fill every
positively priced option exactly and exceed no capacity, which makes it optimal. Prices are computed with
Spark aggregations, so the number of distinct values is not limited.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.functions.measures import greatest_of
from touchmark.operators.ordering import number_rows_per_key
from touchmark.scratch import pin

# Each iteration buckets price steps by their leading bits to bound the histogram size. Later iterations refine them.
_STEP_BITS = 8


def assign_within_capacity(
    df: DataFrame, key: str, values: Column, capacities: Sequence[int]
) -> DataFrame:
    """Maximise total value within ``capacities`` and return the assigned rows with their ``option`` index.

    ``values`` is an integer array holding the row's value for each option; null marks an option as ineligible.
    Rows tied between the same options are distributed among them in order of a hash of ``key``.
    """
    with_values = pin(
        df.withColumn(
            "_values", F.transform(values, F.zeroifnull).cast("array<bigint>")
        )
    )
    prices = _find_clearing_prices(
        pin(with_values.groupBy("_values").count()), capacities
    )

    # Each of a row's best options scores one point if the row must be assigned, and one if the option must be filled.
    gains = _net_gains(prices)
    best_gain = greatest_of([*gains, F.lit(0)])
    priorities = (
        F.when(gain == best_gain, (best_gain > 0).cast("int") + int(price > 0))
        for gain, price in zip(gains, prices)
    )
    eligible = with_values.withColumn(
        "_urges", F.array(*map(F.zeroifnull, priorities))
    ).filter("array_max(_urges) > 0")
    class_counts = sorted(eligible.groupBy("_urges").count().collect())
    scores = np.array([row["_urges"] for row in class_counts], dtype=np.int64).reshape(
        -1, len(capacities)
    )
    quotas = solve_quotas(
        scores,
        np.array([row["count"] for row in class_counts], dtype=np.int64),
        capacities,
    ) * (scores > 0)

    class_position = F.array_position(
        _matrix_literal(scores), F.col("_urges").cast("array<bigint>")
    ).cast("int")
    option = F.size(
        F.filter(
            F.get(_matrix_literal(quotas.cumsum(axis=1)), class_position - 1),
            lambda end: end < F.col("position"),
        )
    )
    numbered = number_rows_per_key(eligible, ["_urges"], [F.xxhash64(key), key])
    return numbered.filter(option < len(capacities)).select(
        *df.columns, option.alias("option")
    )


def _matrix_literal(matrix: np.ndarray) -> Column:
    return F.from_json(F.lit(json.dumps(matrix.tolist())), "array<array<bigint>>")


def _net_gains(prices: Sequence[int]) -> list[Column]:
    return [F.col("_values")[option] - price for option, price in enumerate(prices)]


def _find_clearing_prices(
    value_counts: DataFrame, capacities: Sequence[int]
) -> list[int]:
    """Adjust the prices of one subset of options at a time until the dual objective stops decreasing.

    The dual is L-natural convex (Murota, "Discrete Convex Analysis"), so this local minimum is also global.
    """
    options = range(len(capacities))
    subsets = [
        [option for option in options if mask >> option & 1]
        for mask in range(1, 1 << len(options))
    ]
    prices = [0] * len(options)
    while True:
        histograms = _margin_histograms(value_counts, prices, subsets)
        improvement, step, best_subset = max(
            (
                *_best_price_step(
                    histograms[index],
                    sum(capacities[o] for o in subset),
                    min(prices[o] for o in subset),
                ),
                subset,
            )
            for index, subset in enumerate(subsets)
        )
        if improvement <= 0:
            return prices
        prices = [
            price + step * (option in best_subset)
            for option, price in enumerate(prices)
        ]


def _margin_histograms(
    value_counts: DataFrame, prices: list[int], subsets: list[list[int]]
) -> dict[int, dict[int, int]]:
    """For each subset of options, count rows by margin: the best gain within it minus the best gain without it."""
    gains = _net_gains(prices)

    def compute_margin(subset: list[int]) -> Column:
        other_gains = (
            gain for option, gain in enumerate(gains) if option not in subset
        )
        return greatest_of(gains[option] for option in subset) - greatest_of(
            [*other_gains, F.lit(0)]
        )

    margins = value_counts.select(
        F.posexplode(F.array(*map(compute_margin, subsets))).alias("number", "lead"),
        "count",
    )
    truncated_margin = F.expr(
        f"lead - lead % shiftleft(1L, greatest(length(bin(abs(lead))) - {_STEP_BITS}, 0))"
    )
    histograms: dict[int, dict[int, int]] = defaultdict(dict)
    for index, bucket, count in (
        margins.groupBy("number", truncated_margin).sum("count").collect()
    ):
        histograms[index][bucket] = count
    return histograms


def _best_price_step(
    histogram: dict[int, int], capacity: int, min_price: int
) -> tuple[int, int]:
    """Return the approximate decrease in the dual and the smallest price step that matches demand to capacity."""
    margins_desc = sorted(histogram, reverse=True)
    demands = list(
        accumulate((histogram[margin] for margin in margins_desc), initial=0)
    )
    last_accepted, first_rejected = (
        [inf, *margins_desc, -inf][bisect_left(demands, rank)]
        for rank in (capacity, capacity + 1)
    )
    step = max(min(max(first_rejected, 0), last_accepted), -min_price)
    return (
        sum(
            count * (max(margin, 0) - max(margin - step, 0))
            for margin, count in histogram.items()
        )
        - step * capacity,
        step,
    )


def solve_quotas(
    values: np.ndarray, class_sizes: np.ndarray, capacities: Sequence[int]
) -> np.ndarray:
    """Return the number of rows of each class to assign to each option.

    Solves the transportation problem with maximum-gain augmenting paths. Each path assigns an unassigned
    row, may reassign other rows to free capacity, and ends at an option with remaining capacity.
    The total is optimal once no path has a positive gain.
    """
    unassigned = len(capacities)
    values = np.column_stack([values, np.zeros(len(class_sizes))])
    quotas = np.zeros(values.shape, dtype=np.int64)
    quotas[:, unassigned] = class_sizes
    remaining_capacity = np.array([*capacities, 0])
    while len(class_sizes):
        # gains[c, a, b] is the gain from moving one row of class c from option a to option b.
        gains = np.where(
            quotas[:, :, None] > 0, values[:, None, :] - values[:, :, None], -np.inf
        )
        best_class, best_gain = gains.argmax(axis=0), gains.max(axis=0)
        paths = _max_gain_paths(best_gain, unassigned)
        path_gain, path = max(
            (paths[end] for end in np.flatnonzero(remaining_capacity)), default=(0, [])
        )
        if path_gain <= 0:
            break
        moves = [
            (best_class[source, target], source, target)
            for source, target in zip(path, path[1:])
        ]
        flow = min(
            remaining_capacity[path[-1]],
            *(quotas[class_index, source] for class_index, source, _ in moves),
        )
        for class_index, source, target in moves:
            quotas[class_index, source] -= flow
            quotas[class_index, target] += flow
        remaining_capacity[path[-1]] -= flow
    return quotas[:, :unassigned]


def _max_gain_paths(
    edge_gains: np.ndarray, start: int
) -> list[tuple[float, list[int]]]:
    """Return the maximum total gain and its path from ``start`` to each node, using Bellman-Ford."""
    nodes = range(len(edge_gains))
    paths = [(0.0, [start]) if node == start else (-np.inf, []) for node in nodes]
    for _ in nodes:
        for source, target in np.argwhere(np.isfinite(edge_gains)):
            path_gain, path = paths[source]
            if (
                target not in path
                and path_gain + edge_gains[source, target] > paths[target][0]
            ):
                paths[target] = (
                    path_gain + edge_gains[source, target],
                    [*path, target],
                )
    return paths
