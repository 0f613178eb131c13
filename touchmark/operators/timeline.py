"""Skew-safe running aggregates over each customer's timeline.

A window partitioned only by customer would put a placeholder customer's entire history in one task,
and a range join would pair each of its contacts with each of its events. Only short timelines use a
plain window here. Long timelines are bucketed by day, large days by minute and large minutes by
second, and each bucket is joined to the aggregate of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchmark.functions.days import timestamp_literal, time_bucket_index
from touchmark.operators.joins import (
    find_hot_keys,
    materialize_keys,
    skew_safe_join,
    union_by_name,
    split_by,
)
from touchmark.scratch import pin

_END_OF_TIME = "100000-01-01"
# Maximum number of events per key to collect into a single array.
_SMALL_TIMELINE_EVENTS = 500
# Point count at which a timeline is bucketed, and the bucket size in seconds at each level.
_LONG_TIMELINE = 20_000
_BUCKET_SECONDS = (86_400, 60, 1)
# If the number of long timelines exceeds this limit, all timelines are bucketed.
_MAX_SINGLED_OUT = 5_000


@dataclass(frozen=True)
class _RunningAggregate:
    """An aggregate over preceding points, with a function to merge the partial results of two time ranges."""

    order: Sequence[str]
    values: Sequence[str]
    aggregate: Callable[[str], Column]
    combine: Callable[[str, str], Column]

    def along(
        self,
        points: DataFrame,
        keys: Sequence[str],
        bucket_sizes: Sequence[int] = _BUCKET_SECONDS,
    ) -> DataFrame:
        is_long = _long_timeline_predicate(points, keys) if bucket_sizes else None
        if is_long is None:
            return self._windowed(points, keys, self.order, "before")

        bucket_col = f"_piece_{bucket_sizes[0]}"
        bucketed = points.filter(is_long).withColumn(
            bucket_col, time_bucket_index(self.order[0], bucket_sizes[0])
        )
        totals = bucketed.groupBy(*keys, bucket_col).agg(
            *(self.aggregate(value).alias(value) for value in self.values)
        )
        prior_totals = self._windowed(totals, keys, [bucket_col], "carried").drop(
            *self.values
        )
        long_timelines = (
            skew_safe_join(
                self.along(bucketed, [*keys, bucket_col], bucket_sizes[1:]),
                prior_totals,
                [*keys, bucket_col],
            )
            .withColumns(
                {
                    f"{name}_before": self.combine(f"{name}_carried", f"{name}_before")
                    for name in self.values
                }
            )
            .drop(bucket_col, *(f"{name}_carried" for name in self.values))
        )
        return self._windowed(
            points.filter(~is_long), keys, self.order, "before"
        ).unionByName(long_timelines)

    def _windowed(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str], suffix: str
    ) -> DataFrame:
        preceding = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return rows.withColumns(
            {
                f"{name}_{suffix}": self.aggregate(name).over(preceding)
                for name in self.values
            }
        )


def _long_timeline_predicate(points: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for points whose timeline needs bucketing, or None if no timeline does."""
    hash_expr = f"xxhash64({', '.join(keys)})"
    hot_keys = find_hot_keys(
        points.selectExpr(f"{hash_expr} AS digest"), _LONG_TIMELINE
    ).take(_MAX_SINGLED_OUT + 1)
    if len(hot_keys) > _MAX_SINGLED_OUT:
        return F.lit(True)
    return (
        F.expr(f"{hash_expr} IN ({', '.join(str(row.digest) for row in hot_keys)})")
        if hot_keys
        else None
    )


def sum_before(
    points: DataFrame, keys: Sequence[str], order: Sequence[str], *values: str
) -> DataFrame:
    """Add ``<value>_before``, the sum of each value over the key's preceding points, defaulting to 0.

    ``points`` must be unique and non-null on ``keys`` and ``order``. The first ``order`` column must be a timestamp.
    """
    running_sum = _RunningAggregate(
        order,
        values,
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )
    sums = running_sum.along(pin(points), keys)
    return sums.withColumns(
        {f"{name}_before": F.zeroifnull(f"{name}_before") for name in values}
    )


def max_before(
    points: DataFrame, keys: Sequence[str], order: Sequence[str], *values: str
) -> DataFrame:
    """Add ``<value>_before``, the maximum of each value over the key's preceding points, defaulting to null.

    ``points`` must be unique and non-null on ``keys`` and ``order``. The first ``order`` column must be a timestamp.
    """
    return _RunningAggregate(order, values, F.max, F.greatest).along(pin(points), keys)


def count_between(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    name: str,
    few: int = _SMALL_TIMELINE_EVENTS,
    *,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add the column ``name``: the number of events for the row's key strictly between ``start`` and ``end``.

    ``events`` must contain ``keys`` and a ``time`` column. A null ``end`` means no upper bound; a null
    ``start`` or key gives a count of 0. Rows are never joined to individual events. Nearly all keys have
    at most ``few`` events, which are collected into an array and joined once. Hot keys are identified
    by count, split off beforehand and handled with running counts. Both paths are exact.

    To compute each row only once, ``rows`` is pinned before splitting if there are hot keys. If the rows
    come from an already pinned table, avoid that copy by passing the table as ``rows`` and the transform
    as ``derive``. The transform must work on any subset of the table and preserve each row's key.
    """
    events = events.select(*keys, "time").dropna()
    hot_keys = materialize_keys(
        events.groupBy(*keys).count().filter(F.col("count") > few).drop("count")
    )
    if hot_keys is None:
        return _count_in_lists(
            derive(rows) if derive else rows, events, keys, start, end, name
        )
    hot_rows, other_rows = (
        map(derive, split_by(rows, hot_keys))
        if derive
        else split_by(pin(rows), hot_keys)
    )
    hot_events, other_events = split_by(events, hot_keys)
    return _count_in_lists(
        other_rows, other_events, keys, start, end, name
    ).unionByName(
        _count_along_timeline(pin(hot_rows), hot_events, keys, start, end, name)
    )


def _count_in_lists(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    name: str,
) -> DataFrame:
    event_times = events.groupBy(*keys).agg(F.collect_list("time").alias("_times"))
    upper_bound = F.coalesce(end, timestamp_literal(_END_OF_TIME))
    matches = F.filter(
        "_times", lambda time: (F.col(start) < time) & (time < upper_bound)
    )
    return (
        skew_safe_join(rows, event_times, keys)
        .withColumn(name, F.zeroifnull(F.array_size(matches)).cast("bigint"))
        .drop("_times")
    )


def _count_along_timeline(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    name: str,
) -> DataFrame:
    """Count events as the difference of two running counts, which scales to any number of events per key."""
    rows = rows.withColumn("_end", F.coalesce(end, timestamp_literal(_END_OF_TIME)))
    bounds = rows.select(
        *keys, F.explode(F.array(start, "_end")).alias("time"), F.lit(0).alias("events")
    )
    points = (
        union_by_name(bounds, events.withColumn("events", F.lit(1)))
        .dropna()
        .groupBy(*keys, "time")
        .agg(F.sum("events").alias("events"))
    )
    # Both joins use the same pair of counts, so Spark computes and shuffles them only once.
    counts = sum_before(points, keys, ["time"], "events").select(
        *keys, "time", F.array("events_before", "events")
    )
    rows = skew_safe_join(rows, counts.toDF(*keys, start, "_at_start"), [*keys, start])
    rows = skew_safe_join(rows, counts.toDF(*keys, "_end", "_at_end"), [*keys, "_end"])
    at_start = F.col("_at_start")
    at_end = F.col("_at_end")
    event_count = F.greatest(at_end[0] - at_start[0] - at_start[1], F.lit(0))
    return rows.withColumn(name, event_count).drop("_end", "_at_start", "_at_end")
