"""Match requests to response windows without comparing every touch with every request.

Windows span whole calendar days, so matching depends only on the request date. One side, and often
both, can therefore be pre-aggregated to one row per customer and day before the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchmark.functions.days import truncate_to_day, period_index
from touchmark.operators.joins import build_bloom_filter, skew_safe_join, union_by_name
from touchmark.operators.touches import JOURNEY_KEY

# Block size in days for the range join between windows and requests. Affects performance only.
_BLOCK_DAYS = 28
# Block size in days for the prefilter. Smaller blocks prune more of the windows that contain no request.
_NEAR_DAYS = 7


def covering_pairs(windows: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to the windows for its product and customer that contain its ``request_dt``.

    ``windows`` must be reduced to a bounded number of rows per product, customer and day. This bounds
    the comparisons per request, regardless of customer activity or history length.
    """
    pairs = skew_safe_join(
        requests.withColumn("_block", period_index("request_dt", _BLOCK_DAYS)),
        _explode_time_blocks(windows, _BLOCK_DAYS),
        [*JOURNEY_KEY, "_block"],
        "inner",
    )
    return pairs.filter("window_start <= request_dt AND request_dt < window_end").drop(
        "_block"
    )


def prefilter_by_requests(touches: DataFrame, requests: DataFrame) -> DataFrame:
    """Drop most touches with no request in their window, using a Bloom filter to avoid a shuffle.

    ``requests`` must be stored or pinned. Touches with the same product, customer and window are kept
    or dropped together. The result may contain duplicates.
    """
    bloom_filter = build_bloom_filter(
        requests.select(
            *JOURNEY_KEY, period_index("request_dt", _NEAR_DAYS).alias("_block")
        )
    )
    return (
        bloom_filter(_explode_time_blocks(touches, _NEAR_DAYS), "left_semi").drop(
            "_block"
        )
        if bloom_filter
        else touches
    )


def _explode_time_blocks(windows: DataFrame, days: int) -> DataFrame:
    last_day = F.date_sub(truncate_to_day("window_end"), 1)
    blocks = F.sequence(
        period_index("window_start", days), period_index(last_day, days)
    )
    return windows.withColumn("_block", F.explode(blocks))


def with_responded(
    touches: DataFrame, requests: DataFrame, longest_window: int
) -> DataFrame:
    """Add ``responded``: whether any request for the touch's product and customer falls within its window.

    Each touch joins to one small array of the request dates that a window starting in its block could contain.
    """
    day = truncate_to_day("request_dt")
    blocks = F.sequence(
        period_index(F.date_sub(day, longest_window - 1), _BLOCK_DAYS),
        period_index(day, _BLOCK_DAYS),
    )
    days = (
        requests.select(
            *JOURNEY_KEY, day.alias("day"), F.explode(blocks).alias("_block")
        )
        .groupBy(*JOURNEY_KEY, "_block")
        .agg(F.collect_set("day").alias("_days"))
    )
    start = truncate_to_day("window_start")
    end = truncate_to_day("window_end")
    responded = F.exists(
        "_days", lambda request_day: (start <= request_day) & (request_day < end)
    )
    joined = skew_safe_join(
        touches.withColumn("_block", period_index(start, _BLOCK_DAYS)),
        days,
        [*JOURNEY_KEY, "_block"],
    )
    return joined.select(
        *touches.columns, F.coalesce(responded, F.lit(False)).alias("responded")
    )


def without_response(
    touches: DataFrame, requests: DataFrame, longest_window: int
) -> DataFrame:
    """Return the touches with no request in their window.

    ``touches`` must be pinned. A Bloom filter lets journeys without any requests skip the shuffle.
    """
    bloom_filter = build_bloom_filter(requests.select(JOURNEY_KEY))
    candidates = bloom_filter(touches, "left_semi") if bloom_filter else touches
    unmatched = (
        with_responded(candidates, requests, longest_window)
        .filter("NOT responded")
        .drop("responded")
    )
    return (
        union_by_name(unmatched, bloom_filter(touches, "left_anti"))
        if bloom_filter
        else unmatched
    )


def request_days(requests: DataFrame) -> DataFrame:
    """Aggregate ``request_cnt`` and ``issue_sum`` by product, customer and ``day``, including null keys."""
    return requests.groupBy(
        *JOURNEY_KEY, truncate_to_day("request_dt").alias("day")
    ).agg(F.count("*").alias("request_cnt"), F.sum("issue_sum").alias("issue_sum"))


def with_touch_history(
    days: DataFrame,
    touches: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Add to ``days`` the running maximum of each metric over the key's touches, up to and including ``day``.

    ``days`` must be reduced to a bounded number of rows per key and day. Touches are aggregated by day
    here, so the date range bounds the size of each window partition. A null key or day matches no touches.
    ``ever_touched`` indicates whether the key has any dated touch, including later ones.
    """
    touch_days = (
        touches.dropna(subset=[*keys, "window_start"])
        .groupBy(*keys, truncate_to_day("window_start").alias("day"))
        .agg(*(F.max(value).alias(name) for name, value in metrics.items()))
    )
    key_window = Window.partitionBy(*keys)
    return (
        union_by_name(
            days.withColumn("_touch", F.lit(False)),
            touch_days.withColumn("_touch", F.lit(True)),
        )
        .withColumns(
            {name: F.max(name).over(key_window.orderBy("day")) for name in metrics}
        )
        .withColumn("ever_touched", F.max("_touch").over(key_window))
        .filter("NOT _touch")
        .drop("_touch")
    )
