"""Estimate reach (the number of distinct customers targeted) with theta sketches.

A theta sketch retains the smallest hashes it has seen. It is therefore exact for small sets, merges
losslessly, and gives the same estimate regardless of duplicates, row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.days import truncate_to_day
from touchmark.plans.mart import Mart, Source

# A sketch retains 2**14 hashes: it is exact up to that many customers, with about 0.8% error beyond that.
SKETCH_BITS = 14
ROLLING_DAYS = 28


def approx_campaign_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers per campaign code, by month (e.g. ``2024-03``) and overall (``all``).

    The overall estimate is the union of the monthly sketches and the sketch of contacts with a null timestamp.
    """
    month = F.substring(truncate_to_day("contact_dttm").cast("string"), 1, 7)
    return (
        Mart.of(spark, source)
        .campaign_contacts.groupBy("campaign_cd", month.alias("month"))
        .agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
        .withColumn(
            "period", F.explode(F.array_compact(F.array("month", F.lit("all"))))
        )
        .groupBy("campaign_cd", "period")
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "reach"
            )
        )
    )


def approx_rolling_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers contacted per channel, for each day and the 28-day window ending on it.

    The contact history is scanned once to build daily sketches, which are then merged over the window.
    """
    daily_sketches_df = (
        Mart.of(spark, source)
        .table("contact_history")
        .dropna(subset=["customer_id", "contact_dttm"])
        .groupBy("channel_cd", truncate_to_day("contact_dttm").alias("contact_day"))
        .agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )
    channel_window = Window.partitionBy("channel_cd").orderBy(
        F.unix_date("contact_day")
    )
    rolling_sketch = F.theta_union_agg("sketch", SKETCH_BITS).over(
        channel_window.rangeBetween(1 - ROLLING_DAYS, 0)
    )
    return daily_sketches_df.select(
        "channel_cd",
        "contact_day",
        F.theta_sketch_estimate("sketch").alias("reach_1d"),
        F.theta_sketch_estimate(rolling_sketch).alias("reach_28d"),
    )
