"""Shapley value attribution across marketing channels."""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.days import truncate_to_week
from touchmark.functions.measures import to_bit_flag, is_control, total
from touchmark.operators.joins import build_dimension_grid, union_by_name
from touchmark.plans.mart import Mart, Source

ALL_CHANNELS = ("telegramm", "telepathy", "email", "sms")


def shapley_channel_credit(
    spark: SparkSession, source: Source, channels: Sequence[str] = ALL_CHANNELS
) -> DataFrame:
    """Compute each channel's Shapley value: its average marginal contribution to the all-channel response rate.

    A unit is a customer-week, and its ``mix`` (coalition) is a bitmask of the channels that contacted
    the customer. A coalition's value is the fraction of its units that requested any product that week.
    """
    mart = Mart.of(spark, source)
    contacts = mart.table("contact_history").filter(
        F.col("channel_cd").isin(*channels) & ~is_control()
    )
    channel_mask = to_bit_flag("channel_cd", channels).alias("mix")
    weekly_events = union_by_name(
        contacts.select(
            "customer_id", truncate_to_week("contact_dttm").alias("week"), channel_mask
        ),
        mart.requests.select(
            "customer_id",
            truncate_to_week("request_dt").alias("week"),
            F.lit(1).alias("converted"),
        ),
    )
    coalitions = (
        weekly_events.dropna(subset=["customer_id", "week"])
        .groupBy("customer_id", "week")
        .agg(F.bit_or("mix").alias("mix"), F.max("converted").alias("converted"))
        .dropna(subset="mix")
        .groupBy("mix")
        .agg(
            F.count("*").alias("unit_cnt"),
            F.avg(F.zeroifnull("converted")).alias("value"),
        )
    )
    # Shapley values are linear in the coalition values. Each value is added for member channels and subtracted for
    # the rest, weighted by the probability that exactly the other members precede the channel in a random permutation.
    num_channels = len(channels)
    probabilities = F.lit(
        [1 / (num_channels * comb(num_channels - 1, k)) for k in range(num_channels)]
    )
    is_member = F.getbit("mix", "bit").cast("int")
    weight = (2 * is_member - 1) * F.get(probabilities, F.bit_count("mix") - is_member)
    terms = coalitions.select(
        "*", F.posexplode(F.lit(list(channels))).alias("bit", "channel_cd")
    )
    return (
        union_by_name(build_dimension_grid(spark, channel_cd=channels), terms)
        .groupBy("channel_cd")
        .agg(
            total(is_member * F.col("unit_cnt")).alias("unit_cnt"),
            total(weight * F.col("value")).alias("shapley_value"),
        )
    )
