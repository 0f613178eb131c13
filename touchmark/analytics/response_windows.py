"""Evaluate response windows against observed customer response patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.days import truncate_to_day, whole_hours_between
from touchmark.functions.measures import sum_amounts, total
from touchmark.operators.joins import build_dimension_grid, union_by_name
from touchmark.operators.touches import JOURNEY_KEY
from touchmark.operators.windows import request_days, with_touch_history
from touchmark.plans.mart import Mart, Source


def window_length_sensitivity(
    spark: SparkSession, source: Source, lengths: Sequence[int] = (1, 3, 7, 14, 30)
) -> DataFrame:
    """Compute the request count and issued amount each channel would cover for each window length, in days."""
    mart = Mart.of(spark, source)
    channels = list(mart.settings.channels)
    touch_days = {
        f"channel_{index}": F.when(
            F.col("channel_cd") == channel, truncate_to_day("window_start")
        )
        for index, channel in enumerate(channels)
    }
    daily_requests = with_touch_history(
        request_days(mart.current_requests), mart.touches, JOURNEY_KEY, touch_days
    )
    lags = F.map_from_arrays(
        F.lit(channels), F.array(*(F.datediff("day", column) for column in touch_days))
    )
    covered_requests = (
        daily_requests.select(
            "crm_prod_nm",
            "request_cnt",
            "issue_sum",
            F.explode(lags).alias("channel_cd", "waited"),
        )
        .withColumn("window_days", F.explode(F.lit(sorted(set(lengths)))))
        .filter("waited < window_days")
    )
    grid = build_dimension_grid(
        spark,
        crm_prod_nm=mart.settings.product_names,
        channel_cd=channels,
        window_days=lengths,
    )
    return (
        union_by_name(grid, covered_requests)
        .groupBy(grid.columns)
        .agg(
            total("request_cnt").alias("request_cnt"), sum_amounts().alias("issue_sum")
        )
    )


def response_lag_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distribution of hours from contact to attributed request for each product and channel.

    A request made before its contact, on the same day, has a negative lag.
    """
    window = Window.partitionBy("crm_prod_nm", "channel_cd")
    request_total = F.sum("request_cnt")
    return (
        Mart.of(spark, source)
        .winners.withColumn(
            "lag_hours", whole_hours_between("contact_dttm", "request_dt")
        )
        .groupBy("crm_prod_nm", "channel_cd", "lag_hours")
        .agg(F.count("*").alias("request_cnt"))
        .withColumn(
            "cumulative_share",
            request_total.over(window.orderBy("lag_hours"))
            / request_total.over(window),
        )
    )


def cross_product_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Count requests within a response window for each pair of advertised and requested products.

    The ``extra`` columns cover requests that are unattributed because they fall outside every
    response window for the requested product.
    """
    mart = Mart.of(spark, source)
    products = {
        f"product_{index}": name
        for index, name in enumerate(mart.settings.product_names)
    }
    window_ends = {
        column: F.when(F.col("crm_prod_nm") == name, F.col("window_end"))
        for column, name in products.items()
    }
    daily_requests = with_touch_history(
        request_days(mart.current_requests), mart.touches, ["customer_id"], window_ends
    )
    advertised = F.array(
        *(
            F.when(F.col("day") < F.col(column), name)
            for column, name in products.items()
        )
    )
    is_unattributed = ~F.array_contains("advertised", F.col("crm_prod_nm"))
    return (
        daily_requests.withColumn("advertised", F.array_compact(advertised))
        .withColumn("advertised_product", F.explode("advertised"))
        .groupBy("advertised_product", F.col("crm_prod_nm").alias("requested_product"))
        .agg(
            F.sum("request_cnt").alias("request_cnt"),
            total(F.when(is_unattributed, F.col("request_cnt"))).alias("extra_cnt"),
            sum_amounts(F.when(is_unattributed, F.col("issue_sum"))).alias("extra_sum"),
        )
    )
