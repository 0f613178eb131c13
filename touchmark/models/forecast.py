"""Forecast daily requests, as a baseline for planning campaigns."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.days import truncate_to_day
from touchmark.functions.measures import safe_divide
from touchmark.operators.joins import build_dimension_grid
from touchmark.plans.mart import Mart, Source
from touchmark.scratch import pin

# Half-life of the exponential decay that weights past days in a product's level.
_HALF_LIFE_DAYS = 21


def forecast_daily_requests(
    spark: SparkSession, source: Source, first_day: str = "2024-06-17", days: int = 14
) -> DataFrame:
    """Return forecast and actual request counts per product for ``days`` days starting at ``first_day``.

    A forecast is the product's level times a day-of-week seasonal factor, both estimated from data before
    ``first_day``. The factors are pooled across products, and the level is an exponentially weighted mean.
    """
    mart = Mart.of(spark, source)
    start_date = date.fromisoformat(first_day)
    counts = pin(
        mart.current_requests.groupBy(
            "crm_prod_nm", truncate_to_day("request_dt").alias("request_day")
        ).count()
    )
    min_date = counts.agg(F.least(F.min("request_day"), F.lit(start_date))).scalar()
    calendar = F.explode(
        F.sequence(min_date, F.lit(start_date + timedelta(days - 1)))
    ).alias("request_day")
    series = (
        build_dimension_grid(spark, crm_prod_nm=mart.settings.product_names)
        .select("crm_prod_nm", calendar)
        .join(counts, ["crm_prod_nm", "request_day"], "left")
        .withColumn("actual_cnt", F.zeroifnull("count"))
    )
    age_days = F.datediff(F.lit(start_date), "request_day")
    training_cnt = F.when(age_days > 0, F.col("actual_cnt"))
    weight = F.when(age_days > 0, F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    product_window = Window.partitionBy("crm_prod_nm").orderBy("request_day")
    level = safe_divide(
        F.sum(weight * training_cnt).over(product_window),
        F.sum(weight * F.col("factor")).over(product_window),
    )
    return (
        series.withColumn(
            "factor",
            F.avg(training_cnt).over(Window.partitionBy(F.weekday("request_day"))),
        )
        .select(
            "crm_prod_nm",
            "request_day",
            "actual_cnt",
            F.zeroifnull(level * F.col("factor")).alias("forecast_cnt"),
        )
        .filter(age_days <= 0)
    )
