"""Regress daily requests on daily contact volume, as a cross-check on attribution."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.days import truncate_to_day
from touchmark.functions.tasks import runs_in_tasks
from touchmark.operators.joins import build_dimension_grid, union_by_name
from touchmark.operators.touches import filter_delivered
from touchmark.plans.mart import Mart, Source

_TARGET = "requests"


def channel_mix_model(
    spark: SparkSession,
    source: Source,
    first_day: str = "2024-01-01",
    last_day: str = "2024-06-30",
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a per-product ridge regression of daily requests on active touches, batch contacts and weekends.

    A channel's coefficient is the number of requests associated with one delivered touch on each day
    that its window is open. Spark computes the daily counts, so a task receives one value per day and term.
    """
    mart = Mart.of(spark, source)
    start_date = F.lit(date.fromisoformat(first_day))
    end_date = F.lit(date.fromisoformat(last_day))
    window_days = F.sequence(
        truncate_to_day("window_start"), F.date_sub(truncate_to_day("window_end"), 1)
    )
    touches = (
        filter_delivered(mart.touches)
        .groupBy("crm_prod_nm", "channel_cd", "window_start", "window_end")
        .count()
    )
    products = build_dimension_grid(spark, crm_prod_nm=mart.settings.product_names)
    calendar = products.withColumn("day", F.explode(F.sequence(start_date, end_date)))
    terms = [
        touches.select("crm_prod_nm", F.explode(window_days), "channel_cd", "count"),
        mart.batches.select(
            "crm_prod_nm", truncate_to_day("contact_dt"), F.lit("batch"), F.lit(1)
        ),
        calendar.select(
            "crm_prod_nm", "day", F.lit("weekend"), (F.weekday("day") >= 5).cast("int")
        ),
        mart.current_requests.select(
            "crm_prod_nm", truncate_to_day("request_dt"), F.lit(_TARGET), F.lit(1)
        ),
    ]
    predictors = [*mart.settings.channels, "batch", "weekend"]
    return (
        union_by_name(*(df.toDF("crm_prod_nm", "day", "term", "count") for df in terms))
        .where(F.col("day").between(start_date, end_date))
        .groupBy("crm_prod_nm", "day", "term")
        .agg(F.sum("count").alias("count"))
        .groupBy("crm_prod_nm")
        .applyInPandas(
            lambda counts: fit_ridge(counts, predictors, penalty),
            "crm_prod_nm string, term string, coefficient double",
        )
    )


@runs_in_tasks
def fit_ridge(
    counts: pd.DataFrame, predictors: list[str], penalty: float
) -> pd.DataFrame:
    """Fit the ridge regression for one product. The data is centred so that the intercept is not penalized."""
    daily_counts = counts.pivot(index="day", columns="term", values="count").reindex(
        columns=[*predictors, _TARGET]
    )
    values = np.nan_to_num(daily_counts.to_numpy(dtype=float))
    means = values.mean(axis=0)
    x = (values - means)[:, :-1]
    y = (values - means)[:, -1]
    slopes = np.linalg.solve(x.T @ x + penalty * np.eye(len(predictors)), x.T @ y)
    coefficients = [means[-1] - means[:-1] @ slopes, *slopes]
    product = counts["crm_prod_nm"][0]
    return pd.DataFrame(
        {
            "crm_prod_nm": product,
            "term": ["intercept", *predictors],
            "coefficient": coefficients,
        }
    )
