"""How often a customer had applied before a given day: the strongest sign that they will again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchmark.functions.days import truncate_to_day
from touchmark.operators.joins import skew_safe_join, union_by_name
from touchmark.operators.touches import JOURNEY_KEY

# Pseudo-counts that smooth each rate, so a short history cannot produce an extreme value.
_PRIOR_REQUESTS = 0.5
_PRIOR_DAYS = 90

HABIT_LEVELS = range(19)


def habit_level(request_days: Column, observed_days: Column) -> Column:
    """Bucket the smoothed share of days with requests into levels 0 to 18. The rate doubles every two levels."""
    rate = (request_days + _PRIOR_REQUESTS) / (
        F.greatest(observed_days, F.lit(0)) + _PRIOR_DAYS
    )
    return F.greatest(F.ceil(2 * F.log2(rate)) + HABIT_LEVELS[-1], F.lit(0)).cast("int")


def with_habits(touches: DataFrame, habits: DataFrame) -> DataFrame:
    """Join each touch to the ``daily_habits`` features for its day."""
    return skew_safe_join(
        touches.withColumn("day", truncate_to_day("window_start")),
        habits,
        [*JOURNEY_KEY, "day"],
    ).drop("day")


def daily_habits(touches: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each customer's habit levels for every ``day`` with touches.

    ``own_habit`` covers the product and ``other_habit`` all others. Only requests dated before that day count.
    """
    request_events = requests.select(
        *JOURNEY_KEY,
        truncate_to_day("request_dt").alias("day"),
        F.lit(1).alias("applied"),
    ).dropna()
    dated_touches = touches.withColumn("day", truncate_to_day("window_start"))
    daily_activity = (
        union_by_name(dated_touches.select(*JOURNEY_KEY, "day"), request_events)
        .groupBy(*JOURNEY_KEY, "day")
        .agg(F.max("applied").alias("applied"))
    )

    def count_prior_request_days(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(F.unix_date("day"))
        return F.count("applied").over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )

    observed_days = F.datediff("day", request_events.agg(F.min("day")).scalar())
    return daily_activity.withColumns(
        {
            "own": count_prior_request_days(*JOURNEY_KEY),
            "all": count_prior_request_days("customer_id"),
        }
    ).select(
        *JOURNEY_KEY,
        "day",
        habit_level(F.col("own"), observed_days).alias("own_habit"),
        habit_level(F.col("all") - F.col("own"), observed_days).alias("other_habit"),
    )
