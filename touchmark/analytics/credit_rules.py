"""Alternative attribution models, for measuring how much the results depend on last-touch attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.days import truncate_to_day, start_of_day
from touchmark.functions.measures import greatest_of, sum_amounts, total
from touchmark.operators.joins import skew_safe_join, union_by_name
from touchmark.operators.timeline import max_before
from touchmark.operators.touches import JOURNEY_KEY, filter_delivered
from touchmark.operators.windows import covering_pairs
from touchmark.plans.mart import Mart, Source


def multi_touch_credit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare last-touch, first-touch, linear and time-decay attribution per campaign and channel.

    Each model allocates a request among the touches whose response windows contain it; the time-decay
    half-life is one day. ``linear_sum`` is the issued amount under the linear model. Same-day requests
    in a journey have the same candidate touches, so both sides are aggregated by day before the join.
    """
    mart = Mart.of(spark, source).pin("touches")
    last_touch = F.struct(
        "campaign_nm",
        "channel_cd",
        start_of_day(truncate_to_day("contact_dttm")).alias("window_start"),
    )
    daily_requests = mart.winners.groupBy(
        *JOURNEY_KEY,
        start_of_day(truncate_to_day("request_dt")).alias("request_dt"),
        last_touch.alias("winner"),
    ).agg(
        F.count("*").alias("request_cnt"), sum_amounts().cast("double").alias("amount")
    )

    request_window = Window.partitionBy(*JOURNEY_KEY, "request_dt")
    age_days = F.datediff(
        truncate_to_day("request_dt"), truncate_to_day("window_start")
    )
    weights = {
        "last": F.when(
            F.struct("campaign_nm", "channel_cd", "window_start") == F.col("winner"), 1
        ),
        "first": F.when(
            F.col("first_dttm") == F.min("first_dttm").over(request_window),
            F.col("first_cnt"),
        ),
        "linear": F.col("touch_cnt"),
        "decay": F.col("touch_cnt") * F.pow(0.5, age_days),
    }
    return (
        covering_pairs(_aggregate_daily_touches(mart.touches), daily_requests)
        .withColumns(weights)
        .withColumns(
            {
                model: F.col(model) / F.sum(model).over(request_window)
                for model in weights
            }
        )
        .groupBy("crm_prod_nm", "campaign_nm", "channel_cd")
        .agg(
            *(
                total(F.col(model) * F.col("request_cnt")).alias(f"{model}_credit")
                for model in weights
            ),
            total(F.col("linear") * F.col("amount")).alias("linear_sum"),
        )
    )


def _aggregate_daily_touches(touches: DataFrame) -> DataFrame:
    """Return the touch count, first timestamp and count at that timestamp per journey, campaign, channel and day."""
    group_cols = [
        *JOURNEY_KEY,
        "campaign_nm",
        "channel_cd",
        "window_start",
        "window_end",
    ]
    counts_by_timestamp = touches.groupBy(*group_cols, "contact_dttm").count()
    return counts_by_timestamp.groupBy(group_cols).agg(
        F.sum("count").alias("touch_cnt"),
        F.min("contact_dttm").alias("first_dttm"),
        F.min_by("count", "contact_dttm").alias("first_cnt"),
    )


def prior_touch_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Reassign attributed requests using only delivered contacts made at or before the request time.

    ``outcome`` is ``same`` if the touch is unchanged, ``moved`` if it differs, or ``lost`` if no touch qualifies.
    """
    mart = Mart.of(spark, source).pin("touches", "winners")
    prior_touches = _find_latest_touch_in_window(
        filter_delivered(mart.touches), mart.winners, list(mart.settings.channels)
    )
    is_same_touch = F.expr(
        "strict.contact_id = contact_id AND strict.offer_id = offer_id"
    )
    return skew_safe_join(
        mart.winners, prior_touches, [*JOURNEY_KEY, "request_dt"]
    ).select(
        *[
            "crm_prod_nm",
            "request_id",
            "customer_id",
            "request_dt",
            "issue_sum",
            "contact_id",
            "offer_id",
        ],
        F.col("strict.contact_id").alias("strict_contact_id"),
        F.col("strict.offer_id").alias("strict_offer_id"),
        F.when(F.isnull("strict"), "lost")
        .when(is_same_touch, "same")
        .otherwise("moved")
        .alias("outcome"),
    )


def _find_latest_touch_in_window(
    touches: DataFrame, requests: DataFrame, channels: list[str]
) -> DataFrame:
    """Return the latest touch with an open response window as of each request timestamp, in column ``strict``.

    Within a channel, later touches have later window ends, so only each channel's latest touch is checked.
    """
    touch = F.struct("contact_dttm", "contact_id", "offer_id", "window_end")
    channel_cols = {
        f"channel_{index}": channel for index, channel in enumerate(channels)
    }
    touch_events = touches.dropna(subset="contact_dttm").select(
        *JOURNEY_KEY,
        F.col("contact_dttm").alias("request_dt"),
        *(
            F.when(F.col("channel_cd") == channel, touch).alias(column)
            for column, channel in channel_cols.items()
        ),
    )
    events = (
        union_by_name(
            touch_events,
            requests.select(*JOURNEY_KEY, "request_dt", F.lit(True).alias("asked")),
        )
        .groupBy(*JOURNEY_KEY, "request_dt")
        .agg(*(F.max(column).alias(column) for column in [*channel_cols, "asked"]))
    )

    def get_active_touch(column: str) -> Column:
        latest_touch = F.greatest(column, f"{column}_before")
        return F.when(F.col("request_dt") < latest_touch["window_end"], latest_touch)

    timeline = max_before(events, JOURNEY_KEY, ["request_dt"], *channel_cols).filter(
        "asked"
    )
    return timeline.select(
        *JOURNEY_KEY,
        "request_dt",
        greatest_of(map(get_active_touch, channel_cols)).alias("strict"),
    )
