"""Contact volume, delivery failures, and the effect of reminders and follow-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.days import truncate_to_day
from touchmark.functions.measures import is_control, is_failed, safe_divide
from touchmark.operators.communications import CONTACT_COLUMNS
from touchmark.operators.joins import skew_safe_join, union_by_name
from touchmark.operators.ordering import top_n_per_key
from touchmark.operators.timeline import count_between
from touchmark.operators.touches import JOURNEY_KEY, TOUCH_KEY, filter_delivered
from touchmark.plans.mart import Mart, Source
from touchmark.scratch import pin


def daily_channel_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily volume and delivery failures per channel, with a rolling failure rate over seven calendar days.

    Control rows are intentionally not sent, so they count as neither attempts nor failures.
    """
    contacts = Mart.of(spark, source).table("contact_history").select(CONTACT_COLUMNS)
    window_7d = (
        Window.partitionBy("channel_cd")
        .orderBy(F.unix_date("contact_day"))
        .rangeBetween(-6, 0)
    )
    attempts_7d = F.sum(F.col("row_cnt") - F.col("control_cnt")).over(window_7d)
    return (
        contacts.filter(F.isnotnull("contact_dttm"))
        .distinct()
        .groupBy("channel_cd", truncate_to_day("contact_dttm").alias("contact_day"))
        .agg(
            F.count("*").alias("row_cnt"),
            F.count_if(is_control()).alias("control_cnt"),
            F.count_if(is_failed() & ~is_control()).alias("failed_cnt"),
            F.count_distinct("customer_id").alias("customer_cnt"),
        )
        .withColumn(
            "failure_rate_7d",
            safe_divide(F.sum("failed_cnt").over(window_7d), attempts_7d),
        )
    )


def batch_follow_up_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of touches with an attributed request, by number of subsequent batch follow-ups.

    Follow-ups are counted up to the touch's first attributed request or, if it has none, the end of its window.
    """
    mart = Mart.of(spark, source).pin("touches")
    first_requests = mart.winners.groupBy(TOUCH_KEY).agg(
        F.min("request_dt").alias("request_dt")
    )
    periods = skew_safe_join(
        mart.touches.dropna(subset="contact_dttm"), first_requests, TOUCH_KEY
    ).select(
        *JOURNEY_KEY,
        "channel_cd",
        "contact_dttm",
        F.coalesce("request_dt", "window_end").alias("period_end"),
        F.isnotnull("request_dt").alias("won"),
    )
    batch_sends = mart.batches.withColumnRenamed("contact_dt", "time").distinct()
    return (
        count_between(
            periods,
            batch_sends,
            JOURNEY_KEY,
            "contact_dttm",
            "period_end",
            "follow_ups",
        )
        .groupBy("crm_prod_nm", "channel_cd", "follow_ups")
        .agg(F.count("*").alias("touch_cnt"), F.count_if("won").alias("won_cnt"))
        .withColumn("win_rate", safe_divide("won_cnt", "touch_cnt"))
    )


def contact_fatigue_curve(
    spark: SparkSession, source: Source, last_attempt: int = 10
) -> DataFrame:
    """Compute the response rate by attempt number, counting from a campaign's first delivered contact with a customer.

    Touches with the same timestamp count as one send. Attempts from ``last_attempt`` onward share one bucket.
    """
    sequence_key = [*JOURNEY_KEY, "campaign_nm"]
    sends = pin(
        filter_delivered(Mart.of(spark, source).dated_touches)
        .groupBy(*sequence_key, "contact_dttm")
        .agg(F.max(F.col("responded").cast("int")).alias("answered"))
    )
    # Only the first attempts need row numbers. The last bucket is the total minus those attempts.
    ranked = top_n_per_key(sends, sequence_key, ["contact_dttm"], last_attempt - 1)
    weighted_sends = union_by_name(
        ranked.selectExpr(
            "crm_prod_nm",
            "answered",
            f"stack(2, position, 1, {last_attempt}, -1) AS (attempt, weight)",
        ),
        sends.selectExpr(
            "crm_prod_nm", "answered", f"{last_attempt} AS attempt", "1 AS weight"
        ),
    )
    return (
        weighted_sends.groupBy("crm_prod_nm", "attempt")
        .agg(
            F.sum("weight").alias("sending_cnt"),
            F.sum(F.col("weight") * F.col("answered")).alias("answered_cnt"),
        )
        .filter("sending_cnt > 0")
        .withColumn("response_rate", safe_divide("answered_cnt", "sending_cnt"))
    )
