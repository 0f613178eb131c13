"""Audit the report for double-counted or questionable attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.config import Settings
from touchmark.functions.days import truncate_to_day
from touchmark.functions.measures import any_of, sum_amounts, total
from touchmark.operators.attribution import attach_winners, last_touch
from touchmark.operators.joins import skew_safe_join, union_by_name
from touchmark.operators.report import REPORT_KEY
from touchmark.operators.touches import (
    JOURNEY_KEY,
    TOUCH_KEY,
    product_contacts,
    with_response_window,
)
from touchmark.plans.mart import Mart, Source
from touchmark.schemas import TOTAL
from touchmark.scratch import pin


def reconcile_report_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile totals across winners, responses and the report to measure inflation from duplicate rows.

    Only the columns needed for these totals are computed, and duplicate communications are
    aggregated to a count per key.
    """
    mart = Mart.of(spark, source)
    communications = pin(
        union_by_name(mart.outbound_communications, mart.mobile_communications)
        .groupBy(TOUCH_KEY)
        .count()
    )
    touches = with_response_window(
        product_contacts(communications, mart.settings), mart.settings.window_days
    )
    winners = pin(last_touch(touches, mart.requests))
    measures = [
        F.count("*").alias("row_cnt"),
        F.count("request_id").alias("request_cnt"),
        F.count("issue_id").alias("issue_cnt"),
        sum_amounts().alias("issue_sum"),
    ]
    responses = attach_winners(touches, winners)
    row_count = F.col("count")
    report_totals = skew_safe_join(
        communications, responses.groupBy(REPORT_KEY).agg(*measures), REPORT_KEY
    ).agg(
        F.lit("report").alias("source"),
        total(row_count).alias("row_cnt"),
        total(row_count * F.col("request_cnt")).alias("request_cnt"),
        total(row_count * F.col("issue_cnt")).alias("issue_cnt"),
        sum_amounts(row_count * F.col("issue_sum")).alias("issue_sum"),
    )
    totals = union_by_name(
        winners.agg(F.lit("winners").alias("source"), *measures),
        responses.agg(F.lit("responses").alias("source"), *measures),
        report_totals,
    )
    return totals.withColumns(
        {
            "excess_requests": F.col("request_cnt")
            - winners.agg(F.count("request_id")).scalar(),
            "excess_sum": (
                F.col("issue_sum") - winners.agg(sum_amounts()).scalar()
            ).cast(TOTAL),
        }
    )


def audit_doubtful_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize requests attributed to non-causal contacts or decided by a tie-break.

    A contact is non-causal if it was in the control group, failed delivery, or came after the request.
    """
    mart = Mart.of(spark, source).pin("touches")
    is_after_request = F.col("contact_dttm") > F.col("request_dt")
    is_non_causal = F.col("is_control") | F.col("is_failed") | is_after_request
    return (
        _with_tie_flag(mart.winners, mart.touches, mart.settings)
        .groupBy("crm_prod_nm", "channel_cd")
        .agg(
            F.count("*").alias("request_cnt"),
            F.count_if("is_control").alias("control_cnt"),
            F.count_if("is_failed").alias("failed_cnt"),
            F.count_if(is_after_request).alias("after_request_cnt"),
            F.count_if(is_non_causal).alias("doubtful_cnt"),
            sum_amounts(F.when(is_non_causal, F.col("issue_sum"))).alias(
                "doubtful_sum"
            ),
            F.count_if("tied").alias("tied_cnt"),
        )
    )


def _with_tie_flag(
    winners: DataFrame, touches: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``tied``: whether another contact or offer with the winner's timestamp also covers the request.

    The winner has the highest IDs among those touches, so a tie exists if and only if its IDs differ
    from the minimum IDs on some channel whose response window covers the request.
    """
    join_keys = [*JOURNEY_KEY, "contact_dttm"]
    lag_days = F.datediff(
        truncate_to_day("request_dt"), truncate_to_day("contact_dttm")
    )
    min_id_exprs: list[Column] = []
    tie_conditions: list[Column] = []
    for channel, window_days in settings.channel_windows.items():
        for column in ("contact_id", "offer_id"):
            min_id_column = f"_lowest_{len(min_id_exprs)}"
            min_id_exprs.append(
                F.min(F.when(F.col("channel_cd") == channel, F.col(column))).alias(
                    min_id_column
                )
            )
            tie_conditions.append(
                (lag_days < window_days) & (F.col(min_id_column) != F.col(column))
            )
    tie_candidates = (
        touches.groupBy(join_keys)
        .agg(F.count("*").alias("_touches"), *min_id_exprs)
        .filter("_touches > 1")
    )
    return skew_safe_join(winners, tie_candidates, join_keys).select(
        *winners.columns, any_of(tie_conditions).alias("tied")
    )
