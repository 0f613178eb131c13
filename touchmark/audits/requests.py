"""Quarantine invalid requests and classify unattributed requests by reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.measures import sum_amounts
from touchmark.operators.communications import registered_customers
from touchmark.operators.requests import APPLICANT, to_published
from touchmark.operators.touches import JOURNEY_KEY
from touchmark.operators.windows import request_days, with_touch_history
from touchmark.plans.mart import Mart, Source
from touchmark.sources.store import open_store

VALID_TABLE = "sound_requests"
QUARANTINE_TABLE = "quarantined_requests"

# Maps each quarantine reason to the SQL predicate that detects it, in reporting order.
QUARANTINE_RULES = {
    "no_request_id": "request_id IS NULL",
    "no_customer": f"{APPLICANT} IS NULL",
    "no_request_time": "request_dt IS NULL",
    "partial_issue": "isnull(issue_id) != isnull(issue_dt) OR isnull(issue_id) != isnull(issue_sum)",
    "issue_before_request": "issue_dt < request_dt",
    "negative_amount": "issue_sum < 0",
}


def quarantine_bad_requests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write valid and invalid requests to separate tables, and return the invalid rows with their ``reasons``."""
    reasons = F.concat_ws(
        ",",
        *(
            F.when(F.expr(predicate), reason)
            for reason, predicate in QUARANTINE_RULES.items()
        ),
    )
    checked_requests = to_published(Mart.of(spark, source).requests).withColumn(
        "reasons", reasons
    )
    store = open_store(spark, output)
    store.replace(VALID_TABLE, checked_requests.filter("reasons = ''").drop("reasons"))
    return store.replace(QUARANTINE_TABLE, checked_requests.filter("reasons != ''"))


def unattributed_request_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize response window coverage per product, breaking down unattributed requests by reason."""
    mart = Mart.of(spark, source)
    daily_requests = with_touch_history(
        request_days(mart.current_requests),
        mart.touches,
        JOURNEY_KEY,
        {"open_until": F.col("window_end")},
    )
    customers = registered_customers(mart.table("client_register")).withColumn(
        "registered", F.lit(True)
    )
    reason = (
        F.when(F.isnull("customer_id") | F.isnull("day"), "incomplete")
        .when(F.isnull("registered"), "unregistered")
        .when(F.col("day") < F.col("open_until"), "covered")
        .when(F.isnotnull("open_until"), "window_closed")
        .when(F.col("ever_touched"), "before_first_touch")
        .otherwise("never_touched")
    )
    return (
        daily_requests.join(customers, "customer_id", "left")
        .groupBy("crm_prod_nm", reason.alias("reason"))
        .agg(
            F.sum("request_cnt").alias("request_cnt"), sum_amounts().alias("issue_sum")
        )
        .withColumn(
            "share",
            F.col("request_cnt")
            / F.sum("request_cnt").over(Window.partitionBy("crm_prod_nm")),
        )
    )
