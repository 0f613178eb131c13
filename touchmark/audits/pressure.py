"""Audit the contact history for frequency cap violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.days import hours_interval
from touchmark.functions.measures import is_control
from touchmark.operators.timeline import count_between
from touchmark.plans.mart import Mart, Source
from touchmark.scratch import pin

CONTACT_LIMIT = 5
LIMIT_WINDOW_HOURS = 168


def get_sent_contacts(contact_history: DataFrame) -> DataFrame:
    """Return non-control contacts, deduplicated to the earliest attempt per customer and contact ID."""
    return (
        contact_history.filter(~is_control())
        .dropna(subset=["customer_id", "contact_id", "contact_dttm"])
        .groupBy("customer_id", "contact_id")
        .agg(F.min("contact_dttm").alias("contact_dttm"))
    )


def contact_pressure_breaches(
    spark: SparkSession,
    source: Source,
    limit: int = CONTACT_LIMIT,
    span_hours: int = LIMIT_WINDOW_HOURS,
) -> DataFrame:
    """Return contacts that exceed the per-customer ``limit`` across all channels in a rolling ``span_hours`` window.

    ``recent_cnt`` includes the contact itself and any others with the same timestamp.
    """
    contacts = pin(get_sent_contacts(Mart.of(spark, source).table("contact_history")))
    contact_time = F.col("contact_dttm")
    bounds = {
        "after": contact_time - hours_interval(span_hours),
        "before": contact_time + F.expr("INTERVAL 1 MICROSECOND"),
    }
    events = contacts.select("customer_id", contact_time.alias("time"))
    return (
        count_between(
            contacts,
            events,
            ["customer_id"],
            *bounds,
            "recent_cnt",
            derive=lambda df: df.withColumns(bounds),
        )
        .filter(F.col("recent_cnt") > limit)
        .select("customer_id", "contact_id", "contact_dttm", "recent_cnt")
    )
