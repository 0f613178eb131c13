"""Find heavy-hitter customers by contact count without shuffling the contact history."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.plans.mart import Mart, Source


def approx_most_contacted_customers(
    spark: SparkSession, source: Source, error: float = 0.001
) -> DataFrame:
    """Return customers that account for a large share of a channel's contact rows, such as catch-all records.

    Customers with a share above ``2 * error`` are always included, and those below ``error`` never are.
    ``est_rows`` differs from the true count by less than ``error / 2`` times the channel's row count.

    Each task builds a frequent-items sketch per channel, and only the sketches are shuffled. A sketch
    that tracks m customers has an error of at most 3.5 / m times the row count.
    """
    top_customers = F.expr(
        f"approx_top_k(customer_id, {ceil(1 / error)}, {ceil(8 / error)})"
    )
    return (
        Mart.of(spark, source)
        .table("contact_history")
        .dropna(subset=["channel_cd", "customer_id"])
        .groupBy("channel_cd")
        .agg(top_customers.alias("top"), F.count("*").alias("channel_rows"))
        .select(
            "channel_cd",
            F.inline("top").alias("customer_id", "est_rows"),
            "channel_rows",
        )
        .filter(F.col("est_rows") > F.col("channel_rows") * 1.5 * error)
    )
