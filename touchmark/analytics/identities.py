"""Identity resolution: link customer records that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.operators.components import connected_components
from touchmark.operators.joins import skew_safe_join
from touchmark.plans.mart import Mart, Source
from touchmark.scratch import pin


def link_customer_identities(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers linked directly or transitively by shared recipient IDs from the campaign tool.

    ``group_id`` is the lowest customer ID in the group. Each customer is linked only to the lowest customer
    ID for each recipient ID, so the edge count grows linearly, not quadratically, for widely shared IDs.
    """
    history = Mart.of(spark, source).table("contact_history")
    recipients = pin(
        history.filter(F.isnotnull("customer_id"))
        .select("participant_id", "customer_id")
        .distinct()
    )
    shared_ids = (
        recipients.groupBy("participant_id")
        .agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
        .filter("first < last")
    )
    edges = skew_safe_join(recipients, shared_ids, ["participant_id"], "inner").select(
        "customer_id", "first"
    )
    non_root_members = connected_components(edges).toDF("customer_id", "group_id")
    non_root_counts = non_root_members.groupBy("group_id").count()
    members = (
        recipients.select("customer_id")
        .distinct()
        .join(non_root_members, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    return skew_safe_join(members, non_root_counts, ["group_id"]).select(
        "customer_id", "group_id", (F.zeroifnull("count") + 1).alias("group_size")
    )
