"""Reach and attribution metrics by campaign and branch. Each request is attributed once, so none is double-counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.days import truncate_to_month
from touchmark.functions.measures import sum_amounts, safe_divide
from touchmark.operators.communications import attach_branch
from touchmark.operators.touches import JOURNEY_KEY
from touchmark.plans.mart import Mart, Source


def campaign_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute reach, attributed requests, issues, issued amount and response rate by campaign, product and channel."""
    group_cols = ["crm_prod_nm", "campaign_nm", "channel_cd"]
    return (
        Mart.of(spark, source)
        .results_by("customer_id", *group_cols)
        .groupBy(group_cols)
        .agg(
            F.sum("touch_cnt").alias("touch_cnt"),
            F.count("*").alias("customer_cnt"),
            F.sum("request_cnt").alias("request_cnt"),
            F.count_if(F.col("request_cnt") > 0).alias("responder_cnt"),
            F.sum("issue_cnt").alias("issue_cnt"),
            sum_amounts().alias("issue_sum"),
        )
        .withColumn("response_rate", safe_divide("responder_cnt", "customer_cnt"))
    )


def branch_response_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate reach and attributed results by branch and product, with subtotals and a grand total.

    Each customer is assigned only to their lowest non-null branch ID, so totals match across all levels.
    """
    mart = Mart.of(spark, source)
    customer_branches = (
        attach_branch(*mart.tables("client_register", "branch_dict"))
        .groupBy(F.col("gold_customer_id").alias("customer_id"))
        .agg(F.min("branch_id").alias("branch_id"))
    )
    level = F.get(
        F.lit(["branch_product", "branch", "product", "total"]),
        F.grouping_id().cast("int"),
    )
    subtotals = (
        mart.results_by(*JOURNEY_KEY)
        .join(customer_branches, "customer_id", "left")
        .cube("branch_id", "crm_prod_nm")
        .agg(
            F.sum("touch_cnt").alias("touch_cnt"),
            F.count_distinct("customer_id").alias("customer_cnt"),
            F.sum("request_cnt").alias("request_cnt"),
            F.count_distinct(
                F.when(F.col("request_cnt") > 0, F.col("customer_id"))
            ).alias("responder_cnt"),
            sum_amounts().alias("issue_sum"),
            level.alias("level"),
        )
    )
    return subtotals.select("level", *subtotals.columns[:-1])


def best_campaigns_per_month(
    spark: SparkSession, source: Source, places: int = 5
) -> DataFrame:
    """Return the top campaigns by issued amount for each product and contact month.

    ``previous_place`` is the campaign's rank in the previous calendar month, even if outside the top ``places``.
    """
    monthly_totals = (
        Mart.of(spark, source)
        .winners.groupBy(
            "crm_prod_nm",
            truncate_to_month("contact_dttm").alias("month_start"),
            "campaign_nm",
        )
        .agg(F.count("*").alias("request_cnt"), sum_amounts().alias("issue_sum"))
    )
    rank_window = Window.partitionBy("crm_prod_nm", "month_start").orderBy(
        F.desc("issue_sum"), F.desc("request_cnt"), "campaign_nm"
    )
    campaign_window = Window.partitionBy("crm_prod_nm", "campaign_nm").orderBy(
        "month_start"
    )
    ran_last_month = F.lag("month_start").over(campaign_window) == F.add_months(
        "month_start", -1
    )
    return (
        monthly_totals.withColumn("place", F.row_number().over(rank_window))
        .withColumn(
            "previous_place",
            F.when(ran_last_month, F.lag("place").over(campaign_window)),
        )
        .filter(F.col("place") <= places)
        .select(
            "crm_prod_nm",
            "month_start",
            "place",
            "campaign_nm",
            "request_cnt",
            "issue_sum",
            "previous_place",
        )
    )
