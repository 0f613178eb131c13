"""Control group sampling and campaign uplift measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.measures import safe_divide
from touchmark.operators.ordering import number_rows_per_key
from touchmark.plans.mart import Mart, Source


def control_group_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each campaign's uplift: the treatment response rate minus the control response rate.

    A customer who was ever held out of a campaign belongs to its control group. ``z_score`` is the
    pooled two-proportion test statistic; an absolute value above about 2 suggests statistical significance.
    """
    is_control = F.col("is_control")
    responded = F.col("responded")
    campaign_counts = (
        Mart.of(spark, source)
        .dated_touches.groupBy("customer_id", "crm_prod_nm", "campaign_nm")
        .agg(
            F.bool_or(is_control).alias("is_control"),
            F.bool_or(responded).alias("responded"),
        )
        .groupBy("crm_prod_nm", "campaign_nm")
        .agg(
            F.count_if(~is_control).alias("treated_cnt"),
            F.count_if(is_control).alias("control_cnt"),
            F.count_if(~is_control & responded).alias("treated_responders"),
            F.count_if(is_control & responded).alias("control_responders"),
        )
    )
    uplift = safe_divide("treated_responders", "treated_cnt") - safe_divide(
        "control_responders", "control_cnt"
    )
    p_pooled = F.expr(
        "(treated_responders + control_responders) / (treated_cnt + control_cnt)"
    )
    variance = (
        p_pooled
        * (1 - p_pooled)
        * (safe_divide(F.lit(1), "treated_cnt") + safe_divide(F.lit(1), "control_cnt"))
    )
    return campaign_counts.withColumns(
        {"uplift": uplift, "z_score": safe_divide(uplift, F.sqrt(variance))}
    )


def draw_control_group(
    spark: SparkSession, source: Source, percent: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ``percent`` of each campaign's audience, rounded up, as the control group for its next wave.

    Selects the customers with the lowest hash of seed, campaign and customer ID, so the sample is
    deterministic and independent across campaigns. Change ``seed`` to get a different sample.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie from 0 to 100, got {percent}")
    audiences = (
        Mart.of(spark, source)
        .campaign_contacts.select("campaign_cd", "customer_id")
        .distinct()
    )
    hashed_audiences = audiences.withColumn(
        "ticket", F.xxhash64(F.lit(seed), "campaign_cd", "customer_id")
    )
    in_control = (F.col("position") - 1) * 100 < F.col("group_size") * percent
    return number_rows_per_key(
        hashed_audiences, ["campaign_cd"], ["ticket", "customer_id"]
    ).select(
        "campaign_cd",
        "customer_id",
        F.col("group_size").alias("audience_cnt"),
        in_control.alias("in_control"),
    )
