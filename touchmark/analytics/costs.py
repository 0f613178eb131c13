"""Campaign costs and return on spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.functions.measures import is_control, sum_amounts, safe_divide, total
from touchmark.operators.communications import attach_campaign_name
from touchmark.operators.joins import skew_safe_join, union_by_name
from touchmark.plans.mart import Mart, Source


def build_price_periods(costs: DataFrame) -> DataFrame:
    """Build a validity interval, ``valid_from`` to ``valid_until``, for each of a channel's ``cost_cents`` values.

    ``valid_until`` is null for the latest price. Incomplete rows and negative prices are dropped.
    If a channel has several prices with the same ``valid_from``, the highest is used.
    """
    valid_prices = costs.dropna(subset=["channel_cd", "valid_from"]).filter(
        "cost_cents >= 0"
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("channel_cd").orderBy("valid_from")
    )
    max_prices = valid_prices.groupBy("channel_cd", "valid_from").agg(
        F.max("cost_cents").alias("cost_cents")
    )
    return max_prices.withColumn("valid_until", next_valid_from)


def get_sends_with_cost(history: DataFrame, costs: DataFrame) -> DataFrame:
    """Return deduplicated non-control sends with the ``cost_cents`` in effect at send time, or null if none applies."""
    sends = (
        history.filter(~is_control())
        .select("contact_id", "channel_cd", "contact_dttm")
        .dropna()
        .distinct()
    )
    price_periods = build_price_periods(costs).withColumnRenamed(
        "channel_cd", "priced_channel"
    )
    join_expr = "channel_cd = priced_channel AND contact_dttm >= valid_from AND (contact_dttm >= valid_until) IS NOT TRUE"
    return sends.join(price_periods, F.expr(join_expr), "left").select(
        "contact_id", "cost_cents"
    )


def campaign_return_on_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each campaign's spend, at send-time prices, with its attributed requests and issued amount.

    Spend includes failed sends and sends on unreported channels. Each send's cost is split equally
    among the campaigns whose offers it contained; a send with none is allocated to a null campaign name.
    """
    mart = Mart.of(spark, source)
    history, offers, campaigns, costs = mart.tables(
        "contact_history", "contact_offers", "campaigns", "channel_costs"
    )
    # The size of each contact's collected set is bounded by the number of campaigns.
    names = (
        attach_campaign_name(offers, campaigns, "inner")
        .groupBy("contact_id")
        .agg(F.collect_set("campaign_nm"))
    )
    sends = skew_safe_join(
        get_sends_with_cost(history, costs),
        names.toDF("contact_id", "names"),
        ["contact_id"],
    ).select(
        F.explode_outer("names").alias("campaign_nm"),
        F.greatest(F.array_size("names"), F.lit(1)).alias("ways"),
        "cost_cents",
    )
    allocated_costs = sends.groupBy("campaign_nm", "ways").agg(
        F.count("*").alias("sends"),
        F.count_if(F.isnull("cost_cents")).alias("unpriced"),
        (
            F.sum(F.col("cost_cents").cast("decimal(20,0)")).cast("double")
            / F.col("ways")
            / 100
        ).alias("share"),
    )
    # A campaign has one share per value of `ways`. Sort them to make the floating-point sum deterministic.
    spend = F.aggregate(
        F.sort_array(F.collect_list("share")),
        F.lit(0.0),
        lambda acc, share: acc + share,
    )
    attributed = mart.winners.groupBy("campaign_nm").agg(
        F.count("*").alias("requests"), sum_amounts().alias("issue_sum")
    )
    return (
        union_by_name(allocated_costs, attributed)
        .groupBy("campaign_nm")
        .agg(
            total("sends").alias("send_cnt"),
            total("unpriced").alias("unpriced_cnt"),
            spend.alias("spend"),
            total("requests").alias("request_cnt"),
            sum_amounts().alias("issue_sum"),
        )
        .withColumns(
            {
                "cost_per_request": safe_divide("spend", "request_cnt"),
                "money_per_cost": safe_divide("issue_sum", "spend"),
            }
        )
    )
