"""Customer reactions to offers and subsequent conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.measures import equals, sum_amounts
from touchmark.operators.attribution import last_touch_order
from touchmark.operators.ordering import top_row_per_key
from touchmark.operators.touches import JOURNEY_KEY
from touchmark.plans.mart import Mart, Source

# In priority order: if a customer has conflicting reactions to an offer, the first one listed takes precedence.
REACTIONS = ["agree", "decline", "think", "delay", "sounded"]
UNDECIDED_REACTIONS = ["think", "delay"]

_REACTION_KEY = ["offer_id", "customer_id"]


def resolve_reactions(reactions: DataFrame) -> DataFrame:
    """Return the highest-priority ``reaction`` per offer and customer, or null if no reaction flag is set."""
    reaction_exprs = (
        F.when(F.bool_or(equals(f"{reaction}_resp", 1)), reaction)
        for reaction in REACTIONS
    )
    grouped = reactions.groupBy(
        "offer_id", F.col("gold_customer_id").alias("customer_id")
    )
    return grouped.agg(F.coalesce(*reaction_exprs).alias("reaction"))


def reaction_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the funnel from offer to attributed request to issue, by product and reaction."""
    mart = Mart.of(spark, source)
    return (
        mart.results_by(*_REACTION_KEY, "crm_prod_nm")
        .join(
            resolve_reactions(mart.table("customer_reactions")), _REACTION_KEY, "left"
        )
        .groupBy("crm_prod_nm", F.coalesce("reaction", F.lit("none")).alias("reaction"))
        .agg(
            F.count("*").alias("offer_cnt"),
            F.count_if(F.col("request_cnt") > 0).alias("requested_cnt"),
            F.count_if(F.col("issue_cnt") > 0).alias("issued_cnt"),
            sum_amounts().alias("issue_sum"),
        )
    )


def follow_up_call_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers who were undecided about their latest offer for a product and have not requested it since."""
    mart = Mart.of(spark, source)
    columns = ["crm_prod_nm", "customer_id", "contact_id", "offer_id", "contact_dttm"]
    sent_touches = mart.touches.filter(
        "contact_dttm IS NOT NULL AND NOT is_control"
    ).select(*columns, "window_start")
    undecided = resolve_reactions(mart.table("customer_reactions")).filter(
        F.col("reaction").isin(UNDECIDED_REACTIONS)
    )
    last_requests = mart.requests.groupBy(JOURNEY_KEY).agg(
        F.max("request_dt").alias("last_request_dt")
    )
    return (
        top_row_per_key(sent_touches, JOURNEY_KEY, last_touch_order())
        .join(last_requests, JOURNEY_KEY, "left")
        .filter("last_request_dt IS NULL OR last_request_dt < window_start")
        .join(undecided, _REACTION_KEY)
        .select(*columns, "reaction")
    )
