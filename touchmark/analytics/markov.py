"""Attribution by removal effects in a Markov chain of campaigns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.tasks import runs_in_tasks
from touchmark.operators.joins import skew_safe_join, union_by_name
from touchmark.operators.timeline import max_before
from touchmark.operators.touches import JOURNEY_KEY
from touchmark.plans.mart import Mart, Source
from touchmark.scratch import pin


def markov_campaign_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute conversions to campaigns based on the effect of removing each one from customer journeys.

    A journey is one customer's campaigns for one product, in time order, up to the first request.
    ``removal_effect`` is the share of conversions that would be lost without the campaign, and
    ``credit`` allocates the product's conversions in proportion to it.

    Spark first aggregates journeys into transition counts. Each task then solves a chain with one
    state per campaign name, so its size does not depend on the number of contacts.
    """
    schema = (
        "crm_prod_nm string, campaign_nm string, removal_effect double, credit double"
    )
    return (
        _count_transitions(Mart.of(spark, source))
        .groupBy("crm_prod_nm")
        .applyInPandas(removal_effects, schema)
    )


def _count_transitions(mart: Mart) -> DataFrame:
    """Count transitions per product from ``origin`` (null for the start state) to ``target`` (null for conversion)."""
    steps = pin(
        mart.touches.select(
            *JOURNEY_KEY, F.col("contact_dttm").alias("time"), "campaign_nm"
        ).dropna()
    )
    journey_starts = steps.groupBy(JOURNEY_KEY).agg(F.min("time").alias("start"))
    conversions = (
        skew_safe_join(mart.requests, journey_starts, JOURNEY_KEY, "inner")
        .where("request_dt >= start")
        .groupBy(JOURNEY_KEY)
        .agg(F.min("request_dt").alias("converted"))
    )
    eligible_steps = skew_safe_join(steps, conversions, JOURNEY_KEY).where(
        "converted IS NULL OR time <= converted"
    )
    events = union_by_name(
        eligible_steps.selectExpr(
            *JOURNEY_KEY, "time", "false AS is_end", "campaign_nm"
        ),
        conversions.selectExpr(*JOURNEY_KEY, "converted AS time", "true AS is_end"),
    )
    order_cols = ["time", "is_end", "campaign_nm"]
    journeys = max_before(
        events.distinct().withColumn("step", F.struct(order_cols)),
        JOURNEY_KEY,
        order_cols,
        "step",
    )
    return journeys.groupBy(
        "crm_prod_nm",
        F.col("step_before.campaign_nm").alias("origin"),
        F.col("campaign_nm").alias("target"),
    ).count()


@runs_in_tasks
def removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """Compute each campaign's removal effect and credit from one product's transition counts.

    Removing a campaign loses the journeys that reach it and then convert. Both probabilities are
    derived from the chain's fundamental matrix, so a single inversion covers all campaigns.
    """
    campaigns = pd.Index(sorted(moves["target"].dropna().unique()))
    # get_indexer maps null to -1, so the last row is the start state and the last column is conversion.
    counts = np.zeros((len(campaigns) + 1,) * 2)
    counts[
        campaigns.get_indexer(moves["origin"]), campaigns.get_indexer(moves["target"])
    ] = moves["count"]
    conversions = counts[:, -1].copy()
    counts[:, -1] = 0
    # Every visit has exactly one outgoing transition, so drop-offs do not need to be counted explicitly.
    visits = np.append(counts.sum(axis=0)[:-1], counts[-1].sum())

    effects = credits = np.full(len(campaigns), np.nan)
    if conversions.any():
        fundamental = np.linalg.inv(np.eye(len(visits)) - counts / visits[:, None])
        p_convert = np.where(
            _find_states_reaching_goals(counts, conversions > 0),
            fundamental @ (conversions / visits),
            0,
        )
        p_reach = fundamental[-1] / fundamental.diagonal()
        effects = np.clip(p_reach * p_convert / p_convert[-1], 0, 1)[:-1]
        credits = conversions.sum() * effects / effects.sum()
    return pd.DataFrame(
        {
            "crm_prod_nm": moves["crm_prod_nm"][0],
            "campaign_nm": campaigns,
            "removal_effect": effects,
            "credit": credits,
        }
    )


def _find_states_reaching_goals(
    counts: np.ndarray, goal_mask: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the states from which a goal state is reachable."""
    while True:
        expanded_mask = goal_mask | (counts @ goal_mask > 0)
        if (expanded_mask == goal_mask).all():
            return goal_mask
        goal_mask = expanded_mask
