"""Distribution estimates for issued amounts, which are too skewed for means and normal confidence intervals."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.tasks import runs_in_tasks
from touchmark.operators.joins import skew_safe_join
from touchmark.operators.ordering import number_rows_per_key
from touchmark.plans.mart import Mart, Source
from touchmark.scratch import pin

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_GROUP_COLUMNS = ["crm_prod_nm", "channel_cd"]


def approx_issue_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the raw amounts per request feed. Each result is a value observed in that feed."""
    quantiles = F.percentile_approx(
        "issue_sum", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        Mart.of(spark, source)
        .table("product_requests")
        .where(F.abs("issue_sum") < float("inf"))
        .groupBy("feed")
        .agg(
            F.count("*").alias("value_cnt"),
            F.map_from_arrays(F.lit(list(percents)), quantiles).alias("quantiles"),
        )
        .select("feed", "value_cnt", F.explode("quantiles").alias("pct", "amount"))
        .select("feed", "pct", "value_cnt", "amount")
    )


def bootstrap_amount_intervals(
    spark: SparkSession, source: Source, resamples: int = 2000, block_size: int = 50_000
) -> DataFrame:
    """Compute the mean attributed amount per targeted customer by product and channel, with a 95% bootstrap interval.

    Every group uses the standard bootstrap, regardless of size. Its paying customers are split into blocks
    of ``block_size``, each resample's draws are allocated to the blocks multinomially, and one task per
    block does the sampling. ``block_size`` therefore only controls the task size.
    """
    results_df = Mart.of(spark, source).results_by("customer_id", *_GROUP_COLUMNS)
    customers_df = pin(
        results_df.select(*_GROUP_COLUMNS, F.zeroifnull("issue_sum").alias("amount"))
    )
    groups_df = customers_df.groupBy(_GROUP_COLUMNS).agg(
        F.count("*").alias("customer_cnt"), F.sum("amount").alias("total")
    )
    paying_df = number_rows_per_key(
        customers_df.where("amount != 0"), _GROUP_COLUMNS, ["amount"]
    )
    # Convert amounts to whole cents, which sum exactly as doubles, so the result is independent of row order.
    bounds_df = (
        skew_safe_join(paying_df, groups_df, _GROUP_COLUMNS, "inner")
        .withColumns(
            {
                "block": F.expr(f"(position - 1) div {block_size}"),
                "cents": F.expr("double(amount * 100)"),
            }
        )
        .groupBy(*_GROUP_COLUMNS, "customer_cnt", "group_size", "block")
        .applyInPandas(
            lambda key, rows: resample_totals(key, rows, resamples, block_size),
            "crm_prod_nm string, channel_cd string, resample int, cents double",
        )
        .groupBy(*_GROUP_COLUMNS, "resample")
        .agg(F.sum(F.col("cents").cast("decimal(38,0)")).alias("cents"))
        .groupBy(_GROUP_COLUMNS)
        .agg(
            F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY cents)").alias("low"),
            F.expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY cents)").alias(
                "high"
            ),
        )
    )
    totals = {
        "mean_sum": (F.col("total") * 100).cast("double"),
        "low_sum": F.col("low"),
        "high_sum": F.col("high"),
    }
    means = (
        F.zeroifnull(cents) / F.col("customer_cnt") / 100 for cents in totals.values()
    )
    intervals_df = groups_df.join(bounds_df, _GROUP_COLUMNS, "left").select(
        *_GROUP_COLUMNS, "customer_cnt", *means
    )
    return intervals_df.toDF(*_GROUP_COLUMNS, "customer_cnt", *totals)


@runs_in_tasks
def resample_totals(
    key: tuple, rows: pd.DataFrame, resamples: int, block_size: int
) -> pd.DataFrame:
    """Compute the partial sum that one block of paying customers contributes to each resample of its group."""
    product, channel, num_customers, num_paying, block_index = key
    seed = zlib.crc32(f"{product}/{channel}".encode())
    rng = np.random.default_rng([seed, block_index, block_index + 1])
    cents = np.sort(rows["cents"].to_numpy())
    draws = count_draws_in_block(
        seed, num_customers, num_paying, block_index, block_size, resamples
    )
    totals = [rng.choice(cents, count).sum() for count in draws]
    return pd.DataFrame(
        {
            "crm_prod_nm": product,
            "channel_cd": channel,
            "resample": range(resamples),
            "cents": totals,
        }
    )


def count_draws_in_block(
    seed: int,
    num_customers: int,
    num_paying: int,
    block_index: int,
    block_size: int,
    resamples: int,
) -> np.ndarray:
    """Count how many of each resample's ``num_customers`` draws fall in the given block of paying customers.

    The block range is bisected repeatedly, with the draws split binomially between the halves. Each split
    is seeded by its block range, so all tasks compute the same split without coordination.
    """
    draws = np.random.default_rng(seed).binomial(
        num_customers, num_paying / num_customers, resamples
    )
    low, high = 0, -(-num_paying // block_size)
    while high - low > 1:
        mid = (low + high) // 2
        left_prob = (
            (mid - low)
            * block_size
            / (min(high * block_size, num_paying) - low * block_size)
        )
        left_draws = np.random.default_rng([seed, low, high]).binomial(draws, left_prob)
        draws, low, high = (
            (left_draws, low, mid)
            if block_index < mid
            else (draws - left_draws, mid, high)
        )
    return draws
