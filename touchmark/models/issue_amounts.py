"""Predict the issued amount of a request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.days import timestamp_literal
from touchmark.functions.measures import safe_divide, deterministic_sum
from touchmark.models import HOLDOUT_START
from touchmark.operators.joins import skew_safe_join
from touchmark.plans.mart import Mart, Source
from touchmark.scratch import pin

# (Grouping keys, prior weight) per effect, from coarse to fine. An effect with that many issues is shrunk by half.
_LEVELS = [
    (["crm_prod_nm"], 0.0),
    (["crm_prod_nm", "product_nm"], 3.0),
    (["customer_id"], 1.5),
]


def issue_amount_model(
    spark: SparkSession, source: Source, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Return the predicted and actual amount of each request issued on or after ``holdout_start``.

    This allows a campaign to be valued before its issue data arrives. The log amount is modelled as the
    sum of product, tariff and customer effects. Each effect is the mean residual of the preceding
    levels, shrunk toward zero for groups with few issues, and zero for groups with none.
    """
    training_target = F.when(
        F.col("issue_dt") < timestamp_literal(holdout_start), F.log("issue_sum")
    )
    issues = pin(
        Mart.of(spark, source)
        .current_requests.filter("issue_dt IS NOT NULL AND issue_sum > 0")
        .select(
            "crm_prod_nm",
            "request_id",
            "product_nm",
            "customer_id",
            "issue_sum",
            training_target.alias("known"),
        )
    )
    global_mean = issues.agg(F.zeroifnull(_shrunk_mean(F.col("known"), 0))).scalar()
    issues = issues.withColumn("fitted", global_mean)
    for keys, prior_weight in _LEVELS:
        effects = issues.groupBy(keys).agg(
            _shrunk_mean(F.col("known") - F.col("fitted"), prior_weight).alias("effect")
        )
        issues = (
            skew_safe_join(issues, effects, keys)
            .withColumn("fitted", F.col("fitted") + F.zeroifnull("effect"))
            .drop("effect")
        )
    return issues.filter(F.isnull("known")).select(
        "crm_prod_nm", "request_id", "issue_sum", F.exp("fitted").alias("predicted_sum")
    )


def _shrunk_mean(value: Column, prior_weight: float) -> Column:
    return safe_divide(deterministic_sum(value), F.count(value) + prior_weight)
