"""Recommend the product that a customer is most likely to request next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.days import timestamp_literal
from touchmark.functions.measures import to_bit_flag, greatest_of, safe_divide
from touchmark.models import HOLDOUT_START
from touchmark.plans.mart import Mart, Source
from touchmark.scratch import pin


def next_best_product(
    spark: SparkSession, source: Source, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Recommend the top-scoring unowned product to each customer who owns some, but not all, products.

    A product is owned if it was requested before ``holdout_start``. A candidate's score is the sum, over
    the customer's products, of the share of their owners who also own the candidate. ``has_new`` and
    ``hit`` evaluate the recommendation against the products first requested in the holdout period.
    """
    mart = Mart.of(spark, source)
    products = mart.settings.product_names
    product_bit = to_bit_flag("crm_prod_nm", products)
    is_training = F.col("request_dt") < timestamp_literal(holdout_start)
    customers = pin(
        mart.requests.dropna(subset=["customer_id", "request_dt"])
        .groupBy("customer_id")
        .agg(
            F.bit_or(F.when(is_training, product_bit)).alias("owned"),
            F.bit_or(product_bit).alias("ever"),
        )
        .dropna()
    )
    ownership_flags = [
        F.getbit("owned", F.lit(index)) for index in range(len(products))
    ]
    co_ownership = _co_ownership(customers, ownership_flags)

    def score_candidate(index: int) -> Column:
        score = sum(
            owned * row[index] for owned, row in zip(ownership_flags, co_ownership)
        )
        return F.when(
            ownership_flags[index] == 0,
            F.struct(score.alias("score"), F.lit(index).alias("index")),
        )

    new_product_mask = F.col("ever").bitwiseXOR(F.col("owned"))
    return (
        customers.withColumn(
            "best", greatest_of(map(score_candidate, range(len(products))))["index"]
        )
        .filter(F.bit_count("owned") < len(products))
        .select(
            "customer_id",
            F.bit_count("owned").alias("owned_cnt"),
            F.get(F.lit(products), "best").alias("recommended_product"),
            (new_product_mask != 0).alias("has_new"),
            (F.getbit(new_product_mask, "best") == 1).alias("hit"),
        )
    )


def _co_ownership(
    customers: DataFrame, ownership_flags: Sequence[Column]
) -> list[list[float]]:
    """Return a matrix whose entry ``[i][j]`` is the share of product ``i`` owners who also own product ``j``."""
    rows = (
        F.array(
            *(
                F.zeroifnull(safe_divide(F.sum(owns_i * owns_j), F.sum(owns_i)))
                for owns_j in ownership_flags
            )
        )
        for owns_i in ownership_flags
    )
    return customers.agg(F.array(*rows)).first()[0]
