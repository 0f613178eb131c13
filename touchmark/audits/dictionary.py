"""Validate the manually maintained campaign dictionary against the campaigns in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.config import NO_PRODUCT
from touchmark.operators.communications import CAMPAIGN_PRODUCT_KEY, distinct_labels
from touchmark.plans.mart import Mart, Source


def audit_dictionary_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the label status and distinct contact count for each campaign-product pair in use."""
    mart = Mart.of(spark, source)
    campaign_products = (
        mart.named_offers.dropna(subset=CAMPAIGN_PRODUCT_KEY)
        .groupBy(CAMPAIGN_PRODUCT_KEY)
        .agg(F.count_distinct("contact_id").alias("contact_cnt"))
    )
    return with_label_status(campaign_products, mart).drop("label")


def with_label_status(campaign_products: DataFrame, mart: Mart) -> DataFrame:
    """Add ``label_cnt``, ``verdict`` (ok, missing, conflict or invalid) and ``label`` (null unless ok)."""
    labels = (
        distinct_labels(mart.table("campaign_dict"))
        .groupBy(CAMPAIGN_PRODUCT_KEY)
        .agg(
            F.count("crm_prod_nm").alias("label_cnt"),
            F.min("crm_prod_nm").alias("label"),
        )
    )
    label_count = F.zeroifnull("label_cnt")
    label = F.col("label")
    status = (
        F.when(label_count == 0, "missing")
        .when(label_count > 1, "conflict")
        .when(label.isin(*mart.settings.product_names, NO_PRODUCT), "ok")
        .otherwise("invalid")
    )
    return campaign_products.join(labels, CAMPAIGN_PRODUCT_KEY, "left").withColumns(
        {
            "label_cnt": label_count,
            "verdict": status,
            "label": F.when(status == "ok", label),
        }
    )
