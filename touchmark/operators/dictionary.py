"""The campaign dictionary, which maps a campaign name and product code to a product label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.config import NamingRule
from touchmark.functions.naming import infer_product_label
from touchmark.operators.communications import CAMPAIGN_PRODUCT_KEY, distinct_labels


def classify(df: DataFrame, rules: Sequence[NamingRule]) -> DataFrame:
    """Add ``crm_prod_nm``, the product label inferred from the naming rules."""
    return df.withColumn("crm_prod_nm", infer_product_label(rules))


def override_labels(previous_labels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the entries of ``dictionary``, plus those of ``previous_labels`` for keys it does not label."""
    entries = distinct_labels(dictionary)
    return entries.unionByName(
        distinct_labels(previous_labels).join(
            entries.dropna(), CAMPAIGN_PRODUCT_KEY, "left_anti"
        )
    )


def fill_missing_labels(dictionary: DataFrame, proposed_labels: DataFrame) -> DataFrame:
    """Upsert proposed labels where the dictionary has none, never overwriting manually entered labels.

    ``action`` records whether a row was ``kept``, ``updated`` from a null label, or ``inserted``.
    """
    existing = distinct_labels(dictionary).dropna(subset=CAMPAIGN_PRODUCT_KEY)
    labelled = existing.dropna().withColumn("action", F.lit("kept"))
    label_counts = existing.groupBy(CAMPAIGN_PRODUCT_KEY).agg(
        F.count("crm_prod_nm").alias("label_cnt")
    )
    action = (
        F.when(F.isnull("label_cnt"), "inserted")
        .when(F.isnull("crm_prod_nm"), "kept")
        .otherwise("updated")
    )
    upserts = (
        label_counts.join(proposed_labels.dropna(), CAMPAIGN_PRODUCT_KEY, "full")
        .filter(F.zeroifnull("label_cnt") == 0)
        .select(*CAMPAIGN_PRODUCT_KEY, "crm_prod_nm", action.alias("action"))
    )
    return labelled.unionByName(upserts)
