"""Fill missing labels in the manually maintained campaign dictionary using the naming rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchmark.operators.dictionary import (
    classify,
    fill_missing_labels,
    override_labels,
)
from touchmark.plans.mart import Mart, Source
from touchmark.sources.store import open_store

MERGED_TABLE = "merged_dictionary"
PREVIOUS_TABLE = "dictionary_before_merge"


def merge_campaign_dictionary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fill missing labels in the manual dictionary from the naming rules, without overwriting existing ones.

    Every run reloads the manual dictionary, whose labels take precedence over those from earlier runs. The
    previous result is backed up first, so it can be compared with the new one and survives an interrupted write.
    """
    mart = Mart.of(spark, source)
    store = open_store(spark, output)
    labels = mart.table("campaign_dict")
    if store.finished_at(MERGED_TABLE):
        labels = override_labels(
            store.replace(PREVIOUS_TABLE, store.read(MERGED_TABLE)), labels
        )
    elif store.finished_at(PREVIOUS_TABLE):
        labels = override_labels(store.read(PREVIOUS_TABLE), labels)
    else:
        labels = store.replace(PREVIOUS_TABLE, labels)
    return store.replace(
        MERGED_TABLE,
        fill_missing_labels(
            labels, classify(mart.campaign_pairs, mart.settings.naming_rules)
        ),
    )
