"""Refresh the stored responses for a single product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchmark.errors import ResumeError
from touchmark.plans.mart import Mart, Source
from touchmark.plans.report import build_outbound_responses, build_responses_from_stored
from touchmark.plans.stages import Stage, read_stage
from touchmark.sources.store import open_store


def replace_product_responses(
    spark: SparkSession, source: Source, output: str, product: str
) -> DataFrame:
    """Recompute one product's responses, e.g. after late-arriving requests, and read back the full table.

    Attribution is independent per product, so the other products' partitions remain valid and are not rewritten.
    If the run stored its communications, they are reused so that the product keeps that run's labels.
    """
    mart = Mart.of(spark, source)
    store = open_store(spark, output)
    product_mart = Mart.of(spark, mart, mart.settings.for_product(product))
    if store.committed_at(Stage.RESPONSES.table) is None:
        raise FileNotFoundError(f"There is no finished responses table in {store.root}")
    if store.finished_at(Stage.COMMUNICATIONS.table):
        responses = build_responses_from_stored(
            read_stage(store, Stage.COMMUNICATIONS), product_mart
        )
    elif store.files.exists(Stage.COMMUNICATIONS.table):
        raise ResumeError(f"The communications in {store.root} are unfinished")
    else:
        responses = build_outbound_responses(product_mart)
    return store.replace_partition(
        Stage.RESPONSES.table, responses, "crm_prod_nm", product
    )
