"""The six report stages and their output tables.

The first three are materialized only on request, for inspection or to resume a run from one of them.
Each of their jobs reads the previous stage from the output location, building it first if it is
missing or stale.
"""

from __future__ import annotations

import json
from enum import IntEnum

from pyspark.sql import DataFrame, SparkSession

from touchmark.errors import ResumeError
from touchmark.operators import communications as enrich
from touchmark.operators.attribution import RESPONSE_COLUMNS
from touchmark.operators.joins import dictionary_encode
from touchmark.plans.mart import Mart, Source
from touchmark.schemas import result_schema
from touchmark.sources.store import TableStore, open_store


class Stage(IntEnum):
    """The report stages, in execution order."""

    CONTACTS_WITH_BRANCH = 0
    OFFERS_AND_REACTIONS = 1
    OFFER_PRODUCTS = 2
    COMMUNICATIONS = 3
    RESPONSES = 4
    REPORT = 5

    @property
    def table(self) -> str:
        """The name of the stage's output table."""
        return self.name.lower()


# Marks a communications table that was built directly from the sources and depends on no materialized stage.
FROM_SOURCES_MARKER = f"{Stage.COMMUNICATIONS.table}/_FROM_SOURCES"
# Records the flags used to build the communications table.
SWITCHES_FILE = f"{Stage.COMMUNICATIONS.table}/_SWITCHES"

# The source tables that each stage reads in addition to its upstream stages.
STAGE_SOURCES = {
    Stage.CONTACTS_WITH_BRANCH: ["contact_history", "client_register", "branch_dict"],
    Stage.OFFERS_AND_REACTIONS: ["contact_offers", "customer_reactions"],
    Stage.OFFER_PRODUCTS: ["personal_offers", "product_dict"],
    Stage.COMMUNICATIONS: ["campaigns", "campaign_dict", "mobile_offers"],
    Stage.RESPONSES: ["product_requests", "batch_contacts"],
    Stage.REPORT: [],
}


def read_stage(store: TableStore, stage: Stage) -> DataFrame:
    """Read a stage's table. Responses need an explicit schema because an empty partitioned table has no data files."""
    return store.read(
        stage.table,
        result_schema(*RESPONSE_COLUMNS) if stage is Stage.RESPONSES else None,
    )


def require_stages_before(store: TableStore, first_stage: Stage) -> None:
    """Raise ``ResumeError`` unless all upstream stages are complete and were committed in stage order."""
    skip_early_stages = first_stage > Stage.COMMUNICATIONS and store.files.exists(
        FROM_SOURCES_MARKER
    )
    prev_commit_time = 0
    for stage in map(
        Stage, range(Stage.COMMUNICATIONS if skip_early_stages else 0, first_stage)
    ):
        commit_time = store.finished_at(stage.table)
        if commit_time is None or commit_time < prev_commit_time:
            status = (
                "out of date"
                if commit_time
                else "unfinished" if store.files.exists(stage.table) else "missing"
            )
            raise ResumeError(
                f"Cannot start with stage {first_stage}: stage {stage} ({store.path(stage.table)}) is {status}"
            )
        prev_commit_time = commit_time


def require_same_switches(store: TableStore, flags: dict[str, bool]) -> None:
    """Raise ``ResumeError`` if the communications table was built with different flags."""
    stored_flags = json.loads(store.files.read_note(SWITCHES_FILE) or "{}")
    if mismatches := [
        f"{name}={value}"
        for name, value in stored_flags.items()
        if flags[name] != value
    ]:
        raise ResumeError(
            f"The communications in {store.root} were built with {', '.join(mismatches)}"
        )


def stage_contacts_with_branch(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    contacts: DataFrame | None = None,
) -> DataFrame:
    """Write the contacts of registered customers on the configured channels, enriched with their branch.

    ``contacts`` overrides the contact history table, for example to report on one region's extract.
    """
    mart = Mart.of(spark, source)
    if contacts is not None:
        mart = mart.with_tables(contact_history=contacts)
    history, register, branches = mart.tables(
        "contact_history", "client_register", "branch_dict"
    )
    encoded_df, decode = dictionary_encode(
        enrich.filter_channels(history, mart.settings.channels),
        enrich.DESCRIPTIVE_COLUMN_GROUPS,
    )
    stage_df = (
        enrich.join_register(encoded_df, register)
        .transform(decode)
        .transform(enrich.attach_branch, branches)
        .select(enrich.BRANCH_STAGE_COLUMNS)
    )
    return open_store(spark, output).replace(Stage.CONTACTS_WITH_BRANCH.table, stage_df)


def stage_offers_and_reactions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the previous stage's contacts joined to their offers and customer reactions."""
    mart = Mart.of(spark, source)
    store = open_store(spark, output)
    contact_offers, reactions = mart.tables("contact_offers", "customer_reactions")
    contacts, decode = dictionary_encode(
        _read_or_build(Stage.CONTACTS_WITH_BRANCH, mart, store),
        enrich.DESCRIPTIVE_COLUMN_GROUPS,
    )
    stage_df = (
        enrich.attach_offers(contacts, contact_offers)
        .transform(enrich.attach_reactions, reactions)
        .transform(decode)
        .select(enrich.OFFER_STAGE_COLUMNS)
    )
    return store.replace(Stage.OFFERS_AND_REACTIONS.table, stage_df)


def stage_offer_products(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the previous stage's offers enriched with product code and product name."""
    mart = Mart.of(spark, source)
    store = open_store(spark, output)
    personal_offers, products = mart.tables("personal_offers", "product_dict")
    offers, decode = dictionary_encode(
        _read_or_build(Stage.OFFERS_AND_REACTIONS, mart, store),
        enrich.DESCRIPTIVE_COLUMN_GROUPS,
    )
    stage_df = (
        enrich.attach_offer_product(offers, personal_offers)
        .transform(enrich.attach_product_name, products)
        .transform(decode)
        .select(enrich.PRODUCT_STAGE_COLUMNS)
    )
    return store.replace(Stage.OFFER_PRODUCTS.table, stage_df)


EARLY_STAGES = {
    Stage.CONTACTS_WITH_BRANCH: stage_contacts_with_branch,
    Stage.OFFERS_AND_REACTIONS: stage_offers_and_reactions,
    Stage.OFFER_PRODUCTS: stage_offer_products,
}


def _read_or_build(stage: Stage, mart: Mart, store: TableStore) -> DataFrame:
    upstream_stages = [
        upstream
        for upstream in Stage
        if upstream < stage and store.files.exists(upstream.table)
    ]
    commit_times = [store.finished_at(s.table) for s in [*upstream_stages, stage]]
    if None in commit_times or commit_times != sorted(commit_times):
        return EARLY_STAGES[stage](store.spark, mart, store.root)
    return read_stage(store, stage)
