"""Jobs that build the campaign response report from the source tables.

Each job writes its tables to ``output``, overwriting those of a previous run, and returns the last
table read back from storage. ``output`` is a directory or ``catalog:<database>``; if omitted, the job
uses a new directory under the shared scratch directory.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.config import MOBILE_CHANNEL, Settings
from touchmark.operators import communications as enrich
from touchmark.operators.attribution import responses
from touchmark.operators.dictionary import classify
from touchmark.operators.joins import build_name_codec
from touchmark.operators.report import attach_measures
from touchmark.operators.requests import require_mapped_columns
from touchmark.operators.touches import TOUCH_KEY, touches_with_counts
from touchmark.plans.mart import Mart, Source
from touchmark.plans.stages import (
    EARLY_STAGES,
    FROM_SOURCES_MARKER,
    STAGE_SOURCES,
    SWITCHES_FILE,
    Stage,
    read_stage,
    require_same_switches,
    require_stages_before,
)
from touchmark.scratch import pin
from touchmark.sources.store import TableStore, open_store

DICTIONARY_TABLE = "campaign_dictionary"


def campaign_response_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    include_mobile: bool = True,
    rebuild_dictionary: bool = False,
    start_with: int | None = None,
    stop_after: int = Stage.REPORT,
    settings: Settings | None = None,
) -> DataFrame:
    """Build the report of all communications with their attributed requests, issues, amounts and follow-ups.

    Writes the communications, responses and report tables.

    Args:
        spark: The Spark session.
        source: The directory containing the source tables, or a ``Mart``.
        output: The output directory, or ``catalog:<database>`` to write catalog tables.
        include_mobile: Include mobile app offers in the communications.
        rebuild_dictionary: Label campaigns using the naming rules instead of the manually maintained dictionary.
        start_with: Start at this stage, reuse the output of earlier stages, and materialize every stage run.
            To resume an interrupted run, pass the stage at which it stopped and the same flags.
            By default, stages 0 to 3 run as a single plan and only stage 3 is materialized.
        stop_after: Stop after this stage and return its table.
        settings: Overrides the default products, channels, windows and naming rules.

    Raises:
        SourceError: A source table or required column is missing. Nothing has been written.
        ResumeError: A stage before ``start_with`` is missing, incomplete, stale or built with different flags.
    """
    first = Stage(start_with or 0)
    last = Stage(stop_after)
    if last < first:
        raise ValueError(
            f"Cannot stop after stage {last} when starting with stage {first}"
        )
    staged = start_with is not None or last < Stage.COMMUNICATIONS
    run = _ReportRun(
        Mart.of(spark, source, settings),
        open_store(spark, output),
        include_mobile,
        rebuild_dictionary,
        staged,
    )
    require_stages_before(run.store, first)
    if first > Stage.COMMUNICATIONS:
        require_same_switches(run.store, run.switches)
    run.require_sources(first, last)
    for stage in map(Stage, range(first if staged else Stage.COMMUNICATIONS, last + 1)):
        run.build(stage)
    return run.table(last)


def report_with_rebuilt_dictionary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the report for outbound contacts only, labelling campaigns using the naming rules."""
    return campaign_response_report(
        spark, source, output, include_mobile=False, rebuild_dictionary=True
    )


def build_communications(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    include_mobile: bool = True,
) -> DataFrame:
    """Write contacts enriched with branch, offer, reaction, product and campaign, optionally adding mobile offers."""
    last = Stage.COMMUNICATIONS
    return campaign_response_report(
        spark, source, output, include_mobile=include_mobile, stop_after=last
    )


def append_mobile_contacts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append mobile offers to the communications table and return its mobile rows.

    Existing contacts are skipped, so the job is safe to rerun after an interruption. Contact IDs are
    row positions in the full export; use ``StableMobileIds`` for an export that grows over time.

    Raises:
        ValueError: The export has changed and an existing ID now refers to a different offer. Nothing is appended.
    """
    mobile_df = Mart.of(spark, source).mobile_communications
    stored_df = open_store(spark, output).append(
        Stage.COMMUNICATIONS.table, mobile_df, key=["contact_id", "channel_cd"]
    )
    return stored_df.filter(F.col("channel_cd") == MOBILE_CHANNEL).select(
        enrich.COMMUNICATION_COLUMNS
    )


def build_campaign_dictionary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply the naming rules to each (campaign name, product code) pair in use and write the labels."""
    mart = Mart.of(spark, source)
    dictionary = classify(mart.campaign_pairs, mart.settings.naming_rules)
    return open_store(spark, output).replace(DICTIONARY_TABLE, dictionary)


def attribute_responses(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    settings: Settings | None = None,
) -> DataFrame:
    """Write every touch with its attributed requests and the batch follow-ups between touch and request.

    All products are attributed in a single pass; ``settings`` defines them and each channel's response window.
    """
    mart = Mart.of(spark, source, settings)
    return store_responses(build_outbound_responses(mart), open_store(spark, output))


def attribute_mobile_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute responses across outbound and mobile offers, looking up mobile product labels in the dictionary."""
    mart = Mart.of(spark, source)
    labelled_df = enrich.attach_label(
        mart.mobile_communications.drop("crm_prod_nm"), mart.table("campaign_dict")
    )
    communications = mart.for_responses().outbound_communications.unionByName(
        labelled_df
    )
    return _build_responses_from_labelled(communications, mart, with_mobile=True)


def build_responses(
    communications: DataFrame, mart: Mart, with_mobile: bool = False
) -> DataFrame:
    """Build responses by attributing the mart's requests and batch contacts to ``communications``."""
    requests, batches = mart.requests, mart.batches
    # Adjacent rows that differ only in IDs and timestamps compress better, both in the checkpoint and in later shuffles.
    touches = pin(
        touches_with_counts(communications, mart.settings).sortWithinPartitions(
            TOUCH_KEY
        )
    )
    return responses(touches, requests, batches, with_mobile)


def build_responses_from_stored(communications: DataFrame, mart: Mart) -> DataFrame:
    """Run ``build_responses`` on a stored table, encoding its campaign names first to keep them out of shuffles."""
    encode, decode = build_name_codec(
        communications.select("campaign_nm"), communications
    )
    return decode(build_responses(encode(communications), mart))


def build_outbound_responses(mart: Mart) -> DataFrame:
    """Run ``build_responses`` on the mart's outbound communications."""
    return _build_responses_from_labelled(
        mart.for_responses().outbound_communications, mart
    )


def _build_responses_from_labelled(
    communications: DataFrame, mart: Mart, with_mobile: bool = False
) -> DataFrame:
    """Build responses, encoding campaign names using the mart's campaign dictionary.

    The labels came from that dictionary, so it contains the campaign name of every touch.
    """
    encode, decode = build_name_codec(
        mart.table("campaign_dict").select("campaign_nm"), mart.table("contact_history")
    )
    return decode(build_responses(encode(communications), mart, with_mobile))


def store_responses(rows: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the responses table, partitioning by product so that each can be overwritten independently."""
    return store.replace(Stage.RESPONSES.table, rows, partition_by="crm_prod_nm")


@dataclass
class _ReportRun:
    """State of a single report run: its flags and the stage tables materialized so far."""

    mart: Mart
    store: TableStore
    include_mobile: bool
    rebuild_dictionary: bool
    staged: bool
    stored: dict[Stage, DataFrame] = field(default_factory=dict)

    @property
    def switches(self) -> dict[str, bool]:
        return {
            "include_mobile": self.include_mobile,
            "rebuild_dictionary": self.rebuild_dictionary,
        }

    def require_sources(self, first: Stage, last: Stage) -> None:
        """Validate the sources for these stages, so that an invalid source fails before any table is overwritten."""
        unused = {
            "mobile_offers": not self.include_mobile,
            "campaign_dict": self.rebuild_dictionary,
        }
        stages = [stage for stage in Stage if first <= stage <= last]
        self.mart.tables(
            *(
                name
                for stage in stages
                for name in STAGE_SOURCES[stage]
                if not unused.get(name)
            )
        )
        if Stage.RESPONSES in stages:
            require_mapped_columns(
                self.mart.table("product_requests"), self.mart.settings.products
            )

    def table(self, stage: Stage) -> DataFrame:
        if stage not in self.stored:
            self.stored[stage] = read_stage(self.store, stage)
        return self.stored[stage]

    def build(self, stage: Stage) -> None:
        mart, store = self.mart, self.store
        if stage in EARLY_STAGES:
            stage_df = EARLY_STAGES[stage](store.spark, mart, store.root)
        elif stage is Stage.COMMUNICATIONS:
            stage_df = self._store_communications()
        elif stage is Stage.RESPONSES:
            stage_df = store_responses(
                build_responses_from_stored(self.table(Stage.COMMUNICATIONS), mart),
                store,
            )
        else:
            report_df = attach_measures(
                self.table(Stage.COMMUNICATIONS), self.table(Stage.RESPONSES)
            )
            stage_df = store.replace(stage.table, report_df)
        self.stored[stage] = stage_df

    def _store_communications(self) -> DataFrame:
        """Write outbound and mobile rows together, so that a committed table is never missing the mobile rows."""
        outbound_df = self._outbound()
        communications = (
            outbound_df.unionByName(self.mart.mobile_communications)
            if self.include_mobile
            else outbound_df
        )
        stored_df = self.store.replace(Stage.COMMUNICATIONS.table, communications)
        self.store.files.write_note(SWITCHES_FILE, json.dumps(self.switches))
        if not self.staged:
            self.store.files.write_note(FROM_SOURCES_MARKER)
        return stored_df

    def _outbound(self) -> DataFrame:
        if self.rebuild_dictionary:
            dictionary = build_campaign_dictionary(
                self.store.spark, self.mart, self.store.root
            )
        else:
            dictionary = self.mart.table("campaign_dict")
        if not self.staged:
            return self.mart.with_tables(
                campaign_dict=dictionary
            ).outbound_communications
        with_campaign_df = enrich.attach_campaign_name(
            self.table(Stage.OFFER_PRODUCTS), self.mart.table("campaigns")
        )
        return enrich.attach_label(with_campaign_df, dictionary).select(
            enrich.COMMUNICATION_COLUMNS
        )
