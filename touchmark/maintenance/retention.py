"""Erase customers whose retention period has expired from the stored tables of a report run.

A table cannot be overwritten while it is being read, so retained rows are first written to a staging directory.
A journal records the pending swap until the table is fully rewritten, and the next erasure starts by completing
any interrupted swap. The staging directory never contains erased rows and is truncated afterwards.
"""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.errors import ResumeError
from touchmark.functions.days import timestamp_literal
from touchmark.operators.joins import materialize_keys, union_by_name, split_by
from touchmark.operators.mobile import parse_export
from touchmark.plans.mart import Mart, Source
from touchmark.plans.report import store_responses
from touchmark.plans.stages import FROM_SOURCES_MARKER, SWITCHES_FILE, Stage, read_stage
from touchmark.schemas import COUNT, TOTAL
from touchmark.scratch import pin
from touchmark.sources.store import TableStore, open_store

_BESIDE, _JOURNAL = "_erasure", "journal.json"


def erase_expired_customers(
    spark: SparkSession, source: Source, output: str, retention_date: str
) -> DataFrame:
    """Erase customers last active before ``retention_date`` from the run in ``output`` and return an audit summary.

    Customers with no dated activity and rows with no customer are retained. Retained rows are unchanged: ids are
    not renumbered and attribution is not recomputed. The sources are not modified, and the run remains resumable.

    Returns one row per stage with ``erased_rows``, ``erased_customers`` and ``erased_sum``, plus
    ``kept_rows`` and ``kept_sum`` read back from the table. Stages that the run did not store report zero rows.
    An interrupted erasure can be retried, in which case the summary covers both attempts.

    Raises:
        FileNotFoundError: ``output`` contains no report stages.
        ResumeError: The report run left a stage incomplete. Resume it first.
    """
    activity = last_activity(Mart.of(spark, source))
    expired = materialize_keys(
        activity.filter(
            F.col("last_active") < timestamp_literal(retention_date)
        ).select("customer_id")
    )
    store = open_store(spark, output)
    erased = _ErasureRun(store).run(expired)
    return pin(
        union_by_name(
            *(
                _summarize_erasure(store, stage, erased.get(stage.table))
                for stage in Stage
            )
        )
    )


def last_activity(mart: Mart) -> DataFrame:
    """Return ``last_active`` per ``customer_id``: the latest contact, follow-up, offer, request or issuance time."""
    contacts, batches, export = mart.tables(
        "contact_history", "batch_contacts", "mobile_offers"
    )
    event_dfs = (
        contacts.select("customer_id", "contact_dttm"),
        batches.select("customer_id", "contact_dt"),
        parse_export(export).select("gold_customer_id", "creation_dt"),
        mart.requests.select("customer_id", F.greatest("request_dt", "issue_dt")),
    )
    events = union_by_name(
        *(df.toDF("customer_id", "time") for df in event_dfs)
    ).dropna()
    return events.groupBy("customer_id").agg(F.max("time").alias("last_active"))


class _ErasureRun:
    """A recoverable erasure, tracked in a journal with one entry per stored table, oldest first.

    Tables are refreshed in that order because resuming a report run validates it. Each entry holds the
    ``erased`` row count, customer count and amount. During a swap it also holds the commit time of the table
    being replaced (``replacing``) and the metadata files that the run wrote in its directory (``notes``).
    """

    def __init__(self, store: TableStore) -> None:
        self._store = store
        self._beside = TableStore(store.spark, store.path(_BESIDE))
        self._journal: dict[str, dict] = json.loads(
            self._beside.files.read_note(_JOURNAL) or "{}"
        )

    def run(self, expired: DataFrame | None) -> dict[str, list]:
        for table, entry in self._journal.items():
            if "replacing" in entry:
                self._swap(Stage[table.upper()])
        for stage in self._stored_stages():
            self._erase(stage, expired)
        self._beside.files.write_note(_JOURNAL)
        return {table: entry["erased"] for table, entry in self._journal.items()}

    def _stored_stages(self) -> list[Stage]:
        store = self._store
        finished_at = {
            stage.table: store.finished_at(stage.table)
            for stage in Stage
            if store.files.exists(stage.table)
        }
        if not finished_at:
            raise FileNotFoundError(f"There is no stage of a report in {store.root}")
        if unfinished := [table for table, time in finished_at.items() if time is None]:
            raise ResumeError(
                f"Cannot erase from {store.path(unfinished[0])}, as it is unfinished"
            )
        for table in sorted(finished_at, key=finished_at.get):
            self._journal.setdefault(table, {"erased": [0, 0, None]})
        self._save()
        return [Stage[table.upper()] for table in self._journal if table in finished_at]

    def _erase(self, stage: Stage, expired: DataFrame | None) -> None:
        store = self._store
        entry = self._journal[stage.table]
        table = read_stage(self._store, stage)
        to_erase, retained = (
            (table.limit(0), table) if expired is None else split_by(table, expired)
        )
        n_rows, n_customers, amount = to_erase.agg(
            F.count("*"), F.count_distinct("customer_id"), _total_issue_sum(table)
        ).first()
        if n_rows:
            self._beside.replace(stage.table, retained)
            prev_rows, prev_customers, prev_amount = entry["erased"]
            amount = (
                prev_amount
                if amount is None
                else str(amount + Decimal(prev_amount or 0))
            )
            metadata_paths = (
                path
                for path in (SWITCHES_FILE, FROM_SOURCES_MARKER)
                if path.startswith(f"{stage.table}/")
            )
            entry["erased"] = [prev_rows + n_rows, prev_customers + n_customers, amount]
            entry["notes"] = {
                path: store.files.read_note(path)
                for path in metadata_paths
                if store.files.exists(path)
            }
            entry["replacing"] = store.committed_at(stage.table)
            self._save()
            self._swap(stage)
        else:
            store.mark_current(stage.table)
        if self._beside.files.exists(stage.table):
            self._beside.replace(stage.table, read_stage(store, stage).limit(0))

    def _swap(self, stage: Stage) -> None:
        """Overwrite the table with the staged rows, unless a write to it has committed since they were staged."""
        store = self._store
        entry = self._journal[stage.table]
        if store.committed_at(stage.table) in (None, entry["replacing"]):
            retained = self._beside.read(stage.table)
            if stage is Stage.RESPONSES:
                store_responses(retained, store)
            else:
                store.replace(stage.table, retained)
        for path, text in entry["notes"].items():
            if not store.files.exists(path):
                store.files.write_note(path, text)
        del entry["replacing"], entry["notes"]
        self._save()

    def _save(self) -> None:
        """Persist the journal. It changes only while all tables are complete, so losing it in a crash loses no rows."""
        self._beside.files.write_note(_JOURNAL, json.dumps(self._journal))


def _summarize_erasure(
    store: TableStore, stage: Stage, erased: list | None
) -> DataFrame:
    table = read_stage(store, stage) if erased else store.spark.range(0)
    n_rows, n_customers, amount = erased or (0, 0, None)
    return table.agg(
        F.lit(stage.value).alias("stage"),
        F.lit(n_rows).cast(COUNT).alias("erased_rows"),
        F.lit(n_customers).cast(COUNT).alias("erased_customers"),
        F.lit(amount).cast(TOTAL).alias("erased_sum"),
        F.count("*").alias("kept_rows"),
        _total_issue_sum(table).alias("kept_sum"),
    )


def _total_issue_sum(table: DataFrame) -> Column:
    return (F.sum("issue_sum") if "issue_sum" in table.columns else F.lit(None)).cast(
        TOTAL
    )
