"""Incrementally build communications from incoming contacts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from touchmark.maintenance.ledger import Ledger
from touchmark.maintenance.tables import AppendOnlyLog
from touchmark.operators.communications import COMMUNICATION_COLUMNS
from touchmark.schemas import result_schema


class LiveCommunications(Ledger):
    """Append-only communications, built from each load's contacts with the batch job's transformations.

    As in the batch job, duplicate rows are enriched without deduplication. Replaying a load is a no-op.
    """

    name = "live_communications"
    inputs = ("contact_history",)

    @cached_property
    def table(self) -> AppendOnlyLog:
        return AppendOnlyLog(
            self.store,
            self.name,
            result_schema(*COMMUNICATION_COLUMNS),
            self.layout.period("contact_dttm"),
        )

    def _apply(self, load_id: int, contacts: DataFrame) -> None:
        self.table.write(
            load_id,
            self.mart.for_load(contacts, with_reactions=True).outbound_communications,
        )
