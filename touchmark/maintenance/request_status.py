"""Upsert the current status of each request as product issuances and redelivered records arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.maintenance.ledger import Ledger
from touchmark.maintenance.tables import AppendOnlyLog, ChangelogTable
from touchmark.operators.requests import (
    PUBLISHED_COLUMNS,
    REQUEST_KEY,
    to_published,
    current_requests,
    from_published,
    normalize,
)
from touchmark.schemas import result_schema
from touchmark.session import run_concurrently

_SCHEMA = result_schema(*PUBLISHED_COLUMNS)


class RequestStatus(Ledger):
    """One row per request, keeping the most advanced status regardless of load order."""

    name = "request_status"
    inputs = ("product_requests",)

    @cached_property
    def table(self) -> ChangelogTable:
        return ChangelogTable(
            self.store, self.name, _SCHEMA, self.layout.id_range("request_id")
        )

    @cached_property
    def set_aside(self) -> AppendOnlyLog:
        """The quarantine table for rows with a null request id, which cannot be matched to a request."""
        return AppendOnlyLog(self.store, "requests_without_id", _SCHEMA, F.lit(0))

    @property
    def logs(self) -> tuple[AppendOnlyLog, ...]:
        return (self.set_aside,)

    def _apply(self, load_no: int, raw_requests: DataFrame) -> None:
        requests = normalize(raw_requests, self.mart.settings.products)
        run_concurrently(
            self.spark,
            lambda: self.set_aside.write(
                load_no, to_published(requests.filter("request_id IS NULL"))
            ),
            lambda: self._revise(load_no, requests.filter("request_id IS NOT NULL")),
        )

    def _revise(self, load_no: int, updates: DataFrame) -> None:
        self.table.revise(
            load_no,
            self.table.partitions_of(updates),
            lambda existing: to_published(
                current_requests(from_published(existing).unionByName(updates))
            ),
            updates.select(REQUEST_KEY),
        )
