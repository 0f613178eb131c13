"""Load mobile app offers incrementally, dropping duplicates no matter how late they arrive."""

from __future__ import annotations

from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame

from touchmark.maintenance.ledger import Ledger
from touchmark.maintenance.tables import AppendOnlyLog
from touchmark.operators.joins import null_safe_anti_join
from touchmark.operators.mobile import (
    OFFER_COLUMNS,
    assign_contact_ids,
    distinct_offers,
)
from touchmark.schemas import result_schema
from touchmark.scratch import pin


class MobileOffers(Ledger):
    """Parsed and deduplicated offers from the mobile app export, excluding markers.

    Duplicates have the same date as the original, so a load is compared only with the date partitions it touches.
    """

    name = "mobile_offers"
    inputs = ("mobile_offers",)
    columns: ClassVar[list[str]] = OFFER_COLUMNS

    @cached_property
    def table(self) -> AppendOnlyLog:
        return AppendOnlyLog(
            self.store,
            self.name,
            result_schema(*self.columns),
            self.layout.period("creation_dt"),
        )

    def _apply(self, load_no: int, export: DataFrame) -> None:
        self.table.write(load_no, self._unknown_offers(load_no, export))

    def _unknown_offers(self, load_no: int, export: DataFrame) -> DataFrame:
        offers = pin(distinct_offers(export, self.mart.settings.mobile_markers))
        return null_safe_anti_join(
            offers,
            self.table.read_other_loads(load_no, self.table.partitions_of(offers)),
        )


class StableMobileIds(MobileOffers):
    """Mobile app offers with contact ids that are stable across loads. New offers get the next available ids."""

    name = "mobile_contact_ids"
    columns: ClassVar[list[str]] = ["contact_id", *OFFER_COLUMNS]

    def read(self) -> DataFrame:
        """Return the offers with their ``contact_id`` and the ``load_no`` that inserted them."""
        return self.table.read()

    def _apply(self, load_no: int, export: DataFrame) -> None:
        last_id = (
            self.mart.settings.mobile_id_base
            + self.table.read_other_loads(load_no).count()
        )
        self.table.write(
            load_no,
            assign_contact_ids(
                self._unknown_offers(load_no, export), OFFER_COLUMNS, last_id
            ),
        )
