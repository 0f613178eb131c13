"""Base class and partition layout for incrementally loaded tables."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.errors import LoadError
from touchmark.functions.days import period_index
from touchmark.maintenance.tables import AppendOnlyLog
from touchmark.plans.mart import Mart, Source
from touchmark.sources.store import TableStore
from touchmark.sources.warehouse import conform_to_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """Partitioning scheme for an incremental table. A load reads only the partitions that it affects.

    Attributes:
        period_days: The number of calendar days per event partition. Use 1 for very large tables.
        ids_per_range: The number of consecutive ids per request partition. Ids increase over time, so a
            load touches few ranges.
        id_partitions: The modulus applied to id ranges, which caps the partition count if ids are sparse.
    """

    period_days: int = 7
    ids_per_range: int = 1 << 24
    id_partitions: int = 4096

    def period(self, time_col: str) -> Column:
        """Return the partition key for an event time column."""
        return period_index(time_col, self.period_days)

    def id_range(self, id_col: str) -> Column:
        """Return the partition key for a request id column."""
        return F.expr(f"pmod({id_col} div {self.ids_per_range}, {self.id_partitions})")

    def around(
        self, periods: Iterable[int], days_before: int = 0, days_after: int = 0
    ) -> set[int]:
        """Expand ``periods`` to include all periods within the given lookback and lookahead days."""
        offsets = range(
            -ceil(days_before / self.period_days),
            ceil(days_after / self.period_days) + 1,
        )
        return {period + offset for period in periods for offset in offsets}


class Ledger(ABC):
    """A stored table updated by numbered loads of source rows, each applied exactly once.

    Call ``apply`` from a batch job, or pass the table to ``touchmark.streaming.follow`` to ingest
    files as they arrive. All state is stored in ``output``, so a new process can resume after a restart.

    Args:
        spark: The Spark session.
        source: A directory or ``Mart`` providing the settings and the tables that are not loaded incrementally.
            Each load sees these tables as of its start.
        output: The output directory for the stored tables.
        layout: The partitioning scheme, which must not change for the lifetime of the tables.
    """

    name: ClassVar[str]
    """The name of the stored table."""

    inputs: ClassVar[tuple[str, ...]]
    """The source tables whose new rows make up a load."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None = None,
        layout: Layout | None = None,
    ) -> None:
        self.spark = spark
        self.mart = Mart.of(spark, source)
        self.store = TableStore(spark, output)
        self.layout = layout or Layout()

    def apply(self, load_no: int, *dfs: DataFrame) -> bool:
        """Apply a load, given as one DataFrame per input. Return False if it was already applied.

        An interrupted load must be retried with the same rows before any other load is applied.
        """
        if self.is_done(load_no):
            return False
        tables = [
            conform_to_schema(df, name)
            for df, name in zip(dfs, self.inputs, strict=True)
        ]
        self._begin(load_no)
        self.mart = Mart(self.mart.warehouse.reopened(), self.mart.settings)
        self._apply(load_no, *tables)
        self.store.files.write_note(self._note(f"done-{load_no}"))
        log.info("Applied load %s to %s", load_no, self.store.path(self.name))
        return True

    def compact(self, max_folders: int = 1) -> None:
        """Compact each partition that has more than ``max_folders`` load directories. The rows are unchanged."""
        self._require_same_layout()
        self._require_no_open_load()
        for table in (self.table, *self.logs):
            table.compact(max_folders)

    def is_done(self, load_no: int) -> bool:
        """Return whether a load has completed."""
        return self.store.files.exists(self._note(f"done-{load_no}"))

    def next_load(self) -> int:
        """Return the highest completed load number plus one, starting at 1."""
        done_markers = self.store.files.matching(self._note("done-*"))
        return 1 + max(
            (int(path.rpartition("done-")[2]) for path in done_markers), default=0
        )

    def read(self) -> DataFrame:
        """Return the table's current rows. The result is empty before the first load."""
        return self.table.read().drop("load_no")

    @property
    @abstractmethod
    def table(self) -> AppendOnlyLog:
        """The result table, as opposed to any auxiliary logs used to compute it."""

    @property
    def logs(self) -> tuple[AppendOnlyLog, ...]:
        """The auxiliary tables maintained alongside the result table."""
        return ()

    @abstractmethod
    def _apply(self, load_no: int, *dfs: DataFrame) -> None:
        """Update the tables with a load. Must be idempotent so that an interrupted load can be retried."""

    def _require_same_layout(self) -> None:
        files = self.store.files
        stored_layout = files.read_note(self._note("layout"))
        if not stored_layout:
            files.write_note(self._note("layout"), repr(self.layout))
        elif stored_layout != repr(self.layout):
            raise LoadError(
                f"Table {self.name} was stored with {stored_layout}, not with {self.layout}"
            )

    def _begin(self, load_no: int) -> None:
        self._require_same_layout()
        self._require_no_open_load(besides=load_no)
        for table in (self.table, *self.logs):
            table.finish_compaction()
        self.store.files.write_note(self._note("started"), str(load_no))

    def _require_no_open_load(self, besides: int | None = None) -> None:
        last_started = self.store.files.read_note(self._note("started"))
        if (
            last_started
            and int(last_started) != besides
            and not self.is_done(int(last_started))
        ):
            raise LoadError(
                f"Load {last_started} of table {self.name} stopped midway; apply it again first"
            )

    def _note(self, name: str) -> str:
        return f"_loads/{self.name}/{name}"
