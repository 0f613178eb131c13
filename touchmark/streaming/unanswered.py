"""Incrementally track delivered offers whose response window closed without a request."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.functions.days import truncate_to_day, start_of_day, period_index
from touchmark.maintenance.ledger import Ledger
from touchmark.maintenance.tables import AppendOnlyLog, ChangelogTable
from touchmark.operators.joins import build_key_prefilter, filter_by_keys, union_by_name
from touchmark.operators.requests import normalize
from touchmark.operators.touches import (
    JOURNEY_KEY,
    TOUCH_COLUMNS,
    TOUCH_KEY,
    filter_delivered,
    merge_touches,
)
from touchmark.operators.windows import without_response
from touchmark.schemas import result_schema
from touchmark.scratch import pin
from touchmark.session import run_concurrently

# Sentinel watermark day used before any contact has been seen; earlier than every date.
_NO_WATERMARK = -(2**31)


class UnansweredContacts(Ledger):
    """Touches that need a reminder as of the watermark, the latest contact time seen so far.

    A row is added when the watermark passes the end of its response window. It is retracted by a late
    request or by a late row that marks the contact as failed. A load evaluates only the touches for its
    own customers and products near its own dates, plus those whose windows it closes.
    """

    name = "unanswered_contacts"
    inputs = ("contact_history", "product_requests")

    @cached_property
    def table(self) -> ChangelogTable:
        schema = result_schema(*TOUCH_KEY, "window_end")
        return ChangelogTable(
            self.store, self.name, schema, self.layout.period("window_end")
        )

    @cached_property
    def touch_log(self) -> AppendOnlyLog:
        """All touches with a response window. Failed and control touches are kept to override their duplicates."""
        schema = result_schema(*TOUCH_COLUMNS)
        return AppendOnlyLog(
            self.store, "unanswered_touches", schema, self.layout.period("window_end")
        )

    @cached_property
    def request_log(self) -> AppendOnlyLog:
        """The days on which each customer requested each product."""
        schema = result_schema(*JOURNEY_KEY, "request_dt")
        return AppendOnlyLog(
            self.store,
            "unanswered_request_days",
            schema,
            self.layout.period("request_dt"),
        )

    @cached_property
    def clock_log(self) -> AppendOnlyLog:
        """Each load's latest contact time, partitioned by day. Windows end at midnight, so only the day matters."""
        return AppendOnlyLog(
            self.store,
            "unanswered_clock",
            result_schema("contact_dttm"),
            period_index("contact_dttm", 1),
        )

    @property
    def logs(self) -> tuple[AppendOnlyLog, ...]:
        return self.touch_log, self.request_log, self.clock_log

    def _apply(
        self, load_id: int, contacts: DataFrame, raw_requests: DataFrame
    ) -> None:
        settings = self.mart.settings
        request_days = normalize(raw_requests, settings.products).select(
            *JOURNEY_KEY,
            start_of_day(truncate_to_day("request_dt")).alias("request_dt"),
        )
        max_contact_time = contacts.agg(F.max("contact_dttm").alias("contact_dttm"))
        touch_partitions, request_partitions, _ = run_concurrently(
            self.spark,
            lambda: self.touch_log.write(
                load_id,
                self.mart.for_load(contacts).touches.dropna(subset="window_end"),
            ),
            lambda: self.request_log.write(load_id, request_days.dropna().distinct()),
            lambda: self.clock_log.write(load_id, max_contact_time.dropna()),
        )

        watermark = max(self.clock_log.partitions(), default=None)
        if watermark is None:
            return
        previous_watermark = max(
            self.clock_log.partitions(before_load=load_id), default=_NO_WATERMARK
        )
        lower_bound, upper_bound = (
            day // self.layout.period_days for day in (previous_watermark, watermark)
        )
        closing_partitions = {
            partition
            for partition in self.touch_log.partitions()
            if lower_bound <= partition <= upper_bound
        }
        affected_partitions = touch_partitions | self.layout.around(
            request_partitions, days_after=settings.longest_window
        )
        load_keys = union_by_name(
            self.touch_log.read_load(load_id), self.request_log.read_load(load_id)
        ).select(JOURNEY_KEY)

        closing_day = period_index("window_end", 1)
        to_recheck = filter_by_keys(
            self.touch_log.read(affected_partitions).filter(
                closing_day <= previous_watermark
            ),
            load_keys,
        )
        newly_closed = self.touch_log.read(closing_partitions).filter(
            closing_day.between(previous_watermark + 1, watermark)
        )
        unanswered = self._unanswered(
            union_by_name(to_recheck, newly_closed),
            affected_partitions | closing_partitions,
        )
        self.table.revise(load_id, affected_partitions, lambda _: unanswered, load_keys)

    def _unanswered(self, touch_records: DataFrame, partitions: set[int]) -> DataFrame:
        max_window_days = self.mart.settings.longest_window
        touches = pin(filter_delivered(merge_touches(touch_records)))
        requests = self.request_log.read(
            self.layout.around(partitions, days_before=max_window_days)
        )
        return without_response(
            touches,
            build_key_prefilter(touches.select(JOURNEY_KEY))(requests),
            max_window_days,
        )
