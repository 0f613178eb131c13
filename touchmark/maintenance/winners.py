"""Incrementally maintain each request's last-touch attribution as contacts and requests arrive in any order."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.maintenance.ledger import Ledger
from touchmark.maintenance.tables import AppendOnlyLog, ChangelogTable
from touchmark.operators.attribution import (
    WINNER_COLUMNS,
    candidate_pairs,
    daily_leaders,
    select_last_touch,
)
from touchmark.operators.joins import (
    build_key_prefilter,
    union_by_name,
    build_name_codec,
)
from touchmark.operators.requests import REQUEST_COLUMNS, REQUEST_KEY, normalize
from touchmark.operators.touches import (
    JOURNEY_KEY,
    TOUCH_COLUMNS,
    TOUCH_FLAGS,
    merge_touches,
)
from touchmark.operators.windows import prefilter_by_requests
from touchmark.schemas import result_schema
from touchmark.scratch import pin
from touchmark.session import run_concurrently


class Winners(Ledger):
    """The last-touch winners across all loads so far.

    A winner is a request's top-ranked touch-request pair, and loads only ever add pairs. Each load
    therefore finds the pairs that involve one of its own rows and ranks them against the stored winners.
    The touch and request logs are partitioned by date, so only partitions near the load's dates are read.
    """

    name = "winners"
    inputs = ("contact_history", "product_requests")

    @cached_property
    def table(self) -> ChangelogTable:
        return ChangelogTable(
            self.store,
            self.name,
            result_schema(*WINNER_COLUMNS),
            self.layout.id_range("request_id"),
        )

    @cached_property
    def touch_log(self) -> AppendOnlyLog:
        """The log of each load's top-ranked touches per day. No other touch can receive attribution."""
        schema = result_schema(*TOUCH_COLUMNS)
        return AppendOnlyLog(
            self.store, "winners_touches", schema, self.layout.period("window_start")
        )

    @cached_property
    def request_log(self) -> AppendOnlyLog:
        """The log of request rows that can fall in an attribution window, whether or not attributed yet."""
        schema = result_schema(*REQUEST_COLUMNS)
        return AppendOnlyLog(
            self.store, "winners_requests", schema, self.layout.period("request_dt")
        )

    @property
    def logs(self) -> tuple[AppendOnlyLog, ...]:
        return self.touch_log, self.request_log

    def _apply(
        self, load_no: int, contacts: DataFrame, raw_requests: DataFrame
    ) -> None:
        requests = normalize(raw_requests, self.mart.settings.products).dropna(
            subset=["customer_id", "request_dt"]
        )
        touch_periods, request_periods = run_concurrently(
            self.spark,
            lambda: self.touch_log.write(load_no, self._leaders(contacts)),
            lambda: self.request_log.write(load_no, requests),
        )
        candidates = pin(self._new_pairs(load_no, touch_periods, request_periods))
        # A late-arriving duplicate of a contact can only set flags, so in a tie the flagged pair is newer.
        flagged_first = [~F.col(flag) for flag in TOUCH_FLAGS]
        self.table.revise(
            load_no,
            self.table.partitions_of(candidates),
            lambda stored: select_last_touch(
                stored.unionByName(candidates), *flagged_first
            ),
            candidates.select(REQUEST_KEY),
        )

    def _leaders(self, contacts: DataFrame) -> DataFrame:
        mart = self.mart.for_load(contacts)
        encode, decode = build_name_codec(
            mart.table("campaign_dict").select("campaign_nm"), contacts
        )
        return decode(daily_leaders(mart.renamed_touches(encode)))

    def _new_pairs(
        self, load_no: int, touch_periods: set[int], request_periods: set[int]
    ) -> DataFrame:
        prefilter = build_key_prefilter(
            union_by_name(
                self.touch_log.read_load(load_no), self.request_log.read_load(load_no)
            ).select(JOURNEY_KEY)
        )

        def read_periods(
            log: AppendOnlyLog, periods: set[int], is_new_col: str
        ) -> DataFrame:
            return prefilter(
                log.read(periods)
                .withColumn(is_new_col, F.col("load_no") == load_no)
                .drop("load_no")
            )

        max_lag_days = self.mart.settings.longest_window - 1
        lookback_periods = self.layout.around(request_periods, days_before=max_lag_days)
        lookahead_periods = self.layout.around(touch_periods, days_after=max_lag_days)
        requests = read_periods(
            self.request_log, request_periods | lookahead_periods, "new_request"
        )
        touch_records = prefilter_by_requests(
            read_periods(self.touch_log, touch_periods | lookback_periods, "new_touch"),
            requests,
        )
        touches = merge_touches(touch_records, "new_touch")
        return (
            candidate_pairs(touches, requests)
            .filter("new_touch OR new_request")
            .select(WINNER_COLUMNS)
        )
