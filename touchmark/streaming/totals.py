"""Running counts and totals, deduplicated within and across loads."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchmark.functions.days import truncate_to_day, truncate_to_hour, start_of_day
from touchmark.functions.measures import is_control, is_failed, sum_amounts
from touchmark.maintenance.ledger import Ledger
from touchmark.maintenance.tables import AppendOnlyLog, ChangelogTable
from touchmark.operators.requests import normalize
from touchmark.schemas import COUNT, TEXT, TIME, TOTAL, result_schema

_HOURLY_KEY = ["channel_cd", "hour_start"]
_COUNTERS = ["contact_cnt", "failed_cnt", "control_cnt"]

_ISSUE_COLUMNS = ["crm_prod_nm", "issue_id", "issue_dt", "issue_sum"]
SLIDING_WINDOW_DAYS = 7


class HourlyContactCounts(Ledger):
    """Distinct counts of contacts, failed contacts and control contacts per channel and hour.

    A deduplication log tracks which contacts each counter includes. A contact that arrives again as
    failed therefore increments its hour's failure count, but not the contact count.
    """

    name = "hourly_contact_counts"
    inputs = ("contact_history",)

    @cached_property
    def table(self) -> ChangelogTable:
        schema = result_schema(
            "channel_cd", hour_start=TIME, **dict.fromkeys(_COUNTERS, COUNT)
        )
        return ChangelogTable(
            self.store, self.name, schema, self.layout.period("hour_start")
        )

    @cached_property
    def counted(self) -> AppendOnlyLog:
        """Deduplication log of the contacts already counted, per counter and hour."""
        schema = result_schema(
            "contact_id", "channel_cd", hour_start=TIME, counter=TEXT
        )
        return AppendOnlyLog(
            self.store, "counted_contacts", schema, self.layout.period("hour_start")
        )

    @property
    def logs(self) -> tuple[AppendOnlyLog, ...]:
        return (self.counted,)

    def _apply(self, load_id: int, contacts: DataFrame) -> None:
        counters = F.array(
            F.lit("contact_cnt"),
            F.when(is_failed(), "failed_cnt"),
            F.when(is_control(), "control_cnt"),
        )
        hourly = contacts.withColumn("hour_start", truncate_to_hour("contact_dttm"))
        entries = hourly.select(
            "contact_id", *_HOURLY_KEY, F.explode(counters).alias("counter")
        )
        partitions = self.counted.write(
            load_id,
            entries.dropna(subset=["contact_id", "hour_start", "counter"]).distinct(),
        )
        increments = self.counted.first_seen(load_id).select(
            *_HOURLY_KEY,
            *((F.col("counter") == name).cast(COUNT).alias(name) for name in _COUNTERS),
        )
        sums = [F.sum(name).alias(name) for name in _COUNTERS]
        self.table.revise(
            load_id,
            partitions,
            lambda stored: stored.unionByName(increments)
            .groupBy(_HOURLY_KEY)
            .agg(*sums),
        )


class SlidingIssueTotals(Ledger):
    """Issue counts and amounts per product over seven-day sliding windows, one starting at each midnight."""

    name = "sliding_issue_totals"
    inputs = ("product_requests",)

    @cached_property
    def table(self) -> ChangelogTable:
        schema = result_schema(
            "crm_prod_nm", span_start=TIME, issue_cnt=COUNT, issue_sum=TOTAL
        )
        return ChangelogTable(
            self.store, self.name, schema, self.layout.period("span_start")
        )

    @cached_property
    def counted(self) -> AppendOnlyLog:
        """Deduplication log of the issues already included in the totals."""
        return AppendOnlyLog(
            self.store,
            "counted_issues",
            result_schema(*_ISSUE_COLUMNS),
            self.layout.period("issue_dt"),
        )

    @property
    def logs(self) -> tuple[AppendOnlyLog, ...]:
        return (self.counted,)

    def _apply(self, load_id: int, raw_requests: DataFrame) -> None:
        issues = normalize(raw_requests, self.mart.settings.products).dropna(
            subset=["issue_id", "issue_dt"]
        )
        partitions = self.counted.write(
            load_id, issues.select(_ISSUE_COLUMNS).distinct()
        )
        increments = (
            self.counted.first_seen(load_id)
            .groupBy(
                "crm_prod_nm", start_of_day(truncate_to_day("issue_dt")).alias("day")
            )
            .agg(F.count("*").alias("issue_cnt"), sum_amounts().alias("issue_sum"))
            .withColumn(
                "span_start",
                F.window("day", f"{SLIDING_WINDOW_DAYS} days", "1 day")["start"],
            )
            .drop("day")
        )
        self.table.revise(
            load_id,
            self.layout.around(partitions, days_before=SLIDING_WINDOW_DAYS - 1),
            lambda stored: stored.unionByName(increments)
            .groupBy("crm_prod_nm", "span_start")
            .agg(
                F.sum("issue_cnt").alias("issue_cnt"), sum_amounts().alias("issue_sum")
            ),
        )
