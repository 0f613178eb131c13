"""Sessionize each customer's contacts into episodes separated by at least a week of inactivity."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchmark.functions.days import hours_interval, period_index
from touchmark.maintenance.ledger import Ledger
from touchmark.maintenance.tables import ChangelogTable
from touchmark.schemas import COUNT, TIME, result_schema

INACTIVITY_GAP_DAYS = 7


class ContactEpisodes(Ledger):
    """One row per episode, including open ones. A late contact may extend an episode or merge two.

    A load merges episodes only for the customers it contains. Episodes are partitioned by last contact
    date, so partitions that end more than a week before the load's earliest row are pruned.
    """

    name = "contact_episodes"
    inputs = ("contact_history",)

    @cached_property
    def table(self) -> ChangelogTable:
        schema = result_schema(
            "customer_id", first_dttm=TIME, last_dttm=TIME, row_cnt=COUNT
        )
        return ChangelogTable(
            self.store, self.name, schema, self.layout.period("last_dttm")
        )

    def _apply(self, load_id: int, contacts: DataFrame) -> None:
        intervals = contacts.dropna(subset=["customer_id", "contact_dttm"]).selectExpr(
            "customer_id",
            "contact_dttm AS first_dttm",
            "contact_dttm AS last_dttm",
            "1L AS row_cnt",
        )
        partitions = self.table.partitions_of(intervals)
        if partitions:
            min_partition = min(
                self.layout.around(partitions, days_before=INACTIVITY_GAP_DAYS)
            )
            partitions |= {
                partition
                for partition in self.table.partitions()
                if partition >= min_partition
            }
            customer_ids = intervals.select("customer_id")
            self.table.revise(
                load_id,
                partitions,
                lambda stored: merge_episodes(stored.unionByName(intervals)),
                customer_ids,
            )


def merge_episodes(intervals: DataFrame) -> DataFrame:
    """Merge each customer's contact intervals that overlap or are less than the inactivity gap apart.

    Intervals that start in the same gap-sized bucket always belong to one episode and are pre-aggregated.
    This limits the window function's input to one row per customer and week, even for a skewed catch-all ID.
    """

    def aggregate_intervals(df: DataFrame) -> DataFrame:
        bounds = [
            F.min("first_dttm").alias("first_dttm"),
            F.max("last_dttm").alias("last_dttm"),
        ]
        return (
            df.groupBy("customer_id", "piece")
            .agg(*bounds, F.sum("row_cnt").alias("row_cnt"))
            .drop("piece")
        )

    customer_window = Window.partitionBy("customer_id").orderBy("first_dttm")
    max_previous_end = F.max("last_dttm").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    weekly = aggregate_intervals(
        intervals.withColumn("piece", period_index("first_dttm", INACTIVITY_GAP_DAYS))
    )
    flagged = weekly.withColumn(
        "starts",
        F.col("first_dttm")
        >= max_previous_end + hours_interval(24 * INACTIVITY_GAP_DAYS),
    )
    return aggregate_intervals(
        flagged.withColumn("piece", F.count_if("starts").over(customer_window))
    )
