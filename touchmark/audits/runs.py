"""Diff two report runs before one replaces the other.

Rows are grouped by report key (customer, contact and offer, all nullable). Most keys have only a few rows, which
are dictionary-encoded, shuffled once and compared as two arrays. Hot keys are handled separately: differences are
detected from row counts and row hash sums, which allow map-side aggregation, and then compared value by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.operators.communications import DESCRIPTIVE_COLUMN_GROUPS
from touchmark.operators.joins import (
    dictionary_encode,
    find_hot_keys,
    materialize_keys,
    filter_by_keys,
    union_by_name,
    split_by,
)
from touchmark.plans.stages import Stage, read_stage
from touchmark.schemas import COUNT, TOTAL
from touchmark.scratch import pin
from touchmark.sources.store import open_store

REPORT_KEY = ["customer_id", "contact_id", "offer_id"]

# Approximate row count at which a key is treated as hot and not collected into arrays.
_CROWDED_ROWS = 10_000
# Number of wide rows that a task can sort in memory.
_ROWS_PER_TASK = 250_000


def compare_report_runs(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Diff the reports in two output locations (directories or catalog databases) without modifying either.

    Raises:
        FileNotFoundError: If either location has no completed report.
    """
    stores = [open_store(spark, location) for location in (old, new)]
    for store in stores:
        if not store.finished_at(Stage.REPORT.table):
            raise FileNotFoundError(f"There is no finished report in {store.root}")
    return compare_reports(*(read_stage(store, Stage.REPORT) for store in stores))


def compare_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per report key whose rows differ in value or multiplicity, using null-safe equality.

    ``change`` is ``added``, ``removed`` or ``changed``; ``old_rows`` and ``new_rows`` are the key's row counts.
    For a changed key, ``changed_columns`` lists the columns whose distinct values differ; it is empty if only
    their frequencies or combinations changed. ``request_delta`` and ``sum_delta`` are the changes in
    attributed request count and amount, computed once per key rather than summed over its rows.
    """
    if mismatched_columns := sorted(
        {name for name, _ in set(old.dtypes) ^ set(new.dtypes)}
    ):
        raise ValueError(
            f"Cannot compare the reports; these columns differ: {', '.join(mismatched_columns)}"
        )
    columns = [name for name in old.columns if name not in REPORT_KEY]
    combined = union_by_name(
        old.withColumn("is_new", F.lit(False)), new.withColumn("is_new", F.lit(True))
    )
    combined = combined.withColumn("_unit", F.xxhash64(*REPORT_KEY))
    hot_keys = materialize_keys(find_hot_keys(combined.select("_unit"), _CROWDED_ROWS))
    if hot_keys is None:
        return _compare_as_lists(combined.drop("_unit"), columns)
    hot_rows, other_rows = (rows.drop("_unit") for rows in split_by(combined, hot_keys))
    return _compare_as_lists(other_rows, columns).unionByName(
        _compare_by_values(hot_rows, columns)
    )


def _compare_as_lists(combined: DataFrame, columns: list[str]) -> DataFrame:
    is_new = F.col("is_new")
    row = F.struct(*columns)
    old = F.col("old")
    new = F.col("new")

    def compute_delta(measure: str) -> Column:
        return F.zeroifnull(F.array_max(new[measure])) - F.zeroifnull(
            F.array_max(old[measure])
        )

    def get_name_if_changed(name: str) -> Column:
        old_values, new_values = (
            F.sort_array(F.array_distinct(side[name])) for side in (old, new)
        )
        return F.when(old_values != new_values, name)

    encoded, decode = dictionary_encode(combined, DESCRIPTIVE_COLUMN_GROUPS)
    num_partitions = max(
        combined.count() // _ROWS_PER_TASK,
        combined.sparkSession.sparkContext.defaultParallelism,
    )
    collect_exprs = F.collect_list(F.when(~is_new, row)).alias("old"), F.collect_list(
        F.when(is_new, row)
    ).alias("new")
    rows_by_key = (
        decode(encoded.repartition(num_partitions, *REPORT_KEY))
        .groupBy(REPORT_KEY)
        .agg(*collect_exprs)
    )
    change_type = _classify_change(F.size(old), F.size(new))
    return rows_by_key.filter(F.sort_array(old) != F.sort_array(new)).select(
        *REPORT_KEY,
        change_type.alias("change"),
        F.size(old).cast(COUNT).alias("old_rows"),
        F.size(new).cast(COUNT).alias("new_rows"),
        F.when(
            change_type == "changed",
            F.concat_ws(",", *map(get_name_if_changed, sorted(columns))),
        ).alias("changed_columns"),
        compute_delta("request_cnt").alias("request_delta"),
        compute_delta("issue_sum").cast(TOTAL).alias("sum_delta"),
    )


def _classify_change(old_count: Column, new_count: Column) -> Column:
    return (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )


def _compare_by_values(combined: DataFrame, columns: list[str]) -> DataFrame:
    key_diffs = pin(_find_changed_keys(combined, columns))
    column_diffs = _find_changed_columns(
        filter_by_keys(
            combined, key_diffs.filter("change = 'changed'").select(REPORT_KEY)
        ),
        columns,
    )
    changed_columns = F.when(
        F.max("change") == "changed",
        F.array_join(F.sort_array(F.collect_set("column")), ","),
    )
    agg_exprs = {name: F.max(name) for name in ("change", "old_rows", "new_rows")} | {
        "changed_columns": changed_columns
    }
    agg_exprs |= {name: F.max(name) for name in ("request_delta", "sum_delta")}
    return (
        union_by_name(key_diffs, column_diffs)
        .groupBy(REPORT_KEY)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )


def _find_changed_keys(combined: DataFrame, columns: list[str]) -> DataFrame:
    is_new = F.col("is_new")

    def compute_delta(measure: str) -> Column:
        old, new = (
            F.zeroifnull(F.max(F.when(side, F.col(measure))))
            for side in (~is_new, is_new)
        )
        return new - old

    def compute_checksum_delta(seed: int) -> Column:
        # xxhash64 skips nulls, so include null indicators to capture their positions.
        row_hash = F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns)).cast(
            "decimal(28,0)"
        )
        return F.sum(F.when(is_new, row_hash).otherwise(-row_hash))

    key_stats = combined.groupBy(REPORT_KEY).agg(
        F.count_if(~is_new).alias("old_rows"),
        F.count_if(is_new).alias("new_rows"),
        compute_delta("request_cnt").alias("request_delta"),
        compute_delta("issue_sum").cast(TOTAL).alias("sum_delta"),
        ((compute_checksum_delta(0) != 0) | (compute_checksum_delta(1) != 0)).alias(
            "differs"
        ),
    )
    change_type = _classify_change(F.col("old_rows"), F.col("new_rows"))
    return key_stats.filter("differs").drop("differs").withColumn("change", change_type)


def _find_changed_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Return the report key and ``column`` for each value that appears in only one report for that key."""
    cells = (
        F.struct(F.lit(name).alias("column"), F.col(name).cast("string").alias("value"))
        for name in columns
    )
    grouped_values = rows.select(
        *REPORT_KEY, "is_new", F.inline(F.array(*cells))
    ).groupBy(*REPORT_KEY, "column", "value")
    is_unmatched = (F.min("is_new") == F.max("is_new")).alias("is_one_sided")
    return (
        grouped_values.agg(is_unmatched)
        .filter("is_one_sided")
        .select(*REPORT_KEY, "column")
    )
