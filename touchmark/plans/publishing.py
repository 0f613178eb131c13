"""Publish the report and its stages as catalog tables that analysts can query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.operators.joins import union_by_name
from touchmark.plans.mart import Source
from touchmark.plans.report import campaign_response_report
from touchmark.plans.stages import Stage, read_stage
from touchmark.sources.store import new_scratch_database, open_store


def publish_report_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all six stages to the database ``catalog:<name>``, then read them back by name and profile each column.

    Existing tables with the same names are overwritten; other tables are left unchanged. If ``output``
    is omitted, a new database is created in the session catalog.
    """
    store = open_store(spark, output or new_scratch_database(spark))
    campaign_response_report(
        spark, source, store.root, start_with=Stage.CONTACTS_WITH_BRANCH
    )
    return union_by_name(
        *(_profile_table(stage, read_stage(store, stage)) for stage in Stage)
    )


def _profile_table(stage: Stage, table: DataFrame) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_cnt"),
            F.count_if(F.isnull(name)).alias("null_cnt"),
        )
        for name, dtype in table.dtypes
    )
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.lit(stage.value).alias("stage"),
        F.lit(stage.table).alias("table_name"),
        F.inline("columns"),
    )
