"""Tests for reading source tables, writing results and resolving the scratch directory."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    configured,
    get_parquet_mtimes,
    run_sql_definition,
    collect_sorted_tuples,
)
from tests.tables import make_timestamp
from touchmark import Mart, Product, Settings, SourceError, Warehouse
from touchmark.audits.inputs import validate_input_tables
from touchmark.plans.relations import normalize_requests
from touchmark.scratch import CHECKPOINT_DIR_KEY, new_scratch_path, get_scratch_dir
from touchmark.sources.store import TableStore

COMMON_COLUMNS = ["request_dt", "issue_id", "issue_dt", "start_dt", "issue_sum"]


def test_validation_reports_all_errors_at_once(spark, messy):
    warehouse = Warehouse(spark, messy)
    tables = {
        "campaigns": warehouse.table("campaigns").drop("campaign_nm"),
        "branch_dict": warehouse.table("branch_dict").withColumn(
            "branch_id", F.lit("7")
        ),
    }
    with pytest.raises(SourceError) as exc_info:
        validate_input_tables(spark, Mart(Warehouse(spark, tables=tables)))
    assert "campaigns.campaign_nm should be string but is missing" in str(
        exc_info.value
    )
    assert "branch_dict.branch_id should be bigint but is string" in str(exc_info.value)
    assert "table product_dict is missing" in str(exc_info.value)


def test_validation_ignores_column_name_case_and_extra_columns(spark, messy):
    campaigns_df = (
        Warehouse(spark, messy)
        .table("campaigns")
        .toDF("CAMPAIGN_CD", "Campaign_Nm")
        .withColumn("x", F.lit(1))
    )
    mart = Mart(Warehouse(spark, messy, {"campaigns": campaigns_df}))
    assert_same_rows(
        validate_input_tables(spark, mart),
        run_sql_definition("validate_input_tables", messy),
    )


def test_columns_are_cast_to_schema_types(spark):
    rows = [("12.0", "2024-01-02 03:04:05", "pills"), ("twelve", "soon", "pills")]
    batches_df = spark.createDataFrame(
        rows, "customer_id string, contact_dt string, crm_prod_nm string"
    )
    assert collect_sorted_tuples(
        Warehouse(spark, tables={"batch_contacts": batches_df}).table("batch_contacts")
    ) == [
        (None, None, "pills"),
        (12, make_timestamp("01-02 03:04:05"), "pills"),
    ]


def test_reads_tables_from_catalog(spark, messy):
    spark.sql("CREATE DATABASE crm")
    Warehouse(spark, messy).table("product_requests").write.saveAsTable(
        "crm.product_requests", format="orc"
    )
    assert_same_rows(
        normalize_requests(spark, "catalog:crm"),
        run_sql_definition("normalize_requests", messy),
    )
    with pytest.raises(SourceError, match="campaigns is missing"):
        Warehouse(spark, "catalog:crm").table("campaigns")


def test_reads_feeds_from_separate_tables(spark, messy, tmp_path):
    requests_df = Warehouse(spark, messy).table("product_requests")
    feeds = {}
    for feed, mapping in {
        product.feed: product.mapping for product in Settings().products
    }.items():
        feeds[feed] = f"{tmp_path}/{feed}"
        requests_df.filter(F.col("feed") == feed).select(
            *mapping.values(), *COMMON_COLUMNS
        ).write.parquet(feeds[feed])
    mart = Mart(Warehouse(spark, tables={"product_requests": feeds}))
    assert_same_rows(
        normalize_requests(spark, mart), run_sql_definition("normalize_requests", messy)
    )

    feeds["pills"] = spark.read.parquet(feeds["pills"]).drop("issue_dt")
    with pytest.raises(SourceError, match="missing columns: issue_dt"):
        Warehouse(spark, tables={"product_requests": feeds}).table("product_requests")


def test_new_feed_requires_only_configuration(spark):
    row = ("loans", "Gold", "7", 1, "2024-01-02", None, None, None, Decimal("5.50"))
    base_schema = "feed string, Plan string, client string, no int, request_dt string, issue_id int, issue_dt date"
    feeds_df = spark.createDataFrame(
        [row], f"{base_schema}, start_dt date, issue_sum decimal(9,2)"
    )
    mart = Mart(Warehouse(spark, tables={"product_requests": feeds_df}))
    settings = Settings(products=[Product("loan", "loans", "PLAN", "client", "no")])
    assert collect_sorted_tuples(normalize_requests(spark, mart, settings)) == [
        (
            "loan",
            "Gold",
            7,
            1,
            make_timestamp("01-02"),
            None,
            None,
            None,
            Decimal("5.50"),
        )
    ]
    with pytest.raises(SourceError, match="missing column product_nm for dolphin"):
        normalize_requests(spark, mart)


def test_replace_drops_stale_partitions_in_dynamic_overwrite_mode(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    df = spark.createDataFrame([("a", 1), ("b", 2)], "kind string, value int")
    store.replace("table", df, partition_by="kind")
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert collect_sorted_tuples(
            store.replace("table", df.filter("value = 2"), partition_by="kind")
        ) == [("b", 2)]


def test_replace_partition_handles_special_characters_and_empty_input(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    partition_value = "50% a/b=c"
    df = spark.createDataFrame(
        [(partition_value, 1), ("b", 2)], "kind string, value int"
    )
    store.replace("table", df, partition_by="kind")
    updated_df = df.withColumn("value", F.lit(9))
    assert collect_sorted_tuples(
        store.replace_partition("table", updated_df, "kind", partition_value)
    ) == [(partition_value, 9), ("b", 2)]
    assert collect_sorted_tuples(
        store.replace_partition("table", df.limit(0), "kind", partition_value)
    ) == [("b", 2)]


def test_append_matches_columns_by_name_and_preserves_existing_files(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.append("table", spark.createDataFrame([(1, 10)], "key int, value int"))
    mtimes_before = get_parquet_mtimes(tmp_path)
    new_df = spark.createDataFrame([(11, 1), (20, 2)], "value int, key int")
    with pytest.raises(ValueError, match="another row under {'key': 1}"):
        store.append("table", new_df, key=["key"])
    assert collect_sorted_tuples(
        store.append("table", new_df.replace(11, 10), key=["key"])
    ) == [(1, 10), (2, 20)]
    assert collect_sorted_tuples(store.append("table", new_df)) == [
        (1, 10),
        (1, 11),
        (2, 20),
        (2, 20),
    ]
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    with pytest.raises(ValueError, match="differ: value"):
        store.append("table", new_df.drop("value"))


class FakeSession:
    """Minimal SparkSession and SparkContext stub for scratch directory tests."""

    def __init__(self, master: str, folder: str | None = None) -> None:
        self.master, self.conf, self.sparkContext = (
            master,
            {CHECKPOINT_DIR_KEY: folder},
            self,
        )
        self.checkpoint_folders: list[str] = []

    def getCheckpointDir(self) -> str | None:
        return self.checkpoint_folders[-1] if self.checkpoint_folders else None

    def setCheckpointDir(self, folder: str) -> None:
        self.checkpoint_folders.append(folder)


def test_scratch_paths_use_configured_checkpoint_dir():
    session = FakeSession("yarn", "hdfs:///work/")
    session.setCheckpointDir("file:/elsewhere")
    first_path = new_scratch_path(session)
    second_path = new_scratch_path(session)
    assert first_path != second_path and first_path.startswith(
        "hdfs:///work/touchmark-"
    )
    assert session.checkpoint_folders == ["file:/elsewhere", "hdfs:///work"]


def test_local_session_defaults_to_single_temp_dir():
    session = FakeSession("local[2]")
    assert [
        get_scratch_dir(session),
        get_scratch_dir(session),
    ] == session.checkpoint_folders * 2


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(FakeSession(master))
