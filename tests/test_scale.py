"""Test that query plans scale to large and skewed tables."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    configured,
    run_sql_definition,
    collect_sorted_tuples,
)
from tests.tables import Tables
from touchmark import Mart, Warehouse
from touchmark.catalog import JOB_GROUPS, JOBS
from touchmark.operators import joins, timeline
from touchmark.operators.joins import (
    attach,
    skew_safe_join,
    union_by_name,
    repartition_small_table,
)
from touchmark.operators.ordering import number_rows
from touchmark.plans.report import attribute_responses
from touchmark.sources.store import TableStore

# Disable auto-broadcast and scale down the skew thresholds so test data behaves like large tables under the defaults.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
# These jobs only write the results of the report's query plans or operate on its stored tables.
WRITE_JOBS = {
    "replace_product_responses",
    "publish_report_tables",
    "erase_expired_customers",
}
END_TO_END_JOBS = [
    name
    for name, job in JOBS.items()
    if job not in JOB_GROUPS["Single steps"] and name not in WRITE_JOBS
]
# Jobs with a separate plan for skewed data, each mapped to a timeline length that some keys reach in the messy dataset.
SKEW_AWARE_JOBS = {
    "campaign_response_report": 20,
    "contact_pressure_breaches": 20,
    "batch_follow_up_effect": 20,
    "channel_paths_to_request": 20,
    "markov_campaign_attribution": 2,
    "prior_touch_attribution": 8,
}
GLOBAL_WINDOW_PATTERN = (
    r"windowspecdefinition\((?:specifiedwindowframe|[^,]+ (?:ASC|DESC) NULLS)"
)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_numpy()
    )
    return partition_sizes.max() / partition_sizes.sum()


def capture_job_plans(spark, job_name: str, folder: str, monkeypatch) -> str:
    """Return the query plans of everything a job checkpoints, writes or returns, with auto-broadcast disabled."""
    plans, dataframe_cls = [], type(spark.range(0))

    def record_plan(df: DataFrame, *_, **__) -> DataFrame:
        plans.append(get_query_plan(df))
        return original_checkpoint(df)

    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan)
    monkeypatch.setattr(
        TableStore, "replace", lambda store, table, df, **_: record_plan(df)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans.append(get_query_plan(JOBS[job_name](spark, folder)))
    return "\n".join(plans)


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_no_cross_join_unchecked_broadcast_global_window_or_row_udf(
    spark, empty, monkeypatch, name
):
    plans = capture_job_plans(spark, name, empty, monkeypatch)
    assert not re.findall(
        rf"CartesianProduct|Broadcast\w+|BatchEvalPython|{GLOBAL_WINDOW_PATTERN}", plans
    )


@pytest.mark.parametrize(("name", "long_timeline"), SKEW_AWARE_JOBS.items())
def test_skew_plans_broadcast_only_size_checked_key_sets(
    spark, messy, monkeypatch, name, long_timeline
):
    monkeypatch.setattr(joins, "_SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "_CROWDED_ROWS", 5)
    monkeypatch.setattr(timeline, "_LONG_TIMELINE", long_timeline)
    monkeypatch.setattr(timeline.count_between, "__defaults__", (10,))
    plans = capture_job_plans(spark, name, messy, monkeypatch)
    assert "_piece_86400" in plans
    assert not re.findall(
        rf"CartesianProduct|NestedLoop|BatchEvalPython|{GLOBAL_WINDOW_PATTERN}", plans
    )
    assert set(re.findall(r"BroadcastHashJoin (\w+) Build", plans)) <= {
        "LeftSemi",
        "LeftAnti",
    }


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("union_products", 1, 0),
        ("approx_most_contacted_customers", 1, 1),
        ("last_touch_winners", 7, 20),
    ],
)
def test_scan_and_shuffle_counts_without_broadcast(
    spark, messy, monkeypatch, name, scans, shuffles
):
    plans = capture_job_plans(spark, name, messy, monkeypatch)
    assert [
        len(re.findall(rf"\(\d+\) {node}", plans))
        for node in ("Scan parquet", "Exchange")
    ] == [scans, shuffles]
    assert "Arrow" not in plans


def test_hot_customer_is_never_aggregated_in_a_single_task(spark, empty, monkeypatch):
    contacts_df = spark.range(240_000, numPartitions=16).selectExpr(
        "id AS contact_id",
        "if(id % 3 = 0, 0, id % 30000) AS customer_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + id * INTERVAL 1 MINUTE AS contact_dttm",
    )
    mart = Mart.of(spark, empty)
    mart = mart.with_tables(
        contact_history=union_by_name(contacts_df, mart.table("contact_history"))
    )
    max_group_sizes = []
    checkpointed_dfs = []
    original_pin = timeline.pin
    original_count_in_lists = timeline._count_in_lists
    original_windowed = timeline._RunningAggregate._windowed

    def record_max_group_size(df: DataFrame, keys) -> DataFrame:
        max_group_sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return df

    def spy_count_in_lists(df, events_df, keys, *args):
        return original_count_in_lists(
            df, record_max_group_size(events_df, keys), keys, *args
        )

    def spy_windowed(running_agg, df, keys, *args):
        return original_windowed(
            running_agg, record_max_group_size(df, keys), keys, *args
        )

    def spy_pin(df: DataFrame) -> DataFrame:
        checkpointed_dfs.append(original_pin(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(timeline, "pin", spy_pin)
    monkeypatch.setattr(timeline, "_count_in_lists", spy_count_in_lists)
    monkeypatch.setattr(timeline._RunningAggregate, "_windowed", spy_windowed)
    breaches_df = JOBS["contact_pressure_breaches"](spark, mart)
    assert collect_sorted_tuples(
        breaches_df.groupBy("customer_id").agg(F.count("*"), F.max("recent_cnt"))
    ) == [(0, 79_995, 3360)]
    assert len(max_group_sizes) > 2 and max(filter(None, max_group_sizes)) < 1500
    assert checkpointed_dfs and all(
        df.filter("customer_id != 0").isEmpty() for df in checkpointed_dfs
    )


def with_row_counter(df: DataFrame):
    """Return an equivalent DataFrame and an accumulator that counts its rows as they are computed."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def test_count_between_computes_each_row_once_with_hot_key(spark):
    time_expr = "TIMESTAMP_NTZ '2024-01-01 00:00:00' + id * INTERVAL 1 MINUTE AS time"
    events_df = spark.range(1000).selectExpr("if(id < 600, 0, id) AS key", time_expr)
    intervals_df, row_counter = with_row_counter(
        events_df.selectExpr("key", "time AS start", "time + INTERVAL 1 DAY AS end")
    )
    result_df = timeline.count_between(
        intervals_df, events_df, ["key"], "start", "end", "found"
    )
    assert (
        collect_sorted_tuples(result_df.agg(F.sum("found"))) == [(599 * 600 // 2,)]
        and row_counter.value == 1000
    )


def test_attribution_is_computed_once_with_hot_customer(spark, messy, monkeypatch):
    monkeypatch.setattr(timeline.count_between, "__defaults__", (10,))
    mart = Mart.of(spark, messy)
    request_count = mart.requests.count()
    mart.requests, row_counter = with_row_counter(mart.requests)
    result_df = JOBS["match_batch_contacts"](spark, mart)
    assert_same_rows(result_df, run_sql_definition("match_batch_contacts", messy))
    assert (
        "_at_start" in get_query_plan(result_df) and row_counter.value == request_count
    )


def test_attach_routes_all_hot_keys_to_inner_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "_SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "_CROWDED_ROWS", 100)
    hot_key_counts = []
    original_split_by = joins.split_by
    monkeypatch.setattr(
        joins,
        "split_by",
        lambda df, keys_df: hot_key_counts.append(keys_df.count())
        or original_split_by(df, keys_df),
    )
    left_df = spark.range(100).selectExpr("nullif(id, 7) AS key")
    right_df = spark.range(6010).selectExpr(
        "if(id < 6000, id % 60, id - 5930) AS key", "id"
    )
    assert_same_rows(
        attach(left_df, right_df, ["key"]), left_df.join(right_df, "key", "left")
    )
    assert hot_key_counts == [60, 60]


def test_winners_plan_applies_window_group_limit_before_each_shuffle(spark, messy):
    limits = re.findall(
        r"row_number\(\), 1, (Partial|Final)",
        get_query_plan(Mart.of(spark, messy).winners),
    )
    assert limits == ["Partial", "Final"] * 2


def test_predicate_pushdown_and_column_pruning(spark, messy):
    plan = get_query_plan(Mart.of(spark, messy).winners)
    assert "In(channel_cd, [telegramm,telepathy])" in plan
    assert "participant_id" not in plan and "contact_history_status_cd" not in plan


def test_skew_safe_join_splits_hot_key_across_tasks(spark):
    skewed_df = spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(5000).groupBy((F.col("id") % 1000).alias("key")).count()
    with configured(spark, CLUSTER_LIKE_CONF):
        assert largest_task_share(skewed_df.join(lookup_df, "key", "left")) > 0.33
        assert largest_task_share(skew_safe_join(skewed_df, lookup_df, ["key"])) < 0.1


def test_attach_splits_right_side_hot_key_across_tasks(spark):
    left_df = spark.range(5000).selectExpr("nullif(id, 7) AS key", "id % 2 AS kind")
    right_df = spark.range(600_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id % 3 AS kind", "id"
    )
    plain_join_df = left_df.join(right_df, ["key", "kind"], "left")
    with configured(spark, CLUSTER_LIKE_CONF):
        result_df = attach(left_df, right_df, ["key", "kind"])
        assert (
            largest_task_share(plain_join_df) > 0.9
            and largest_task_share(result_df) < 0.1
        )
        assert_same_rows(result_df, plain_join_df)


def test_attach_distributes_null_keys_without_aqe(spark):
    left_df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS key", "id")
    # One right-side key equals the salt for row 0's null key. The two rows must not match.
    right_df = spark.range(100).selectExpr(
        "if(id = 0, xxhash64(id), id) AS key", "id AS found"
    )
    with configured(spark, CLUSTER_LIKE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        result_df = attach(left_df, right_df, ["key"], spread_by=["id"])
        assert largest_task_share(result_df) < 0.1
    assert_same_rows(result_df, left_df.join(right_df, "key", "left"))


@pytest.mark.parametrize(
    "count, is_shuffled", [(1_000, False), (200_000, True), (10**9, False)]
)
def test_only_tables_of_a_few_megabytes_are_repartitioned(spark, count, is_shuffled):
    has_multiple_cores = spark.sparkContext.defaultParallelism > 1
    assert (
        "Exchange"
        in get_query_plan(repartition_small_table(spark.range(count), ["id"]))
    ) == (is_shuffled and has_multiple_cores)


def test_report_on_repartitioned_contacts_matches_sql_definition(spark, large_sample):
    report_df = JOBS["campaign_response_report"](spark, large_sample)
    assert_same_rows(
        report_df, run_sql_definition("campaign_response_report", large_sample)
    )


def test_number_rows_splits_hot_key_across_tasks(spark):
    skewed_df = spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    with configured(spark, CLUSTER_LIKE_CONF):
        assert (
            largest_task_share(number_rows(skewed_df, ["key", "id"], "position")) < 0.1
        )


def test_single_customer_skew_does_not_cause_join_explosion(spark, tmp_path):
    """Joining this customer's contacts to their requests or follow-ups would produce 40 billion rows."""
    row_count = 200_000
    base_warehouse = Warehouse(spark, Tables().touch(-1, 1, None).write(tmp_path))
    row_id, customer_id = F.col("id"), F.lit(1)
    ts = F.expr("TIMESTAMP_NTZ '2024-01-01 00:00:00' + id * INTERVAL 1 SECOND")

    def make_table(name: str, **columns) -> dict[str, DataFrame]:
        return {
            name: union_by_name(
                spark.range(row_count).withColumns(columns),
                base_warehouse.table(name).limit(0),
            )
        }

    tables = (
        make_table(
            "contact_history",
            contact_id=row_id,
            customer_id=customer_id,
            channel_cd=F.lit("telegramm"),
            contact_dttm=ts,
        )
        | make_table(
            "contact_offers",
            contact_id=row_id,
            offer_id=F.lit(9),
            campaign_cd=F.lit("pills campaign"),
        )
        | make_table(
            "product_requests",
            feed=F.lit("pills"),
            pills_request_id=row_id,
            gold_customer_id=customer_id,
            request_dt=ts,
        )
        | make_table(
            "batch_contacts",
            customer_id=customer_id,
            crm_prod_nm=F.lit("pills"),
            contact_dt=ts,
        )
    )
    responses_df = attribute_responses(
        spark, Mart(Warehouse(spark, base_warehouse.place, tables))
    )

    # Each day's requests are attributed to its last contact. For other contacts, every later batch contact is a follow-up.
    assert collect_sorted_tuples(
        responses_df.dropna(subset="request_id").groupBy("contact_id").count()
    ) == [
        (86_399, 86_400),
        (172_799, 86_400),
        (row_count - 1, row_count - 172_800),
    ]
    expected = F.when(
        F.isnull("request_id"), row_count - 1 - F.col("contact_id")
    ).otherwise(0)
    assert (
        responses_df.filter(F.col("cnt_batch_contacts_after") == expected).count()
        == 2 * row_count - 3
    )


def test_duplicate_source_rows_do_not_cause_join_explosion(spark, tmp_path):
    """Joining these tables without deduplication would produce 10**25 rows."""
    mart = Mart.of(
        spark, Tables().touch(1, 1, "01-01").request(7, 1, "01-02").write(tmp_path)
    )
    table_names = [
        "contact_history",
        "client_register",
        "contact_offers",
        "personal_offers",
        "product_requests",
    ]
    copy_no = F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    duplicated_mart = mart.with_tables(
        **{
            name: mart.table(name).withColumn("copy_no", copy_no)
            for name in table_names
        }
    )
    assert collect_sorted_tuples(
        duplicated_mart.winners, "request_id", "contact_id"
    ) == [(7, 1)]
