"""Tests that large-table optimizations reduce shuffle and storage size without changing results."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support import (
    STAGE_DEFINITIONS,
    assert_same_rows,
    configured,
    get_parquet_mtimes,
    run_sql_definition,
)
from tests.test_scale import get_query_plan
from touchmark import Mart, campaign_response_report
from touchmark.audits import runs
from touchmark.maintenance import winners
from touchmark.maintenance.responses import replace_product_responses
from touchmark.operators import attribution, joins, windows
from touchmark.operators.report import MEASURES, attach_measures
from touchmark.plans import report as jobs
from touchmark.plans import steps
from touchmark.plans.stages import Stage, read_stage
from touchmark.scratch import pin
from touchmark.sources.store import TableStore
from touchmark.streaming.communications import LiveCommunications

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(joins, "_SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "_MIN_ABBREVIATED_BYTES", 0)
    monkeypatch.setattr(joins, "_MIN_ABBREVIATED_ROWS", 0)
    monkeypatch.setattr(joins, "_MIN_FILTER_KEYS", 0)


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle in the query plan, with auto-broadcast disabled."""
    with configured(df.sparkSession, NO_BROADCAST_CONF):
        exchange_inputs = re.findall(
            r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df.select("*"))
        )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def collect_campaign_names(df: DataFrame) -> set[str]:
    return {name for (name,) in df.select("campaign_nm").distinct().collect()}


@pytest.fixture
def credited_touches(monkeypatch) -> list[DataFrame]:
    """Capture the touches DataFrame passed to each ``jobs.responses`` call."""
    captured_dfs = []
    monkeypatch.setattr(
        jobs,
        "responses",
        lambda *args: captured_dfs.append(args[0]) or attribution.responses(*args),
    )
    return captured_dfs


def test_dictionary_encode_preserves_nulls_and_skips_high_cardinality_groups(
    spark, as_if_large
):
    string_exprs = (
        "get(array('', 'x'), int(id % 3)) AS a",
        "get(array('x'), int(id % 2)) AS b",
        "string(id) AS c",
    )
    df = spark.range(70_000).selectExpr("id", *string_exprs, "id % 40000 AS d")
    encoded_df, decode = joins.dictionary_encode(
        df, [["a", "b"], ["c"], ["absent"], ["d"]]
    )
    assert encoded_df.columns == ["id", "c", "_codes"]
    assert_same_rows(decode(encoded_df), df)


def test_compare_reports_uses_one_shuffle_without_names_unless_key_is_skewed(
    spark, finished_run, as_if_large, monkeypatch
):
    old_df = read_stage(TableStore(spark, finished_run), Stage.REPORT)
    subset_df = pin(old_df.filter("contact_id % 5 != 0").distinct())
    new_df = subset_df.replace("telepathy", None, "channel_cd").fillna(7, "request_cnt")
    diff_df = runs.compare_reports(old_df, new_df)
    (columns,) = get_shuffled_columns(diff_df)
    assert (
        "campaign_nm" not in columns
        and not diff_df.filter("changed_columns LIKE '%,%'").isEmpty()
    )
    monkeypatch.setattr(runs, "_CROWDED_ROWS", 2)
    assert_same_rows(runs.compare_reports(old_df, new_df), diff_df)


def test_stages_use_zstd_compression(finished_run):
    footers = (pq.read_metadata(path) for path in get_parquet_mtimes(finished_run))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_early_stages_do_not_shuffle_names(spark, messy, as_if_large, monkeypatch):
    store = TableStore(spark)
    original_replace = TableStore.replace
    shuffles = []

    def record_shuffles_and_replace(self, name, df):
        shuffles.extend(get_shuffled_columns(df))
        return original_replace(self, name, df)

    monkeypatch.setattr(TableStore, "replace", record_shuffles_and_replace)
    result_df = campaign_response_report(
        spark, messy, store.root, stop_after=Stage.OFFER_PRODUCTS
    )
    assert shuffles and not any(
        "branch_nm" in columns and "contact_id" in columns for columns in shuffles
    )
    assert_same_rows(
        result_df, run_sql_definition(STAGE_DEFINITIONS[Stage.OFFER_PRODUCTS], messy)
    )


def test_measures_are_attached_without_shuffling_names(
    spark, messy, finished_run, as_if_large
):
    store = TableStore(spark, finished_run)
    report_df = attach_measures(
        read_stage(store, Stage.COMMUNICATIONS), read_stage(store, Stage.RESPONSES)
    )
    assert (
        set()
        .union(*get_shuffled_columns(report_df))
        .isdisjoint({"channel_cd", "branch_nm", "campaign_nm"})
    )
    assert_same_rows(report_df, run_sql_definition("campaign_response_report", messy))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large
):
    df = spark.range(20_000).selectExpr("int(nullif(id, 7)) AS key")
    lookup_df = spark.range(2000).selectExpr("id % 1000 * 20 AS key", "id")
    assert (
        1000
        <= joins.build_bloom_filter(lookup_df.select("key"))(df, "left_semi").count()
        < 1200
    )
    assert_same_rows(
        joins.attach(df, lookup_df, ["key"], sparse=True),
        df.join(lookup_df, "key", "left"),
    )


def test_offers_are_joined_to_products_before_contacts(spark, messy, as_if_large):
    communications_df = Mart.of(spark, messy).outbound_communications
    assert {
        "_contact_id_wanted",
        "offer_id",
        "campaign_cd",
        "product_cd",
    } in get_shuffled_columns(communications_df)
    assert_same_rows(
        communications_df, run_sql_definition("outbound_communications", messy)
    )


def test_attribution_ranks_only_touches_near_a_request(
    spark, messy, shared_mart, as_if_large, monkeypatch
):
    mart = shared_mart(messy)
    original_last_touch = attribution.last_touch
    captured_dfs = []
    monkeypatch.setattr(
        attribution,
        "last_touch",
        lambda *args: captured_dfs.append(args[0]) or original_last_touch(*args),
    )
    attributed_df = attribution.attribute_requests_to_touches(
        mart.touches, mart.requests
    )
    assert captured_dfs[0].distinct().count() < mart.touches.count()
    monkeypatch.setattr(joins, "_MIN_FILTER_KEYS", 10**9)
    assert_same_rows(
        attributed_df,
        attribution.attribute_requests_to_touches(mart.touches, mart.requests),
    )


def test_loads_merge_only_touches_near_a_request(
    spark, messy, as_if_large, monkeypatch
):
    ledger = winners.Winners(spark, messy)
    original_merge = winners.merge_touches
    captured_dfs = []
    monkeypatch.setattr(
        winners,
        "merge_touches",
        lambda df, flag: captured_dfs.append(df) or original_merge(df, flag),
    )
    contacts_df, feeds_df = ledger.mart.tables(*ledger.inputs)
    ledger.apply(1, contacts_df.filter("hash(contact_id) % 2 = 0"), feeds_df.limit(0))
    assert captured_dfs[0].isEmpty() and not ledger.touch_log.read().isEmpty()
    ledger.apply(2, contacts_df.filter("hash(contact_id) % 2 != 0"), feeds_df)
    assert_same_rows(ledger.read(), run_sql_definition("last_touch_winners", messy))


def test_touches_without_requests_skip_response_lookup(
    messy, shared_mart, as_if_large, monkeypatch
):
    mart = shared_mart(messy)
    with_responded = windows.with_responded
    captured_dfs = []
    touches_df = pin(mart.touches.dropna(subset="window_end"))
    max_window = mart.settings.longest_window
    requests_df = pin(mart.requests.filter("customer_id % 2 = 0"))
    monkeypatch.setattr(
        windows,
        "with_responded",
        lambda *args: captured_dfs.append(args[0]) or with_responded(*args),
    )
    no_response_df = windows.without_response(touches_df, requests_df, max_window)
    assert 0 < captured_dfs[0].count() < touches_df.count()
    assert_same_rows(
        no_response_df,
        with_responded(touches_df, requests_df, max_window)
        .filter("NOT responded")
        .drop("responded"),
    )


def test_loads_use_zstd_compression(spark, messy, tmp_path):
    ledger = LiveCommunications(spark, messy, tmp_path)
    ledger.apply(1, ledger.mart.table("contact_history"))
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in get_parquet_mtimes(tmp_path)
    } == {"ZSTD"}


def test_name_codec_preserves_sort_order_and_skips_high_cardinality_columns(
    spark, as_if_large
):
    name_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN '' ELSE concat(if(id % 2 = 0, 'Я', 'z'), id % 300) END AS name"
    df = spark.range(900, numPartitions=4).selectExpr("id", name_expr)
    encode, decode = joins.build_name_codec(df.select("name"), df)
    assert encode(df).filter("length(name) != 4").isEmpty()
    assert decode(encode(df)).sort("id").collect() == df.sort("id").collect()
    assert (
        encode(df).sort("name", "id").select("id").collect()
        == df.sort("name", "id").select("id").collect()
    )
    high_cardinality_df = spark.range(70_000).selectExpr("string(id) AS name")
    assert all(
        transform(high_cardinality_df) is high_cardinality_df
        for transform in joins.build_name_codec(
            high_cardinality_df, high_cardinality_df
        )
    )


def test_staged_run_attributes_touches_with_encoded_names(
    spark, messy, as_if_large, credited_touches
):
    store = TableStore(spark)
    campaign_response_report(spark, messy, store.root, start_with=0)
    assert set(map(len, collect_campaign_names(*credited_touches))) == {4}
    for stage in Stage:
        assert_same_rows(
            read_stage(store, stage),
            run_sql_definition(STAGE_DEFINITIONS[stage], messy),
        )


def test_measures_are_shuffled_once_unless_key_is_skewed(
    spark, messy, finished_run, as_if_large, monkeypatch
):
    store = TableStore(spark, finished_run)
    communications_df = read_stage(store, Stage.COMMUNICATIONS)
    responses_df = read_stage(store, Stage.RESPONSES)
    assert (
        len(get_shuffled_columns(attach_measures(communications_df, responses_df))) == 2
    )
    assert (
        attach_measures(communications_df, responses_df.limit(0)).count()
        == communications_df.count()
    )
    monkeypatch.setattr(joins, "_CROWDED_ROWS", 2)
    report_df = attach_measures(communications_df, responses_df)
    assert len(get_shuffled_columns(report_df)) == 3
    assert_same_rows(report_df, run_sql_definition("campaign_response_report", messy))


def test_prune_by_ids_handles_many_non_contiguous_ids(spark, as_if_large):
    df = spark.range(20_000)
    ids_df = spark.range(0, 20_000, 10)
    pruned_df = joins.prune_by_ids(df, ids_df)
    assert ids_df.subtract(pruned_df).isEmpty() and pruned_df.count() < 2400


def test_replace_product_responses_uses_only_matching_offers(
    spark, messy, as_if_large, credited_touches
):
    mart = Mart.of(spark, messy)
    store = TableStore(spark)
    offers_df = spark.sql("VALUES (1, 1, 'a'), (2, 1, 'b'), (3, 1, 'c')").toDF(
        "offer_id", "participant_id", "product_cd"
    )
    labels_df = spark.sql(
        "VALUES ('x', 'a', 'pills'), ('x', 'b', 'dolphin') AS t(campaign_nm, product_cd, crm_prod_nm)"
    )
    small_mart = mart.with_tables(personal_offers=offers_df, campaign_dict=labels_df)
    pills_mart = Mart.of(spark, small_mart, mart.settings.for_product("pills"))
    assert [
        row.offer_id
        for row in pills_mart.for_responses().table("personal_offers").collect()
    ] == [1]
    stale_mart = mart.with_tables(
        product_requests=mart.table("product_requests").filter("feed != 'pills'")
    )
    jobs.attribute_responses(spark, stale_mart, store.root)
    assert_same_rows(
        replace_product_responses(spark, mart, store.root, "pills"),
        run_sql_definition("attribute_responses", messy),
    )
    assert [
        set(map(len, collect_campaign_names(touches_df)))
        for touches_df in credited_touches
    ] == [{4}, {4}]


def test_report_planning_does_not_evaluate_unmaterialized_responses(
    spark, messy, as_if_large, credited_touches
):
    report_df = pin(steps.attach_response_metrics(spark, messy))
    assert_same_rows(report_df, run_sql_definition("campaign_response_report", messy))
    assert set(map(len, collect_campaign_names(*credited_touches))) == {4}
    communications_df = report_df.drop(*MEASURES)
    fail_on_eval_df = report_df.filter(
        "assert_true(contact_id IS NULL) IS NULL"
    ).selectExpr("*", "1 request_id", "1 issue_id")
    assert (
        attach_measures(communications_df, fail_on_eval_df, communications_df).columns
        == report_df.columns
    )


def test_touch_deduplication_adds_no_shuffle_unless_key_is_skewed(
    spark, messy_doubled, as_if_large, monkeypatch
):
    default_plan_df = Mart.of(spark, messy_doubled).touches
    monkeypatch.setattr(joins, "_CROWDED_ROWS", 2)
    skew_plan_df = Mart.of(spark, messy_doubled).touches
    assert (
        len(get_shuffled_columns(default_plan_df))
        == len(get_shuffled_columns(skew_plan_df)) - 3
    )
    assert_same_rows(default_plan_df, skew_plan_df)


def test_loads_rank_daily_touches_with_encoded_names(
    spark, messy, as_if_large, monkeypatch
):
    ledger = winners.Winners(spark, messy)
    original_daily_leaders = winners.daily_leaders
    captured_dfs = []
    monkeypatch.setattr(
        winners,
        "daily_leaders",
        lambda df: captured_dfs.append(df) or original_daily_leaders(df),
    )
    ledger.apply(1, *ledger.mart.tables(*ledger.inputs))
    assert set(map(len, collect_campaign_names(*captured_dfs))) == {4}
    assert_same_rows(ledger.read(), run_sql_definition("last_touch_winners", messy))


def test_mobile_attribution_uses_encoded_names(
    spark, messy, as_if_large, credited_touches
):
    assert_same_rows(
        jobs.attribute_mobile_responses(spark, messy),
        run_sql_definition("attribute_mobile_responses", messy),
    )
    assert set(map(len, collect_campaign_names(*credited_touches))) == {4}
