"""Test the report job's output tables, failure handling, resume and repair."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    STAGE_DEFINITIONS,
    assert_same_rows,
    get_parquet_mtimes,
    run_sql_definition,
    run_sql,
    collect_sorted_tuples,
)
from touchmark import (
    Mart,
    ResumeError,
    SourceError,
    Warehouse,
    campaign_response_report,
)
from touchmark.audits.requests import VALID_TABLE, quarantine_bad_requests
from touchmark.definitions import build_sql_definition
from touchmark.maintenance.dictionary import merge_campaign_dictionary
from touchmark.maintenance.responses import replace_product_responses
from touchmark.plans.publishing import publish_report_tables
from touchmark.plans.report import (
    DICTIONARY_TABLE,
    append_mobile_contacts,
    attribute_responses,
    report_with_rebuilt_dictionary,
)
from touchmark.plans.stages import (
    Stage,
    read_stage,
    stage_contacts_with_branch,
    stage_offer_products,
    stage_offers_and_reactions,
)
from touchmark.schemas import SOURCE_TABLES
from touchmark.sources.store import TableStore


@pytest.fixture
def output(finished_run, tmp_path) -> Path:
    """Copy all six tables of a completed run to a temporary directory and return its path."""
    return shutil.copytree(finished_run, tmp_path / "output")


def make_mart_with_tables(spark, folder: str, table_names) -> Mart:
    warehouse = Warehouse(spark, folder)
    return Mart(
        Warehouse(
            spark, tables={name: warehouse.as_stored(name) for name in table_names}
        )
    )


def test_resume_overwrites_partial_stage_and_preserves_upstream_stages(
    spark, messy, output
):
    store = TableStore(spark, output)
    attribute_responses(
        spark,
        messy,
        output,
        settings=Mart.of(spark, messy).settings.for_product("dolphin"),
    )
    (output / "responses" / "_SUCCESS").unlink()
    mtimes_before = [get_parquet_mtimes(output / stage.table) for stage in Stage]

    campaign_response_report(
        spark,
        make_mart_with_tables(spark, messy, ["product_requests", "batch_contacts"]),
        output,
        start_with=4,
    )

    assert [
        get_parquet_mtimes(output / stage.table) == mtimes_before[stage]
        for stage in Stage
    ] == [True] * 4 + [False] * 2
    for stage, name in zip(Stage, STAGE_DEFINITIONS):
        assert_same_rows(read_stage(store, stage), run_sql_definition(name, messy))


def test_run_can_stop_and_resume_at_any_stage(spark, messy, tmp_path):
    for stage, name in zip(Stage, STAGE_DEFINITIONS):
        stage_df = campaign_response_report(
            spark, messy, tmp_path, start_with=stage, stop_after=stage
        )
        assert_same_rows(stage_df, run_sql_definition(name, messy))
        assert len(list(tmp_path.iterdir())) == stage + 1


def test_default_run_can_resume_after_communications_stage(spark, messy, tmp_path):
    campaign_response_report(spark, messy, tmp_path, stop_after=Stage.COMMUNICATIONS)
    with pytest.raises(ResumeError, match="stage 0 .* is missing"):
        campaign_response_report(
            spark, messy, tmp_path, start_with=Stage.COMMUNICATIONS
        )
    resumed_df = campaign_response_report(
        spark, messy, tmp_path, start_with=Stage.RESPONSES
    )
    assert_same_rows(resumed_df, run_sql_definition("campaign_response_report", messy))


def test_resume_fails_on_missing_upstream_stage(spark, messy, finished_run, tmp_path):
    output = shutil.copytree(
        finished_run,
        tmp_path / "output",
        ignore=shutil.ignore_patterns("offer_products"),
    )
    with pytest.raises(ResumeError, match="stage 2 .* is missing"):
        campaign_response_report(spark, messy, output, start_with=4)


def test_resume_fails_on_incomplete_upstream_stage(spark, messy, output):
    (output / "communications" / "_SUCCESS").unlink()
    with pytest.raises(ResumeError, match="stage 3 .* is unfinished"):
        campaign_response_report(spark, messy, output, start_with=4)


def test_resume_fails_on_stages_from_different_runs(spark, messy, output):
    campaign_response_report(spark, messy, output, stop_after=0)
    with pytest.raises(ResumeError, match="stage 1 .* is out of date"):
        campaign_response_report(spark, messy, output, start_with=4)


def test_rerun_overwrites_previous_output(spark, empty, output):
    campaign_response_report(spark, empty, output)
    assert [
        read_stage(TableStore(spark, output), stage).count()
        for stage in list(Stage)[3:]
    ] == [0, 0, 0]


def test_invalid_sources_fail_before_any_write(spark, messy, output):
    mtimes_before = get_parquet_mtimes(output)
    with pytest.raises(SourceError, match="batch_contacts is missing"):
        campaign_response_report(
            spark,
            make_mart_with_tables(
                spark, messy, set(SOURCE_TABLES) - {"batch_contacts"}
            ),
            output,
        )
    for table, column in [
        ("batch_contacts", "contact_dt"),
        ("product_requests", "depo_product"),
    ]:
        overrides = {table: Warehouse(spark, messy).table(table).drop(column)}
        with pytest.raises(SourceError, match=f"{table} is missing.*{column}"):
            campaign_response_report(
                spark, Mart(Warehouse(spark, messy, overrides)), output
            )
    assert get_parquet_mtimes(output) == mtimes_before


def test_rebuilt_dictionary_is_written_without_manual_dictionary(
    spark, messy, tmp_path
):
    source = make_mart_with_tables(
        spark, messy, set(SOURCE_TABLES) - {"campaign_dict", "mobile_offers"}
    )
    assert report_with_rebuilt_dictionary(spark, source, tmp_path).count() > 0
    assert_same_rows(
        TableStore(spark, tmp_path).read(DICTIONARY_TABLE),
        run_sql_definition("build_campaign_dictionary", messy),
    )


def test_stage_reads_stored_upstream_stage(spark, messy, tmp_path):
    control_df = (
        Warehouse(spark, messy).table("contact_history").filter("ctrl_grp_flg = 1")
    )
    stage_contacts_with_branch(spark, messy, tmp_path, contacts=control_df)
    expected = run_sql(
        f"{build_sql_definition('stage_offers_and_reactions')} WHERE ctrl_grp_flg = 1",
        messy,
    )
    assert_same_rows(stage_offers_and_reactions(spark, messy, tmp_path), expected)


def test_stage_rebuilds_stale_upstream_stage(spark, messy, output):
    control_df = (
        Warehouse(spark, messy).table("contact_history").filter("ctrl_grp_flg = 1")
    )
    stage_contacts_with_branch(spark, messy, output, contacts=control_df)
    expected = run_sql(
        f"{build_sql_definition('stage_offer_products')} WHERE ctrl_grp_flg = 1", messy
    )
    assert_same_rows(stage_offer_products(spark, messy, output), expected)


def test_publish_repair_and_resume_with_catalog_tables(spark, messy, empty):
    assert set(
        collect_sorted_tuples(
            publish_report_tables(spark, empty, "catalog:marts"), "row_cnt", "null_cnt"
        )
    ) == {(0, 0)}
    spark.range(3).write.saveAsTable("marts.other")
    spark.range(3).write.saveAsTable(
        "marts.report", mode="overwrite", path=f"{empty}/older"
    )
    column_stats_df = publish_report_tables(spark, messy, "catalog:marts")
    expected_tables = [run_sql_definition(name, messy) for name in STAGE_DEFINITIONS]
    assert collect_sorted_tuples(column_stats_df.drop("data_type")) == [
        (stage, stage.table, column, len(table), table[column].null_count)
        for stage, table in zip(Stage, expected_tables)
        for column in sorted(table.column_names)
    ]
    replace_product_responses(spark, messy, "catalog:marts", "pills")
    campaign_response_report(spark, messy, "catalog:marts", start_with=Stage.REPORT)
    append_mobile_contacts(spark, messy, "catalog:marts")
    for stage, table in zip(Stage, expected_tables):
        assert_same_rows(spark.sql(f"SELECT * FROM marts.{stage.table}"), table)
    assert spark.table("marts.other").count() == 3


def test_append_mobile_contacts_rejects_export_with_added_rows(spark, messy, tmp_path):
    mart = Mart.of(spark, messy)
    initial_export_df = mart.table("mobile_offers").filter("creation_dt < '2024-05'")
    append_mobile_contacts(
        spark, mart.with_tables(mobile_offers=initial_export_df), tmp_path
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    with pytest.raises(ValueError, match="another row under"):
        append_mobile_contacts(spark, messy, tmp_path)
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_append_mobile_contacts_completes_partial_write_idempotently(
    spark, messy, tmp_path
):
    mart = Mart.of(spark, messy)
    store = TableStore(spark, tmp_path)
    partial_df = mart.outbound_communications.unionByName(
        mart.mobile_communications.filter("customer_id < 5")
    )
    store.replace("communications", partial_df.select(partial_df.columns[::-1]))
    for _ in range(2):
        assert_same_rows(
            append_mobile_contacts(spark, messy, tmp_path),
            run_sql_definition("mobile_communications", messy),
        )
    assert_same_rows(
        store.read("communications"), run_sql_definition("build_communications", messy)
    )


def test_replacing_one_product_preserves_other_partitions(spark, messy, tmp_path):
    stale_df = (
        Warehouse(spark, messy).table("product_requests").filter("feed != 'pills'")
    )
    attribute_responses(
        spark, Mart(Warehouse(spark, messy, {"product_requests": stale_df})), tmp_path
    )
    other_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(tmp_path).items()
        if "=pills" not in str(path)
    }
    for _ in range(2):
        replaced_df = replace_product_responses(spark, messy, tmp_path, "pills")
        assert_same_rows(replaced_df, run_sql_definition("attribute_responses", messy))
    assert other_mtimes and other_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_failed_replacement_preserves_existing_rows_or_blocks_resume(
    spark, messy, output
):
    mart = Mart.of(spark, messy)
    mtimes_before = get_parquet_mtimes(output)
    failing_df = mart.table("batch_contacts").filter(
        F.raise_error("unreadable").isNull()
    )
    with pytest.raises(SparkRuntimeException, match="unreadable"):
        replace_product_responses(
            spark, mart.with_tables(batch_contacts=failing_df), output, "pills"
        )
    assert get_parquet_mtimes(output) == mtimes_before

    with pytest.MonkeyPatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(DataFrameWriter, "parquet")
        replace_product_responses(spark, messy, output, "pills")
    with pytest.raises(ResumeError, match="stage 4 .* is unfinished"):
        campaign_response_report(spark, messy, output, start_with=5)
    replace_product_responses(spark, messy, output, "pills")
    resumed_df = campaign_response_report(spark, messy, output, start_with=5)
    assert_same_rows(resumed_df, run_sql_definition("campaign_response_report", messy))


def test_repair_preserves_labels_and_options_of_original_run(spark, messy, tmp_path):
    report_with_rebuilt_dictionary(spark, messy, tmp_path)
    replace_product_responses(spark, messy, tmp_path, "pills")
    with pytest.raises(ResumeError, match="built with rebuild_dictionary=True"):
        campaign_response_report(
            spark, messy, tmp_path, start_with=5, include_mobile=False
        )
    run_options = {"include_mobile": False, "rebuild_dictionary": True}
    resumed_df = campaign_response_report(
        spark, messy, tmp_path, start_with=5, **run_options
    )
    assert_same_rows(
        resumed_df, run_sql_definition("report_with_rebuilt_dictionary", messy)
    )


def test_replacement_requires_known_product_and_existing_table(spark, messy, tmp_path):
    with pytest.raises(ValueError, match="Unknown product 'walrus'"):
        replace_product_responses(spark, messy, tmp_path, "walrus")
    with pytest.raises(FileNotFoundError):
        replace_product_responses(spark, messy, tmp_path, "pills")


def test_dictionary_merge_is_idempotent(spark, messy, empty, tmp_path):
    initial_rows = collect_sorted_tuples(
        merge_campaign_dictionary(spark, messy, tmp_path).drop("action")
    )
    assert collect_sorted_tuples(merge_campaign_dictionary(spark, messy, tmp_path)) == [
        (*row, "kept") for row in initial_rows
    ]
    (tmp_path / "merged_dictionary" / "_SUCCESS").unlink()
    assert (
        collect_sorted_tuples(
            merge_campaign_dictionary(spark, empty, tmp_path).drop("action")
        )
        == initial_rows
    )


def test_manual_label_added_after_merge_overrides_proposed_label(
    spark, messy, tmp_path
):
    mart = Mart.of(spark, messy)
    name, code, *_ = (
        merge_campaign_dictionary(spark, mart, tmp_path)
        .filter("action != 'kept'")
        .first()
    )
    manual_labels_df = mart.table("campaign_dict").union(
        spark.createDataFrame([(name, code, "by hand")])
    )
    merged_rows = collect_sorted_tuples(
        merge_campaign_dictionary(
            spark, mart.with_tables(campaign_dict=manual_labels_df), tmp_path
        )
    )
    assert [row[2:] for row in merged_rows if row[:2] == (name, code)] == [
        ("by hand", "kept")
    ]


def test_union_of_valid_and_quarantined_rows_equals_all_requests(
    spark, messy, messy_doubled, tmp_path
):
    quarantine_bad_requests(spark, messy_doubled, tmp_path)
    quarantined_df = quarantine_bad_requests(spark, messy, tmp_path).drop("reasons")
    valid_df = TableStore(spark, tmp_path).read(VALID_TABLE)
    assert_same_rows(
        valid_df.unionByName(quarantined_df),
        run_sql_definition("normalize_requests", messy),
    )
