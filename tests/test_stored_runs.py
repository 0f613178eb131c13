"""Tests for comparing stored runs and erasing expired customers from a stored run."""

from __future__ import annotations

import shutil
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    STAGE_DEFINITIONS,
    assert_same_rows,
    get_parquet_mtimes,
    run_sql_definition,
    collect_sorted_tuples,
)
from touchmark import Mart, ResumeError, campaign_response_report
from touchmark.audits.runs import compare_report_runs, compare_reports
from touchmark.cli import main
from touchmark.definitions import build_sql_definition
from touchmark.maintenance.retention import erase_expired_customers, last_activity
from touchmark.plans.report import report_with_rebuilt_dictionary
from touchmark.plans.stages import (
    Stage,
    read_stage,
    require_same_switches,
    require_stages_before,
)
from touchmark.sources.store import TableStore, new_scratch_database, open_store

REPORT_KEY_SCHEMA = "customer_id long, contact_id long, offer_id long"
REPORT = f"{REPORT_KEY_SCHEMA}, b string, a string, request_cnt long, issue_sum decimal(35,2)"


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def output(finished_run, tmp_path) -> Path:
    return shutil.copytree(finished_run, tmp_path / "output")


@pytest.fixture(scope="module")
def retention(messy) -> tuple[str, pa.Array]:
    """Return the median last-activity timestamp as the cutoff, and the IDs of customers last active before it."""
    activity = run_sql_definition("last_activity", messy).sort_by("last_active")
    cutoff = activity["last_active"][len(activity) // 2]
    return (
        str(cutoff),
        activity["customer_id"]
        .filter(pc.less(activity["last_active"], cutoff))
        .combine_chunks(),
    )


def assert_erased(
    store: TableStore, messy: str, expired_ids: pa.Array, summary: list[tuple]
) -> None:
    for stage, name in zip(Stage, STAGE_DEFINITIONS):
        original = run_sql_definition(name, messy)
        is_expired = pc.is_in(original["customer_id"], expired_ids)
        erased, retained = original.filter(is_expired), original.filter(
            pc.invert(is_expired)
        )
        erased_sum, retained_sum = (
            pc.sum(table["issue_sum"]).as_py() if stage >= Stage.RESPONSES else None
            for table in (erased, retained)
        )
        assert summary[stage] == (
            stage,
            len(erased),
            len(erased["customer_id"].unique()),
            erased_sum,
            len(retained),
            retained_sum,
        )
        assert len(erased) and len(retained)
        assert_same_rows(read_stage(store, stage), retained)
    for path in get_parquet_mtimes(Path(store.path("").removeprefix("file:"))):
        assert not pc.any(
            pc.is_in(pq.read_table(path)["customer_id"], expired_ids)
        ).as_py()
    require_stages_before(store, Stage.REPORT)
    with pytest.raises(ResumeError, match="include_mobile=True"):
        require_same_switches(
            store, {"include_mobile": False, "rebuild_dictionary": False}
        )


def test_run_comparison_matches_sql_definition_and_does_not_modify_runs(
    spark, messy, finished_run, tmp_path
):
    new_run = tmp_path / "new"
    report_with_rebuilt_dictionary(spark, messy, new_run)
    mtimes_before = get_parquet_mtimes(finished_run), get_parquet_mtimes(new_run)
    assert (
        main(
            [
                "compare",
                "--old",
                str(finished_run),
                "--new",
                str(new_run),
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    with duckdb.connect() as connection:
        connection.register(
            "old_report", run_sql_definition("campaign_response_report", messy)
        )
        connection.register(
            "new_report", run_sql_definition("report_with_rebuilt_dictionary", messy)
        )
        expected = pa.table(connection.sql(build_sql_definition("report_differences")))
    assert_same_rows(TableStore(spark, tmp_path).read("report_differences"), expected)
    assert set(expected["change"].to_pylist()) == {"changed", "removed"}
    assert (
        get_parquet_mtimes(finished_run),
        get_parquet_mtimes(new_run),
    ) == mtimes_before
    assert compare_report_runs(spark, new_run, new_run).isEmpty()
    with pytest.raises(FileNotFoundError, match="no finished report"):
        compare_report_runs(spark, new_run, tmp_path / "nothing")


def test_compare_reports_detects_each_change_type(spark):
    amount = Decimal("2.50")
    cases = {
        "reordered": (
            [("x", "y", 1, None), ("z", None, 1, None)],
            [("z", None, 1, None), ("x", "y", 1, None)],
        ),
        "repeated": ([("x", "y", 1, amount)], [("x", "y", 1, amount)] * 3),
        "recombined": (
            [("x", "y", 0, None), ("y", "x", 0, None)],
            [("x", "x", 0, None), ("y", "y", 0, None)],
        ),
        "a value moved into a null": ([("x", None, 0, None)], [(None, "x", 0, None)]),
        "empty is not null": ([(None, "y", None, None)], [("", "y", 0, None)]),
        "credited": ([("x", "y", 0, None)] * 2, [("x", "y", 3, amount)] * 2),
        "removed": ([("x", "y", 2, amount)] * 2, []),
        "added": ([], [("x", "y", None, None)]),
    }
    old_df, new_df = (
        spark.createDataFrame(
            [
                (None, contact_id, None, *row)
                for contact_id, rows in enumerate(side)
                for row in rows
            ],
            REPORT,
        )
        for side in zip(*cases.values())
    )
    assert [
        row[3:] for row in collect_sorted_tuples(compare_reports(old_df, new_df))
    ] == [
        ("changed", 1, 3, "", 0, 0),
        ("changed", 2, 2, "", 0, 0),
        ("changed", 1, 1, "a,b", 0, 0),
        ("changed", 1, 1, "b,request_cnt", 0, 0),
        ("changed", 2, 2, "issue_sum,request_cnt", 3, amount),
        ("removed", 2, 0, None, -2, -amount),
        ("added", 0, 1, None, 0, 0),
    ]
    with pytest.raises(ValueError, match="columns differ: b"):
        compare_reports(old_df, new_df.drop("b"))


def test_last_activity(spark, messy, sample):
    for source_dir in (messy, sample):
        assert_same_rows(
            last_activity(Mart.of(spark, source_dir)),
            run_sql_definition("last_activity", source_dir),
        )


def test_catalog_erasure_removes_all_copies_and_is_idempotent(spark, messy, retention):
    (cutoff, expired_ids), store = retention, open_store(
        spark, new_scratch_database(spark)
    )
    campaign_response_report(spark, messy, store.root, start_with=0)
    source_mtimes = get_parquet_mtimes(Path(messy))
    summary = collect_sorted_tuples(
        erase_expired_customers(spark, messy, store.root, cutoff)
    )
    assert_erased(store, messy, expired_ids, summary)
    rerun_summary = collect_sorted_tuples(
        erase_expired_customers(spark, messy, store.root, cutoff)
    )
    assert rerun_summary == [
        (stage, 0, 0, None, *retained_totals)
        for stage, _, _, _, *retained_totals in summary
    ]
    assert get_parquet_mtimes(Path(messy)) == source_mtimes


def test_erasure_recovers_from_repeated_crashes_without_data_loss(
    spark, messy, output, retention, monkeypatch
):
    (cutoff, expired_ids), original_write = retention, TableStore._write
    # Each table takes three writes: stage the retained rows, overwrite the table, then clear the staging directory.
    crash_points = {
        1: "midway",
        3: "midway",
        4: "after",
        7: "before",
        12: "midway",
        15: "after",
        21: "midway",
    }
    call_counter = iter(range(1, 100))

    def write_or_crash(store, name, df, *options):
        crash_point = crash_points.pop(next(call_counter), None)
        if crash_point != "before":
            original_write(
                store, name, df.limit(1) if crash_point == "midway" else df, *options
            )
        if crash_point == "midway":
            Path(store.path(name), "_SUCCESS").unlink()
        if crash_point:
            raise SimulatedCrash

    monkeypatch.setattr(TableStore, "_write", write_or_crash)
    while crash_points:
        with pytest.raises(SimulatedCrash):
            erase_expired_customers(spark, messy, output, cutoff)
    summary = collect_sorted_tuples(
        erase_expired_customers(spark, messy, output, cutoff)
    )
    assert_erased(TableStore(spark, output), messy, expired_ids, summary)


def test_default_run_can_resume_after_erasure(spark, messy, retention, tmp_path):
    campaign_response_report(spark, messy, tmp_path, stop_after=Stage.RESPONSES)
    summary_df = erase_expired_customers(spark, messy, tmp_path, retention[0])
    assert collect_sorted_tuples(summary_df, "stage", F.col("erased_rows") > 0) == [
        (stage, stage in (3, 4)) for stage in range(6)
    ]
    report_df = campaign_response_report(
        spark, messy, tmp_path, start_with=Stage.REPORT
    )
    assert (
        report_df.count() == collect_sorted_tuples(summary_df)[Stage.COMMUNICATIONS][4]
    )


def test_erasure_rejects_unfinished_or_missing_run(
    spark, messy, output, retention, tmp_path
):
    (output / "report" / "_SUCCESS").unlink()
    mtimes_before = get_parquet_mtimes(output)
    with pytest.raises(ResumeError, match="unfinished"):
        erase_expired_customers(spark, messy, output, retention[0])
    assert get_parquet_mtimes(output) == mtimes_before
    with pytest.raises(FileNotFoundError):
        erase_expired_customers(spark, messy, tmp_path / "nothing", retention[0])
