"""Test the CLI using the shared test SparkSession."""

from __future__ import annotations

import json
import shutil

import pytest

from tests.support import (
    assert_same_rows,
    configured,
    run_sql_definition,
    collect_sorted_tuples,
)
from touchmark.catalog import JOBS, LEDGERS
from touchmark.cli import main
from touchmark.sources.store import TableStore


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "output")


@pytest.fixture
def run(messy, store):
    return lambda *args: main(
        [args[0], "--source", messy, "--output", store.root, *map(str, args[1:])]
    )


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    described_jobs = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    }
    assert described_jobs >= {*JOBS, *LEDGERS}


def test_report_with_no_mobile_and_rebuild_dictionary_flags(run, store, messy):
    assert run("report", "--no-mobile", "--rebuild-dictionary") == 0
    assert_same_rows(
        store.read("report"),
        run_sql_definition("report_with_rebuilt_dictionary", messy),
    )


def test_run_applies_job_options_and_settings(run, store, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"channels": ["sms"], "window_days": {"sms": 2}})
    )
    assert (
        run(
            "run",
            "window_length_sensitivity",
            "--settings",
            settings_path,
            "--option",
            "lengths=[2, 5]",
        )
        == 0
    )
    rows = collect_sorted_tuples(
        store.read("window_length_sensitivity"), "channel_cd", "window_days"
    )
    assert rows == [("sms", 2)] * 6 + [("sms", 5)] * 6


def test_recommended_spark_conf_can_be_overridden(run, spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with configured(spark, {conf_key: "true"}):
        assert run("run", "distinct_campaigns", "--conf", f"{conf_key}=false") == 0
        assert spark.conf.get(conf_key) == "false"


def test_load_is_idempotent_and_compact_preserves_rows(run, store, messy, capsys):
    for _ in range(2):
        assert run("load", "request_status", "--number", 1, "--rows", messy) == 0
    assert capsys.readouterr().out.count("applied before") == 1
    assert run("compact", "request_status", "--max-folders", 0) == 0
    assert_same_rows(
        LEDGERS["request_status"](store.spark, messy, store.root).read(),
        run_sql_definition("request_status", messy),
    )


def test_follow_ingests_inbox_files(run, store, messy, tmp_path):
    (tmp_path / "contact_history").mkdir()
    shutil.copy(f"{messy}/contact_history.parquet", tmp_path / "contact_history")
    assert (
        run("follow", "contact_episodes", "--inbox", tmp_path, "--period-days", 30) == 0
    )
    episodes_df = LEDGERS["contact_episodes"](store.spark, messy, store.root).read()
    assert_same_rows(episodes_df, run_sql_definition("contact_episodes", messy))


@pytest.mark.parametrize(
    ("words", "message"),
    [
        (["report", "--source", "/nowhere"], "contact_history is missing"),
        (["report", "--start-with", "3"], "Cannot start with stage 3"),
        (
            ["run", "best_campaigns_per_month", "--option", "top=3"],
            "has no option top; it takes places",
        ),
        (["run", "replace_product_responses"], "needs --option product"),
    ],
)
def test_errors_print_message_and_return_nonzero_exit_code(run, capsys, words, message):
    assert run(*words) == 1
    assert message in capsys.readouterr().err
