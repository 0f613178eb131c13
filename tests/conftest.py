"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pytest

from tests.tables import Tables, generate_messy_tables
from touchmark import Mart, build_session, campaign_response_report

pytest.register_assert_rewrite("tests.support")


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # DST starts at midnight in this zone, so any dependence on the session time zone produces wrong dates.
            "spark.sql.session.timeZone": "America/Havana",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shared_mart(spark) -> Callable[[str], Mart]:
    """Return a factory that caches one mart per directory with ``touches`` pinned, as when many jobs share a mart."""
    return cache(lambda data_dir: Mart.of(spark, data_dir).pin("touches"))


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the small sample of the source tables."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to a sample large enough to measure model accuracy."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return generate_messy_tables(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def finished_run(spark, messy, tmp_path_factory) -> Path:
    """Path to all six output tables of a run on ``messy``. Tests must copy them before modifying them."""
    output_dir = tmp_path_factory.mktemp("finished")
    campaign_response_report(spark, messy, output_dir, start_with=0)
    return output_dir


@pytest.fixture(scope="session")
def messy_reordered(tmp_path_factory) -> str:
    """Path to the ``messy`` dataset with its row order reversed."""
    tables = generate_messy_tables(seed=1)
    for rows in tables.rows.values():
        rows.reverse()
    return tables.write(tmp_path_factory.mktemp("reordered"))


@pytest.fixture(scope="session")
def messy_doubled(tmp_path_factory) -> str:
    """Path to the ``messy`` dataset with every row duplicated."""
    tables = generate_messy_tables(seed=1)
    for rows in tables.rows.values():
        rows[:0] = rows[::-1]
    return tables.write(tmp_path_factory.mktemp("doubled"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return Tables().write(tmp_path_factory.mktemp("empty"))
