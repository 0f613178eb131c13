"""Helpers for comparing results and inspecting stored tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchmark.definitions import build_sql_definition
from touchmark.schemas import INPUT_TABLES

STAGE_DEFINITIONS = [
    "stage_contacts_with_branch",
    "stage_offers_and_reactions",
    "stage_offer_products",
    "build_communications",
    "attribute_responses",
    "campaign_response_report",
]


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a statement in DuckDB over the source tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def run_sql_definition(name: str, folder: str) -> pa.Table:
    """Run the named SQL definition in DuckDB over the source tables in ``folder``."""
    return run_sql(build_sql_definition(name), folder)


def frame(data: DataFrame | pa.Table) -> pd.DataFrame:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of each Parquet file under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def assert_same_rows(actual_df: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared with a rounding tolerance."""
    actual = actual_df.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        for actual_row, expected_row in zip(
            actual.select(exact_columns).to_pylist(),
            expected.select(exact_columns).to_pylist(),
        ):
            assert actual_row == expected_row
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )
