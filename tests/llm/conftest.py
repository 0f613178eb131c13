"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    """Edge-case documents with extra columns whose names collide with the operators' own columns."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    df = spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )
    df.repartition(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)
