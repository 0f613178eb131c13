"""Load the source tables, validate their columns and cast them to the expected types."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.errors import SourceError
from touchmark.functions.casts import cast_columns
from touchmark.operators.joins import union_by_name
from touchmark.schemas import FEED_COLUMNS, INPUT_TABLES, SOURCE_TABLES
from touchmark.session import Result, run_concurrently

CATALOG_PREFIX = "catalog:"

# Tables that may be split across several locations, mapped to the column that identifies each row's part.
PART_COLUMNS = {"product_requests": "feed", "batch_contacts": "crm_prod_nm"}

Location = DataFrame | str | Mapping[str, DataFrame | str]


class Warehouse:
    """Resolves source table locations and loads the tables on first use.

    Args:
        spark: The Spark session used for reads.
        place: A directory containing ``<table>.parquet`` for each table, or ``catalog:<database>``.
        tables: Per-table location overrides, each a DataFrame, a Parquet path or ``catalog:<table>``.
            ``product_requests`` may map each feed, and ``batch_contacts`` each product, to one of these.
    """

    def __init__(
        self,
        spark: SparkSession,
        place: str | None = None,
        tables: Mapping[str, Location] | None = None,
    ) -> None:
        unknown_tables = sorted(set(tables or ()) - set(INPUT_TABLES))
        if unknown_tables:
            raise SourceError(f"Not source tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.place = None if place is None else str(place)
        self._locations = dict(tables or {})
        self._opened = {
            name: table
            for name, table in self._locations.items()
            if isinstance(table, DataFrame)
        }

    def with_tables(self, **tables: Location) -> Warehouse:
        """Return a copy of this warehouse with the given tables overridden."""
        warehouse = Warehouse(self.spark, self.place, self._locations | tables)
        warehouse._opened |= {
            name: table for name, table in self._opened.items() if name not in tables
        }
        return warehouse

    def reopened(self) -> Warehouse:
        """Return a copy that reloads its tables. A warehouse otherwise reuses the file listings from first use."""
        return Warehouse(self.spark, self.place, self._locations)

    def table(self, name: str) -> DataFrame:
        """Return a table conformed to its expected schema."""
        return conform_to_schema(self.as_stored(name), name)

    def tables(self, *names: str) -> list[DataFrame]:
        """Return several tables conformed to their expected schemas."""
        return self._for_each(self.table, names)

    def require_exact_schemas(self) -> None:
        """Raise a single ``SourceError`` listing all missing tables, missing columns and type mismatches, if any."""
        errors = [
            error
            for table_errors in self._for_each(self._faults, SOURCE_TABLES)
            for error in table_errors
        ]
        if errors:
            raise SourceError("; ".join(errors))

    def as_stored(self, name: str) -> DataFrame:
        """Return a table as stored, without schema validation."""
        if name not in self._opened:
            self._opened[name] = self._open(name, self._locations.get(name))
        return self._opened[name]

    def _for_each(
        self, func: Callable[[str], Result], names: Collection[str]
    ) -> list[Result]:
        """Apply ``func`` to each name. Tables are opened concurrently, as each needs a file listing and a footer read."""
        if sum(name not in self._opened for name in names) < 2:
            return list(map(func, names))
        return run_concurrently(self.spark, *(partial(func, name) for name in names))

    def _faults(self, name: str) -> list[str]:
        try:
            actual_types = {
                column.lower(): dtype for column, dtype in self.as_stored(name).dtypes
            }
        except SourceError as error:
            return [str(error)]
        return [
            f"Column {name}.{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in SOURCE_TABLES[name].items()
            if actual_types.get(column) != dtype
        ]

    def _open(self, name: str, location: Location | None) -> DataFrame:
        if isinstance(location, DataFrame):
            return location
        if isinstance(location, Mapping):
            return self._open_parts(name, location)
        location = str(location or self._usual_location(name))
        try:
            if location.startswith(CATALOG_PREFIX):
                self.spark.catalog.refreshTable(location.removeprefix(CATALOG_PREFIX))
                return self.spark.read.table(location.removeprefix(CATALOG_PREFIX))
            return self.spark.read.parquet(location)
        except AnalysisException as error:
            raise SourceError(
                f"Source table {name} is missing or unreadable at {location}"
            ) from error

    def _open_parts(self, name: str, parts: Mapping[str, Location]) -> DataFrame:
        """Union a table's parts, validating each first because the union would fill missing columns with nulls."""
        if name not in PART_COLUMNS:
            raise SourceError(f"Source table {name} cannot come in parts")
        part_column = PART_COLUMNS[name]
        part_dfs = (
            self._open(name, location).withColumn(part_column, F.lit(part))
            for part, location in parts.items()
        )
        return union_by_name(*(conform_to_schema(df, name) for df in part_dfs))

    def _usual_location(self, name: str) -> str:
        if self.place is None:
            raise SourceError(
                f"Source table {name} is missing: it is not among the tables given"
            )
        return (
            f"{self.place}.{name}"
            if self.place.startswith(CATALOG_PREFIX)
            else f"{self.place}/{name}.parquet"
        )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Conform ``df`` to the column names and types of source table ``name``.

    Names are matched case-insensitively and extra columns are kept. Columns with a different type are
    cast, and values that cannot be cast become null. A missing required column raises ``SourceError``.
    """
    if any(column != column.lower() for column in df.columns):
        df = df.toDF(*(column.lower() for column in df.columns))
    actual_columns = df.columns
    expected_types = INPUT_TABLES[name]
    optional_columns = FEED_COLUMNS if name == "product_requests" else ()
    missing_columns = [
        column
        for column in expected_types
        if column not in actual_columns and column not in optional_columns
    ]
    if missing_columns:
        raise SourceError(
            f"Source table {name} is missing columns: {', '.join(missing_columns)}"
        )
    return cast_columns(df, expected_types)
