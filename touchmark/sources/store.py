"""Read and write named Parquet result tables in an output directory or catalog database."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchmark.operators.joins import null_safe_anti_join
from touchmark.scratch import new_scratch_path, pin
from touchmark.sources.files import Folder
from touchmark.sources.warehouse import CATALOG_PREFIX

# Characters that Spark escapes as %XX in partition directory names.
_ESCAPED_CHARS = "\"#%'*/:=?\\{[]^"
# A marker file with this prefix is non-empty while a partition overwrite is in progress.
_SWAP_MARKER_PREFIX = "_SWAPPING_"
# IDs and timestamps compress much better with this codec than with Spark's default.
COMPRESSION = "zstd"

log = logging.getLogger(__name__)


def open_store(spark: SparkSession, output: str | None = None) -> TableStore:
    """Return the store for ``output``: a directory, ``catalog:<database>``, or None for a new scratch directory."""
    store_cls = CatalogStore if str(output).startswith(CATALOG_PREFIX) else TableStore
    return store_cls(spark, output)


def new_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database under the shared scratch directory and return ``catalog:<database>``."""
    name = f"touchmark_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{folder}}", folder=new_scratch_path(spark)
    )
    return CATALOG_PREFIX + name


class TableStore:
    """A path-based store for tables under ``root``, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        if str(root).startswith(CATALOG_PREFIX):
            raise ValueError(
                f"These tables need a folder as their output place, not {root}"
            )
        self.spark = spark
        self.root = self._folder = (
            str(root).rstrip("/") if root else new_scratch_path(spark)
        )

    @cached_property
    def files(self) -> Folder:
        return Folder(self.spark, self._folder)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def finished_at(self, name: str) -> int | None:
        """Return the table's commit time, or None if it is missing or a write or partition overwrite is incomplete."""
        swap_markers = (
            path.rpartition("/")[2]
            for path in self.files.matching(f"{name}/{_SWAP_MARKER_PREFIX}*")
        )
        return (
            None
            if any(self.files.read_note(f"{name}/{marker}") for marker in swap_markers)
            else self.committed_at(name)
        )

    def committed_at(self, name: str) -> int | None:
        """Return the time of the last table-level commit, ignoring later partition overwrites."""
        return self.files.modified_at(f"{name}/_SUCCESS")

    def mark_current(self, name: str) -> None:
        """Touch a completed table's ``_SUCCESS`` marker to update its commit time without rewriting the data."""
        self.files.write_note(f"{name}/_SUCCESS")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. An explicit ``schema`` allows an empty table and determines the column order."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        df = self._open(name, schema)
        return (
            df
            if schema is None or df.columns == schema.names
            else df.select(schema.names)
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        log.info("Writing %s", self.path(name))
        self._write(name, df, "overwrite", partition_by)
        return self.read(name, df.schema)

    def replace_partition(
        self, name: str, df: DataFrame, column: str, value: str | int
    ) -> DataFrame:
        """Overwrite one partition with the matching rows of ``df``, even if there are none.

        The new rows are checkpointed first, so a failure to compute them leaves the existing data intact.
        If the overwrite itself is interrupted, the table is considered incomplete until that partition is
        overwritten again. Files in other partitions are untouched. Returns the full table read back from storage.
        """
        escaped_value = "".join(
            f"%{ord(char):02X}" if char in _ESCAPED_CHARS else char
            for char in str(value)
        )
        partition_df = pin(df.filter(F.col(column) == value).drop(column))
        self.files.write_note(f"{name}/{_SWAP_MARKER_PREFIX}{escaped_value}", "open")
        partition_df.write.parquet(
            f"{self.path(name)}/{column}={escaped_value}",
            mode="overwrite",
            compression=COMPRESSION,
        )
        self._register_partitions(name)
        self.files.write_note(f"{name}/{_SWAP_MARKER_PREFIX}{escaped_value}")
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Append ``df`` to a table, matching columns by name, and read the table back.

        Creates the table if it does not exist. If ``key`` is given, existing rows are skipped,
        making the append idempotent and safe to retry after an interruption.

        Raises:
            ValueError: The schemas differ, or a key already exists with different values. Nothing has been written.
        """
        if self.files.matching(f"{name}/[!_.]*"):
            existing_df = self.spark.read.parquet(self.path(name))
            if dict(existing_df.dtypes) != dict(df.dtypes):
                mismatched_columns = sorted(
                    {column for column, _ in set(existing_df.dtypes) ^ set(df.dtypes)}
                )
                raise ValueError(
                    f"Cannot append to table {name}; these columns differ: {', '.join(mismatched_columns)}"
                )
            if key:
                df = pin(null_safe_anti_join(df, existing_df))
                if (
                    conflicting_key := existing_df.select(*key)
                    .join(df, list(key), "left_semi")
                    .first()
                ):
                    raise ValueError(
                        f"Cannot append to table {name}; it holds another row under {conflicting_key.asDict()}"
                    )
            df = df.select(existing_df.columns)
        self._write(name, df, "append")
        return self.read(name, df.schema)

    def _open(self, name: str, schema: StructType | None) -> DataFrame:
        return self.spark.read.load(self.path(name), "parquet", schema)

    def _write(
        self, name: str, df: DataFrame, mode: str, partition_by: str | None = None
    ) -> None:
        options = {"partitionOverwriteMode": "static", "compression": COMPRESSION}
        df.write.save(self.path(name), "parquet", mode, partition_by, **options)

    def _register_partitions(self, name: str) -> None:
        """No-op: path-based tables do not need partition registration."""


class CatalogStore(TableStore):
    """A store for tables in ``catalog:<database>``, accessed by name. Creates the database if it does not exist.

    Tables and their completion markers are stored under the database location.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.database = root.removeprefix(CATALOG_PREFIX)
        if not re.fullmatch(r"\w+(\.\w+)?", self.database):
            raise ValueError(f"Not the name of a database: {self.database!r}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        super().__init__(spark, spark.catalog.getDatabase(self.database).locationUri)
        self.root = root

    def committed_at(self, name: str) -> int | None:
        return (
            super().committed_at(name)
            if self.spark.catalog.tableExists(f"{self.database}.{name}")
            else None
        )

    def _open(self, name: str, schema: StructType | None) -> DataFrame:
        return self.spark.read.table(f"{self.database}.{name}")

    def _write(
        self, name: str, df: DataFrame, mode: str, partition_by: str | None = None
    ) -> None:
        options = {
            "path": self.path(name),
            "partitionOverwriteMode": "static",
            "compression": COMPRESSION,
        }
        df.write.saveAsTable(
            f"{self.database}.{name}", "parquet", mode, partition_by, **options
        )

    def _register_partitions(self, name: str) -> None:
        self.spark.catalog.recoverPartitions(f"{self.database}.{name}")
