"""Append-only Parquet tables that store each numbered load in its own files and are compacted periodically.

Loads never rewrite earlier data, so a load's cost scales with its own size and retrying it after a
failure is idempotent. Both table types assume a single writer and sequential loads;
``Ledger`` enforces the latter.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchmark.errors import LoadError
from touchmark.operators.joins import filter_by_keys, union_by_name, null_safe_anti_join
from touchmark.session import run_concurrently
from touchmark.sources.store import COMPRESSION, TableStore


class AppendOnlyLog:
    """An append-only table with one directory per partition and load.

    ``partition`` is an integer expression evaluated for each row; null maps to partition 0.
    """

    def __init__(
        self, store: TableStore, name: str, schema: str, partition: Column
    ) -> None:
        self.store = store
        self.spark = store.spark
        self.name = name
        self.partition = F.zeroifnull(partition).cast("int").alias("part")
        self._schema = StructType.fromDDL(f"{schema}, load_no int")
        self._pending = f"_pending/{name}"
        self._swap_note = f"_pending/{name}.partitions"

    def partitions(self, before_load: int | None = None) -> set[int]:
        """Return the stored partitions, optionally only those that existed before ``before_load`` began."""
        return {
            part for part, delivery in self._folders() if delivery != str(before_load)
        }

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the rows of ``df`` belong to."""
        return {part for (part,) in df.select(self.partition).distinct().collect()}

    def write(self, load_no: int, df: DataFrame) -> set[int]:
        """Write the rows of a load and return the affected partitions."""
        output_df = self._laid_out(df.withColumn("load_no", F.lit(load_no))).withColumn(
            "delivery", F.lit(load_no)
        )
        writer = output_df.write.options(
            partitionOverwriteMode="dynamic", compression=COMPRESSION
        )
        writer.parquet(
            self.store.path(self.name),
            mode="overwrite",
            partitionBy=["part", "delivery"],
        )
        return self._written_by(load_no)

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including each row's ``load_no``."""
        return self._scan(partitions)

    def read_load(self, load_no: int) -> DataFrame:
        """Read the rows written by ``load_no``, which must be the latest load."""
        return self._scan(self._written_by(load_no), f"/delivery={load_no}").drop(
            "load_no"
        )

    def read_other_loads(
        self, load_no: int, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the table as it was before ``load_no``, ignoring rows from any attempt at that load."""
        return self._scan(partitions).filter(F.col("load_no") != load_no)

    def first_seen(self, load_no: int) -> DataFrame:
        """Return the rows of the latest load that do not appear in any earlier load."""
        return null_safe_anti_join(
            self.read_load(load_no),
            self.read_other_loads(load_no, self._written_by(load_no)),
        )

    def compact(self, max_dirs: int = 1) -> None:
        """Compact each partition that has more than ``max_dirs`` directories.

        Compacted rows are staged outside the table before they replace a partition. If the swap is
        interrupted, reads fail until ``finish_compaction`` completes it.
        """
        self.finish_compaction()
        if to_compact := sorted(
            part for part, count in self._folder_counts().items() if count > max_dirs
        ):
            self.store.replace(
                self._pending,
                self._laid_out(self._merged(self._scan(to_compact))),
                "part",
            )
            self.store.files.write_note(self._swap_note, json.dumps(to_compact))
            self.finish_compaction()

    def finish_compaction(self) -> None:
        """Swap any staged, compacted partitions into the table."""
        if manifest := self.store.files.read_note(self._swap_note):
            staged = self.store.read(
                self._pending, StructType(self._schema.fields[:]).add("part", "integer")
            )
            run_concurrently(
                self.spark,
                *(
                    partial(self._put_in_place, staged, part)
                    for part in json.loads(manifest)
                ),
            )
            self.store.files.write_note(self._swap_note)

    def _put_in_place(self, staged: DataFrame, part: int) -> None:
        partition_df = (
            staged.filter(F.col("part") == part)
            .drop("part")
            .withColumn("delivery", F.lit("merged"))
        )
        self.store.replace(f"{self.name}/part={part}", partition_df, "delivery")

    def _folder_counts(self) -> Counter[int]:
        return Counter(part for part, _ in self._folders())

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _folders(self, delivery: int | str = "*") -> list[tuple[int, str]]:
        paths = self.store.files.matching(f"{self.name}/part=*/delivery={delivery}")
        matches = (
            re.search(r"/part=(-?\d+)/delivery=([^/]+)$", path) for path in paths
        )
        return [(int(match[1]), match[2]) for match in matches]

    def _written_by(self, load_no: int) -> set[int]:
        return {part for part, _ in self._folders(load_no)}

    def _scan(self, partitions: Iterable[int] | None, subpath: str = "") -> DataFrame:
        """Read only the directories of the given partitions, to avoid listing files in the others."""
        if self.store.files.read_note(self._swap_note):
            raise LoadError(
                f"The compaction of table {self.name} is unfinished; wait for it or run it again"
            )
        paths = {
            int(path.rpartition("=")[2]): path
            for path in self.store.files.matching(f"{self.name}/part=*")
        }
        selected = sorted(paths if partitions is None else paths.keys() & partitions)
        if not selected:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in self._schema)
            )
        reader = self.spark.read.schema(self._schema)
        return reader.parquet(
            *(paths[part] + subpath for part in selected), recursiveFileLookup=True
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small partition is written as one file and a large one is split across tasks."""
        return df.select(*self._schema.names, self.partition).hint("rebalance", "part")


class ChangelogTable(AppendOnlyLog):
    """A table of distinct rows whose inserts, updates and deletes are stored as a changelog.

    A row with ``change`` 1 is an insert, and the same row with -1 retracts it. The current rows
    are those whose changes sum to 1. Compaction keeps only the current rows.
    """

    def __init__(
        self, store: TableStore, name: str, schema: str, partition: Column
    ) -> None:
        super().__init__(store, name, f"{schema}, change long", partition)
        self._columns = self._schema.names[:-2]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default).

        A single-directory partition, such as a compacted one, has no retractions and is read without a shuffle.
        """
        dir_counts = self._folder_counts()
        selected = set(dir_counts if partitions is None else partitions)
        to_merge = {part for part in selected if dir_counts[part] > 1}
        base_df = self._scan(selected - to_merge)
        return (
            union_by_name(base_df, self._merged(self._scan(to_merge)))
            if to_merge
            else base_df
        ).select(self._columns)

    def revise(
        self,
        load_no: int,
        partitions: Iterable[int],
        transform: Callable[[DataFrame], DataFrame],
        keys: DataFrame | None = None,
    ) -> None:
        """Replace the rows in ``partitions`` that match ``keys`` with the result of applying ``transform`` to them.

        Only the delta is written. Without ``keys``, ``transform`` receives all rows of the partitions.
        """
        changelog = self.read_other_loads(load_no, partitions)
        before = self._merged(
            changelog if keys is None else filter_by_keys(changelog, keys)
        ).select(self._columns)
        changes = union_by_name(
            before.withColumn("change", F.lit(-1)),
            transform(before).withColumn("change", F.lit(1)),
        )
        self.write(
            load_no,
            changes.groupBy(self._columns)
            .agg(F.sum("change").alias("change"))
            .filter("change != 0"),
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        aggregations = F.sum("change").alias("change"), F.max("load_no").alias(
            "load_no"
        )
        return df.groupBy(self._columns).agg(*aggregations).filter("change > 0")
