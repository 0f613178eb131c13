"""Spark job that converts each ARC file to one WARC file.

The first pass computes each record's payload digest. Spark then selects the original record for each
duplicated payload, and the second pass writes the files. Tasks stream their files one record at a
time, and payloads are never shuffled.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha1, sha256
from posixpath import basename
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchmark.llm.archives import warc
from touchmark.llm.archives.arc import CorruptRegion, read_arc
from touchmark.llm.files import open_file, publish_file
from touchmark.llm.frames import join_skewed_groups, unique_column_name
from touchmark.scratch import pin
from touchmark.sources.store import TableStore

_CAPTURES_SCHEMA = "path string, arc_offset long, record_id string, url string, date string, http_head string, digest binary"
_INDEX_SCHEMA = (
    "arc_path string, arc_offset long, path string, offset long, length long, "
    "record_id string, record_type string, problem string"
)
_RECORDS_SCHEMA = (
    "path string, record_id string, record_type string, url string, date string, refers_to string, "
    "http_head string, payload_bytes long, payload_sha1 string, is_intact boolean"
)
_BATCH_ROWS, _BATCH_BYTES = 4096, 16 << 20


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Recursively list the files under ``folder`` whose names match ``pattern``, as a ``path`` column."""
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")


def convert_archives(
    files_df: DataFrame,
    output: str | None = None,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert the plain or gzipped ARC files in the ``path`` column to WARC and return a record index.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one
    with the lowest ``precedence`` keeps the payload and the others become revisit records.
    ``precedence`` is an expression over ``url``, ``date`` and ``http_head`` and defaults to the date.
    Nulls sort last, and ties are broken by path and offset.

    The index holds each record's offset in both files and is written alongside the WARC files in
    ``output``, which must be new or empty. A corrupt region produces a row with a ``problem`` and no
    record, and does not affect later records. Truncated records and records with malformed fields are
    kept, and truncation is reported in ``problem``. Null paths are skipped, duplicate paths are
    converted once, and empty input returns an empty index. Lines and records have no size limit.
    """
    store = open_empty_store(files_df.sparkSession, output)
    precedence = F.col("date") if precedence is None else precedence
    paths_df = pin(files_df.select("path").dropna().distinct())
    captures_df = _flat_map_files(
        paths_df, partial(_list_captures, min_bytes=min_revisit_bytes), _CAPTURES_SCHEMA
    )
    sort_key = F.struct(
        F.isnull("precedence"),
        "precedence",
        "path",
        "arc_offset",
        "record_id",
        "url",
        "date",
    )
    candidates_df = pin(
        captures_df.withColumn("precedence", precedence).select(
            "digest", sort_key.alias("claim")
        )
    )
    originals_df = candidates_df.groupBy("digest").agg(
        F.min("claim").alias("first"), F.count("*").alias("copies")
    )
    revisit = F.struct("claim.arc_offset", "first.record_id", "first.url", "first.date")
    revisits_df = (
        join_skewed_groups(
            candidates_df, pin(originals_df.where("copies > 1")), "digest", "copies"
        )
        .where("claim.record_id != first.record_id")
        .groupBy("claim.path")
        .agg(F.collect_list(revisit).alias("revisits"))
    )
    index_df = _flat_map_files(
        pin(paths_df.join(revisits_df, "path", "left")),
        partial(_convert_arc_file, output=store.root),
        _INDEX_SCHEMA,
    )
    return store.replace("index", index_df)


def read_warc(files_df: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read the WARC files in the ``path`` column into one row per record. Each file is read once.

    ``payload_bytes`` and ``payload_sha1`` are computed from the record's own payload, which is empty
    for a revisit. ``is_intact`` indicates whether the block matches its declared length and SHA-1.
    """
    schema = _RECORDS_SCHEMA + ", payload binary" * with_payload
    return _flat_map_files(
        pin(files_df.select("path").dropna().distinct()), _list_records, schema
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct containing ``columns`` from the record that each revisit refers to.

    The struct is null for non-revisit records and when the original is missing from ``records_df``.
    """
    records_df = pin(records_df.drop("original"))
    count_col = unique_column_name(records_df, "revisits")
    revisit_counts_df = (
        records_df.where("refers_to IS NOT NULL")
        .groupBy("refers_to")
        .agg(F.count("*").alias(count_col))
    )
    lookup_df = records_df.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    originals_df = (
        lookup_df.join(revisit_counts_df, "refers_to")
        .groupBy("refers_to", count_col)
        .agg(F.min("original").alias("original"))
    )
    revisits_df = join_skewed_groups(
        records_df.where("refers_to IS NOT NULL"),
        pin(originals_df),
        "refers_to",
        count_col,
    ).drop(count_col)
    return records_df.where("refers_to IS NULL").unionByName(
        revisits_df, allowMissingColumns=True
    )


def open_empty_store(spark: SparkSession, output: str | None) -> TableStore:
    """Open a store for new archives. Files are never overwritten, so a non-empty one raises ``FileExistsError``."""
    store = TableStore(spark, output)
    if store.files.matching("*"):
        raise FileExistsError(f"{store.root} is not empty")
    return store


def _flat_map_files(
    files_df: DataFrame, process_file: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    """Flat-map ``process_file`` over the materialized ``files_df``, with roughly one file per task.

    Each row's columns are passed as keyword arguments.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in process_file(**file)
        ):
            buffered_rows.append(row)
            buffered_bytes += len(row.get("payload", b"")) + len(row.get("url") or "")
            if len(buffered_rows) == _BATCH_ROWS or buffered_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return files_df.repartition(max(files_df.count(), 1)).mapInArrow(
        process_partition, schema
    )


def _open_archive(path: str) -> BinaryIO:
    return io.BufferedReader(open_file(path), 1 << 20)


def _list_captures(path: str, min_bytes: int) -> Iterator[dict]:
    """Yield deduplication candidates. Payloads are compared by SHA-256 because SHA-1 has known collisions."""
    with _open_archive(path) as stream:
        for record in read_arc(stream):
            if isinstance(record, CorruptRegion) or record.is_truncated:
                continue
            http_head, payload = warc.split_block(record.block)
            if http_head and len(payload) >= min_bytes:
                metadata = {
                    "path": path,
                    "arc_offset": record.offset,
                    **warc.build_record_identity(path, record),
                }
                yield metadata | {
                    "http_head": http_head.decode("latin-1"),
                    "digest": sha256(payload).digest(),
                }


def _convert_arc_file(
    path: str, revisits: list[dict] | None, output: str
) -> Iterator[dict]:
    originals = {revisit["arc_offset"]: revisit for revisit in revisits or ()}
    stem = re.sub(r"\.arc(\.gz)?$", "", basename(path))
    filename = f"{stem}-{sha1(path.encode()).hexdigest()[:12]}.warc.gz"
    with _open_archive(path) as source, publish_file(f"{output}/{filename}") as target:
        for record in read_arc(source):
            index_entry = {"arc_path": path, "arc_offset": record.offset}
            if isinstance(record, CorruptRegion):
                yield index_entry | {"problem": record.reason}
                continue
            if not target.tell():
                target.write(
                    warc.serialize(*warc.build_warcinfo(path, filename, record))
                )
            headers, block = warc.translate(path, record, originals.get(record.offset))
            yield index_entry | {
                "path": f"{output}/{filename}",
                "offset": target.tell(),
                "length": target.write(warc.serialize(headers, block)),
                "record_id": headers["WARC-Record-ID"],
                "record_type": headers["WARC-Type"],
                "problem": "shorter than declared" if record.is_truncated else None,
            }


def _list_records(path: str) -> Iterator[dict]:
    with _open_archive(path) as file:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file.peek(2).startswith(b"\x1f\x8b")
            else file
        )
        for headers, block in warc.read_records(stream):
            http_head, payload = warc.split_block(block)
            declared_digest = headers.get("warc-block-digest", "")
            digest_ok = not declared_digest.startswith(
                "sha1:"
            ) or declared_digest == warc.labelled_digest(block)
            yield {
                "path": path,
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "refers_to": (
                    headers.get("warc-refers-to")
                    if headers.get("warc-type") == "revisit"
                    else None
                ),
                "http_head": http_head.decode("latin-1"),
                "payload_bytes": len(payload),
                "payload_sha1": sha1(payload).hexdigest(),
                "is_intact": digest_ok
                and str(len(block)) == headers.get("content-length"),
                "payload": payload,
            }
