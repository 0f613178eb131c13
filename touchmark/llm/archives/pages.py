"""Write a DataFrame of pages to ARC (for ARC-only tools) and WARC archives, and read the pages back."""

from __future__ import annotations

import gzip
import string
from collections.abc import Iterator
from functools import partial
from hashlib import md5
from urllib.parse import quote_from_bytes

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.llm.archives import arc
from touchmark.llm.archives.conversion import (
    convert_archives,
    open_empty_store,
    read_warc,
    resolve_revisits,
)
from touchmark.llm.files import publish_file
from touchmark.scratch import pin

# ARC has no ID field, so the page ID is stored in this HTTP response header.
PAGE_ID_HEADER = "X-Page-Id"
_IS_PAGE = "record_type IN ('response', 'revisit')"


class ArchiveError(RuntimeError):
    """Raised when archived data is missing or corrupt."""


def write_arc(
    pages: DataFrame,
    output: str | None = None,
    version: int = 2,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one gzipped ARC file per partition and return each file's ``path`` and ``pages`` count.

    Every row, including duplicates, is written as an HTTP response with its integer ID in ``PAGE_ID_HEADER``.
    Null HTML becomes an empty body, a null or empty URL becomes ``about:blank``, and URL bytes outside
    printable ASCII are percent-encoded. The input has no capture timestamp, so all records use
    ``arc.UNKNOWN_DATE``. ``output`` must be new or empty. No shuffle is required.
    """
    if version not in arc.HEADER_FIELDS_BY_VERSION:
        raise ValueError(f"There is no ARC version {version}")
    write_fn = partial(
        _write_partition,
        folder=open_empty_store(pages.sparkSession, output).root,
        version=version,
    )
    binary_cols = (
        F.coalesce(column, F.lit("")).cast("binary") for column in (url_col, html_col)
    )
    responses_df = pages.select(F.col(id_col).cast("long"), *binary_cols).toDF(
        "id", "url", "html"
    )
    return pin(responses_df.mapInArrow(write_fn, "path string, pages long"))


def archive_pages(
    pages: DataFrame,
    output: str | None = None,
    version: int = 2,
    min_revisit_bytes: int = 1000,
    **columns: str,
) -> DataFrame:
    """Write ``pages`` under ``output`` with ``write_arc``, convert the files to WARC and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: only the page with the highest ID
    stores the payload. Empty input produces archives with no pages.

    Raises:
        ArchiveError: A page is missing from the WARC files, or the conversion reported a problem.
    """
    root = open_empty_store(pages.sparkSession, output).root
    arc_files_df = write_arc(pages, f"{root}/arc", version, **columns)
    index = convert_archives(
        arc_files_df,
        f"{root}/warc",
        min_revisit_bytes,
        precedence=F.bitwise_not(_extract_page_id()),
    )
    (written_count,) = arc_files_df.agg(F.zeroifnull(F.sum("pages"))).first()
    converted_count, problem = index.agg(
        F.count_if(F.expr(_IS_PAGE)), F.min("problem")
    ).first()
    if converted_count != written_count or problem:
        raise ArchiveError(
            f"{converted_count} of {written_count} pages reached {root}/warc; first problem: {problem}"
        )
    return index


def read_pages(index: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read the WARC files listed in an ``archive_pages`` index and return one row per page.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page's ID for a revisit),
    ``payload_bytes`` and ``payload_sha1``. The last two describe the full payload, even for revisits.
    Set ``with_payload`` to include the ``payload`` itself.

    Raises:
        ArchiveError: An indexed page is missing from its file or fails digest verification.
    """
    payload_cols = ["payload_bytes", "payload_sha1", *["payload"] * with_payload]
    record_cols = "url", "record_id", "record_type", "refers_to"
    records_df = read_warc(index, with_payload).filter(_IS_PAGE).filter("is_intact")
    resolved_df = resolve_revisits(
        records_df.select(
            _extract_page_id().alias("page_id"), *record_cols, *payload_cols
        ),
        "page_id",
        *payload_cols,
    )
    if (actual_count := resolved_df.count()) != (
        expected_count := index.filter(_IS_PAGE).count()
    ):
        raise ArchiveError(f"{actual_count} of {expected_count} pages came back intact")
    resolved_cols = (
        F.coalesce(f"original.{name}", name).alias(name) for name in payload_cols
    )
    return resolved_df.select(
        "page_id",
        "url",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        *resolved_cols,
    )


def _extract_page_id() -> Column:
    return F.regexp_extract("http_head", rf"{PAGE_ID_HEADER}: (-?\d+)", 1).try_cast(
        "long"
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, version: int
) -> Iterator[pa.RecordBatch]:
    filename = f"pages-{TaskContext.get().partitionId():05}.arc.gz"
    offset = 0
    page_count = 0
    common_fields = {
        "ip": "0.0.0.0",
        "date": f"{arc.UNKNOWN_DATE:%Y%m%d%H%M%S}",
        "status": 200,
        "filename": filename,
    }
    with publish_file(f"{folder}/{filename}") as file:
        for page_count, (fields, block) in enumerate(
            _iter_arc_records(batches, filename, version)
        ):
            record = arc.serialize(
                version, {**common_fields, **fields, "offset": offset}, block
            )
            file.write(gzip.compress(record, compresslevel=3, mtime=0))
            offset += len(record)
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "pages": [page_count]})


def _iter_arc_records(
    batches: Iterator[pa.RecordBatch], filename: str, version: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the ARC version block, followed by one HTTP response record per page."""
    version_block = f"{version} 0 touchmark\n{arc.FIELD_DEFINITION_LINES[version]}\n"
    yield {
        "url": f"filedesc://{filename}",
        "content_type": "text/plain",
    }, version_block.encode()
    for page_id, url, html in (
        page.values() for batch in batches for page in batch.to_pylist()
    ):
        id_header = "" if page_id is None else f"{PAGE_ID_HEADER}: {page_id}\r\n"
        block = (
            f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{id_header}\r\n".encode()
            + html
        )
        encoded_url = quote_from_bytes(url, string.punctuation)
        checksum = md5(block, usedforsecurity=False).hexdigest()
        yield {
            "url": encoded_url or "about:blank",
            "content_type": "text/html",
            "checksum": checksum,
        }, block
