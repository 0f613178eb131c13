"""Stream incoming files into an incremental table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchmark.maintenance.ledger import Ledger
from touchmark.operators.joins import union_by_name
from touchmark.operators.requests import mapped_columns
from touchmark.plans.mart import Mart
from touchmark.schemas import SOURCE_TABLES, to_ddl


@dataclass(frozen=True)
class Pace:
    """Trigger, file source and compaction options for a stream.

    Attributes:
        interval: Processing-time trigger interval, such as ``"10 minutes"``; the stream runs until stopped.
            By default the stream processes the available files and then terminates.
        max_files: Maximum number of files per table in a micro-batch. The rest are left for later batches.
        compact_every: Number of micro-batches between compactions of the target's tables.
        forget_after_days: Spark's ``maxFileAge`` in days. Spark tracks each file name for this long and skips
            files last modified more than this long before the newest one. The default skips none; lower it
            for an inbox that receives millions of files.
    """

    interval: str | None = None
    max_files: int | None = None
    compact_every: int = 100
    forget_after_days: int = 36_500


def read_inbox_stream(mart: Mart, inbox: str, table: str, options: Pace) -> DataFrame:
    """Read the Parquet files in ``<inbox>/<table>`` as a stream, using the table's declared schema."""
    column_types = dict(SOURCE_TABLES[table])
    if table == "product_requests":
        column_types.update(mapped_columns(mart.settings.products))
    reader = mart.warehouse.spark.readStream.schema(to_ddl(column_types))
    reader = reader.option("maxFileAge", f"{options.forget_after_days}d")
    if options.max_files:
        reader = reader.option("maxFilesPerTrigger", options.max_files)
    return reader.parquet(f"{inbox}/{table}")


def follow(target: Ledger, inbox: str, options: Pace | None = None) -> StreamingQuery:
    """Start a streaming query that applies new input files to ``target``, one load per micro-batch.

    On restart, Spark replays the uncommitted micro-batch with the same ID and files, and the target
    applies each load ID only once. All inputs run in a single query, so their loads never overlap.
    Batch loads may backfill the target first; the stream's load IDs continue from theirs.
    """
    options, first_load_id = options or Pace(), _first_load_number(target)
    streams = [
        read_inbox_stream(target.mart, inbox, name, options).select(
            F.struct("*").alias(name)
        )
        for name in target.inputs
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        input_dfs = (
            batch.filter(F.isnotnull(name)).select(f"{name}.*")
            for name in target.inputs
        )
        target.apply(first_load_id + batch_id, *input_dfs)
        if (batch_id + 1) % options.compact_every == 0:
            target.compact()

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = union_by_name(*streams).writeStream.option(
        "checkpointLocation", target.store.path(f"_checkpoints/{target.name}")
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def _first_load_number(target: Ledger) -> int:
    """Return the load ID of the stream's first micro-batch, persisting it on the first start."""
    files = target.store.files
    marker_path = f"_checkpoints/{target.name}/first_load"
    if not files.read_note(marker_path):
        files.write_note(marker_path, str(target.next_load()))
    return int(files.read_note(marker_path))
