"""Tests that streams process each file exactly once across restarts and failures."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, run_sql_definition
from touchmark.maintenance.winners import Winners
from touchmark.streaming import Pace, follow
from touchmark.streaming.communications import LiveCommunications
from touchmark.streaming.episodes import ContactEpisodes
from touchmark.streaming.totals import HourlyContactCounts


@pytest.fixture
def inbox(tmp_path) -> Path:
    for table in ("contact_history", "product_requests"):
        (tmp_path / "inbox" / table).mkdir(parents=True)
    return tmp_path / "inbox"


def deliver(source_dir: str, inbox: Path, table: str, half: int) -> None:
    """Atomically write the first (0) or second (1) half of a table to the inbox as a Parquet file."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    midpoint = len(rows) // 2
    pq.write_table(rows[midpoint:] if half else rows[:midpoint], inbox / "arriving")
    (inbox / "arriving").rename(inbox / table / f"{half}.parquet")


def test_attributes_requests_to_late_arriving_contacts(spark, messy, inbox, tmp_path):
    for batch in [
        {"product_requests": 0},
        {"contact_history": 1, "product_requests": 1},
        {"contact_history": 0},
    ]:
        for table, half in batch.items():
            deliver(messy, inbox, table, half)
        ledger = Winners(spark, messy, tmp_path / "output")
        follow(ledger, inbox).awaitTermination()
    assert_same_rows(ledger.read(), run_sql_definition("last_touch_winners", messy))


def test_micro_batch_replayed_after_failure_is_counted_once(
    spark, messy, inbox, tmp_path
):
    class FailsAfterStoring(HourlyContactCounts):
        def apply(self, load_id, *dfs):
            super().apply(load_id, *dfs)
            raise RuntimeError("the process ends here")

    for half in (0, 1):
        deliver(messy, inbox, "contact_history", half)
    with pytest.raises(StreamingQueryException, match="ends here"):
        follow(
            FailsAfterStoring(spark, messy, tmp_path / "output"),
            inbox,
            Pace(max_files=1),
        ).awaitTermination()
    ledger = HourlyContactCounts(spark, messy, tmp_path / "output")
    follow(ledger, inbox, Pace(max_files=1)).awaitTermination()
    assert [ledger.is_done(load_id) for load_id in (1, 2, 3)] == [True, True, False]
    assert_same_rows(ledger.read(), run_sql_definition("hourly_contact_counts", messy))


def test_running_stream_picks_up_new_files(spark, messy, inbox):
    ledger = ContactEpisodes(spark, messy)
    query = follow(ledger, inbox, Pace(interval="100 milliseconds"))
    try:
        for half in (0, 1):
            deliver(messy, inbox, "contact_history", half)
            while not ledger.is_done(half + 1):
                query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(ledger.read(), run_sql_definition("contact_episodes", messy))


def test_stream_processes_file_with_old_mtime(spark, messy, inbox):
    ledger = ContactEpisodes(spark, messy)
    deliver(messy, inbox, "contact_history", 0)
    follow(ledger, inbox).awaitTermination()
    deliver(messy, inbox, "contact_history", 1)
    os.utime(inbox / "contact_history" / "1.parquet", (1, 1))
    follow(ledger, inbox).awaitTermination()
    assert_same_rows(ledger.read(), run_sql_definition("contact_episodes", messy))


def test_stream_resumes_from_batch_loads(spark, messy, inbox):
    ledger = ContactEpisodes(spark, messy)
    history_df = ledger.mart.table("contact_history")
    ledger.apply(1, history_df.filter("ctrl_grp_flg <=> 0"))
    history_df.filter("NOT ctrl_grp_flg <=> 0").write.parquet(
        f"{inbox}/contact_history", mode="append"
    )
    follow(ledger, inbox).awaitTermination()
    assert_same_rows(ledger.read(), run_sql_definition("contact_episodes", messy))


def test_enrichment_is_idempotent_on_micro_batch_replay(spark, messy, inbox, tmp_path):
    output_dir = tmp_path / "output"
    ledger = LiveCommunications(spark, messy, output_dir)
    for half in (0, 1):
        deliver(messy, inbox, "contact_history", half)
        follow(ledger, inbox).awaitTermination()
        # Delete the commit log entry so the last micro-batch is replayed on restart.
        for filename in (f"{half}", f".{half}.crc"):
            (output_dir / "_checkpoints" / ledger.name / "commits" / filename).unlink()
    assert_same_rows(
        ledger.read(), run_sql_definition("outbound_communications", messy)
    )
