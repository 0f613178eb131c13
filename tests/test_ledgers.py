"""Test that incremental tables converge to their SQL definitions regardless of batch boundaries or crashes."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    run_sql_definition,
    run_sql,
    collect_sorted_tuples,
)
from tests.tables import Tables, make_timestamp, generate_messy_tables
from touchmark.definitions import build_sql_definition
from touchmark.maintenance.ledger import Layout, Ledger, LoadError
from touchmark.maintenance.mobile_offers import MobileOffers, StableMobileIds
from touchmark.maintenance.request_status import RequestStatus
from touchmark.maintenance.winners import Winners
from touchmark.operators import joins
from touchmark.schemas import SOURCE_TABLES, to_ddl
from touchmark.sources.files import Folder
from touchmark.streaming.communications import LiveCommunications
from touchmark.streaming.episodes import ContactEpisodes
from touchmark.streaming.totals import HourlyContactCounts, SlidingIssueTotals
from touchmark.streaming.unanswered import UnansweredContacts

DEFINITIONS = {
    LiveCommunications: "outbound_communications",
    RequestStatus: "request_status",
    Winners: "last_touch_winners",
    MobileOffers: "distinct_mobile_offers",
    UnansweredContacts: "unanswered_contacts",
    HourlyContactCounts: "hourly_contact_counts",
    ContactEpisodes: "contact_episodes",
    SlidingIssueTotals: "sliding_issue_totals",
}

# Partition periods are shorter than a response window, forcing a load to span multiple partitions.
FINE_GRAINED_LAYOUT = Layout(period_days=3, ids_per_range=40, id_partitions=3)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def stop(*_) -> None:
    raise SimulatedCrash


def apply(table: Ledger, load_no: int, batch: Tables) -> bool:
    return table.apply(
        load_no, *(batch.frame(table.spark, name) for name in table.inputs)
    )


def generate_random_loads(num_loads: int) -> list[Tables]:
    rng = random.Random(0)
    batches = [Tables() for _ in range(num_loads)]
    for table_name, rows in generate_messy_tables(seed=1).rows.items():
        for row in rows:
            rng.choice(batches).add(table_name, **row)
    return batches


def crash_before_marker(
    marker: str, table: Ledger, load_no: int, batch: Tables
) -> None:
    """Apply a load and simulate a crash just before it writes the given marker or a completion marker."""
    original_write_note = Folder.write_note

    def write_note_or_crash(folder: Folder, name: str, text: str = "") -> None:
        if marker in name or "done-" in name:
            raise SimulatedCrash
        original_write_note(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "write_note", write_note_or_crash)
        apply(table, load_no, batch)


@pytest.mark.parametrize("kind", DEFINITIONS)
def test_random_loads_match_sql_definition_after_crashes_and_replays(
    spark, messy, tmp_path, kind
):
    def reopen_table() -> Ledger:
        return kind(spark, messy, tmp_path, FINE_GRAINED_LAYOUT)

    first_batch, second_batch, third_batch = generate_random_loads(3)
    assert apply(reopen_table(), 1, first_batch)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr((failing_table := reopen_table()).table, "write", stop)
        apply(failing_table, 2, second_batch)
    assert apply(reopen_table(), 2, second_batch)

    crash_before_marker("done-", reopen_table(), 3, third_batch)
    # Simulate the worst case: a crash that leaves the load's files partially written.
    for parquet_file in list(
        Path(tmp_path, kind.name).glob("part=*/delivery=3/*.parquet")
    )[:1]:
        parquet_file.write_bytes(b"")
    assert apply(reopen_table(), 3, third_batch)

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert not apply(reopen_table(), 2, second_batch)
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert_same_rows(
        reopen_table().read(), run_sql_definition(DEFINITIONS[kind], messy)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 10_000])
def test_prefiltering_large_tables_by_load_keys_preserves_matches(
    spark, messy, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "_SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(joins, "_TABLE_BYTES_PER_ID", 0)
    monkeypatch.setattr(joins, "_MAX_BROADCAST_IDS", broadcast_limit)
    table = LiveCommunications(spark, messy)
    for load_no, condition in enumerate(
        ["contact_id < 50", "contact_id >= 50", "contact_id IS NULL"]
    ):
        table.apply(load_no, table.mart.table("contact_history").filter(condition))
    assert_same_rows(table.read(), run_sql_definition("outbound_communications", messy))


@pytest.mark.parametrize("kind", DEFINITIONS)
def test_empty_load_produces_empty_table(spark, empty, kind):
    table = kind(spark, empty)
    assert apply(table, 1, Tables())
    assert_same_rows(table.read(), run_sql_definition(DEFINITIONS[kind], empty))


def test_incomplete_load_blocks_next_load_and_layout_is_immutable(
    spark, empty, tmp_path
):
    crash_before_marker("done-", ContactEpisodes(spark, empty, tmp_path), 1, Tables())
    with pytest.raises(LoadError, match="Load 1 .* stopped midway"):
        apply(ContactEpisodes(spark, empty, tmp_path), 2, Tables())
    with pytest.raises(LoadError, match="was stored with"):
        apply(ContactEpisodes(spark, empty, tmp_path, FINE_GRAINED_LAYOUT), 1, Tables())


def test_requests_with_null_id_are_quarantined(spark, messy):
    table = RequestStatus(spark, messy)
    table.apply(1, table.mart.table("product_requests"))
    expected = run_sql(
        f"{build_sql_definition('normalize_requests')} WHERE request_id IS NULL", messy
    )
    assert_same_rows(table.set_aside.read().drop("load_no"), expected)


def test_late_rows_update_attribution_without_rewriting_unaffected_partitions(
    spark, tmp_path
):
    source_dir = (
        Tables()
        .touch(1, 1, None)
        .touch(2, 1, None)
        .touch(3, 1, None)
        .write(tmp_path / "source")
    )
    table = Winners(spark, source_dir, tmp_path / "output", FINE_GRAINED_LAYOUT)

    def apply_and_get_attribution(load_no: int, batch: Tables) -> list[tuple]:
        apply(table, load_no, batch)
        return collect_sorted_tuples(
            table.read().filter("request_id = 50"),
            "contact_id",
            "is_failed",
            "issue_id",
        )

    assert (
        apply_and_get_attribution(
            1,
            Tables()
            .contact(1, 1, "01-01")
            .request(1, 1, "01-02")
            .request(50, 1, "03-07 23:00"),
        )
        == []
    )
    mtimes_before = get_parquet_mtimes(tmp_path / "output" / "winners")
    assert apply_and_get_attribution(2, Tables().contact(2, 1, "03-01")) == [
        (2, False, None)
    ]
    assert apply_and_get_attribution(
        3, Tables().contact(2, 1, "03-01", delivery_status="FAILED")
    ) == [(2, True, None)]
    assert apply_and_get_attribution(
        4, Tables().request(50, 1, "03-07 23:00", issue=(9, "06-01", 5.0))
    ) == [(2, True, 9)]
    assert apply_and_get_attribution(5, Tables().contact(3, 1, "03-02")) == [
        (3, False, 9)
    ]
    assert (
        mtimes_before
        and mtimes_before.items()
        <= get_parquet_mtimes(tmp_path / "output" / "winners").items()
    )


@pytest.mark.parametrize("is_large", [False, True])
@pytest.mark.parametrize(
    ("kind", "changes"),
    [
        (RequestStatus, [-1, 1]),
        (Winners, [-1, 1]),
        (ContactEpisodes, [-1, 1]),
        (UnansweredContacts, [-1]),
    ],
)
def test_small_late_load_writes_only_changed_rows(
    spark, tmp_path, monkeypatch, kind, changes, is_large
):
    history = Tables().contact(None, None, "03-01", "sms")
    for customer_id in range(50):
        history.touch(customer_id, customer_id, "01-01").request(
            customer_id, customer_id, "01-02"
        )
        history.touch(100 + customer_id, customer_id, "02-01")
    table = kind(spark, history.write(tmp_path))
    apply(table, 1, history)
    mtimes_before = get_parquet_mtimes(Path(table.store.root.removeprefix("file:")))
    if is_large:
        monkeypatch.setattr(joins, "_SMALL_TABLE_BYTES", 0)
    late_batch = (
        Tables()
        .contact(107, 7, "02-01", delivery_status="FAILED")
        .request(7, 7, "01-02", issue=(1, "03-01", 5.0))
    )
    apply(table, 2, late_batch)
    assert collect_sorted_tuples(table.table.read_load(2), "change") == [
        (change,) for change in changes
    ]
    assert mtimes_before and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes_before.items()
    )


@pytest.mark.parametrize("kind", [Winners, UnansweredContacts, MobileOffers])
def test_compaction_preserves_rows_after_crash_and_retry(spark, messy, tmp_path, kind):
    table, (first_batch, second_batch, third_batch) = kind(
        spark, messy, tmp_path, Layout(period_days=90)
    ), generate_random_loads(3)
    apply(table, 1, first_batch)
    apply(table, 2, second_batch)
    rows_before = collect_sorted_tuples(table.read())
    original_replace = table.store.replace

    def truncate_partition_and_crash(name, rows, column):
        return (
            stop(original_replace(name, rows.limit(0), column))
            if "part=" in name
            else original_replace(name, rows, column)
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table.store, "replace", truncate_partition_and_crash)
        table.compact()
    with pytest.raises(LoadError, match="compaction"):
        table.read()
    table.compact()
    assert collect_sorted_tuples(table.read()) == rows_before
    assert (
        "Exchange"
        not in table.table.read()._jdf.queryExecution().executedPlan().toString()
    )
    assert all(
        len(list(partition_dir.glob("delivery=*"))) <= 1
        for partition_dir in tmp_path.glob("*/part=*")
    )
    assert spark.read.parquet(str(tmp_path / kind.name)).count() == len(rows_before)
    apply(table, 3, third_batch)
    assert_same_rows(table.read(), run_sql_definition(DEFINITIONS[kind], messy))


def test_offers_arriving_between_loads_are_credited(spark, tmp_path):
    table = Winners(spark, Tables().touch(1, 1, None).write(tmp_path))
    apply(table, 1, Tables().contact(1, 1, "01-01").request(1, 1, "01-02"))
    Tables().touch(1, 1, None).touch(2, 2, None, campaign="new").write(tmp_path)
    apply(table, 2, Tables().contact(2, 2, "01-05").request(2, 2, "01-06"))
    assert collect_sorted_tuples(table.read(), "request_id", "campaign_nm") == [
        (1, "pills campaign"),
        (2, "new"),
    ]


def test_unanswered_contacts_update_with_event_time_and_late_rows(spark, tmp_path):
    touches = Tables().touch(1, 1, "01-01").touch(2, 2, "01-01")
    table = UnansweredContacts(
        spark, touches.write(tmp_path), layout=FINE_GRAINED_LAYOUT
    )

    def apply_and_get_unanswered_ids(load_no: int, batch: Tables) -> list[int]:
        apply(table, load_no, batch)
        return [
            contact_id
            for (contact_id,) in collect_sorted_tuples(table.read(), "contact_id")
        ]

    assert (
        apply_and_get_unanswered_ids(
            1, touches.contact(None, None, "01-07 23:59:59", "sms")
        )
        == []
    )
    assert apply_and_get_unanswered_ids(
        2, Tables().contact(None, None, "03-01", "sms")
    ) == [1, 2]
    assert apply_and_get_unanswered_ids(3, Tables().request(None, 1, "01-01")) == [2]
    assert (
        apply_and_get_unanswered_ids(
            4, Tables().contact(2, 2, "01-01", delivery_status="FAILED")
        )
        == []
    )


def test_late_contact_merges_two_episodes(spark, empty):
    table = ContactEpisodes(spark, empty, layout=FINE_GRAINED_LAYOUT)
    apply(
        table,
        1,
        Tables()
        .contact(1, 1, "01-01")
        .contact(2, 1, "01-14 23:00")
        .contact(3, 1, "01-21 23:00"),
    )
    assert table.read().count() == 3
    apply(table, 2, Tables().contact(4, 1, "01-07 23:30"))
    assert collect_sorted_tuples(table.read()) == [
        (1, make_timestamp("01-01"), make_timestamp("01-14 23:00"), 3),
        (1, *[make_timestamp("01-21 23:00")] * 2, 1),
    ]


def test_mobile_ids_are_contiguous_and_stable(spark, messy):
    table, (first_batch, second_batch) = StableMobileIds(
        spark, messy, layout=FINE_GRAINED_LAYOUT
    ), generate_random_loads(2)
    apply(table, 1, first_batch)
    rows_before = collect_sorted_tuples(table.read())
    crash_before_marker("done-", table, 2, second_batch)
    apply(table, 2, second_batch)
    apply(table, 3, first_batch)

    offers = run_sql_definition("distinct_mobile_offers", messy)
    assert_same_rows(table.read().drop("contact_id", "load_no"), offers)
    assert collect_sorted_tuples(table.read())[: len(rows_before)] == rows_before
    assert collect_sorted_tuples(table.read(), "contact_id", "load_no") == [
        (10_000_000_001 + index, 1 if index < len(rows_before) else 2)
        for index in range(offers.num_rows)
    ]


def test_each_load_assigns_ids_to_new_offers_in_order_with_nulls_last(spark, empty):
    initial_offers = [
        (1, "2024-01-02", "9", "b", "C"),
        (1, "2024-01-02", "10", "B", "～"),
        (1, "2024-01-02", "10", "B", "🎁"),
        (1, "2024-01-02", "10", "B", None),
        (1, "2024-01-02", "10", "a", "C"),
        (1, None, "1", "a", "C"),
        (None, "2024-01-01", "2", "a", "C"),
    ]
    all_offers = [*initial_offers, (0, "2024-01-01", "3", "a", "C")]
    table = StableMobileIds(spark, empty)
    for load_no, snapshot in enumerate([initial_offers, all_offers]):
        table.apply(
            load_no,
            spark.createDataFrame(
                snapshot[::-1], to_ddl(SOURCE_TABLES["mobile_offers"])
            ),
        )
    actual = collect_sorted_tuples(
        table.read(), "contact_id", "offer_id", "product_cd", "campaign_cd"
    )
    assert actual == [
        (contact_id, int(row[2]), *row[3:])
        for contact_id, row in enumerate(all_offers, 10_000_000_001)
    ]
