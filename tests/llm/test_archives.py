"""Tests for converting ARC v1 and v2 files to WARC. All archives are synthetic, and some are deliberately corrupt."""

from __future__ import annotations

import base64
import gzip
import io
from hashlib import sha1
from pathlib import Path

import pytest

from tests.llm.corpora import (
    EDGE_CASE_PAGES,
    PAGES_SCHEMA,
    run_sql_definition_on_tables,
)
from tests.support import assert_same_rows, collect_sorted_tuples
from touchmark.llm.archives import (
    ArchiveError,
    archive_pages,
    convert_archives,
    list_archives,
    read_pages,
    read_warc,
    resolve_revisits,
)
from touchmark.llm.archives.arc import CorruptRegion, read_arc
from touchmark.llm.archives.warc import read_records
from touchmark.llm.files import publish_file
from touchmark.llm.queries import archived_pages

HTTP_HEADERS = b"HTTP/1.0 200 OK\nContent-Type: text/html\n\n"
# Contains a fake ARC header line, so the parser must rely on the declared length to find the end of the record.
LARGE_PAYLOAD = (
    bytes(range(256)) * 4
    + b"\nhttp://trap.example/ 192.0.2.9 19990101000000 text/html 3\nabc\r\n\r\n"
)


def make_arc_record(
    version: int,
    url: bytes,
    date: bytes,
    block: bytes,
    content_type: bytes = b"text/html",
) -> bytes:
    v2_fields = b" 301 c0ffee http://new.example/ 0 two.arc" if version == 2 else b""
    return b"%s 192.0.2.1 %s %s%s %d\n%s\n" % (
        url,
        date,
        content_type,
        v2_fields,
        len(block),
        block,
    )


def make_version_block(version: int) -> bytes:
    block = b"%d 0 Test\nLegend\n" % version
    return make_arc_record(
        version, b"filedesc://made-up.arc", b"19960923142103", block, b"text/plain"
    )


ARC_V1_RECORDS = [
    make_version_block(1),
    make_arc_record(
        1,
        b"http://a.example/two words\xe9",
        b"20010203040506",
        HTTP_HEADERS + LARGE_PAYLOAD,
        b"text/html; charset=latin1",
    ),
    make_arc_record(
        1, b"http://a.example/small", b"200102030405", HTTP_HEADERS + b"small"
    ),
    make_arc_record(
        1, b"ftp://a.example/file", b"20010203040508", LARGE_PAYLOAD, b"no-type"
    ),
]
ARC_V2_RECORDS = [
    make_version_block(2),
    make_arc_record(
        2, b"http://b.example/", b"19991231235959", HTTP_HEADERS + LARGE_PAYLOAD
    ),
    make_arc_record(
        2, b"http://b.example/small", b"20020101000000", HTTP_HEADERS + b"small"
    ),
    make_arc_record(2, b"dns:b.example", b"20020101000001", b"", b"text/dns"),
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    (archive_dir / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (archive_dir / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    (archive_dir / "bad.arc").write_bytes(b"not an archive\n")
    files_df = list_archives(spark, str(archive_dir))
    edge_case_df = (
        files_df.union(files_df)
        .union(spark.sql("SELECT NULL"))
        .selectExpr("path", "1 AS digest", "2 AS revisits")
    )
    return convert_archives(edge_case_df, str(tmp_path_factory.mktemp("converted")))


def test_conversion_preserves_types_dates_and_payloads(index):
    records_df = read_warc(index, with_payload=True)
    assert collect_sorted_tuples(
        records_df.groupBy("record_type", "is_intact").count()
    ) == [
        (record_type, True, count)
        for record_type, count in [
            ("metadata", 2),
            ("resource", 1),
            ("response", 4),
            ("revisit", 1),
            ("warcinfo", 2),
        ]
    ]
    captures_df = resolve_revisits(
        records_df.filter("url NOT LIKE 'filedesc%'"), "url", "payload"
    )
    assert collect_sorted_tuples(
        captures_df,
        "url",
        "date",
        "record_type",
        "payload",
        "original.url",
        "original.payload",
    ) == [
        ("dns:b.example", "2002-01-01T00:00:01Z", "response", b"", None, None),
        (
            "ftp://a.example/file",
            "2001-02-03T04:05:08Z",
            "resource",
            LARGE_PAYLOAD,
            None,
            None,
        ),
        (
            "http://a.example/small",
            "2001-02-03T04:05:00Z",
            "response",
            b"small",
            None,
            None,
        ),
        (
            "http://a.example/two%20words%E9",
            "2001-02-03T04:05:06Z",
            "revisit",
            b"",
            "http://b.example/",
            LARGE_PAYLOAD,
        ),
        (
            "http://b.example/",
            "1999-12-31T23:59:59Z",
            "response",
            LARGE_PAYLOAD,
            None,
            None,
        ),
        (
            "http://b.example/small",
            "2002-01-01T00:00:00Z",
            "response",
            b"small",
            None,
            None,
        ),
    ]


def test_index_offsets_locate_each_record(index):
    headers_by_id = {}
    for entry in index.filter("problem IS NULL").collect():
        member = Path(entry.path).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        ((headers, _),) = read_records(io.BytesIO(gzip.decompress(member)))
        headers_by_id[entry.record_id] = headers
    assert len(headers_by_id) == 8 and all(
        headers["warc-record-id"] == record_id
        for record_id, headers in headers_by_id.items()
    )
    (revisit,) = (
        headers
        for headers in headers_by_id.values()
        if headers["warc-type"] == "revisit"
    )
    original = headers_by_id[revisit["warc-refers-to"]]
    digest = "sha1:" + base64.b32encode(sha1(LARGE_PAYLOAD).digest()).decode()
    assert revisit["warc-payload-digest"] == original["warc-payload-digest"] == digest
    assert (original["arc-result-code"], original["warc-ip-address"]) == (
        "301",
        "192.0.2.1",
    )
    assert collect_sorted_tuples(
        index.filter("problem IS NOT NULL"), "arc_offset", "problem"
    ) == [(0, "not a version 1 header line")]


def read_record_faults(content: bytes) -> list:
    return [
        "damage" if isinstance(record, CorruptRegion) else record.faults
        for record in read_arc(io.BytesIO(content))
    ]


def blocks(content: bytes) -> dict[bytes, bytes]:
    """Return each record's content block keyed by URL, excluding the version block."""
    records = [
        record
        for record in read_arc(io.BytesIO(content))
        if not isinstance(record, CorruptRegion)
    ]
    assert len({record.offset for record in records}) == len(records)
    return {
        record.fields["url"]: record.block
        for record in records
        if not record.is_version_block
    }


def in_pieces(records: list[bytes]) -> bytes:
    content = b"".join(records)
    return b"".join(
        gzip.compress(content[start : start + 700])
        for start in range(0, len(content), 700)
    )


COMPRESSION_VARIANTS = {
    "plain": b"".join,
    "a member per record": lambda records: b"".join(map(gzip.compress, records)),
    "one member": lambda records: gzip.compress(b"".join(records)),
    "members that cut records": in_pieces,
}
# Payloads that end with two fake, well-formed ARC records.
FAKE_HEADER_BLOCKS = {
    b"http://a.example/%d" % page_id: HTTP_HEADERS
    + b"%d\n" % page_id
    + LARGE_PAYLOAD[-100:] * 2
    for page_id in range(12)
}


def make_fake_header_records(version: int) -> list[bytes]:
    return [
        make_version_block(version),
        *(
            make_arc_record(version, url, b"20010203040506", block)
            for url, block in FAKE_HEADER_BLOCKS.items()
        ),
    ]


def test_reader_resumes_after_corruption_and_tracks_version_changes():
    content = b"".join(
        [
            *ARC_V1_RECORDS[:2],
            b"rubbish\nmore\n",
            ARC_V1_RECORDS[2],
            *ARC_V2_RECORDS[:2],
            ARC_V1_RECORDS[2],
            ARC_V2_RECORDS[1][:-10],
        ]
    )
    faults = [("not all fields of version 2",), ("shorter than declared",)]
    assert read_record_faults(content) == [(), (), "damage", (), (), (), *faults]
    *valid_records, corrupt_region = read_arc(
        io.BytesIO(b"".join(map(gzip.compress, ARC_V2_RECORDS))[:-30])
    )
    assert len(valid_records) == 3 and corrupt_region.reason.startswith(
        "broken compression"
    )
    assert (
        read_record_faults(b"".join(map(gzip.compress, ARC_V2_RECORDS)) + bytes(500))
        == [()] * 4
        and read_record_faults(b"") == []
    )


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("packing", COMPRESSION_VARIANTS)
def test_malformed_or_oversized_fields_do_not_drop_or_add_records(version, packing):
    headers = {
        b"http://a.example/"
        + b"very long " * 300_000: (b"20010203040506", b"text/html"),
        b"http://a.example/type": (b"20010203040507", b"text/html; " + b"x y" * 500),
        b"http://a.example/never": (b"20011345996161", b"text/html"),
        b"http://a.example/words": (b"yesterday", b"text/html"),
        b"no scheme and 20050505050505 inside": (b"20020202020202", b"text/html"),
    }
    records = [
        make_arc_record(version, url, date, HTTP_HEADERS + LARGE_PAYLOAD, content_type)
        for url, (date, content_type) in headers.items()
    ]
    _, *parsed = read_arc(
        io.BytesIO(
            COMPRESSION_VARIANTS[packing]([make_version_block(version), *records])
        )
    )
    assert {
        record.fields["url"]: (record.fields["date"], record.fields["content_type"])
        for record in parsed
    } == headers
    assert [record.faults for record in parsed] == [
        (),
        (),
        ("unreadable date",),
        ("unreadable date",),
        (),
    ]
    assert [record.date.second for record in parsed] == [6, 7, 7, 7, 2] and {
        record.block for record in parsed
    } == {HTTP_HEADERS + LARGE_PAYLOAD}


def test_corrupt_byte_affects_only_its_gzip_member():
    members = list(map(gzip.compress, make_fake_header_records(1)))
    content = b"".join(members)
    url_by_offset = [
        url for url, member in zip([None, *FAKE_HEADER_BLOCKS], members) for _ in member
    ]
    for offset, member_url in enumerate(url_by_offset):
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :]
        )
        dropped_url = member_url if "damage" in read_record_faults(corrupted) else None
        assert blocks(corrupted) == {
            url: block
            for url, block in FAKE_HEADER_BLOCKS.items()
            if url != dropped_url
        }


def test_single_member_gzip_recovers_records_before_corruption():
    *record_faults, last = read_record_faults(
        COMPRESSION_VARIANTS["one member"](make_fake_header_records(2))[:-8]
        + b"no check"
    )
    assert (
        record_faults == [("in a damaged gzip member",)] * len(FAKE_HEADER_BLOCKS)
        and last == "damage"
    )


@pytest.mark.parametrize("length", [b"1", b"300", b"%d" % 10**17, b"9" * 30, b"many"])
@pytest.mark.parametrize("packing", COMPRESSION_VARIANTS)
def test_incorrect_length_does_not_affect_other_records(packing, length):
    records = make_fake_header_records(1)
    block = HTTP_HEADERS + LARGE_PAYLOAD[-100:] + b"and more"
    records.insert(
        4,
        b"http://a.example/false 192.0.2.1 20010203040506 text/html %s\n%s\n"
        % (length, block),
    )
    blocks_by_url = blocks(COMPRESSION_VARIANTS[packing](records))
    is_parseable = length.isdigit() and len(length) < 30
    assert blocks_by_url.pop(b"http://a.example/false", None) == (
        block[: int(length)] if is_parseable else None
    )
    assert blocks_by_url == FAKE_HEADER_BLOCKS


@pytest.mark.parametrize("packing", COMPRESSION_VARIANTS)
def test_reads_records_larger_than_buffer(monkeypatch, packing):
    monkeypatch.setattr("touchmark.llm.archives.members._KEPT_BYTES", 50)
    monkeypatch.setattr("touchmark.llm.archives.members._STEP_BYTES", 7)
    assert (
        blocks(COMPRESSION_VARIANTS[packing](make_fake_header_records(2)))
        == FAKE_HEADER_BLOCKS
    )


def reference_archived_pages(pages: list[tuple]) -> list[tuple]:
    """Compute the expected ``archived_pages`` result in pure Python. ``pages`` must be sorted by id."""
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    canonical_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    return [
        (page_id, len(payload), sha1(payload).hexdigest())
        + (
            ("response", None)
            if canonical_ids.get(payload, page_id) == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_archived_pages_match_python_reference_and_sql_definition(
    spark, tmp_path, rows
):
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2)
    pages_df.withColumns(
        dict.fromkeys(["id", "path", "pages"], pages_df.url)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    archived_df = archived_pages(spark, str(tmp_path))
    assert collect_sorted_tuples(archived_df) == reference_archived_pages(rows)
    assert_same_rows(
        archived_df, run_sql_definition_on_tables("archived_pages", pages=pages_df)
    )


def test_payloads_round_trip_and_missing_page_raises(spark, tmp_path):
    rows = [
        (None, "http://a.example/", "é" * 600),
        *[(1, "http://b.example/", "é" * 600)] * 2,
        (2, "dns:c", "small"),
    ]
    index = archive_pages(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1), str(tmp_path), version=1
    )
    restored = collect_sorted_tuples(
        read_pages(index, with_payload=True), "page_id", "url", "payload"
    )
    assert restored == [(page_id, url, html.encode()) for page_id, url, html in rows]
    last_entry = index.orderBy(index["offset"].desc()).first()
    Path(last_entry.path).write_bytes(
        Path(last_entry.path).read_bytes()[: last_entry.offset]
    )
    with pytest.raises(ArchiveError, match="3 of 4 pages"):
        read_pages(index)


def test_conversion_accepts_empty_input_and_rejects_existing_output(spark, tmp_path):
    empty_df = spark.createDataFrame([], "path string")
    assert read_warc(convert_archives(empty_df, str(tmp_path))).isEmpty()
    with pytest.raises(FileExistsError):
        convert_archives(empty_df, str(tmp_path))


def test_publish_file_is_atomic_and_idempotent(tmp_path):
    target = tmp_path / "a.warc.gz"
    with pytest.raises(RuntimeError), publish_file(str(target)) as stream:
        stream.write(b"ha")
        raise RuntimeError("lost")
    assert not target.exists()
    for _ in range(2):
        with publish_file(target.as_uri()) as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]
