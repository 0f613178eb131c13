"""Read and write ARC versions 1 and 2. Each record is a header line followed by a block of the declared length.

Record framing is independent of field parsing. A length that points to the next header line or to the
end of a gzip member delimits its record regardless of the other fields, so a malformed field never
causes a record to be dropped or its payload to be scanned. The reader resynchronizes only when a length
is unparseable or does not point to a record boundary: at the next gzip member if the file has one per
record, and otherwise at the next header line whose own length is valid.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO, NamedTuple

from touchmark.llm.archives.members import Segment, iter_segments

# The ordered header fields for each version, and their names in the version block.
HEADER_FIELDS_BY_VERSION = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
FIELD_DEFINITION_LINES = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
UNKNOWN_DATE = datetime(1970, 1, 1)
INVALID_DATE_FAULT = "unreadable date"

_COMMON_SCHEMES = (b"http://", b"https://", b"ftp://", b"dns:", b"filedesc:")
_SCHEME_RE = re.compile(rb"[A-Za-z][\w+.-]*+:")
# Old crawlers left spaces in URLs and content types, so parsing is anchored on the IP address and date.
_IP_AND_DATE_RE = re.compile(rb" ([\d.:a-fA-F-]++) (\d{12,17})(?= |$)")
_TOKEN_AND_DATE_RE = re.compile(rb" (\S++) (\d{12,17})(?= |$)")
_STATUS_RE = re.compile(rb"\d+|-")


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record and its header fields, starting at ``offset`` in the uncompressed file.

    ``faults`` lists the record's errors. If its date is invalid, ``date`` falls back to the previous record's.
    """

    offset: int
    fields: dict[str, bytes]
    date: datetime
    block: bytes
    faults: tuple[str, ...] = ()

    @property
    def is_version_block(self) -> bool:
        return _is_version_block(self.fields["url"], self.block)

    @property
    def is_truncated(self) -> bool:
        return len(self.block) < int(self.fields["length"])


@dataclass(frozen=True)
class CorruptRegion:
    """A byte range starting at ``offset`` that contains no readable record."""

    offset: int
    reason: str


def read_arc(file: BinaryIO) -> Iterator[ArcRecord | CorruptRegion]:
    """Stream records from a seekable ARC file, plain or gzipped. Concatenated files are supported.

    Lines, fields and blocks have no size limit. A block whose declared length is too large ends at the next record.
    """
    reader = _ArcReader()
    for segment in iter_segments(file):
        yield from reader.records(segment)


def serialize(version: int, fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record. Fields must not contain whitespace, and missing fields are written as dashes."""
    values = {**fields, "length": len(block)}
    return (
        " ".join(
            str(values.get(name, "-")) for name in HEADER_FIELDS_BY_VERSION[version]
        ).encode()
        + b"\n"
        + block
        + b"\n"
    )


class _Line(NamedTuple):
    """A line in a segment. For a candidate header line, the declared block spans ``block_start`` to ``end``."""

    start: int
    text: bytes
    block_start: int
    end: int | None

    @property
    def is_dated_header(self) -> bool:
        return bool(self.end and _TOKEN_AND_DATE_RE.search(self.text))


class _ArcReader:
    """ARC parser that keeps its state across records and corrupt regions."""

    def __init__(self) -> None:
        self._version = 1
        self._date = UNKNOWN_DATE
        self._offset = 0
        self._has_member_per_record = False

    def records(self, segment: Segment) -> Iterator[ArcRecord | CorruptRegion]:
        if not self._offset:
            self._has_member_per_record = len(segment.bounds) > 2 or bool(segment.fault)
        line = _read_nonblank_line(segment, 0)
        faults = ["in a damaged gzip member"] * bool(segment.fault)
        while line.start < segment.size:
            next_line = self._line_after(segment, line)
            if segment.fault and not (next_line and next_line.end):
                break
            if next_line:
                self._has_member_per_record = (
                    line.end <= segment.bound_after(line.start) <= next_line.start
                )
                yield self._record(
                    line, segment.read(line.block_start, line.end), faults
                )
            else:
                next_line = self._next_record(segment, line)
                yield from self._unframed(segment, line, next_line)
            line = next_line
        if segment.fault:
            yield CorruptRegion(
                self._offset + line.start, f"broken compression: {segment.fault}"
            )
        self._offset += segment.size

    def _line_after(self, segment: Segment, line: _Line) -> _Line | None:
        """Return the line after a header's declared block, if a record can start or the segment ends there."""
        if not line.end or line.end > segment.size:
            return None
        member_end = segment.bound_after(line.start)
        if (
            self._has_member_per_record
            and member_end < line.end
            and _read_nonblank_line(segment, member_end).is_dated_header
        ):
            return None
        next_line = _read_nonblank_line(segment, line.end)
        if segment.bound_after(line.end - 1) <= next_line.start:
            return next_line
        # A header line's suffix also parses as a header, but some crawlers omitted the newline after a block.
        at_line_start = segment.read(next_line.start - 1, next_line.start) == b"\n"
        return (
            next_line
            if next_line.end
            and (at_line_start or next_line.text.startswith(_COMMON_SCHEMES))
            else None
        )

    def _next_record(self, segment: Segment, line: _Line) -> _Line:
        """Resynchronize after a framing error by scanning to the next header or the end of the segment."""
        by_member = self._has_member_per_record
        while True:
            line = _read_nonblank_line(
                segment,
                segment.bound_after(line.start) if by_member else line.block_start,
            )
            is_record = (
                line.end
                if by_member
                else line.is_dated_header and self._line_after(segment, line)
            )
            if is_record or line.start == segment.size:
                return line

    def _unframed(
        self, segment: Segment, line: _Line, next_line: _Line
    ) -> Iterator[ArcRecord | CorruptRegion]:
        """Yield any recoverable record and corrupt region between a framing error and the next record."""
        corrupt_start = line.start
        if line.is_dated_header:
            block = segment.read(line.block_start, min(line.end, next_line.start))
            is_truncated = line.end > next_line.start
            yield self._record(
                line,
                block.removesuffix(b"\n") if is_truncated and next_line.end else block,
                [],
            )
            corrupt_start = (
                next_line.start
                if is_truncated
                else _read_nonblank_line(segment, line.end).start
            )
        if corrupt_start < next_line.start:
            yield CorruptRegion(
                self._offset + corrupt_start,
                f"not a version {self._version} header line",
            )

    def _record(self, line: _Line, block: bytes, faults: list[str]) -> ArcRecord:
        if _is_version_block(line.text, block):
            self._version = int(block[:1])
        fields = _parse_header_fields(line.text, self._version)
        date = _date(fields.get("date", b""))
        self._date = date or self._date
        checks = {
            f"not all fields of version {self._version}": len(fields)
            < len(HEADER_FIELDS_BY_VERSION[self._version]),
            INVALID_DATE_FAULT: date is None,
            "shorter than declared": len(block) < int(fields["length"]),
        }
        faults = (*faults, *(fault for fault, failed in checks.items() if failed))
        return ArcRecord(self._offset + line.start, fields, self._date, block, faults)


def _read_nonblank_line(segment: Segment, start: int) -> _Line:
    """Read the first non-blank line at or after ``start``."""
    while (raw_line := segment.line(start)).isspace():
        start += len(raw_line)
    text = raw_line.rstrip()
    block_start = start + len(raw_line)
    prefix, _, length = text.rpartition(b" ")
    looks_like_header = (
        length.isdigit()
        and len(length) < 19
        and (_SCHEME_RE.match(prefix) or _TOKEN_AND_DATE_RE.search(prefix))
    )
    return _Line(
        start,
        text,
        block_start,
        block_start + int(length) if looks_like_header else None,
    )


def _parse_header_fields(text: bytes, version: int) -> dict[str, bytes]:
    """Parse the fields present in a header line. Fields after the content type are split from the right."""
    prefix, _, length = text.rpartition(b" ")
    fields = {"length": length}
    parts = prefix.rsplit(b" ", 5)
    if (
        version == 2
        and len(parts) == 6
        and _STATUS_RE.fullmatch(parts[1])
        and parts[4].isdigit()
    ):
        prefix = parts[0]
        fields |= dict(zip(HEADER_FIELDS_BY_VERSION[2][4:], parts[1:]))
    if anchor := _IP_AND_DATE_RE.search(prefix) or _TOKEN_AND_DATE_RE.search(prefix):
        common_values = [
            prefix[: anchor.start()],
            *anchor.groups(),
            *filter(None, [prefix[anchor.end() + 1 :]]),
        ]
    else:
        common_values = prefix.split(b" ", 3)
    return dict(zip(HEADER_FIELDS_BY_VERSION[1], common_values)) | fields


def _date(field: bytes) -> datetime | None:
    if not field.isdigit() or len(field) < 8:
        return None
    digits = field.decode().ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
    except ValueError:
        return None


def _is_version_block(url: bytes, block: bytes) -> bool:
    return url.startswith(b"filedesc:") and block.startswith((b"1 ", b"2 "))
