"""Read and write WARC 1.1 (ISO 28500) records, and convert ARC records to WARC."""

from __future__ import annotations

import base64
import gzip
import re
import string
import uuid
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote_from_bytes

from touchmark.llm.archives.arc import INVALID_DATE_FAULT, ArcRecord

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps fields specific to ARC version 2 to the WARC extension headers that preserve them.
_VERSION_2_HEADERS = {
    "status": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}
_BLANK_LINE_RE = re.compile(rb"\n\r?\n")

Headers = dict[str, str]


def split_block(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head and payload. A non-HTTP block is treated entirely as payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _BLANK_LINE_RE.search(block)
    head_end = blank_line.end() if blank_line else len(block)
    return block[:head_end], block[head_end:]


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1(content).digest()).decode()


def build_record_identity(source: str, record: ArcRecord) -> dict[str, str]:
    """Return the ID, URL and date a revisit references. Any task can derive the ID from the source and offset."""
    return {
        "record_id": _make_record_id(f"{source}#{record.offset}"),
        "url": _percent_encode(record.fields["url"]),
        "date": record.date.isoformat() + "Z",
    }


def build_warcinfo(
    source: str, filename: str, first_record: ArcRecord
) -> tuple[Headers, bytes]:
    """Build the ``warcinfo`` record that starts the WARC file ``filename``."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(source),
        "WARC-Date": build_record_identity(source, first_record)["date"],
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return (
        headers,
        f"format: WARC File Format 1.1\r\ndescription: Converted from {source}\r\n".encode(),
    )


def translate(
    source: str, record: ArcRecord, original: Mapping[str, str] | None
) -> tuple[Headers, bytes]:
    """Convert an ARC record to WARC, as a revisit if ``original`` identifies a record with the same payload.

    HTTP and DNS responses map to ``response``, the version block to ``metadata``, and the rest to ``resource``.
    """
    identity, (http_head, payload) = build_record_identity(source, record), split_block(
        record.block
    )
    is_response = http_head or identity["url"].startswith("dns:")
    record_type = (
        "metadata"
        if record.is_version_block
        else "response" if is_response else "resource"
    )
    declared_type = _percent_encode(record.fields.get("content_type", b""), " ")
    content_type = declared_type if "/" in declared_type else "application/octet-stream"
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": identity["record_id"],
        "WARC-Date": identity["date"],
        "WARC-Target-URI": identity["url"],
        "WARC-Warcinfo-ID": _make_record_id(source),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": (
            "application/http;msgtype=response" if http_head else content_type
        ),
    }
    for field, header in {"ip": "WARC-IP-Address", **_VERSION_2_HEADERS}.items():
        if record.fields.get(field, b"-") not in (b"-", b"0", b"0.0.0.0"):
            headers[header] = _percent_encode(record.fields[field])
    if INVALID_DATE_FAULT in record.faults:
        headers["ARC-Date"] = _percent_encode(record.fields.get("date", b"-"))
    if record.is_truncated:
        headers["WARC-Truncated"] = "unspecified"
    if original is None:
        return headers, record.block
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return headers, http_head


def serialize(headers: Headers, block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so it can be read directly from its offset."""
    all_headers = headers | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in all_headers.items()
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=6,
        mtime=0,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[Headers, bytes]]:
    """Yield each record's headers (with lowercase names) and block. Raise ``ValueError`` on invalid framing."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Not the start of a WARC record: {line[:40]!r}")
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        unfolded = re.sub(rb"\r?\n[ \t]+", b" ", b"".join(header_lines))
        fields = (
            field.decode(errors="replace").partition(":")
            for field in unfolded.splitlines()
        )
        headers = {name.lower(): value.strip() for name, _, value in fields}
        yield headers, _read_exactly(stream, int(headers.get("content-length", 0)))


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes, or until EOF. Reading in chunks avoids over-allocating if the length is corrupt."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 20))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _percent_encode(field: bytes, extra_safe_chars: str = "") -> str:
    """Percent-encode bytes that are not valid in a header, since ARC does not specify a character encoding."""
    return quote_from_bytes(field, string.punctuation + extra_safe_chars)
