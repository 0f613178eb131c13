"""Read a plain or gzipped file as segments, split at corrupt gzip members (RFC 1952).

A member's checksum is in its trailer, so each member is decompressed once for validation before it is used.
"""

from __future__ import annotations

import io
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import inf
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 1 << 20
_STEP_BYTES = 8192
# Decompressed bytes buffered behind the read position. Seeking further back decompresses the member again.
_KEPT_BYTES = 16 << 20


@dataclass(frozen=True)
class Segment:
    """A plain file, consecutive valid gzip members, or the recoverable prefix of one member with a ``fault``.

    ``read`` returns the uncompressed bytes between two offsets. ``bounds`` lists each member's uncompressed
    start offset, followed by the total size.
    """

    read: Callable[[int, int], bytes]
    bounds: Sequence[int]
    fault: str | None = None

    @property
    def size(self) -> int:
        return self.bounds[-1]

    def bound_after(self, place: int) -> int:
        """Return the end offset of the member containing the byte at offset ``place``."""
        return self.bounds[bisect_right(self.bounds, place)]

    def line(self, start: int) -> bytes:
        """Read from ``start`` up to and including the next newline, with no length limit."""
        length = 256
        while (
            b"\n" not in (lookahead := self.read(start, start + length))
            and len(lookahead) == length
        ):
            length *= 4
        return lookahead[: lookahead.find(b"\n") + 1 or None]


def iter_segments(file: BinaryIO) -> Iterator[Segment]:
    """Yield the segments of a seekable file, resuming at the next valid member after a corrupt one."""
    end = file.seek(0, io.SEEK_END)
    read = partial(_read_range, file)
    # The gzip magic bytes may themselves be corrupt, so allow one mismatch.
    if sum(byte == expected for byte, expected in zip(read(0, 3), _GZIP_MAGIC)) < 2:
        yield Segment(read, [0, end])
        return
    offset, member_offsets, bounds = 0, [], [0]
    while offset < end:
        size, scan_end, fault = _scan_member(file, offset)
        if not fault:
            member_offsets.append(offset)
            bounds.append(bounds[-1] + size)
            offset = scan_end
            continue
        yield Segment(_GzipMemberReader(file, member_offsets, bounds).read, bounds)
        resume_offset = _find_next_valid_member(file, offset + 1, end)
        # Zero bytes between or after members are padding, not corruption.
        if any(
            read(pos, min(pos + _CHUNK_BYTES, resume_offset)).strip(b"\0")
            for pos in range(offset, resume_offset, _CHUNK_BYTES)
        ):
            size, _, _ = _scan_member(file, offset, fails_after=scan_end)
            yield Segment(
                _GzipMemberReader(file, [offset], [0, size], fails_after=scan_end).read,
                [0, size],
                fault,
            )
        offset, member_offsets, bounds = resume_offset, [], [0]
    yield Segment(_GzipMemberReader(file, member_offsets, bounds).read, bounds)


class _GzipMemberReader:
    """Random-access reader for the decompressed content of the gzip members starting at ``member_offsets``."""

    def __init__(
        self,
        file: BinaryIO,
        member_offsets: Sequence[int],
        bounds: Sequence[int],
        fails_after: float = inf,
    ) -> None:
        self._inflate = partial(_inflate, file, fails_after=fails_after)
        self._places = member_offsets
        self._bounds = bounds
        self._restart(0)

    def read(self, start: int, end: int) -> bytes:
        end = min(end, self._bounds[-1])
        if not self._start <= start <= self._start + len(self._content) + _KEPT_BYTES:
            self._restart(bisect_right(self._bounds, start) - 1)
        while self._start + len(self._content) < end:
            self._content += next(self._chunks)
            bytes_to_evict = min(
                max(start - _KEPT_BYTES - self._start, 0), len(self._content)
            )
            del self._content[:bytes_to_evict]
            self._start += bytes_to_evict
        return bytes(self._content[start - self._start : end - self._start])

    def _restart(self, member_index: int) -> None:
        self._start, self._content = self._bounds[member_index], bytearray()
        self._chunks = (
            chunk
            for offset in self._places[member_index:]
            for chunk, _ in self._inflate(offset)
        )


def _read_range(file: BinaryIO, start: int, end: int) -> bytes:
    file.seek(start)
    return file.read(end - start)


def _inflate(
    file: BinaryIO, place: int, fails_after: float
) -> Iterator[tuple[bytes, int]]:
    """Decompress the member at offset ``place``, yielding each chunk with the file offset reached.

    A failed decompression call returns no output, so input is fed one byte at a time from ``fails_after`` onward.
    """
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        if not (
            compressed := _read_range(
                file, place, place + (_STEP_BYTES if place < fails_after else 1)
            )
        ):
            raise EOFError("the file ends inside a member")
        place += len(compressed)
        yield decompressor.decompress(compressed), place - len(decompressor.unused_data)


def _scan_member(
    file: BinaryIO, place: int, fails_after: float = inf
) -> tuple[int, int, str | None]:
    """Validate a member and return its decompressed size, the file offset reached, and any error message."""
    size, scan_end = 0, place
    try:
        for chunk, offset in _inflate(file, place, fails_after):
            size, scan_end = size + len(chunk), offset
    except (zlib.error, EOFError) as error:
        return size, scan_end, str(error)
    return size, scan_end, None


def _find_next_valid_member(file: BinaryIO, search_start: int, end: int) -> int:
    for chunk_start in range(search_start, end, _CHUNK_BYTES):
        chunk = _read_range(
            file, chunk_start, chunk_start + _CHUNK_BYTES + len(_GZIP_MAGIC) - 1
        )
        magic_pos = -1
        while (magic_pos := chunk.find(_GZIP_MAGIC, magic_pos + 1)) >= 0:
            *_, fault = _scan_member(file, chunk_start + magic_pos)
            if not fault:
                return chunk_start + magic_pos
    return end
