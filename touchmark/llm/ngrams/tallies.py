"""Array-backed count tables and the compressed block format used to shuffle them in Spark.

Shuffling one row per n-gram would move several times the size of the corpus. Instead, each block holds one
task's counts for one shard, pre-aggregated, sorted and compressed by column, at about four bytes per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard

from touchmark.llm.numeric import Columns, run_starts, radix_argsort

_CHUNK_ROWS = 2_000_000


def downcast_to_32bit(column: np.ndarray) -> np.ndarray:
    """Downcast to uint32 if all values fit, halving the memory touched by sorts and gathers."""
    return column.astype(
        np.uint32 if column.max(initial=0) < 2**32 else np.uint64, copy=False
    )


def iter_chunks(parts: Iterable[Columns]) -> Iterator[Columns]:
    """Concatenate parts into chunks large enough to be worth aggregating but small enough to fit in memory."""
    pending, num_rows = [], 0
    for part in parts:
        pending.append(part)
        num_rows += len(part[0])
        if num_rows >= _CHUNK_ROWS:
            chunk, pending, num_rows = (
                [np.concatenate(column) for column in zip(*pending)],
                [],
                0,
            )
            yield chunk
    if pending:
        yield [np.concatenate(column) for column in zip(*pending)]


class CountTable(NamedTuple):
    """A columnar table of unsigned integer ``keys`` and their ``counts``."""

    keys: Columns
    counts: Columns

    def take(self, rows: np.ndarray | slice) -> CountTable:
        return CountTable(
            [key[rows] for key in self.keys], [count[rows] for count in self.counts]
        )

    def summed(self) -> CountTable:
        """Sum the counts by key and return one row per key, in sorted order."""
        order = radix_argsort(self.keys)
        keys = [key[order] for key in self.keys]
        ends = np.flatnonzero(np.roll(run_starts(keys), -1))

        def sum_by_key(count: np.ndarray) -> np.ndarray:
            if not count.any():
                return np.zeros(len(ends), np.uint32)
            return downcast_to_32bit(
                np.diff(
                    np.cumsum(count[order], dtype=np.uint64)[ends], prepend=np.uint64(0)
                )
            )

        return CountTable(
            [key[ends] for key in keys], list(map(sum_by_key, self.counts))
        )

    def blocks(self, shards: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Partition rows by ``shards`` and yield each shard id with a serialized block of its aggregated rows."""
        (shard_ids, *keys), counts = CountTable(
            [downcast_to_32bit(shards), *self.keys], self.counts
        ).summed()
        for start, end in pairwise(
            [*np.flatnonzero(run_starts([shard_ids])), len(shard_ids)]
        ):
            yield int(shard_ids[start]), CountTable(keys, counts).take(
                slice(start, end)
            )._pack()

    @staticmethod
    def unpack(
        blocks: Iterable[bytes], num_key_cols: int, num_count_cols: int
    ) -> Iterator[CountTable]:
        """Deserialize blocks into chunks of bounded size, without aggregating."""
        for columns in iter_chunks(
            CountTable._unpack(block, num_key_cols, num_count_cols) for block in blocks
        ):
            yield CountTable(columns[:num_key_cols], columns[num_key_cols:])

    @staticmethod
    def merge(
        blocks: Iterable[bytes], num_key_cols: int, num_count_cols: int
    ) -> CountTable:
        """Sum blocks by key incrementally, so memory scales with distinct keys rather than with block count."""

        def aggregate(parts: list[Columns]) -> Columns:
            columns = [np.concatenate(column) for column in zip(*parts)]
            parts.clear()
            keys, counts = CountTable(
                columns[:num_key_cols], columns[num_key_cols:]
            ).summed()
            return [*keys, *counts]

        parts, pending_rows = [
            [np.zeros(0, np.uint64)] * (num_key_cols + num_count_cols)
        ], 0
        for block in blocks:
            parts.append(CountTable._unpack(block, num_key_cols, num_count_cols))
            pending_rows += len(parts[-1][0])
            if pending_rows > max(len(parts[0][0]), 1 << 21):
                parts, pending_rows = [aggregate(parts)], 0
        columns = aggregate(parts)
        return CountTable(columns[:num_key_cols], columns[num_key_cols:])

    def _pack(self) -> bytes:
        """Serialize as column widths followed by compressed byte planes. The first two keys are XOR-delta encoded."""
        deltas = [key ^ np.append(np.uint64(0), key[:-1]) for key in self.keys[:2]]
        columns = [*deltas, *self.keys[2:], *self.counts]
        widths = [(int(column.max()).bit_length() + 7) // 8 for column in columns]
        stream = zstandard.ZstdCompressor(level=1).compressobj(
            sum(widths) * len(columns[0])
        )
        parts = [bytes(widths)]
        for column, width in zip(columns, widths):
            for byte in range(width):
                parts.append(stream.compress((column >> 8 * byte).astype(np.uint8)))
                parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*parts, stream.flush()])

    @staticmethod
    def _unpack(block: bytes, num_key_cols: int, num_count_cols: int) -> Columns:
        widths = block[: num_key_cols + num_count_cols]
        planes = np.frombuffer(
            zstandard.decompress(block[len(widths) :]), np.uint8
        ).reshape(sum(widths), -1)
        columns = [
            np.zeros(planes.shape[1], np.uint32 if width <= 4 else np.uint64)
            for width in widths
        ]
        plane_iter = iter(planes)
        for column, width in zip(columns, widths):
            for byte in range(width):
                column |= next(plane_iter).astype(column.dtype) << 8 * byte
        for deltas in columns[: min(num_key_cols, 2)]:
            np.bitwise_xor.accumulate(deltas, out=deltas)
        return columns
