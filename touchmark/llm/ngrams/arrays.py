"""Sorted hash arrays: one Arrow file per shard, which workers memory-map and search in place."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from posixpath import basename

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from touchmark.llm.files import get_local_path, open_file, publish_file
from touchmark.llm.numeric import Columns, run_starts, radix_argsort


@dataclass(frozen=True)
class HashArrays:
    """An on-disk map from 64-bit hashes to rows of ``width`` counts.

    Each shard is sorted by hash prefix, which selects a bucket of about a dozen entries and is not stored,
    then by a hash suffix of ``kept_bytes`` bytes. The false positive rate is 1 in 2^28 with four bytes and
    zero with eight. Count rows have low cardinality, so they are dictionary-encoded.
    """

    folder: str
    width: int
    kept_bytes: int

    def write_shard(self, shard: int, hashes: np.ndarray, counts: Columns) -> int:
        """Write one shard and return the size of its arrays in bytes."""
        count_order = radix_argsort(counts)
        is_run_start = run_starts([count[count_order] for count in counts])
        unique_rows = np.stack(
            [count[count_order[is_run_start]] for count in counts], axis=1
        )
        codes = np.empty(len(hashes), np.int64)
        codes[count_order] = np.cumsum(is_run_start) - 1
        bucket_bits = max(len(hashes).bit_length() - 4, 1)
        buckets = hashes >> (64 - bucket_bits)
        suffixes = hashes.astype(f"u{self.kept_bytes}")
        order = radix_argsort([buckets, suffixes])
        offsets = np.append(
            0,
            np.cumsum(np.bincount(buckets.view(np.int64), minlength=1 << bucket_bits)),
        )
        arrays = (
            _downcast(offsets),
            suffixes[order],
            _downcast(codes)[order],
            _downcast(unique_rows).ravel(),
        )
        list_arrays = [
            pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        batch = pa.record_batch(list_arrays, names=["starts", "tails", "codes", "rows"])
        with publish_file(f"{self.folder}/{shard}.arrow") as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write_batch(batch)
        return batch.nbytes

    def distribute(self, spark: SparkSession) -> None:
        """Copy a remote folder to each executor once. A mounted folder is memory-mapped in place instead."""
        if get_local_path(self.folder) is None:
            spark.sparkContext.addFile(self.folder, recursive=True)


class MappedArrays:
    """Per-task, memory-mapped view of ``HashArrays``. Pages load lazily and are shared by workers on the same host.

    For remote arrays that were not distributed, the task reads only the requested shards.
    """

    def __init__(self, arrays: HashArrays, is_distributed: bool = True) -> None:
        use_spark_files = is_distributed and not get_local_path(arrays.folder)
        self._folder = (
            SparkFiles.get(basename(arrays.folder))
            if use_spark_files
            else arrays.folder
        )
        self._width = arrays.width
        self._shard = cache(self._map)

    def find(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash in its shard and return the count columns, with zeros for missing hashes."""
        results = [np.zeros((1, self._width), np.uint32)]
        row_indices = np.zeros(len(hashes), np.int64)
        num_rows = 1
        # Sort lookups by bucket so that each file is accessed sequentially rather than randomly.
        order = radix_argsort([shards, hashes >> 48])
        for start, end in pairwise(
            [*np.flatnonzero(run_starts([shards[order]])), len(order)]
        ):
            query_indices = order[start:end]
            hits, counts = self._search(
                hashes[query_indices], *self._shard(int(shards[query_indices[0]]))
            )
            row_indices[query_indices[hits]] = np.arange(
                num_rows, num_rows + len(counts)
            )
            results.append(counts)
            num_rows += len(counts)
        return np.concatenate(results).take(row_indices, axis=0).T

    def _map(self, shard: int) -> list[np.ndarray]:
        uri = f"{self._folder}/{shard}.arrow"
        with (
            pa.memory_map(path) if (path := get_local_path(uri)) else open_file(uri)
        ) as file:
            return [
                column.values.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0).columns
            ]

    def _search(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        suffixes: np.ndarray,
        codes: np.ndarray,
        unique_rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search across buckets. Return the indices of matched hashes and their counts."""
        buckets = (hashes >> (65 - len(offsets).bit_length())).view(np.int64)
        low = offsets[buckets].astype(np.int64)
        end = offsets[buckets + 1].astype(np.int64)
        targets = hashes.astype(suffixes.dtype)
        for bit in reversed(range(int((end - low).max()).bit_length())):
            probe = low + (1 << bit)
            low += ((probe < end) & (suffixes.take(probe, mode="clip") <= targets)) * (
                1 << bit
            )
        candidates = np.flatnonzero(low < end)
        hits = candidates[suffixes[low[candidates]] == targets[candidates]]
        return hits, unique_rows.reshape(-1, self._width).take(codes[low[hits]], axis=0)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
