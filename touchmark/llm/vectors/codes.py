"""Compress vectors to one byte per subvector by product quantisation (Jégou, Douze and Schmid, 2011).

Vectors are scaled to integers and split into equal-length subvectors (``parts``). Each subspace has a codebook
fitted to all vectors by k-means, one Spark job per pass. A subvector's code is the index of its nearest
codebook entry, found with a GNAT over the entries. All arithmetic on subvectors uses integers, so codebooks
and codes do not depend on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.llm.batches import broadcast_model, make_struct_array
from touchmark.llm.vectors.gnat import Gnat
from touchmark.llm.vectors.matrices import (
    cluster_totals,
    is_finite,
    map_vectors,
    to_matrix,
)

MAX_ENTRIES = 256

# Squared distances below this fit into 64 bits.
_MAX_SQUARED_DISTANCE = 9e18


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer ``entries`` indexed by (part, entry, dimension). A component x is stored as ``floor(scale * x)``."""

    entries: np.ndarray
    scale: int

    def encode(self, vectors: pa.Array) -> pa.Array:
        indexes, squared_distances = self._nearest(self.cut(vectors))
        _check_distance_overflow(squared_distances.sum(axis=1, dtype=np.float64))
        codes = indexes.astype(np.uint8)
        packed = pa.Array.from_buffers(
            pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(codes)]
        )
        return make_struct_array(
            code=packed.cast(pa.binary()), error=squared_distances.sum(axis=1)
        )

    def decode(self, codes: pa.Array) -> pa.Array:
        parts, _, subvector_dim = self.entries.shape
        indexes = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, parts)
        # Add half a quantisation step to offset the average bias from flooring.
        values = (self.entries[np.arange(parts), indexes].ravel() + 0.5) / self.scale
        offsets = (
            np.append(0, np.cumsum(codes.is_valid().to_numpy(zero_copy_only=False)))
            * parts
            * subvector_dim
        )
        return pa.ListArray.from_arrays(offsets, values, mask=codes.is_null())

    def assign(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all subvectors and the index of each one's nearest entry, numbered across all codebooks."""
        (parts, entries, subvector_dim), subvectors = self.entries.shape, self.cut(
            vectors
        )
        indexes, _ = self._nearest(subvectors)
        return (
            subvectors.reshape(indexes.size, subvector_dim),
            (indexes + np.arange(parts) * entries).ravel(),
        )

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split vectors into scaled integer subvectors, indexed by (vector, part, dimension)."""
        parts, _, subvector_dim = self.entries.shape
        if vectors.value_lengths().to_numpy().max(initial=0) > parts * subvector_dim:
            raise ValueError(
                f"These codebooks hold vectors of at most {parts * subvector_dim} components"
            )
        subvectors = np.floor(
            to_matrix(vectors, parts * subvector_dim) * self.scale
        ).reshape(len(vectors), parts, subvector_dim)
        # No entry's norm exceeds the largest subvector norm, so distances are at most twice that norm.
        _check_distance_overflow(4 * np.einsum("ijk,ijk->ij", subvectors, subvectors))
        return subvectors.astype(np.int64)

    @cached_property
    def _trees(self) -> list[Gnat]:
        return [Gnat(entries) for entries in self.entries]

    def _nearest(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        results = [
            tree.nearest(subvectors[:, part]) for part, tree in enumerate(self._trees)
        ]
        return np.stack([result.indexes for result in results], 1), np.stack(
            [result.squares for result in results], 1
        )


def train_codebooks(
    df: DataFrame,
    parts: int = 8,
    entries: int = 16,
    passes: int = 6,
    scale: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Train a codebook of size ``entries`` for each of the ``parts`` subspaces, using all vectors.

    Entries are initialised from the vectors with the smallest ids; null ids sort last, and ties are
    broken by vector. Each pass scans ``df`` once, assigns every subvector to its nearest entry (the
    first on ties), and updates the entry to the floored mean of its subvectors. Unused entries are
    left unchanged. Duplicate rows each count.

    Vectors that are null or contain a null or non-finite component are skipped. The rest are zero-padded
    to the maximum length, rounded up to a multiple of ``parts``. With fewer vectors than ``entries``
    there is one entry per vector, so none for empty input. The job fails if a component is so large
    that a squared distance might overflow 64 bits. Only the codebooks are collected and broadcast,
    and they are the size of ``entries`` vectors.
    """
    if parts < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"Codes need at least one part, and from 1 to {MAX_ENTRIES} entries"
        )
    valid_df = df.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    ).filter(is_finite("vector"))
    vectors = valid_df.select("vector")
    subvector_dim = -(-(vectors.agg(F.max(F.size("vector"))).first()[0] or 0) // parts)
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
        .combine_chunks()
    )
    codebooks = Codebooks(np.zeros((parts, len(seeds), subvector_dim), np.int64), scale)
    if not len(seeds):
        return codebooks
    codebooks = Codebooks(codebooks.cut(seeds).swapaxes(0, 1), scale)
    for _ in range(passes):
        codebooks = _update_codebooks(codebooks, vectors)
    return codebooks


def encode_vectors(
    df: DataFrame,
    codebooks: Codebooks,
    vector_col: str = "embedding",
    output_col: str = "compressed",
) -> DataFrame:
    """Keep the rows with a finite vector and add ``output_col``, a struct of its ``code`` and ``error``.

    The code has one byte per subvector. The error is the squared distance between the vector and its
    entries, in the codebooks' integer scale. Rows are encoded independently, without a shuffle. Short
    vectors are zero-padded; a vector longer than the codebooks support fails the job.
    """
    get_codebooks = broadcast_model(df.sparkSession, codebooks)
    encoded = map_vectors(
        vector_col, lambda: get_codebooks().encode, "struct<code: binary, error: long>"
    )
    return df.filter(is_finite(vector_col)).withColumn(output_col, encoded)


def decode_vectors(
    df: DataFrame,
    codebooks: Codebooks,
    code_col: str = "compressed.code",
    output_col: str = "embedding",
) -> DataFrame:
    """Add ``output_col`` with the vector reconstructed from each code, or null for a null code."""
    get_codebooks = broadcast_model(df.sparkSession, codebooks)
    return df.withColumn(
        output_col,
        map_vectors(code_col, lambda: get_codebooks().decode, "array<double>"),
    )


def codebook_table(spark: SparkSession, codebooks: Codebooks) -> DataFrame:
    """Return one row per ``part`` with its ``entries`` and ``scale``. Store it with the codes; decoding requires it."""
    rows = [
        (part, entries, codebooks.scale)
        for part, entries in enumerate(codebooks.entries.tolist())
    ]
    return spark.createDataFrame(
        rows, "part int, entries array<array<long>>, scale long"
    ).coalesce(1)


def load_codebooks(table: DataFrame) -> Codebooks:
    """Load codebooks from a stored ``codebook_table``. Raises ``ValueError`` if a part is skipped or duplicated."""
    columns = table.orderBy("part").toArrow().to_pydict()
    parts = columns["part"]
    entries = columns["entries"]
    if not parts or parts != list(range(len(parts))):
        raise ValueError(
            "A table of codebooks has one row for each part, numbered from 0"
        )
    shape = len(parts), len(entries[0]), max(map(len, entries[0]), default=0)
    return Codebooks(np.array(entries, np.int64).reshape(shape), columns["scale"][0])


def _update_codebooks(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    parts, entries, subvector_dim = shape = codebooks.entries.shape
    get_codebooks = broadcast_model(vectors.sparkSession, codebooks)
    sums, counts = cluster_totals(
        vectors, lambda: get_codebooks().assign, parts * entries, subvector_dim
    )
    counts = counts.reshape(parts, entries, 1)
    return Codebooks(
        np.where(
            counts > 0, sums.reshape(shape) // np.maximum(counts, 1), codebooks.entries
        ),
        codebooks.scale,
    )


def _check_distance_overflow(squared_distances: np.ndarray) -> None:
    if squared_distances.max(initial=0) > _MAX_SQUARED_DISTANCE:
        raise ValueError(
            "The squared distances of these vectors do not fit into 64 bits; lower the scale"
        )
