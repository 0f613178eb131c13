"""Apply Python functions to text columns in Spark tasks, using size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from touchmark.llm.frames import sanitize_text

_SLICE_BYTES = 1 << 20

TextFunction = Callable[[pa.Array], pa.Array]
Model = TypeVar("Model")


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a bounded-size model and its code once per executor, and return a loader for tasks to call."""
    pickled_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(pickled_model.value)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, up to ``max_bytes`` per slice. An oversized text gets its own."""
    byte_offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1,
        )
        yield texts[start:end]
        start = end


def map_texts(
    column: Column | str,
    make_transform: Callable[[], TextFunction],
    result_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Map each text to one value. Each task calls ``make_transform`` once and applies the result to its slices."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for texts in batches:
            transform = transform or make_transform()
            yield from map(transform, iter_text_slices(texts, slice_bytes))

    # The UDF is deterministic. The flag only stops Catalyst from duplicating the call in a downstream filter.
    return F.arrow_udf(apply, result_type).asNondeterministic()(sanitize_text(column))


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
