"""Audience overlap between campaigns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.tasks import runs_in_tasks
from touchmark.plans.mart import Mart, Source
from touchmark.scratch import pin

# Campaigns per tile in the matrix multiplication. Together with the Arrow batch size, this bounds task memory.
_TILE_SIZE = 1024


def campaign_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the shared customer count and Jaccard similarity for each pair of overlapping campaign codes.

    Exploding each customer's campaign pairs would inflate the row count. Instead, each batch of customers
    is converted to a membership matrix and multiplied by its transpose to count all overlaps at once.
    """
    memberships = (
        Mart.of(spark, source)
        .campaign_contacts.groupBy("customer_id")
        .agg(F.collect_set("campaign_cd").alias("codes"))
    )
    pair_counts = pin(
        memberships.select("codes")
        .mapInArrow(
            count_shared, "campaign_a string, campaign_b string, shared_cnt bigint"
        )
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum("shared_cnt").alias("shared_cnt"))
    )
    audience_sizes = pair_counts.filter("campaign_a = campaign_b").drop("campaign_b")
    return (
        pair_counts.filter("campaign_a < campaign_b")
        .join(audience_sizes.toDF("campaign_a", "size_a"), "campaign_a")
        .join(audience_sizes.toDF("campaign_b", "size_b"), "campaign_b")
        .select("campaign_a", "campaign_b", "size_a", "size_b", "shared_cnt")
        .withColumn("jaccard", F.expr("shared_cnt / (size_a + size_b - shared_cnt)"))
    )


@runs_in_tasks
def count_shared(
    batches: Iterable[pa.RecordBatch], tile: int = _TILE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield campaign code co-occurrence counts per batch. A code paired with itself gives its customer count."""
    for batch in batches:
        flat_codes = pc.list_flatten(batch["codes"])
        codes = pc.unique(flat_codes).sort()
        rows = pc.list_parent_indices(batch["codes"]).to_numpy()
        columns = pc.index_in(flat_codes, codes).to_numpy()
        for left_start in range(0, len(codes), tile):
            left_tile = _build_membership_tile(rows, columns, left_start, tile)
            for right_start in range(left_start, len(codes), tile):
                if right_start == left_start:
                    counts = np.triu(left_tile.T @ left_tile)
                else:
                    counts = left_tile.T @ _build_membership_tile(
                        rows, columns, right_start, tile
                    )
                left_idx, right_idx = counts.nonzero()
                yield pa.record_batch(
                    {
                        "campaign_a": codes.take(left_idx + left_start),
                        "campaign_b": codes.take(right_idx + right_start),
                        "shared_cnt": counts[left_idx, right_idx].astype(np.int64),
                    }
                )


def _build_membership_tile(
    rows: np.ndarray, columns: np.ndarray, start: int, width: int
) -> np.ndarray:
    """Build up to ``width`` columns, from ``start``, of the binary matrix with ones at the given coordinates."""
    in_tile = (start <= columns) & (columns < start + width)
    matrix = np.zeros((rows.max() + 1, columns[in_tile].max() + 1 - start))
    matrix[rows[in_tile], columns[in_tile] - start] = 1
    return matrix
