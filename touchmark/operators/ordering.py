"""Top-N selection and row numbering without shuffling a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchmark.operators.joins import skew_safe_join
from touchmark.scratch import pin

# monotonically_increasing_id stores the row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_BITS = 33
# The default of spark.sql.optimizer.windowGroupLimitThreshold.
_MAX_GROUP_LIMIT = 1000


def descending_nulls_last(*columns: str) -> list[Column]:
    """Return a descending, nulls-last sort expression for each column."""
    return [F.desc_nulls_last(column) for column in columns]


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(column) for column in columns]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, including null keys, with a 1-based ``position``.

    Spark also applies this limit before the shuffle, so each task emits at most ``n`` rows
    per key, even for hot keys. This appears in the query plan as a partial ``WindowGroupLimit``.
    """
    if n > _MAX_GROUP_LIMIT:
        raise ValueError(
            f"Spark limits a group before the shuffle to {_MAX_GROUP_LIMIT} rows at most, not {n}"
        )
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, selected within each partition and then across partitions."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add ``output_column``, a consecutive 1-based global row number sorted by ``order_by``.

    The rows are range-partitioned, sorted and pinned, so that losing an executor cannot change the partition
    boundaries. Each row number is the row's position in its partition plus the sizes of all preceding partitions.
    Only those sizes, one number per partition, are collected to the driver.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = pin(
        partitioned.withColumn(output_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_column, _ROW_OFFSET_BITS).cast("int")
    partition_starts = [1]
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    for index in range(max(partition_sizes, default=0)):
        partition_starts.append(partition_starts[-1] + partition_sizes.get(index, 0))
    start = F.get(
        F.from_json(F.lit(str(partition_starts)), "array<bigint>"), partition_id
    )
    return with_ids.withColumn(
        output_column, start + F.col(output_column).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    )


def number_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    descending: bool = False,
) -> DataFrame:
    """Number the rows within each key by ``order_by``, including null keys. Scales to groups of any size.

    Adds ``position``, 1-based within the group; ``group_size``; and ``rows_before``, the number of
    rows with a smaller key, or with a larger one if ``descending``.
    """
    direction = F.desc if descending else F.asc
    numbered = number_rows(
        df, [*map(direction, keys), *order_by], "position"
    ).withColumn("_group", F.struct(*keys))
    group_stats = numbered.groupBy("_group").agg(
        (F.min("position") - 1).alias("rows_before"), F.count("*").alias("group_size")
    )
    joined = skew_safe_join(numbered, group_stats, ["_group"], "inner")
    return joined.withColumn("position", F.col("position") - F.col("rows_before")).drop(
        "_group"
    )
