"""Join and union helpers that handle key skew.

Broadcast hints here are guarded by a key count. Otherwise Spark broadcasts a join side
if its file size or measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it if not.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.scratch import pin

# A table below this size cannot overload a task, regardless of key skew.
_SMALL_TABLE_BYTES = 4 << 20
# Approximate row count at which a key is treated as hot.
_CROWDED_ROWS = 100_000
# Approximate row count for a single key at which a table is treated as skewed.
_REPEATED_KEY_THRESHOLD = 1_000
# Broadcast at most this many ids, and only if the table is large enough for them to filter out most of it.
_MAX_BROADCAST_IDS = 2_000_000
_TABLE_BYTES_PER_ID = 100
# Spark scans a table below the first size in one or two tasks. The second justifies a task once joins widen the rows.
_FEW_TASKS_BYTES = 8 << 20
_WIDE_TASK_BYTES = 256 << 10
# Minimum key count to justify a Bloom filter, and its maximum size in 64-bit words (one word per four keys).
_MIN_FILTER_KEYS = 100_000
_MAX_FILTER_WORDS = 1 << 21
# Minimum size and row count to justify dictionary encoding. The code width caps the number of distinct combinations.
_MIN_ABBREVIATED_BYTES = 16 << 20
_MIN_ABBREVIATED_ROWS = 500_000
_CODE_BITS = 16

Transform = Callable[[DataFrame], DataFrame]


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys in ``rows`` across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. Neither holds next to an aggregation on the same keys, which is
    where most lookups occur. Adding a hash of the keys to the condition gives the join its own
    shuffles without changing which rows match.
    """
    dtypes = dict(rows.dtypes)
    right_keys = {key: f"_{key}_wanted" for key in keys}
    cast_keys = (f"try_cast({right_keys[key]} AS {dtypes[key]})" for key in keys)
    hash_condition = f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(cast_keys)})"
    join_condition = " AND ".join(
        [hash_condition, *(f"{key} = {right_keys[key]}" for key in keys)]
    )
    return rows.join(
        table.withColumnsRenamed(right_keys), F.expr(join_condition), how
    ).drop(*right_keys.values())


def attach(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    *,
    sparse: bool = False,
    widen: Callable[[DataFrame], DataFrame] = lambda table: table,
) -> DataFrame:
    """Left join ``rows`` to a stored table that may contain hot keys, such as a placeholder id.

    AQE can split only the left side of a left join. A hot key in ``table`` is guaranteed to match,
    so its rows use an inner join, which can be split on both sides. Rows whose first key, an id,
    is null never match; they are salted with a hash of the ``spread_by`` columns to spread them across tasks.

    Set ``sparse`` if most rows have no match: ``rows`` is then read twice and unmatched rows skip the shuffle.
    ``widen`` adds columns to any subset of the table before the join. It must preserve every row and its key.
    """
    keys = list(keys)
    if sparse and (bloom_filter := build_bloom_filter(table.select(keys))):
        joined = attach(
            bloom_filter(rows, "left_semi"), table, keys, spread_by, widen=widen
        )
        return union_by_name(joined, bloom_filter(rows, "left_anti"))
    is_small = _size_in_bytes(table) < _SMALL_TABLE_BYTES
    hot_keys = (
        None
        if is_small
        else materialize_keys(find_hot_keys(table.select(keys), _CROWDED_ROWS))
    )
    if hot_keys is None:
        return _left_join(rows, widen(table), keys, spread_by)
    (hot_rows, other_rows), (hot_table, other_table) = split_by(
        rows, hot_keys
    ), split_by(table, hot_keys)
    hot_joined = hot_rows.join(widen(hot_table), keys)
    return _left_join(other_rows, widen(other_table), keys, spread_by).unionByName(
        hot_joined
    )


def _left_join(
    rows: DataFrame, table: DataFrame, keys: list[str], spread_by: Sequence[str]
) -> DataFrame:
    if not spread_by:
        return rows.join(table, keys, "left")
    (first_key, *other_keys), right_keys = keys, {key: f"_{key}_wanted" for key in keys}
    salted_condition = f"coalesce({first_key}, xxhash64({', '.join(spread_by)})) = {right_keys[first_key]}"
    join_condition = " AND ".join(
        [
            salted_condition,
            f"{first_key} IS NOT NULL",
            *(f"{key} = {right_keys[key]}" for key in other_keys),
        ]
    )
    return rows.join(
        table.withColumnsRenamed(right_keys), F.expr(join_condition), "left"
    ).drop(*right_keys.values())


def find_hot_keys(keys: DataFrame, rows: int) -> DataFrame:
    """Return the keys that occur approximately ``rows`` times or more.

    Callers use the result only to choose between two equivalent plans, so a sample-based estimate is sufficient.
    """
    sample_threshold = min(rows, 100)
    counts = (
        keys.dropna()
        .sample(sample_threshold / rows, seed=0)
        .groupBy(keys.columns)
        .count()
    )
    return counts.filter(F.col("count") >= sample_threshold).drop("count")


def is_large(table: DataFrame) -> bool:
    """Return whether a stored table is large enough to justify extra scans that reduce shuffle size."""
    return (
        _size_in_bytes(table) >= _MIN_ABBREVIATED_BYTES
        and table.count() >= _MIN_ABBREVIATED_ROWS
    )


def has_key_skew(*keys: DataFrame) -> bool:
    """Return whether the key columns of any of these stored tables contain a key with too many rows for one task."""
    return not union_by_name(
        *(find_hot_keys(df, _CROWDED_ROWS) for df in keys)
    ).isEmpty()


def is_large_and_unskewed(keys: DataFrame) -> bool:
    """Return whether a stored table's key columns are not small and no key has roughly 1,000 rows or more."""
    return (
        _size_in_bytes(keys) >= _SMALL_TABLE_BYTES
        and find_hot_keys(keys, _REPEATED_KEY_THRESHOLD).isEmpty()
    )


def materialize_keys(keys: DataFrame) -> DataFrame | None:
    """Pin already distinct ``keys`` for reuse in joins, with a broadcast hint if small. Return None if empty."""
    keys = pin(keys)
    count = keys.count()
    return (
        None
        if count == 0
        else F.broadcast(keys) if count <= _MAX_BROADCAST_IDS else keys
    )


def split_by(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that match ``keys`` (from ``materialize_keys``) and those that do not."""
    return _null_safe_join(rows, keys, keys.columns, "left_semi"), _null_safe_join(
        rows, keys, keys.columns, "left_anti"
    )


def build_bloom_filter(keys: DataFrame) -> Callable[[DataFrame, str], DataFrame] | None:
    """Build a broadcast Bloom filter from stored or pinned ``keys``, or return None if too few to justify one.

    The filter returns possible matches for ``left_semi`` and all other rows for ``left_anti``. It has no false
    negatives. Its size is capped, so the false positive rate rises beyond about eight million keys.
    """
    if (
        _size_in_bytes(keys) < _MIN_FILTER_KEYS * 8
        or (count := keys.count()) < _MIN_FILTER_KEYS
    ):
        return None
    key_hash = f"xxhash64({', '.join(f'try_cast({name} AS {dtype})' for name, dtype in keys.dtypes)})"
    word_index = F.expr(f"pmod({key_hash}, {min(count // 4 + 1, _MAX_FILTER_WORDS)})")
    # shiftleft uses only the low six bits of the shift amount.
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({key_hash}, {offset})))"
            for offset in (40, 46, 52, 58)
        )
    )
    bitmap = F.broadcast(
        pin(
            keys.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return lambda rows, how: rows.join(bitmap, might_contain, how)


def build_key_prefilter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform like ``filter_by_keys`` that allows false positives but never shuffles the table."""
    bloom_filter = build_bloom_filter(keys)
    return lambda table: (
        bloom_filter(table, "left_semi")
        if bloom_filter
        else filter_by_keys(table, keys)
    )


def dictionary_encode(
    rows: DataFrame, column_groups: Sequence[Sequence[str]]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Encode up to four column groups of a stored table as one integer column; return the result and its decoder.

    This avoids shuffling the same strings in every row. The integer packs one code per group, each indexing
    a broadcast codebook of that group's distinct values, including nulls. Columns missing from ``rows`` are ignored.
    Small tables and high-cardinality groups are left unencoded.
    """
    codebooks = {}
    if is_large(rows):
        for shift, group in zip(range(0, 64, _CODE_BITS), column_groups):
            columns = [name for name in group if name in rows.columns]
            if (
                columns
                and (values := pin(rows.select(columns).distinct())).count()
                <= 1 << _CODE_BITS
            ):
                codebooks[shift] = pin(
                    values.coalesce(1).withColumn(
                        "_code", F.monotonically_increasing_id()
                    )
                )
    if not codebooks:
        return rows, lambda df: df

    encoded = rows.withColumn("_codes", F.lit(0).cast("bigint"))
    for shift, codebook in codebooks.items():
        aliases = {name: f"_{name}_listed" for name in codebook.columns[:-1]}
        join_condition = " AND ".join(
            f"{name} <=> {alias}" for name, alias in aliases.items()
        )
        encoded = (
            encoded.join(
                F.broadcast(codebook.withColumnsRenamed(aliases)),
                F.expr(join_condition),
                "left",
            )
            .withColumn("_codes", F.expr(f"_codes | shiftleft(_code, {shift})"))
            .drop("_code", *aliases, *aliases.values())
        )

    def decode(df: DataFrame) -> DataFrame:
        for shift, codebook in codebooks.items():
            code_matches = F.expr(
                f"(shiftright(_codes, {shift}) & {(1 << _CODE_BITS) - 1}) = _code"
            )
            df = df.join(F.broadcast(codebook), code_matches, "left").drop("_code")
        return df.drop("_codes")

    return encoded, decode


def build_name_codec(names: DataFrame, table: DataFrame) -> tuple[Transform, Transform]:
    """Return transforms that encode a string column as four-character codes and decode it again.

    ``names`` is that column from a stored table; values missing from it become null. The encoding preserves equality
    and sort order, so operators can use the codes directly. Both transforms are no-ops if there are too many
    distinct names, or if ``table``, a proxy for the size of the job, is not large.
    """
    (column,) = names.columns
    if (
        not is_large(table)
        or (values := pin(names.dropna().distinct())).count() > 1 << _CODE_BITS
    ):
        return (lambda df: df), (lambda df: df)
    code = F.lpad(F.hex(F.monotonically_increasing_id()), _CODE_BITS // 4, "0")
    codebook = pin(
        values.toDF("_full")
        .coalesce(1)
        .sortWithinPartitions("_full")
        .withColumn("_short", code)
    )

    def recode(from_column: str, to_column: str, rows: DataFrame) -> DataFrame:
        joined = rows.join(
            F.broadcast(codebook), F.col(column) == F.col(from_column), "left"
        )
        return joined.withColumn(column, F.col(to_column)).drop(from_column, to_column)

    return partial(recode, "_full", "_short"), partial(recode, "_short", "_full")


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a stored table to ``keys`` with a null-safe semi join. A small key set avoids shuffling the table."""
    distinct_keys = (
        keys.distinct()
        if _size_in_bytes(table) < _SMALL_TABLE_BYTES
        else materialize_keys(keys.distinct())
    )
    return (
        table.limit(0)
        if distinct_keys is None
        else _null_safe_join(table, distinct_keys, keys.columns, "left_semi")
    )


def prune_by_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows of a large table that cannot match ``ids``, where that is possible without a shuffle.

    ``ids`` has one column, named as in ``table``. Ids increase over time, so a range filter enables
    file skipping. A small id set is also broadcast to keep only matching rows. For a larger set that is
    under half the row count of its range, a Bloom filter drops most non-matching rows.
    """
    size_bytes = _size_in_bytes(table)
    if size_bytes < _SMALL_TABLE_BYTES:
        return table
    (key,) = ids.columns
    count, min_id, max_id = ids.agg(F.count("*"), F.min(key), F.max(key)).first()
    in_range = table.filter(F.col(key).between(F.lit(min_id), F.lit(max_id)))
    if count <= _MAX_BROADCAST_IDS and count * _TABLE_BYTES_PER_ID <= size_bytes:
        return in_range.join(F.broadcast(ids), key, "left_semi")
    bloom_filter = build_bloom_filter(ids) if 2 * count < in_range.count() else None
    return bloom_filter(in_range, "left_semi") if bloom_filter else in_range


def repartition_small_table(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash-partition a narrow table of a few megabytes by ``columns`` to use the available cores.

    At that size all joins are broadcast, so the single scan task would also join and write every
    wide row. Larger tables, and those too small to justify a second task, are not shuffled.
    """
    size_bytes = _size_in_bytes(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // _WIDE_TASK_BYTES, parallelism)
    return (
        rows.repartition(num_partitions, *columns)
        if num_partitions > 1 and size_bytes < _FEW_TASKS_BYTES
        else rows
    )


def _size_in_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is based on its file sizes."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def null_safe_anti_join(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows that are not in ``existing``, using null-safe equality.

    An anti join cannot use its left side as the build side, so ``existing`` is first reduced to the
    matching rows. This avoids shuffling a large history table for a small incremental load.
    """
    return _null_safe_join(
        rows,
        _null_safe_join(existing, rows, rows.columns, "left_semi"),
        rows.columns,
        "left_anti",
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    join_condition = " AND ".join(
        f"one.{column} <=> other.{column}" for column in columns
    )
    return left.alias("one").join(right.alias("other"), F.expr(join_condition), how)


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null.

    Aggregating the union replaces a join of several aggregates with a single partially aggregated shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def build_dimension_grid(spark: SparkSession, **axes: Sequence[object]) -> DataFrame:
    """Build the Cartesian product of a few configured dimensions, so that reports can include empty cells."""
    grid = spark.range(1, numPartitions=1)
    for name, values in axes.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.drop("id")
