"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchmark.operators.joins import skew_safe_join
from touchmark.scratch import pin
from touchmark.sources.store import TableStore

_MAX_BROADCAST_GROUPS = 10_000
_BITMAP_WORDS = 1 << 22


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
    )


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash of ``columns``, wide enough that collisions are negligible at any table size."""
    return F.struct(
        *(F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def row_hash(rows: DataFrame, *excluded_cols: str) -> Column:
    """Hash all columns except ``excluded_cols``, regardless of type, for use as a deterministic tiebreaker."""
    columns = (
        F.col("`" + name.replace("`", "``") + "`")
        for name in rows.columns
        if name not in excluded_cols
    )
    return F.xxhash64(F.to_json(F.struct(*columns)))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def stash(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and read them back.

    Unlike a checkpoint, the table has size statistics, so Spark broadcasts it if it is small enough,
    which avoids shuffling the other side of a join.
    """
    return TableStore(rows.sparkSession).replace("rows", rows.hint("rebalance"))


def join_skewed_groups(
    rows: DataFrame, groups: DataFrame, key: str, size: str
) -> DataFrame:
    """Left-join ``groups``, which has one row per ``key`` with the group's row count in the ``size`` column.

    The 10,000 largest groups are broadcast, so their rows are not shuffled. Any other group
    holds at most 1/10,000 of the rows. Both inputs are read twice and should be materialized with ``pin``.
    """
    largest_groups = F.broadcast(
        pin(groups.orderBy(F.desc(size), key).limit(_MAX_BROADCAST_GROUPS))
    )
    remaining_df = rows.join(largest_groups.select(key), key, "left_anti")
    return rows.join(largest_groups, key).unionByName(
        skew_safe_join(remaining_df, groups, [key])
    )


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in the stored ``table`` and those whose key is definitely not.

    A broadcast Bloom filter avoids shuffling either output. It uses 32 bits per table row, for a false positive
    rate of about 1 in 2,000. The filter is capped at 2^28 bits, so the rate rises beyond 8 million keys,
    reaching about 10% at 50 million.
    """
    index_col = unique_column_name(rows, "bitmap_place")
    bits_col = unique_column_name(rows, "bitmap_bits")
    word_index = F.pmod(
        F.xxhash64(key), F.lit(min(table.count() // 2 + 1, _BITMAP_WORDS))
    )
    # shiftleft uses only the low six bits of the shift amount.
    bit_exprs = (
        f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), {offset})))"
        for offset in (40, 46, 52, 58)
    )
    key_mask = F.expr(" | ".join(bit_exprs))
    bitmap = F.broadcast(
        table.groupBy(word_index.alias(index_col)).agg(
            F.bit_or(key_mask).alias(bits_col)
        )
    )
    might_match = (word_index == F.col(index_col)) & (
        F.col(bits_col).bitwiseAND(key_mask) == key_mask
    )
    return rows.join(bitmap, might_match, "left_semi"), rows.join(
        bitmap, might_match, "left_anti"
    )


def join_sparse_matches(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a stored ``table`` that matches few of the wide ``rows``, shuffling only the candidate matches."""
    candidates_df, unmatched_df = split_by_bloom_filter(rows, table, key)
    return candidates_df.join(table, key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def keep_representatives(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Keep one row for each ``key`` that equals its ``component_id`` in ``groups``, and drop the ``key`` column.

    ``groups`` has one narrow row for each wide row in ``rows``, and duplicates are identified there. Only
    rows with a non-representative or duplicate key, plus a few Bloom filter false positives, may be
    shuffled. Ties between rows with the same key are broken by content hash.
    """
    is_non_representative = F.bool_or(F.col(key) != F.col("component_id"))
    key_stats_df = groups.groupBy(key).agg(
        is_non_representative.alias("lost"), F.count("*").alias("copies")
    )
    duplicate_keys_df = stash(key_stats_df.filter("lost OR copies > 1").drop("copies"))
    candidates_df, unique_df = split_by_bloom_filter(rows, duplicate_keys_df, key)
    representatives_df = skew_safe_join(
        candidates_df, duplicate_keys_df.filter("lost").select(key), [key], "left_anti"
    )
    # Spark also applies the window group limit before the shuffle, so heavily duplicated rows do not cause skew.
    row_number_col = unique_column_name(rows, "place")
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(row_hash(rows)))
    return unique_df.unionByName(
        representatives_df.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    ).drop(key)
