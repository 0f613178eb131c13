"""Deterministic shuffling into shards using a Feistel permutation of global row numbers.

The permutation is the generalised Feistel cipher with cycle walking of Black and Rogaway, "Ciphers
with Arbitrary Finite Domains" (2002). It needs no lookup table: the row count and the seed are
enough to map a row to its slot and back. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.llm.frames import unique_column_name, row_hash
from touchmark.llm.spans import bind
from touchmark.operators.ordering import number_rows

_CIPHER_ROUNDS = 8


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact beyond the precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of the integers from 0 to ``size - 1``.

    The cipher's domain is ``size`` rounded up to a perfect square, so at most ``2 * side`` values are out of
    range. Cycle walking visits each of these at most once, so their count is a safe bound on its iterations.
    """

    size: int
    seed: int = 0

    @property
    def side(self) -> int:
        return isqrt(max(self.size - 1, 0)) + 1

    def forward(self, row_number: Column) -> Column:
        """Map a row number to its position in the shuffled order."""

        def encrypt_round(value: Column, round_index: Column) -> Column:
            left = integer_divide(value, self.side)
            right = value % self.side
            return (
                right * self.side
                + (left + self._scramble(right, round_index)) % self.side
            )

        return self._walk(row_number, range(_CIPHER_ROUNDS), encrypt_round)

    def backward(self, position: Column) -> Column:
        """Map a position in the shuffled order back to its row number."""

        def decrypt_round(value: Column, round_index: Column) -> Column:
            left = integer_divide(value, self.side)
            right = value % self.side
            return (
                F.pmod(right - self._scramble(left, round_index), F.lit(self.side))
                * self.side
                + left
            )

        return self._walk(position, range(_CIPHER_ROUNDS)[::-1], decrypt_round)

    def _scramble(self, half: Column, round_index: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), round_index, half),
            F.lit(self.side),
        )

    def _walk(
        self,
        start: Column,
        rounds: Sequence[int],
        apply_round: Callable[[Column, Column], Column],
    ) -> Column:
        def apply_cipher(value: Column) -> Column:
            return F.aggregate(F.lit(list(rounds)), value, apply_round)

        def cycle_walk(value: Column) -> Column:
            iterations = F.array_repeat(F.lit(True), self.side**2 - self.size)
            in_range_value = F.aggregate(
                iterations,
                value,
                lambda acc, _: F.when(acc < self.size, acc).otherwise(
                    apply_cipher(acc)
                ),
            )
            return F.when(value < self.size, value).otherwise(in_range_value)

        return bind(apply_cipher(start.cast("long")), cycle_walk)


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add a ``row_number`` ordered by ``order_by``, and the shuffled ``shard`` and ``slot``, all zero-based.

    Shard sizes differ by at most one row and slots are contiguous. The result does not depend on how
    the input is ordered or partitioned: nulls sort first, a hash of the whole row breaks ties, and
    each duplicate row gets its own slot. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    position_col = unique_column_name(df, "position")
    numbered = number_rows(df, [*order_by, row_hash(df)], position_col)
    permutation = Permutation(numbered.count(), seed)
    return (
        numbered.withColumn("row_number", F.col(position_col) - 1)
        .withColumn(position_col, permutation.forward(F.col("row_number")))
        .withColumns(
            {
                "shard": (F.col(position_col) % num_shards).cast("int"),
                "slot": integer_divide(F.col(position_col), num_shards),
            }
        )
        .drop(position_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet partitioned by shard, with file names sorting in slot order."""
    ordered = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
