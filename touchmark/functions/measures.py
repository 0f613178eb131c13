"""Aggregates and ratios shared across reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchmark.schemas import TOTAL


def total(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_amounts(amount: Column | str = "issue_sum") -> Column:
    """Sum a group's amounts exactly, returning 0 if there are no non-null values."""
    return total(amount).cast(TOTAL)


def deterministic_sum(value: Column) -> Column:
    """Sum doubles in fixed-point arithmetic so the result is independent of row order."""
    return F.sum(value.cast("decimal(28,14)")).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator).cast("double")


def equals(column: str, value: object) -> Column:
    """Compare the column to ``value`` with null-safe equality, so the result is never null."""
    return F.col(column).eqNullSafe(value)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def greatest_of(values: Iterable[Column]) -> Column:
    """Return the greatest of one or more values, skipping nulls."""
    return reduce(F.greatest, values)


def to_bit_flag(column: str, values: Sequence[str]) -> Column:
    """Map each of up to 63 known values to its own bit, so ``bit_or`` can aggregate a set into a bitmask."""
    if len(values) > 63:
        raise ValueError(f"A bit set holds 63 values at most, got {len(values)}")
    col = F.col(column)
    return F.coalesce(
        *(F.when(col == value, 1 << index) for index, value in enumerate(values))
    ).cast("bigint")


def is_control() -> Column:
    """Return whether a contact belongs to the control (holdout) group, meaning it was logged but not sent."""
    return equals("ctrl_grp_flg", 1)


def is_failed() -> Column:
    """Return whether a contact's delivery failed."""
    return equals("delivery_status", "FAILED")
