"""Safe casts that return null for invalid values instead of failing the job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchmark.schemas import AMOUNT, ID, TIME

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?\z"
)
_NUMBER_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"


def to_id(value: Column) -> Column:
    """Cast to an integer ID of at most 18 digits, rounding half away from zero ('11.5' becomes 12)."""
    return value.try_cast("decimal(18,0)").cast(ID)


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns whose type differs from ``target_types``. Values that cannot be cast become null."""
    current_types = dict(df.dtypes)
    casts = {
        column: to_id(F.col(column)) if dtype == ID else F.col(column).try_cast(dtype)
        for column, dtype in target_types.items()
        if current_types.get(column, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def parse_id(column: str) -> Column:
    """Parse an ID from a plain decimal string, ignoring leading and trailing spaces."""
    text = F.trim(column)
    return F.when(text.rlike(_NUMBER_PATTERN), to_id(text))


def parse_time(column: str) -> Column:
    """Parse a valid ISO date, or an ISO timestamp with at least second precision and no time zone."""
    text = F.trim(column)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIME))


def to_amount(column: str) -> Column:
    """Convert a double to a monetary amount by rounding its shortest decimal representation to cents.

    Ties round away from zero. NaN, infinities and amounts of more than 23 digits become null.
    """
    value, magnitude = F.col(column), F.abs(column)
    return F.when(magnitude < 2.0**53, value.try_cast(AMOUNT)).when(
        magnitude < 1e23, _round_to_shortest_integer(value)
    )


def _round_to_shortest_integer(value: Column) -> Column:
    """Work around Java versions before 19 formatting doubles of 2**53 and above with unnecessary digits.

    These values are integers, so the shortest form is the coarsest rounding that round-trips to the same double.
    """
    exact = (value / 2**24).cast("bigint").cast("decimal(20,0)") * 2**24 + (
        value % 2**24
    ).cast("bigint")
    units = F.lit([10**exponent for exponent in range(8, -1, -1)])
    candidates = F.transform(
        units, lambda unit: (F.bround(exact / unit) * unit).try_cast(AMOUNT)
    )
    return F.get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == value), 0
    )
