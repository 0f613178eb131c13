"""Date and time helpers for ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(text: str) -> Column:
    """Create a timestamp literal from a string such as ``'2024-05-20'`` or ``'2024-05-20 12:00'``."""
    return F.lit(text).cast("timestamp_ntz")


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def start_of_day(day: Column) -> Column:
    """Return the timestamp at the start of the given day."""
    return day.cast("timestamp_ntz")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(truncate_to_day(timestamp)) + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def truncate_to_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return F.trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def period_index(timestamp: Column | str, period_days: int) -> Column:
    """Return the index of the ``period_days``-day period containing ``timestamp``, counted from the Unix epoch."""
    return F.floor(F.unix_date(truncate_to_day(timestamp)) / period_days).cast("int")


def time_bucket_index(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket. Indexes are non-decreasing over time."""
    return F.floor(
        (F.col(timestamp) - timestamp_literal("1970-01-01")).cast("bigint")
        / bucket_seconds
    )


def hours_interval(hours: int) -> Column:
    """Create an interval of the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def whole_hours_between(start: str, end: str) -> Column:
    """Return ``end - start`` in hours, rounded down. An ``end`` one microsecond before ``start`` gives -1."""
    seconds = (F.col(end) - F.col(start)).cast("decimal(18,6)")
    return F.floor(F.floor(seconds) / 3600).cast("int")


def response_window_days(days_by_channel: Mapping[str, int]) -> Column:
    """Look up the response window in days for the row's channel, or null if none is configured."""
    channel = F.col("channel_cd")
    return F.coalesce(
        *(F.when(channel == name, days) for name, days in days_by_channel.items())
    )
