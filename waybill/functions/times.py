"""Arithmetic on UTC `timestamp_ntz` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    # All timestamps are later than this epoch, so truncating the offset always rounds down.
    return F.expr("timestamp_ntz'0001-01-01 00:00:00'")


def to_whole_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to seconds since 0001-01-01, dropping fractional seconds."""
    return (_to_column(timestamp) - _epoch()).cast("bigint")


def from_whole_seconds(seconds: Column | str) -> Column:
    """Convert seconds from `to_whole_seconds` back to a timestamp."""
    return _epoch() + _to_column(seconds).cast("interval second")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in seconds, truncating both timestamps to the second first."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return `seconds_between` in fractional minutes."""
    return seconds_between(start, end) / 60.0


def truncate_to_day(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + F.hour(timestamp).cast(
        "interval hour"
    )
