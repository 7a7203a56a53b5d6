"""Strict parsers for raw source strings. Unparseable values become null instead of raising.

Spark's casts are too permissive (`7d` as a number, `10:15` as a timestamp for today), so each
parser validates the format with a regex first and leaves range and calendar checks to the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"
)
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"^{pattern}\z"), text)


def parse_date(text: Column) -> Column:
    """Parse a `YYYY-MM-DD` string as a date."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 datetime as a UTC `timestamp_ntz`, assuming UTC if it has no offset."""
    local_time = _null_unless_matches(text, _TIMESTAMP_PATTERN).try_cast(
        "timestamp_ntz"
    )
    utc_offset = F.when(
        F.substring(text, -6, 1).isin("+", "-"),
        F.substring(text, -6, 6).try_cast("interval hour to minute"),
    ).otherwise(F.expr("interval '0:00' hour to minute"))
    return local_time - utc_offset


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as the given data type."""
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, IntegralType):
        return _null_unless_matches(text, _INTEGER_PATTERN).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return _null_unless_matches(text, _DECIMAL_PATTERN).try_cast(data_type)
    return text.try_cast(data_type)


def normal_status(status: Column | str) -> Column:
    """Normalize a status by trimming spaces and converting it to uppercase."""
    return F.upper(F.trim(status))
