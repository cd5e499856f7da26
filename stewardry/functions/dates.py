"""Helpers for timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would use the system time zone."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def is_before(column: str, cutoff: datetime) -> Column:
    """Check whether a timestamp is strictly before the cutoff."""
    return F.col(column) < timestamp_ntz_literal(cutoff)


def is_after(column: str, cutoff: datetime) -> Column:
    """Check whether a timestamp is strictly after the cutoff."""
    return F.col(column) > timestamp_ntz_literal(cutoff)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    epoch = timestamp_ntz_literal(datetime(1970, 1, 1))
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset.

    Returns null for any other input. Spark's built-in cast also accepts partial dates such as
    ``2020``, which would make an item with a malformed date look old enough to delete.
    """
    return F.when(text.rlike(rf"{_DATE_TIME}\z"), text.try_cast("timestamp_ntz")).when(
        text.rlike(rf"{_DATE_TIME}{_ZONE}\z"),
        to_utc_ntz(text.try_cast("timestamp_ltz")),
    )


def format_api_timestamp(dt: datetime) -> str:
    """``moment`` as the API expects it, like ``2024-06-01T01:02:03.456Z``."""
    return as_utc(dt).isoformat(timespec="milliseconds") + "Z"
