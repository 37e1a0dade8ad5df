"""Date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

# 9999-12-31T23:59:59Z in Unix seconds.
_MAX_UNIX_SECONDS = 253_402_300_799


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal that is independent of the system time zone."""
    return F.lit(as_utc(dt))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return F.floor(
        F.pmod(F.unix_seconds(time), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def tumbling_window_start(time: Column | str, window_seconds: int) -> Column:
    """Return the start of the timestamp's tumbling window, aligned to the Unix epoch (UTC)."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(time) / window_seconds) * window_seconds
    )


def to_local_timestamp(time: Column | str, time_zone: str) -> Column:
    """Convert a timestamp to local time in ``time_zone``, as a TIMESTAMP_NTZ."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_timestamp_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp_ntz)


def to_local_date(time: Column | str, time_zone: str) -> Column:
    """Return the local date of a timestamp in ``time_zone``."""
    return to_local_timestamp(time, time_zone).cast("date")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds; negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed minutes, truncated toward zero."""
    return F.call_function(
        "div", micros_between(start, end), F.lit(SECONDS_PER_MINUTE * MICROS_PER_SECOND)
    )


def from_unix_seconds(seconds: Column) -> Column:
    """Convert Unix seconds to a timestamp, or return null outside the years 1970 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(0, _MAX_UNIX_SECONDS), seconds))
