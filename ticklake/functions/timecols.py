"""UTC time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
# Largest epoch second of the year 9999; larger tick timestamps are not seconds.
MAX_EPOCH_SECOND = 253_402_300_799


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width))


def add_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * MICROS_PER_SECOND))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    days = F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND))
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def utc_text(ts: Column, pattern: str) -> Column:
    """Render ``ts`` as UTC wall-clock text whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def epoch_second_time(seconds: Column) -> Column:
    """Timestamp of an epoch second, or null when it is not a second of years 1970-9999."""
    ok = (seconds >= 0) & (seconds <= F.lit(MAX_EPOCH_SECOND))
    return F.when(ok, F.timestamp_seconds(seconds))
