"""Epoch-based time arithmetic, independent of the session time zone."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# 9999-12-31 23:59:59 UTC. Timestamps mistakenly sent in milliseconds far exceed this limit.
MAX_EPOCH_SECONDS = 253_402_300_799


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds (double or decimal) to a timestamp, rounded half up to the nearest millisecond.

    Returns null for null, NaN and values outside the years 1970 to 9999.
    """
    millis = F.floor(seconds * 1000 + F.lit(Decimal("0.5"))).cast("long")
    return F.when(seconds.between(0, MAX_EPOCH_SECONDS), F.timestamp_millis(millis))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the bucket index of ``timestamp``, for buckets of ``bucket_seconds`` counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def format_month(date: Column | str) -> Column:
    """Format a date as year and month, such as ``2023-06``."""
    return F.date_format(F.trunc(date, "month"), "yyyy-MM")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000
