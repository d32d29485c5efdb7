"""Timestamp and date conversions that are independent of the session time zone.

Casting between the two types uses the session time zone, so the same job would count different
events on differently configured clusters. These functions use epoch arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 24 * 60 * 60
DAY_MICROS = DAY_SECONDS * 1_000_000


def time_slot(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(time_slot(timestamp, DAY_SECONDS).cast("int"))


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the date of `timestamp` in `time_zone`."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp for 00:00 UTC on `day`."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def days_before(timestamp: Column | str, days: Column | int) -> Column:
    """Subtract `days` 24-hour periods from `timestamp`, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) - F.lit(days) * DAY_MICROS)


def seconds_after(timestamp: Column | str, seconds: int) -> Column:
    """Add `seconds`, which may be negative, to `timestamp`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def dates_between(start_date: Column, end_date: Column) -> Column:
    """Return the inclusive date range as an array, or null if `start_date` is after `end_date`."""
    return F.when(start_date <= end_date, F.sequence(start_date, end_date))
