"""Date and time helpers for job settings. See `functions.dates` for the Column equivalents."""

from collections.abc import Iterator
from datetime import UTC, date, datetime, time, timedelta
from time import sleep
from zoneinfo import ZoneInfo

from featureloom.errors import SettingsError


def business_day(timestamp: datetime, time_zone: str) -> date:
    """Return the calendar date of `timestamp` in `time_zone`.

    Naive datetimes are rejected because the result would depend on the machine's time zone.
    """
    if not isinstance(timestamp, datetime) or timestamp.utcoffset() is None:
        raise SettingsError(
            f"the run instant must be a datetime with a time zone: {timestamp!r}"
        )
    return timestamp.astimezone(ZoneInfo(time_zone)).date()


def start_of_day_utc(day: date) -> datetime:
    """Return 00:00 UTC on `day`. Lookback windows and built features align to this timestamp."""
    return datetime.combine(day, time.min, UTC)


def day_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    if start_date is None or end_date is None or start_date > end_date:
        raise SettingsError(f"not a range of days: {start_date} to {end_date}")
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def interval_ticks(interval: timedelta = timedelta(hours=1)) -> Iterator[datetime]:
    """Yield the current UTC time immediately, then at each epoch-aligned `interval` boundary."""
    if interval <= timedelta(0):
        raise SettingsError(f"the interval must be positive: {interval}")
    while True:
        yield (now := datetime.now(UTC))
        next_tick = now + interval - (now - datetime.fromtimestamp(0, UTC)) % interval
        while (remaining := next_tick - datetime.now(UTC)) > timedelta(0):
            sleep(remaining.total_seconds())
