"""Run instants and time windows as literals."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_instant(value: datetime | str | None, default: datetime | None = None) -> datetime | None:
    """An aware UTC datetime from a datetime or ISO text; naive values are UTC."""
    if value is None:
        return default
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def as_date(value: date | str | None, default: date | None = None) -> date | None:
    if value is None:
        return default
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, str):
        return date.fromisoformat(value.strip()[:10])
    return value


def instant_lit(value: datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session time zone."""
    text = as_instant(value).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(text).cast("timestamp")


def window_start(as_of: datetime, hours: float = 24) -> datetime:
    """The lower bound ``as_of - hours`` of a trailing window."""
    return as_instant(as_of) - timedelta(hours=hours)


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def day_start(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
