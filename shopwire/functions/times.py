"""Helpers for timestamps, time ranges and calendar periods, all in UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_trunc,
    floor,
    isnotnull,
    to_date,
    trunc,
    unix_micros,
    unix_seconds,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def utc(instant: str | datetime) -> datetime:
    """Convert an ISO 8601 string or a datetime to UTC, treating naive values as UTC."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant)
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def in_range(
    timestamp_col: str, start: datetime | None = None, end: datetime | None = None
) -> Column:
    """Return whether a timestamp is non-null and within the half-open range ``[start, end)``."""
    condition = isnotnull(timestamp_col)
    if start is not None:
        condition &= col(timestamp_col) >= utc(start)
    if end is not None:
        condition &= col(timestamp_col) < utc(end)
    return condition


def hour_start(timestamp_col: Column | str) -> Column:
    return date_trunc("hour", timestamp_col)


def week_start(timestamp_col: Column | str) -> Column:
    """Return the Monday of the week that contains the timestamp."""
    return trunc(to_date(timestamp_col), "week")


def time_bucket(timestamp_col: Column | str, width: timedelta = HOUR) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp_col) / width.total_seconds())


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 1e6


def hours_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 3.6e9
