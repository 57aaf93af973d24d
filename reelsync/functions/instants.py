"""Timestamp arithmetic on epoch microseconds, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=epoch_micros)


def timestamp_literal(timestamp: datetime | None) -> str:
    """Render a timezone-aware datetime as a SQL constant that supports predicate pushdown."""
    if timestamp is None:
        return "CAST(NULL AS timestamp)"
    return f"timestamp_micros({to_micros(timestamp - EPOCH)})"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def floor_timestamp(timestamp: str, interval: timedelta) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(interval)}))"


def ceil_timestamp(timestamp: str, interval: timedelta) -> str:
    return f"timestamp_micros(unix_micros({timestamp}) + pmod(-unix_micros({timestamp}), {to_micros(interval)}))"


def to_utc_date(timestamp: str) -> str:
    day = timedelta(days=1)
    return f"date_from_unix_date(int(unix_micros({floor_timestamp(timestamp, day)}) div {to_micros(day)}))"
