"""Arithmetic on wall-clock timestamps, independent of the session time zone and daylight saving time."""

from __future__ import annotations

from datetime import datetime, timedelta

from stopwise.functions.expressions import literal, translate

EPOCH = datetime(1970, 1, 1)
SEASONS = ("winter", "spring", "summer", "autumn")
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def epoch_millis(timestamp: datetime) -> int:
    """Convert a naive UTC datetime to milliseconds since the Unix epoch."""
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def epoch_day(timestamp: str) -> str:
    """Convert a date or timestamp to days since the Unix epoch."""
    return f"unix_date(date({timestamp}))"


def whole_seconds(start: str, end: str) -> str:
    """Return the elapsed seconds from start to end, truncated toward zero."""
    return f"bigint({end} - {start})"


def whole_minutes(start: str, end: str) -> str:
    """Return the elapsed minutes from start to end, truncated toward zero: 00:00:50 to 00:01:10 gives 0."""
    return f"({whole_seconds(start, end)} div 60)"


def clock_minutes(start: str, end: str) -> str:
    """Count the minute boundaries crossed from start to end: 00:00:50 to 00:01:10 gives 1."""
    return f"({_epoch_minute(end)} - {_epoch_minute(start)})"


def _epoch_minute(timestamp: str) -> str:
    return f"({epoch_day(timestamp)} * 1440L + hour({timestamp}) * 60 + minute({timestamp}))"


def seconds_of_day(timestamp: str) -> str:
    """Return the whole seconds since midnight."""
    return (
        f"(hour({timestamp}) * 3600 + minute({timestamp}) * 60 + second({timestamp}))"
    )


def add_seconds(timestamp: str, seconds: str) -> str:
    """Add ``seconds`` to a timestamp."""
    return f"({timestamp} + {seconds} * INTERVAL 1 SECOND)"


def at_time_of_day(timestamp: str, seconds: str) -> str:
    """Return the timestamp ``seconds`` after midnight on the date of ``timestamp``."""
    return add_seconds(f"CAST(date({timestamp}) AS TIMESTAMP_NTZ)", seconds)


def to_utc_ntz(instant: str) -> str:
    """Convert an instant to a TIMESTAMP_NTZ in UTC."""
    return f"({literal(EPOCH)} + unix_micros({instant}) * INTERVAL '0.000001' SECOND)"


def year_month(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM, such as 2023-07."""
    return f"left(string(date({timestamp})), 7)"


def season(timestamp: str) -> str:
    """Return the Northern Hemisphere meteorological season, where winter is December to February."""
    return translate(
        f"month({timestamp}) % 12 div 3", dict(enumerate(SEASONS)), "STRING"
    )


def weekday_name(day_of_week: str) -> str:
    """Return the English name of a weekday, where 1 is Sunday."""
    return translate(day_of_week, dict(enumerate(WEEKDAYS, start=1)), "STRING")
