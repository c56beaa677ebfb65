"""Time literals and interval arithmetic on TIMESTAMP_NTZ columns."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(value) -> datetime:
    """Accept a ``datetime`` or an ISO text and return a naive ``datetime``."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError("as_of must be a wall-clock time without a zone")
        return value
    return datetime.fromisoformat(str(value))


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal; independent of the Python process's time zone."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def minus_interval(ts: Column, months: int = 0, days: int = 0, seconds: int = 0) -> Column:
    """``ts - INTERVAL months MONTH - INTERVAL days DAY - seconds``.

    Calendar months keep the time of day and clamp at month end; a date-based
    month function would drop the time.
    """
    out = ts
    if months:
        out = out - F.make_ym_interval(F.lit(0), F.lit(months))
    if days or seconds:
        out = out - F.make_dt_interval(F.lit(days), F.lit(0), F.lit(0), F.lit(seconds))
    return out


def plus_seconds(value, seconds: int) -> datetime:
    return as_datetime(value) + timedelta(seconds=seconds)


def next_midnight(now) -> datetime:
    """The first midnight strictly after ``now`` (a run at midnight gets a full day)."""
    now = as_datetime(now)
    return datetime(now.year, now.month, now.day) + timedelta(days=1)


def seconds_until_midnight(now) -> float:
    """Seconds from ``now`` to the next midnight, fractions included."""
    now = as_datetime(now)
    return (next_midnight(now) - now).total_seconds()
