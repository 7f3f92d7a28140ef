"""Time arithmetic on instants, as built-in Column expressions (session zone UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_midnight(day: dt.date | str) -> Column:
    """The instant at which a UTC calendar day starts, as a literal."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative when end is earlier)."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_HOUR)).cast("bigint")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")


def format_day(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text, for exports; stored columns stay typed."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def format_instant(c: Column | str) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` UTC text, for exports; stored columns stay typed."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")
