"""Calendar parts and names, and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_name(date: Column) -> Column:
    """Full English day name (``Monday``); ``dayname`` would abbreviate."""
    return F.date_format(date, "EEEE")


def month_name(date: Column) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(date, "MMMM")


def day_of_week_monday0(date: Column) -> Column:
    """Day of the week counting Monday as 0 and Sunday as 6."""
    return F.weekday(date)


def month_label(ts: Column) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(ts, "yyyy-MM")


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from start to end (negative when reversed); NULL if either is NULL."""
    return F.timestamp_diff("SECOND", start, end)


def season(month: Column) -> Column:
    """Meteorological season of a month number."""
    return (F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring")
            .when(month.isin(6, 7, 8), "Summer").otherwise("Fall"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a ``timestamp_ntz``, whatever the session's time zone."""
    since = ts - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """The ``timestamp_ntz`` that many microseconds after 1970."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))
