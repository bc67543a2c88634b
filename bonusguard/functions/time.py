"""Exact differences between TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, as a long."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    micros = F.date_format(ts, "SSSSSS").cast("bigint")
    return days * 86_400_000_000 + seconds.cast("bigint") * 1_000_000 + micros


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from `start` to `end`, rounded down (negative when `end` is earlier)."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(86_400_000_000)).cast("bigint")


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from `start` to `end`, rounded down."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(3_600_000_000)).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Hours from `start` to `end` as a double."""
    return ((epoch_micros(end) - epoch_micros(start)) / F.lit(3_600_000_000.0)).cast("double")


def wall_clock(moment) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime, built from its text so no session or
    process time zone can shift it."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
