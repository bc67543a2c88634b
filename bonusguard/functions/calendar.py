"""ISO 8601 week arithmetic as Spark column expressions.

Weeks start on Monday and week 1 is the week holding January 4. The ISO (week-numbering)
year can differ from the calendar year near New Year: 2024-12-30 lies in week 1 of 2025.
Dates in the fact tables are `yyyyMMdd` integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_year(d: Column) -> Column:
    """ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    """ISO week number (1-53) of a date."""
    return F.weekofyear(d).cast("int")


def iso_week_monday(year: Column, week: Column) -> Column:
    """Monday of ISO week `week` of ISO year `year`: the Monday of the week holding
    January 4, plus `week - 1` weeks. NULL for years outside 1-9998 and weeks outside 0-60, whose
    dates could not be worked out."""
    possible = year.between(1, 9998) & week.between(0, 60)
    jan4 = F.make_date(F.when(possible, year), F.lit(1), F.lit(4))
    week = F.when(possible, week)
    return F.date_add(F.date_sub(jan4, F.weekday(jan4)), (week - 1) * 7)


def iso_week_valid(year: Column, week: Column) -> Column:
    """True when the week exists: at least 1, and its Monday lies in ISO year `year`."""
    return F.coalesce((week >= 1) & (iso_year(iso_week_monday(year, week)) == year), F.lit(False))


def yyyymmdd(d: Column) -> Column:
    """A date as a `yyyyMMdd` integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_yyyymmdd(n: Column) -> Column:
    """The calendar day a `yyyyMMdd` integer denotes, or NULL when it is not a real day."""
    return F.when(
        n.between(10000101, 99991231),
        F.call_function("try_to_date", n.cast("string"), F.lit("yyyyMMdd")),
    )


def period_label(monday: Column, sunday: Column) -> Column:
    """Report sheet label such as '2026.12.28 - 2027.01.03'."""
    return F.concat_ws(" - ", F.date_format(monday, "yyyy.MM.dd"), F.date_format(sunday, "yyyy.MM.dd"))


def next_monday_start(year: Column, week: Column) -> Column:
    """Midnight of the Monday after ISO week (year, week), as TIMESTAMP_NTZ: the moment the
    week has ended."""
    return F.to_timestamp_ntz(F.date_add(iso_week_monday(year, week), 7).cast("string"))
