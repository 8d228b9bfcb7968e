"""Calendar arithmetic: minute boundaries, Sunday-start weeks, calendar-year differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_boundaries(start: Column, end: Column) -> Column:
    """Whole minute boundaries crossed from ``start`` to ``end`` (an int, NULL where it does not fit).

    Both sides are truncated to the minute before subtracting, so 10:00:59 to
    10:01:01 is 1 and 23:59:30 to 00:06:10 next day is 7. Negative when ``end``
    precedes ``start``; NULL when either side is NULL.
    """
    days = F.datediff(end.cast("date"), start.cast("date")).cast("bigint")
    return (
        days * 1440
        + (F.hour(end) - F.hour(start)) * 60
        + (F.minute(end) - F.minute(start))
    ).try_cast("int")


def week_start(d: Column) -> Column:
    """The Sunday on or before ``d``; a week that spans New Year stays whole."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def sunday_week_of_year(d: Column) -> Column:
    """Week number with weeks starting on Sunday; 1 January is always in week 1.

    Runs 1 to 54. This differs from ISO ``weekofyear`` on about half of all days.
    """
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))  # Sunday = 1 .. Saturday = 7
    return F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7).cast("int") + 1


def years_between(as_of: Column, d: Column) -> Column:
    """Calendar year of ``as_of`` minus that of ``d``, ignoring anniversaries."""
    return (F.year(as_of) - F.year(d)).cast("int")
