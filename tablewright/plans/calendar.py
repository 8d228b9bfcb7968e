"""Calendar dimension: one row per day with names, week numbers and holidays.

Generated with ``spark.range`` (a distributed range, no driver loop). Weeks
start on Sunday, names are English, and holidays recur on fixed month-days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import sunday_week_of_year

DEFAULT_START = dt.date(2019, 1, 1)
DEFAULT_END = dt.date(2023, 12, 31)
# Holidays of the transaction reports, as month-day: New Year, 3 January,
# 4 May, 30 May, 10 July, 3 October, Christmas Day and Boxing Day.
DEFAULT_HOLIDAYS = ("01-01", "01-03", "05-04", "05-30", "07-10", "10-03", "12-25", "12-26")

CALENDAR_COLUMNS = [
    "date",
    "year",
    "month_name",
    "month",
    "quarter",
    "week_of_year",
    "day_of_week",
    "day_name",
    "is_holiday",
]


def calendar_dimension(
    spark: SparkSession,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    holidays: tuple[str, ...] = DEFAULT_HOLIDAYS,
) -> DataFrame:
    """Every day from ``start`` to ``end``, both inclusive.

    Columns: date, year (smallint), month_name ('January'), month (smallint),
    quarter ('Q1'-'Q4'), week_of_year (smallint, Sunday-start, 1 January in
    week 1), day_of_week (text digit, Sunday '1' to Saturday '7'), day_name
    ('Monday'), is_holiday (tinyint 0/1, month-day in ``holidays``).
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("date"))
    date = F.col("date")
    return base.select(
        date,
        F.year(date).cast("smallint").alias("year"),
        F.date_format(date, "MMMM").alias("month_name"),
        F.month(date).cast("smallint").alias("month"),
        F.concat(F.lit("Q"), F.quarter(date).cast("string")).alias("quarter"),
        sunday_week_of_year(date).cast("smallint").alias("week_of_year"),
        F.dayofweek(date).cast("string").alias("day_of_week"),
        F.date_format(date, "EEEE").alias("day_name"),
        F.date_format(date, "MM-dd").isin(list(holidays)).cast("tinyint").alias("is_holiday"),
    )


# The default calendar in DuckDB, for checking reports that use it.
CALENDAR_SQL = """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS SMALLINT) AS year, monthname(d) AS month_name,
       CAST(month(d) AS SMALLINT) AS month, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter,
       CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS SMALLINT) AS week_of_year,
       CAST(dayofweek(d) + 1 AS VARCHAR) AS day_of_week, dayname(d) AS day_name,
       CAST(strftime(d, '%m-%d') IN ('01-01','01-03','05-04','05-30','07-10','10-03','12-25','12-26') AS TINYINT) AS is_holiday
FROM range(DATE '2019-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)
"""
