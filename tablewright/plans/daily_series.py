"""Gap-free daily case series per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import ratio
from tablewright.functions.text import integer_text
from tablewright.plans.epidemic import countries
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table


def complete_daily(cases: DataFrame) -> DataFrame:
    """One row per country and date from its first to its last, with the seven-day incidence.

    Repeated and revised rows of a date count once, by their largest value. Totals carry over dates without one, and
    ``reported`` tells whether a date has a row. Death text may hold commas. Rows of a date meet in one aggregate before
    the windows, so a country's task holds its calendar and nothing more; each reported date fills the gap that follows it.
    """
    by_date = countries(cases).groupBy("location", F.to_date("date").alias("date")).agg(
        F.max("new_cases").alias("new_cases"),
        F.max("total_cases").alias("total_cases"),
        F.max(integer_text(F.replace("total_deaths", F.lit(",")))).alias("total_deaths"),
        F.max("population").alias("population"),
    )
    dates = Window.partitionBy("location").orderBy("date")
    country = Window.partitionBy("location")
    last = F.coalesce(F.date_sub(F.lead("date").over(dates), 1), F.col("date"))
    carried = lambda c: F.last(c, ignorenulls=True).over(dates).alias(c)
    filled = by_date.select(
        "location",
        F.col("date").alias("first"),
        last.alias("until"),
        "new_cases",
        carried("total_cases"),
        carried("total_deaths"),
        F.max("population").over(country).alias("population"),
    )
    reported = F.col("date") == F.col("first")
    days = filled.withColumn("date", F.explode(F.sequence("first", "until"))).select(
        "location",
        "date",
        reported.alias("reported"),
        F.when(reported, F.col("new_cases")).alias("new_cases"),
        "total_cases",
        "total_deaths",
        "population",
    )
    week = F.sum("new_cases").over(dates.rowsBetween(-6, 0))
    return days.withColumn("incidence_7d", ratio(week, F.col("population")) * 100_000)


def epi_daily_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repaired series of all countries, published as the ``epi_daily_complete`` table."""
    return TableStore(spark).replace("epi_daily_complete", complete_daily(read_table(spark, base_dir, "epi_cases")))


DAILY_COMPLETE_SQL = """
WITH days AS (
    SELECT location, CAST(date AS DATE) AS date, max(new_cases) AS new_cases, max(total_cases) AS total_cases,
           max(CASE WHEN regexp_full_match(replace(total_deaths, ',', ''), '-?[0-9]+')
                    THEN TRY_CAST(replace(total_deaths, ',', '') AS BIGINT) END) AS total_deaths,
           max(population) AS population
    FROM epi_cases WHERE continent IS NOT NULL GROUP BY ALL
),
bounds AS (SELECT location, min(date) AS first, max(date) AS last, max(population) AS population FROM days GROUP BY location),
calendar AS (SELECT location, population, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds)
SELECT c.location, c.date, d.date IS NOT NULL AS reported, d.new_cases,
       last_value(d.total_cases IGNORE NULLS) OVER dates AS total_cases,
       last_value(d.total_deaths IGNORE NULLS) OVER dates AS total_deaths,
       c.population,
       sum(d.new_cases) OVER (PARTITION BY c.location ORDER BY c.date ROWS 6 PRECEDING) / nullif(c.population, 0) * 100000 AS incidence_7d
FROM calendar c LEFT JOIN days d ON d.location = c.location AND d.date = c.date
WINDOW dates AS (PARTITION BY c.location ORDER BY c.date ROWS UNBOUNDED PRECEDING)
"""
