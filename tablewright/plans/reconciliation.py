"""Stored World and continent figures against the sums of their countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import integer_text
from tablewright.sources.tables import read_table


def summary_gaps(cases: DataFrame) -> DataFrame:
    """Per stored summary location and date, its new cases and deaths beside the sums over the countries it covers.

    World covers all countries, another location those of the continent with its name; locations that cover none,
    such as income groups, are left out. Of repeated rows of a location and date, each figure's largest value counts.
    """
    deaths = integer_text(F.replace("new_deaths", F.lit(",")))
    rows = cases.select("continent", "location", F.to_date("date").alias("date"), F.col("new_cases").alias("cases"), deaths.alias("deaths"))
    largest = [F.max("cases").alias("cases"), F.max("deaths").alias("deaths")]
    stored = rows.filter("continent is null").groupBy("location", "date").agg(*largest)
    # A continent that is itself named World adds nothing to what World covers anyway.
    area = F.explode(F.array_distinct(F.array(F.lit("World"), F.col("continent"))))
    members = rows.filter("continent is not null").select(area.alias("area"), "location", "date", "cases", "deaths")
    summed = members.groupBy("area", "location", "date").agg(*largest).groupBy(F.col("area").alias("location"), "date").agg(
        F.count("*").alias("countries"), F.sum("cases").alias("summed_cases"), F.sum("deaths").alias("summed_deaths")
    )
    names = stored.select("location").distinct().join(members.select(F.col("area").alias("location")).distinct(), "location")
    return (
        stored.join(summed, ["location", "date"], "full")
        .join(names, "location", "left_semi")
        .select(
            "location",
            "date",
            F.coalesce("countries", F.lit(0)).cast("bigint").alias("countries"),
            F.col("cases").alias("stored_cases"),
            "summed_cases",
            (F.col("cases") - F.col("summed_cases")).alias("case_gap"),
            F.col("deaths").alias("stored_deaths"),
            "summed_deaths",
            (F.col("deaths") - F.col("summed_deaths")).alias("death_gap"),
        )
    )


def epi_summary_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which stored summary figures differ from their countries."""
    return summary_gaps(read_table(spark, base_dir, "epi_cases"))


SUMMARY_RECONCILIATION_SQL = """
WITH rows_ AS (
    SELECT continent, location, CAST(date AS DATE) AS date, new_cases AS cases,
           CASE WHEN regexp_full_match(replace(new_deaths, ',', ''), '-?[0-9]+') THEN TRY_CAST(replace(new_deaths, ',', '') AS BIGINT) END AS deaths
    FROM epi_cases
),
covers AS (
    SELECT DISTINCT s.location AS area, c.location AS country
    FROM rows_ s JOIN rows_ c ON s.continent IS NULL AND c.continent IS NOT NULL AND (s.location = 'World' OR s.location = c.continent)
),
stored AS (SELECT location AS area, date, max(cases) AS cases, max(deaths) AS deaths FROM rows_ WHERE continent IS NULL GROUP BY ALL),
country AS (
    SELECT area, location, date, max(cases) AS cases, max(deaths) AS deaths
    FROM rows_ JOIN covers ON location = country AND (area = 'World' OR area = continent) WHERE continent IS NOT NULL GROUP BY ALL
),
summed AS (SELECT area, date, count(*) AS countries, sum(cases) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths FROM country GROUP BY ALL)
SELECT area AS location, date, coalesce(c.countries, 0) AS countries, s.cases AS stored_cases, c.cases AS summed_cases,
       s.cases - c.cases AS case_gap, s.deaths AS stored_deaths, c.deaths AS summed_deaths, s.deaths - c.deaths AS death_gap
FROM stored s FULL JOIN summed c USING (area, date) WHERE area IN (SELECT area FROM covers)
"""
