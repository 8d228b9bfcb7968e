"""Epidemic daily series: rates, peaks, daily totals, vaccination running totals.

``epi_cases`` and ``epi_vaccinations`` hold one row per (location, date),
with repeats and late revisions kept as stored. Rows whose continent is NULL
are stored summary rows (World, continents, income groups); all other rows,
including an empty continent, are countries. Death and vaccination figures
arrive as text and are read with one rule each (see :mod:`tablewright.functions.text`).

Every ratio divides first and multiplies second, and yields NULL on a NULL or
zero divisor instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import week_start
from tablewright.functions.numeric import percent, truncating_div
from tablewright.functions.text import DIGITS_PATTERN, SIGNED_INTEGER_PATTERN, digits_text, integer_text
from tablewright.operators.aggregates import running_total
from tablewright.operators.relational import join_prefixed
from tablewright.sources.store import TableStore, publish_view
from tablewright.sources.tables import read_table, table_in_sql

SERIES_ORDER = ["location", "date"]


def _cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "epi_cases")


def _vaccinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "epi_vaccinations")


def countries(df: DataFrame) -> DataFrame:
    """Rows that describe a country: continent not NULL (an empty continent counts)."""
    return df.where(F.col("continent").isNotNull())


def summary_rows(df: DataFrame) -> DataFrame:
    """Stored summary rows (World, continents, income groups): continent NULL."""
    return df.where(F.col("continent").isNull())


def deaths(c: str) -> F.Column:
    """Death text as a bigint: optional minus and ASCII digits, else NULL ('1,234' too)."""
    return integer_text(c)


# DuckDB spelling of the same reading rules.
_DEATHS = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
_VACCS = "CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"

# ----------------------------------------------------------------------- listings


def series(cases: DataFrame) -> DataFrame:
    """Each location's daily cases, deaths and population, sorted by location and date."""
    return cases.select(
        "location", "date", "total_cases", "new_cases", "total_deaths", "population"
    ).orderBy(*SERIES_ORDER)


def epi_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return series(_cases(spark, base_dir))


SERIES_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population FROM epi_cases
ORDER BY location, date
"""


def case_fatality(cases: DataFrame) -> DataFrame:
    """Cumulative deaths as a percentage of cumulative cases, per row, sorted."""
    return cases.select(
        "location",
        "date",
        "total_cases",
        "total_deaths",
        percent(deaths("total_deaths"), F.col("total_cases")).alias("death_pct"),
    ).orderBy(*SERIES_ORDER)


def epi_case_fatality(spark: SparkSession, base_dir: str) -> DataFrame:
    return case_fatality(_cases(spark, base_dir))


CASE_FATALITY_SQL = f"""
SELECT location, date, total_cases, total_deaths,
       {_DEATHS.format(c='total_deaths')} / nullif(total_cases, 0) * 100 AS death_pct
FROM epi_cases ORDER BY location, date
"""


def infection_rate(cases: DataFrame) -> DataFrame:
    """Cumulative cases as a percentage of population, per row, sorted."""
    return cases.select(
        "location",
        "date",
        "population",
        "total_cases",
        percent(F.col("total_cases"), F.col("population")).alias("case_pct"),
    ).orderBy(*SERIES_ORDER)


def epi_infection_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return infection_rate(_cases(spark, base_dir))


INFECTION_RATE_SQL = """
SELECT location, date, population, total_cases, total_cases / nullif(population, 0) * 100 AS case_pct
FROM epi_cases ORDER BY location, date
"""

# -------------------------------------------------------------------------- peaks


def peak_infection(cases: DataFrame) -> DataFrame:
    """Highest case count and case rate per (location, population), highest rate first."""
    return cases.groupBy("location", "population").agg(
        F.max("total_cases").alias("peak_cases"),
        F.max(percent(F.col("total_cases"), F.col("population"))).alias("peak_pct"),
    ).orderBy(F.desc_nulls_last("peak_pct"))


def epi_peak_infection(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_infection(_cases(spark, base_dir))


PEAK_INFECTION_SQL = """
SELECT location, population, max(total_cases) AS peak_cases,
       max(total_cases / nullif(population, 0) * 100) AS peak_pct
FROM epi_cases GROUP BY location, population ORDER BY peak_pct DESC NULLS LAST
"""


def peak_deaths(cases: DataFrame) -> DataFrame:
    """Highest death count and death rate per (location, population), highest rate first."""
    d = deaths("total_deaths")
    return cases.groupBy("location", "population").agg(
        F.max(d).alias("peak_deaths"),
        F.max(percent(d, F.col("population"))).alias("peak_pct"),
    ).orderBy(F.desc_nulls_last("peak_pct"))


def epi_peak_deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_deaths(_cases(spark, base_dir))


def epi_peak_deaths_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_deaths(countries(_cases(spark, base_dir)))


_PEAK_DEATHS_SQL = f"""
SELECT location, population, max({_DEATHS.format(c='total_deaths')}) AS peak_deaths,
       max({_DEATHS.format(c='total_deaths')} / nullif(population, 0) * 100) AS peak_pct
FROM epi_cases {{where}} GROUP BY location, population ORDER BY peak_pct DESC NULLS LAST
"""
PEAK_DEATHS_SQL = _PEAK_DEATHS_SQL.format(where="")
PEAK_DEATHS_COUNTRIES_SQL = _PEAK_DEATHS_SQL.format(where="WHERE continent IS NOT NULL")


def peak_deaths_groups(cases: DataFrame) -> DataFrame:
    """Highest death count per stored summary location, highest first."""
    return summary_rows(cases).groupBy("location").agg(
        F.max(deaths("total_deaths")).alias("peak_deaths")
    ).orderBy(F.desc_nulls_last("peak_deaths"))


def epi_peak_deaths_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_deaths_groups(_cases(spark, base_dir))


PEAK_DEATHS_GROUPS_SQL = f"""
SELECT location, max({_DEATHS.format(c='total_deaths')}) AS peak_deaths
FROM epi_cases WHERE continent IS NULL GROUP BY location ORDER BY peak_deaths DESC NULLS LAST
"""


def peak_deaths_continent(cases: DataFrame) -> DataFrame:
    """Largest single-country death count per continent (a peak, not a sum), highest first."""
    return countries(cases).groupBy("continent").agg(
        F.max(deaths("total_deaths")).alias("peak_deaths")
    ).orderBy(F.desc_nulls_last("peak_deaths"))


def epi_peak_deaths_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_deaths_continent(_cases(spark, base_dir))


PEAK_DEATHS_CONTINENT_SQL = f"""
SELECT continent, max({_DEATHS.format(c='total_deaths')}) AS peak_deaths
FROM epi_cases WHERE continent IS NOT NULL GROUP BY continent ORDER BY peak_deaths DESC NULLS LAST
"""

# -------------------------------------------------------------------- daily totals


def _daily_sums(cases: DataFrame, keys: list[str]) -> DataFrame:
    return countries(cases).groupBy(*keys).agg(
        F.sum("new_cases").alias("cases"), F.sum(deaths("new_deaths")).alias("deaths")
    )


def global_daily(cases: DataFrame) -> DataFrame:
    """New cases and deaths summed over countries per date, deaths as % of cases, by date."""
    return _daily_sums(cases, ["date"]).withColumn(
        "death_pct", percent(F.col("deaths"), F.col("cases"))
    ).orderBy("date")


def epi_global_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return global_daily(_cases(spark, base_dir))


_DAILY_SUMS_SQL = f"""
SELECT {{keys}}, sum(new_cases) AS cases, CAST(sum({_DEATHS.format(c='new_deaths')}) AS BIGINT) AS deaths
FROM epi_cases WHERE continent IS NOT NULL GROUP BY {{keys}}
"""
GLOBAL_DAILY_SQL = f"""
SELECT date, cases, deaths, deaths / nullif(cases, 0) * 100 AS death_pct
FROM ({_DAILY_SUMS_SQL.format(keys='date')}) ORDER BY date
"""


GLOBAL_DAILY_VIEW_NAME = "epi_global_daily_view"


def global_daily_view_sql(base_dir: str) -> str:
    """Spark SQL of the daily country sums with the plain deaths-to-cases ratio (not x 100), unordered."""
    return f"""
        SELECT date, cases, deaths, try_divide(deaths, cases) AS death_ratio
        FROM (SELECT date, sum(new_cases) AS cases,
                     sum(CASE WHEN new_deaths RLIKE r'{SIGNED_INTEGER_PATTERN}'
                              THEN TRY_CAST(new_deaths AS BIGINT) END) AS deaths
              FROM {table_in_sql(base_dir, "epi_cases")}
              WHERE continent IS NOT NULL GROUP BY date)"""


def epi_global_daily_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the daily global ratio as a view of this session, re-evaluated on every read."""
    return publish_view(spark, GLOBAL_DAILY_VIEW_NAME, global_daily_view_sql(base_dir))


GLOBAL_DAILY_RATIO_SQL = f"""
SELECT date, cases, deaths, deaths / nullif(cases, 0) AS death_ratio
FROM ({_DAILY_SUMS_SQL.format(keys='date')})
"""


def continent_daily(cases: DataFrame) -> DataFrame:
    """New cases and deaths summed per (continent, date) over its countries."""
    return _daily_sums(cases, ["continent", "date"])


def epi_continent_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return continent_daily(_cases(spark, base_dir))


CONTINENT_DAILY_SQL = _DAILY_SUMS_SQL.format(keys="continent, date")

# ---------------------------------------------------------------- vaccination joins


def joined(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Every case row paired with every vaccination row of the same location and date.

    Join keys appear once; clashing vaccination columns are prefixed ``v_``.
    """
    return join_prefixed(cases, vaccinations, ["location", "date"], "v_")


def epi_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    return joined(_cases(spark, base_dir), _vaccinations(spark, base_dir))


JOINED_SQL = """
SELECT c.location, c.date, c.continent, c.population, c.total_cases, c.new_cases, c.total_deaths, c.new_deaths,
       v.continent AS v_continent, v.population AS v_population, v.new_vaccinations, v.total_vaccinations,
       v.people_vaccinated, v.people_fully_vaccinated
FROM epi_cases c JOIN epi_vaccinations v ON c.location = v.location AND c.date = v.date
"""


def _country_vaccinations(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    c = countries(cases).select("continent", "location", "date", "population")
    v = vaccinations.select("location", "date", "new_vaccinations")
    return c.join(v, ["location", "date"]).select(
        "continent", "location", "date", "population", "new_vaccinations"
    )


def daily_vaccinations(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Countries' daily new vaccinations (text) beside population, by location and date."""
    return _country_vaccinations(cases, vaccinations).orderBy(*SERIES_ORDER)


def epi_daily_vaccinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_vaccinations(_cases(spark, base_dir), _vaccinations(spark, base_dir))


_COUNTRY_VACCINATIONS_SQL = """
SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations
FROM epi_cases c JOIN epi_vaccinations v ON c.location = v.location AND c.date = v.date
WHERE c.continent IS NOT NULL
"""
DAILY_VACCINATIONS_SQL = f"SELECT * FROM ({_COUNTRY_VACCINATIONS_SQL}) ORDER BY location, date"


def peak_vaccinations(vaccinations: DataFrame) -> DataFrame:
    """Highest cumulative vaccinations per country (location, population), by location."""
    return countries(vaccinations).groupBy("location", "population").agg(
        F.max(digits_text("total_vaccinations")).alias("peak_vaccinations")
    ).orderBy("location")


def epi_peak_vaccinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_vaccinations(_vaccinations(spark, base_dir))


PEAK_VACCINATIONS_SQL = f"""
SELECT location, population, max({_VACCS.format(c='total_vaccinations')}) AS peak_vaccinations
FROM epi_vaccinations WHERE continent IS NOT NULL GROUP BY location, population ORDER BY location
"""


def vaccination_running(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Country vaccination rows with the running total per location up to each date.

    Rows of one date share the total; NULL values add nothing; the total is
    NULL until the first readable value. One window over each location's days,
    which stay few: more data brings more locations, not longer series.
    """
    total = running_total(digits_text("new_vaccinations"), ["location"], "date")
    return _country_vaccinations(cases, vaccinations).withColumn("running_vaccinations", total)


def vaccination_coverage(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running vaccinations and their percentage of population (not capped at 100)."""
    return vaccination_running(cases, vaccinations).withColumn(
        "coverage_pct", percent(F.col("running_vaccinations"), F.col("population"))
    )


def epi_vaccination_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return vaccination_coverage(_cases(spark, base_dir), _vaccinations(spark, base_dir))


_RUNNING_SQL = f"""
SELECT *, CAST(sum({_VACCS.format(c='new_vaccinations')}) OVER (PARTITION BY location ORDER BY date
          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_vaccinations
FROM ({_COUNTRY_VACCINATIONS_SQL})
"""
VACCINATION_COVERAGE_SQL = f"""
SELECT *, running_vaccinations / nullif(population, 0) * 100 AS coverage_pct FROM ({_RUNNING_SQL})
"""
VACCINATION_RUNNING_SQL = _RUNNING_SQL


def vaccination_staged(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Typed rows for the snapshot: whole-number population and vaccinations, integer coverage.

    Coverage is (running total div population) * 100, so it takes the values
    0, 100, 200 and so on.
    """
    running = vaccination_running(cases, vaccinations)
    population = F.col("population").cast("bigint")
    return running.select(
        "continent",
        "location",
        "date",
        population.alias("population"),
        digits_text("new_vaccinations").alias("new_vaccinations"),
        "running_vaccinations",
        (truncating_div(F.col("running_vaccinations"), population) * 100).alias("coverage_pct"),
    )


def epi_vaccination_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage typed running totals as the ``epi_vaccination_snapshot`` table and read it back."""
    staged = vaccination_staged(_cases(spark, base_dir), _vaccinations(spark, base_dir))
    return TableStore(spark).replace("epi_vaccination_snapshot", staged)


VACCINATION_STAGED_SQL = f"""
SELECT continent, location, date, CAST(trunc(population) AS BIGINT) AS population,
       {_VACCS.format(c='new_vaccinations')} AS new_vaccinations, running_vaccinations,
       CASE WHEN CAST(trunc(population) AS BIGINT) <> 0
            THEN (running_vaccinations // CAST(trunc(population) AS BIGINT)) * 100 END AS coverage_pct
FROM ({_RUNNING_SQL})
"""

VACCINATION_VIEW_NAME = "epi_vaccination_running"


def vaccination_view_sql(base_dir: str) -> str:
    """Spark SQL of the countries' running vaccination totals, as :func:`vaccination_running` has them."""
    return f"""
        SELECT c.continent, location, date, c.population, v.new_vaccinations,
               sum(CASE WHEN v.new_vaccinations RLIKE r'{DIGITS_PATTERN}'
                        THEN TRY_CAST(v.new_vaccinations AS BIGINT) END)
                   OVER (PARTITION BY location ORDER BY date) AS running_vaccinations
        FROM {table_in_sql(base_dir, "epi_cases")} c
        JOIN {table_in_sql(base_dir, "epi_vaccinations")} v USING (location, date)
        WHERE c.continent IS NOT NULL"""


def epi_vaccination_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish country running vaccination totals as a view of this session, replacing any earlier one."""
    return publish_view(spark, VACCINATION_VIEW_NAME, vaccination_view_sql(base_dir))


# --------------------------------------------------------------- shared dashboard

SHARED_DAILY_VIEW_NAME = "epi_shared_global_daily"
SHARED_VACCINATION_VIEW_NAME = "epi_shared_vaccination_running"


def worldwide_by_day(daily: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Each date of ``daily`` beside that day's vaccinations in all countries, and their running total.

    Countries are summed per date first, so the running total sorts one row per date.
    """
    per_day = vaccinations.groupBy("date").agg(F.sum(digits_text("new_vaccinations")).alias("new_vaccinations"))
    return daily.join(per_day, "date", "left").select(
        *daily.columns,
        "new_vaccinations",
        running_total(F.col("new_vaccinations"), [], "date").alias("running_vaccinations"),
    )


def epi_shared_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store both epidemic views in the catalog, for every session, and report worldwide days from them."""
    daily = publish_view(spark, SHARED_DAILY_VIEW_NAME, global_daily_view_sql(base_dir), stored=True)
    running = publish_view(spark, SHARED_VACCINATION_VIEW_NAME, vaccination_view_sql(base_dir), stored=True)
    return worldwide_by_day(daily, running)


SHARED_DASHBOARD_SQL = f"""
SELECT d.*, v.new_vaccinations, CAST(sum(v.new_vaccinations) OVER (ORDER BY d.date) AS BIGINT) AS running_vaccinations
FROM ({GLOBAL_DAILY_RATIO_SQL}) d LEFT JOIN (
    SELECT date, CAST(sum({_VACCS.format(c='new_vaccinations')}) AS BIGINT) AS new_vaccinations
    FROM ({VACCINATION_RUNNING_SQL}) GROUP BY date) v ON d.date = v.date
"""

# ------------------------------------------------------------------ latest status


def latest_country_status(cases: DataFrame) -> DataFrame:
    """Each country's row from its latest date, with case and death rates.

    Ties on the latest date go to the largest total_cases (NULL lowest). One
    aggregate of ``max(struct(...))`` picks the row, and each task passes on one
    row per location.
    """
    latest = countries(cases).groupBy("location").agg(
        F.max(F.struct("date", "total_cases", "population", "total_deaths")).alias("_r")
    )
    d = deaths("_r.total_deaths")
    return latest.select(
        "location",
        F.col("_r.date").alias("date"),
        F.col("_r.population").alias("population"),
        F.col("_r.total_cases").alias("total_cases"),
        d.alias("total_deaths"),
        percent(F.col("_r.total_cases"), F.col("_r.population")).alias("case_pct"),
        percent(d, F.col("_r.total_cases")).alias("death_pct"),
    )


def epi_latest_country_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_country_status(_cases(spark, base_dir))


LATEST_COUNTRY_STATUS_SQL = f"""
SELECT location, date, population, total_cases, {_DEATHS.format(c='total_deaths')} AS total_deaths,
       total_cases / nullif(population, 0) * 100 AS case_pct,
       {_DEATHS.format(c='total_deaths')} / nullif(total_cases, 0) * 100 AS death_pct
FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC, total_cases DESC NULLS LAST,
           population DESC NULLS LAST, total_deaths DESC NULLS LAST) AS rn
    FROM epi_cases WHERE continent IS NOT NULL
) WHERE rn = 1
"""

# -------------------------------------------------------------------- data quality

QUALITY_PROBLEMS = ("repeated_key", "bad_deaths_text", "negative_new_cases", "missing_population")


def data_quality(cases: DataFrame) -> DataFrame:
    """(location, date, problem, rows) for every problem found on a location's day.

    One aggregate per (location, date) counts the rows showing each problem;
    the counts are then unpivoted and zero counts dropped.
    """

    def bad_text(c: str) -> F.Column:
        return F.col(c).isNotNull() & ~F.col(c).rlike(SIGNED_INTEGER_PATTERN)

    per_day = cases.groupBy("location", "date").agg(
        F.count("*").alias("_n"),
        F.count_if(bad_text("total_deaths") | bad_text("new_deaths")).alias("_bad"),
        F.count_if(F.col("new_cases") < 0).alias("_neg"),
        F.count_if(F.col("population").isNull()).alias("_pop"),
    )
    found = F.array(
        F.struct(F.lit(QUALITY_PROBLEMS[0]).alias("problem"), F.when(F.col("_n") > 1, F.col("_n")).otherwise(0).alias("rows")),
        F.struct(F.lit(QUALITY_PROBLEMS[1]).alias("problem"), F.col("_bad").alias("rows")),
        F.struct(F.lit(QUALITY_PROBLEMS[2]).alias("problem"), F.col("_neg").alias("rows")),
        F.struct(F.lit(QUALITY_PROBLEMS[3]).alias("problem"), F.col("_pop").alias("rows")),
    )
    return (
        per_day.select("location", "date", F.inline(found))
        .where(F.col("rows") > 0)
        .select("location", "date", "problem", F.col("rows").cast("bigint").alias("rows"))
    )


def epi_data_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality findings, written as the ``epi_quality_quarantine`` table and read back."""
    return TableStore(spark).replace("epi_quality_quarantine", data_quality(_cases(spark, base_dir)))


DATA_QUALITY_SQL = """
WITH flagged AS (
    SELECT location, date,
        count(*) OVER (PARTITION BY location, date) AS n,
        (total_deaths IS NOT NULL AND NOT regexp_full_match(total_deaths, '-?[0-9]+'))
          OR (new_deaths IS NOT NULL AND NOT regexp_full_match(new_deaths, '-?[0-9]+')) AS bad,
        coalesce(new_cases < 0, false) AS neg,
        population IS NULL AS nopop
    FROM epi_cases
)
SELECT location, date, 'repeated_key' AS problem, count(*) AS rows FROM flagged WHERE n > 1 GROUP BY 1, 2
UNION ALL SELECT location, date, 'bad_deaths_text', count(*) FROM flagged WHERE bad GROUP BY 1, 2
UNION ALL SELECT location, date, 'negative_new_cases', count(*) FROM flagged WHERE neg GROUP BY 1, 2
UNION ALL SELECT location, date, 'missing_population', count(*) FROM flagged WHERE nopop GROUP BY 1, 2
"""


# ---------------------------------------------------------------- weekly totals


def weekly_country_totals(cases: DataFrame) -> DataFrame:
    """Per country and week from Sunday: new cases and deaths, and the change from the previous week.

    A week is named by its Sunday, so the one that spans New Year stays whole. The change compares
    with the country's previous reported week (NULL for its first week). Rows are summed per week
    first, so the window sorts at most one row per week of a country.
    """
    weekly = countries(cases).groupBy("location", week_start(F.col("date").cast("date")).alias("week_start")).agg(
        F.sum("new_cases").alias("cases"), F.sum(deaths("new_deaths")).alias("deaths")
    )
    previous = Window.partitionBy("location").orderBy("week_start")
    return weekly.select(
        "location",
        "week_start",
        "cases",
        "deaths",
        (F.col("cases") - F.lag("cases").over(previous)).alias("cases_change"),
        (F.col("deaths") - F.lag("deaths").over(previous)).alias("deaths_change"),
    )


def epi_weekly_country_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_country_totals(_cases(spark, base_dir))


WEEKLY_COUNTRY_TOTALS_SQL = f"""
WITH weekly AS (
    SELECT location, CAST(date AS DATE) - CAST(dayofweek(date) AS INTEGER) AS week_start,
           sum(new_cases) AS cases, CAST(sum({_DEATHS.format(c='new_deaths')}) AS BIGINT) AS deaths
    FROM epi_cases WHERE continent IS NOT NULL GROUP BY 1, 2
)
SELECT location, week_start, cases, deaths,
       cases - lag(cases) OVER w AS cases_change, deaths - lag(deaths) OVER w AS deaths_change
FROM weekly WINDOW w AS (PARTITION BY location ORDER BY week_start)
"""


# ------------------------------------------------------------------- peak day


def peak_new_cases_day(cases: DataFrame) -> DataFrame:
    """Each country's day with the most new cases (the earliest such day on ties).

    One aggregate of ``min(struct(-new_cases, date))`` per location: partial
    per task, so no location's days are ever sorted or gathered together.
    Rows without new cases are ignored; a country with none gives no row.
    """
    rows = countries(cases).where(F.col("new_cases").isNotNull())
    best = rows.groupBy("location").agg(F.min(F.struct((-F.col("new_cases")).alias("k"), "date")).alias("_b"))
    return best.select(
        "location", F.col("_b.date").alias("peak_date"), (-F.col("_b.k")).alias("peak_new_cases")
    )


def epi_peak_new_cases_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_new_cases_day(_cases(spark, base_dir))


PEAK_NEW_CASES_DAY_SQL = """
SELECT location, date AS peak_date, new_cases AS peak_new_cases FROM (
    SELECT location, date, new_cases,
           row_number() OVER (PARTITION BY location ORDER BY new_cases DESC, date) AS rn
    FROM epi_cases WHERE continent IS NOT NULL AND new_cases IS NOT NULL
) WHERE rn = 1
"""
