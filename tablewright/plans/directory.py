"""Directory lookups: customer labels, staff ids and tenure, album tracks, reporting lines.

Inputs are plain directory tables:

* customers: customer_id, first_name, last_name, address, city, country
* employees: employee_id, first_name, last_name, reports_to, hire_date
* albums: album_id, title; tracks: name, album_id

Case changes are Unicode-aware; concatenation yields NULL when any part is
NULL, as in SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import years_between
from tablewright.operators.hierarchy import reachable_pairs


def customer_location_label(customers: DataFrame) -> DataFrame:
    """Each customer with ``city_country``: city, a space and country, upper-cased."""
    label = F.upper(F.concat(F.col("city"), F.lit(" "), F.col("country")))
    return customers.select("first_name", "last_name", "address", "customer_id", label.alias("city_country"))


def customers_per_city(customers: DataFrame) -> DataFrame:
    """Customers per city, most first; the NULL city group counts 0 (non-NULL values are counted)."""
    return customers.groupBy("city").agg(F.count("city").alias("customers")).orderBy(F.desc("customers"))


def employee_short_id(employees: DataFrame) -> DataFrame:
    """``new_id``: first four letters of the first name and two of the last, lower-cased.

    Shorter names give what they have; ids need not be unique.
    """
    new_id = F.lower(F.concat(F.substring("first_name", 1, 4), F.substring("last_name", 1, 2)))
    return employees.select("employee_id", "first_name", "last_name", new_id.alias("new_id"))


def employee_tenure(
    employees: DataFrame, as_of: dt.date = dt.date(2024, 1, 1), min_years: int = 15
) -> DataFrame:
    """Staff with at least ``min_years`` calendar years between hire and ``as_of``, by last name.

    Years are the difference of calendar years, ignoring anniversaries (hired
    2009-12-31 counts 15 years on 2024-01-01).
    """
    as_of_col = F.lit(as_of)
    years = years_between(as_of_col, F.col("hire_date"))
    return (
        employees.select(
            "employee_id", "first_name", "last_name", "hire_date",
            as_of_col.alias("as_of"), years.alias("years_worked"),
        )
        .where(F.col("years_worked") >= min_years)
        .orderBy("last_name")
    )


def album_tracks(tracks: DataFrame, albums: DataFrame, title: str) -> DataFrame:
    """Names of the tracks on the album titled ``title`` (exact).

    The album is looked up as a scalar subquery: no match gives no rows, and
    more than one matching album fails the query rather than picking one.
    """
    album_id = albums.where(F.col("title") == title).select("album_id").scalar()
    return tracks.where(F.col("album_id") == album_id).select("name")


def reporting_lines(employees: DataFrame) -> DataFrame:
    """(manager, employee) last names for each employee whose manager exists."""
    e = employees.alias("e")
    m = employees.alias("m")
    return e.join(m, F.col("e.reports_to") == F.col("m.employee_id")).select(
        F.col("m.last_name").alias("manager"), F.col("e.last_name").alias("employee")
    )


def management_chain(employees: DataFrame) -> DataFrame:
    """Every (manager_id, employee_id, depth) reachable through ``reports_to``.

    Depth 1 is a direct report. Built level by level with joins (one join per
    level of the hierarchy), so it scales with the hierarchy's height.
    """
    pairs = reachable_pairs(employees, "employee_id", "reports_to")
    return pairs.select(
        F.col("ancestor_id").alias("manager_id"),
        F.col("descendant_id").alias("employee_id"),
        F.col("depth").cast("int").alias("depth"),
    )
