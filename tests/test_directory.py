"""Directory jobs on small hand-made tables (names and places invented for the test)."""

import datetime as dt

import pytest

from tablewright.plans import directory

CUSTOMERS = "customer_id long, first_name string, last_name string, address string, city string, country string"
EMPLOYEES = "employee_id long, first_name string, last_name string, reports_to long, hire_date date"


def test_location_label_upper_cases_and_propagates_null(spark):
    df = spark.createDataFrame(
        [(1, "Ann", "Lee", "1 Road", "straße", "germany"), (2, "Bo", "Ng", "2 Road", None, "peru"), (3, "Cy", "Ox", "3 Road", "lima", None)],
        CUSTOMERS,
    )
    got = {r["customer_id"]: r["city_country"] for r in directory.customer_location_label(df).collect()}
    assert got == {1: "STRASSE GERMANY", 2: None, 3: None}


def test_customers_per_city_counts_null_group_as_zero(spark):
    df = spark.createDataFrame(
        [(1, "a", "b", "x", "lima", "peru"), (2, "a", "b", "x", "lima", "peru"), (3, "a", "b", "x", None, "peru")], CUSTOMERS
    )
    assert [tuple(r) for r in directory.customers_per_city(df).collect()] == [("lima", 2), (None, 0)]


def _employees(spark):
    d = dt.date
    return spark.createDataFrame(
        [
            (1, "MARGARET", "PARK", None, d(2001, 5, 1)),
            (2, "AL", "O", 1, d(2009, 12, 31)),
            (3, "JO", "KIM", 1, d(2010, 1, 1)),
            (4, "EVA", "LUND", 2, d(2008, 3, 3)),
            (5, "IAN", "MOSS", 99, d(2000, 1, 1)),  # manager unknown
        ],
        EMPLOYEES,
    )


def test_short_ids_use_what_short_names_have(spark):
    got = {r["employee_id"]: r["new_id"] for r in directory.employee_short_id(_employees(spark)).collect()}
    assert got[1] == "margpa" and got[2] == "alo" and got[4] == "evalu"


def test_tenure_counts_calendar_years_and_sorts_by_last_name(spark):
    rows = directory.employee_tenure(_employees(spark), dt.date(2024, 1, 1), 15).collect()
    assert [r["last_name"] for r in rows] == ["LUND", "MOSS", "O", "PARK"]
    assert {r["employee_id"]: r["years_worked"] for r in rows}[2] == 15


def test_reporting_lines_skip_unknown_managers(spark):
    got = sorted(tuple(r) for r in directory.reporting_lines(_employees(spark)).collect())
    assert got == [("O", "LUND"), ("PARK", "KIM"), ("PARK", "O")]


def test_management_chain_depths(spark):
    got = sorted(tuple(r) for r in directory.management_chain(_employees(spark)).collect())
    assert got == [(1, 2, 1), (1, 3, 1), (1, 4, 2), (2, 4, 1)]


def test_album_lookup(spark):
    albums = spark.createDataFrame([(1, "Blue"), (2, "Red"), (3, "Red")], "album_id int, title string")
    tracks = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "name string, album_id int")
    assert sorted(r["name"] for r in directory.album_tracks(tracks, albums, "Blue").collect()) == ["a", "b"]
    assert directory.album_tracks(tracks, albums, "Green").count() == 0
    with pytest.raises(Exception):
        directory.album_tracks(tracks, albums, "Red").collect()
