"""Column helpers on small hand-made rows, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from tablewright.functions import (
    decimal_text,
    digits_text,
    integer_text,
    minute_boundaries,
    parse_timestamp_text,
    percent,
    split_list_text,
    sunday_week_of_year,
    truncating_div,
    years_between,
)


def test_text_numbers(spark):
    rows = [("12",), ("-3",), (" 5",), ("1,234",), ("",), ("N/A",), ("5\n",), ("+7",), (None,), ("2.5",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(
        "t", integer_text("t").alias("i"), digits_text("t").alias("d"), decimal_text("t").alias("x")
    ).collect()
    by = {r["t"]: r for r in got}
    assert by["12"]["i"] == 12 and by["12"]["d"] == 12
    assert by["-3"]["i"] == -3 and by["-3"]["d"] is None
    for bad in (" 5", "1,234", "", "N/A", "5\n", None):
        assert by[bad]["i"] is None and by[bad]["d"] is None
    assert by["+7"]["i"] is None
    assert float(by["2.5"]["x"]) == 2.5 and by["2.5"]["i"] is None


def test_strict_timestamps(spark):
    rows = [
        ("2019-01-02 10:00:59",),
        ("2021-02-30 10:00:00",),  # impossible day
        ("2019-01-02 25:00:00",),  # impossible hour
        ("2019-1-02 10:00:00",),
        ("2019-01-02T10:00:00",),
        ("N/A",),
        ("",),
        (None,),
    ]
    got = spark.createDataFrame(rows, "s string").select("s", parse_timestamp_text("s").alias("t")).collect()
    assert got[0]["t"] == dt.datetime(2019, 1, 2, 10, 0, 59)
    assert all(r["t"] is None for r in got[1:])


def test_minute_boundaries(spark):
    rows = [
        ("2019-01-02 10:00:59", "2019-01-02 10:01:01", 1),
        ("2019-01-02 23:59:30", "2019-01-03 00:06:10", 7),
        ("2019-01-02 10:05:00", "2019-01-02 10:00:00", -5),
        ("2019-12-31 23:59:59", "2020-01-01 00:00:00", 1),
        ("2019-01-02 10:00:00", None, None),
        ("2019-01-02 10:00:00", "9999-12-31 00:00:00", None),  # more minutes than an int holds
    ]
    df = spark.createDataFrame(rows, "s string, e string, want int")
    got = df.select(
        minute_boundaries(parse_timestamp_text("s"), parse_timestamp_text("e")).alias("m"), "want"
    ).collect()
    assert [r["m"] for r in got] == [r["want"] for r in got]


def test_sunday_weeks_match_a_day_by_day_count(spark):
    start, end = dt.date(2018, 1, 1), dt.date(2029, 12, 31)
    days = [start + dt.timedelta(i) for i in range((end - start).days + 1)]
    want, week, year = {}, 1, None
    for d in days:
        if d.year != year:
            year, week = d.year, 1
        elif d.weekday() == 6:  # Sunday starts a new week
            week += 1
        want[d] = week
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r["d"]: r["w"] for r in df.select("d", sunday_week_of_year(F.col("d")).alias("w")).collect()}
    assert got == want
    assert max(got.values()) <= 54


def test_division_and_percent(spark):
    rows = [(-3, 2), (3, 2), (7, 0), (None, 2), (1, None)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select(truncating_div(F.col("a"), F.col("b")).alias("q"), percent(F.col("a"), F.col("b")).alias("p")).collect()
    assert [r["q"] for r in got] == [-1, 1, None, None, None]
    assert [r["p"] for r in got] == [-150.0, 150.0, None, None, None]


def test_years_ignore_anniversaries(spark):
    df = spark.createDataFrame([(dt.date(2009, 12, 31),), (dt.date(2009, 1, 1),)], "h date")
    got = df.select(years_between(F.lit(dt.date(2024, 1, 1)), F.col("h")).alias("y")).collect()
    assert [r["y"] for r in got] == [15, 15]


def test_split_list_text(spark):
    rows = [(" a, b ,,a, C  d",), (None,), ("",), (" , ",)]
    got = spark.createDataFrame(rows, "c string").select(split_list_text("c").alias("l")).collect()
    assert [r["l"] for r in got] == [["a", "b", "C  d"], [], [], []]
