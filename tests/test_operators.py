"""Reusable operators on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.operators import (
    distinct_rows,
    explode_pairs,
    fill_sentinel,
    frequency_ranks,
    integer_mean_fill,
    join_prefixed,
    latest_by_key,
    mode_fill,
    one_place_mean_fill,
    reachable_pairs,
    running_total,
)
from tablewright.operators.hierarchy import CycleError


def test_distinct_rows_is_positional_and_null_safe(spark):
    a = spark.createDataFrame([("1", None), ("1", None), ("2", "x")], "k string, v string")
    b = spark.createDataFrame([("1", None), ("3", "y")], "other string, names string")
    got = sorted(tuple(r) for r in distinct_rows(a, b).collect())
    assert got == sorted([("1", None), ("2", "x"), ("3", "y")])
    assert distinct_rows(a, b).columns == ["k", "v"]
    # idempotent
    assert distinct_rows(distinct_rows(a, b)).count() == 3


def test_latest_by_key(spark):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, "x"), (2, 1, "x")]
    df = spark.createDataFrame(rows, "id int, rev int, v string")
    got = sorted(tuple(r) for r in latest_by_key(df, ["id"], "rev").collect())
    assert got == [(1, 3, "c"), (2, 1, "x")]


def test_integer_and_decimal_fills(spark):
    # made-up maintenance values, with sentinel look-alikes that must stay
    rows = [("1", "0.4"), ("2", "0.4"), ("N/A", "1.5"), ("n/a", "N/A"), (None, " N/A"), ("", None)]
    df = spark.createDataFrame(rows, "i string, d string")
    out = fill_sentinel(df, {"i": integer_mean_fill, "d": one_place_mean_fill}).collect()
    assert [r["i"] for r in out] == ["1", "2", "1", "n/a", None, ""]
    assert [r["d"] for r in out] == ["0.4", "0.4", "1.5", "0.700000", " N/A", None]


def test_negative_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([("-1",), ("-2",), ("N/A",)], "i string")
    assert [r["i"] for r in fill_sentinel(df, {"i": integer_mean_fill}).collect()] == ["-1", "-2", "-1"]


def test_one_place_mean_rounds_half_away(spark):
    # whole values 0 and 1 average 0.5 -> stays 0.5; -0.25 average -> -0.3
    df = spark.createDataFrame([("0.2",), ("1.4",), ("N/A",)], "d string")
    assert fill_sentinel(df, {"d": one_place_mean_fill}).collect()[2]["d"] == "0.500000"
    df = spark.createDataFrame([("-1",), ("0",), ("0",), ("0",), ("N/A",)], "d string")
    assert fill_sentinel(df, {"d": one_place_mean_fill}).collect()[4]["d"] == "-0.300000"


def test_mode_fill_ties_take_smallest_and_no_value_gives_null(spark):
    df = spark.createDataFrame([("b", "N/A"), ("a", None), ("b", "N/A"), ("a", None), ("N/A", "N/A")], "c string, e string")
    out = fill_sentinel(df, {"c": mode_fill, "e": mode_fill}).collect()
    assert out[4]["c"] == "a"
    assert [r["e"] for r in out] == [None, None, None, None, None]


def test_fill_sentinel_scans_input_twice_and_keeps_rows(spark):
    df = spark.createDataFrame([(str(i % 7) if i % 5 else "N/A",) for i in range(100)], "v string")
    out = fill_sentinel(df, {"v": integer_mean_fill})
    assert out.count() == 100
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan


def test_frequency_ranks_dense_with_ties(spark):
    vals = ["High"] * 3 + ["Low"] * 3 + ["Medium"] * 1 + ["N/A"] * 5 + [None] * 4 + ["high"] * 1
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = {r["value"]: (r["occurrences"], r["frequency_rank"]) for r in frequency_ranks(df, "c", ["N/A"]).collect()}
    assert got == {"High": (3, 1), "Low": (3, 1), "Medium": (1, 2), "high": (1, 2)}


def test_running_total_shares_ties_and_starts_null(spark):
    d = dt.datetime
    rows = [
        ("A", d(2021, 1, 1), None),
        ("A", d(2021, 1, 2), 5),
        ("A", d(2021, 1, 2), 1),
        ("A", d(2021, 1, 3), None),
        ("A", d(2021, 1, 4), 2),
        ("B", d(2021, 1, 1), 7),
        (None, d(2021, 1, 1), 3),
    ]
    df = spark.createDataFrame(rows, "loc string, day timestamp_ntz, v long")
    got = df.select("loc", "day", running_total(F.col("v"), ["loc"], "day").alias("r")).orderBy("loc", "day").collect()
    assert [r["r"] for r in got] == [3, None, 6, 6, 6, 8, 7]


def test_join_prefixed_multiplies_and_renames(spark):
    a = spark.createDataFrame([("x", 1, "a1"), ("x", 1, "a2")], "k string, d int, c string")
    b = spark.createDataFrame([("x", 1, "b1"), ("x", 1, "b2"), ("x", 1, "b3")], "k string, d int, c string")
    out = join_prefixed(a, b, ["k", "d"], "v_")
    assert out.columns == ["k", "d", "c", "v_c"]
    assert out.count() == 6


def test_explode_pairs(spark):
    df = spark.createDataFrame([("b1", ["Monday|9:0-17:0", "Tuesday|10:0-11:0"]), ("b2", None), ("b3", []), ("b4", ["Closed"])], "id string, h array<string>")
    got = sorted(tuple(r) for r in explode_pairs(df, ["id"], F.col("h"), "|", ("day", "hours")).collect())
    assert got == [("b1", "Monday", "9:0-17:0"), ("b1", "Tuesday", "10:0-11:0"), ("b4", "Closed", None)]


def _brute_force_pairs(parent):
    out = set()
    for child in parent:
        depth, node = 0, child
        while parent.get(node) is not None and parent[node] in parent:
            node, depth = parent[node], depth + 1
            out.add((node, child, depth))
    return out


def test_reachable_pairs_matches_brute_force(spark):
    parent = {k: (k - 1) // 3 if k > 1 else None for k in range(1, 60)}
    parent[61] = 999  # unknown manager: no pairs
    df = spark.createDataFrame([(k, v) for k, v in parent.items()], "id long, boss long")
    got = {tuple(r) for r in reachable_pairs(df, "id", "boss").collect()}
    assert got == _brute_force_pairs(parent)


def test_reachable_pairs_rejects_cycles(spark):
    df = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "id long, boss long")
    with pytest.raises(CycleError):
        reachable_pairs(df, "id", "boss").collect()
