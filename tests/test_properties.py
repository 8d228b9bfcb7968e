"""Randomised checks of the arithmetic rules against plain-Python versions."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.functions import minute_boundaries, parse_timestamp_text, truncating_div
from tablewright.operators import fill_sentinel, integer_mean_fill, one_place_mean_fill

times = st.datetimes(min_value=dt.datetime(2019, 1, 1), max_value=dt.datetime(2023, 12, 31, 23, 59, 59)).map(
    lambda t: t.replace(microsecond=0)
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(times, times), min_size=1, max_size=40))
def test_minute_boundaries_match_python(spark, pairs):
    rows = [(a.strftime("%Y-%m-%d %H:%M:%S"), b.strftime("%Y-%m-%d %H:%M:%S")) for a, b in pairs]
    df = spark.createDataFrame(rows, "s string, e string")
    got = [r[0] for r in df.select(minute_boundaries(parse_timestamp_text("s"), parse_timestamp_text("e"))).collect()]
    want = [int((b.replace(second=0) - a.replace(second=0)).total_seconds() // 60) for a, b in pairs]
    assert got == want


def _one_place(values):
    whole = [Decimal(v).quantize(Decimal(1), rounding=ROUND_HALF_UP) for v in values]
    mean = sum(whole) / len(whole)
    return str(mean.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP).quantize(Decimal("0.000001")))


decimals = st.decimals(min_value=-1000, max_value=1000, places=1, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(decimals, min_size=1, max_size=30))
def test_one_place_mean_matches_decimal_arithmetic(spark, values):
    texts = [f"{v:.1f}" for v in values]
    df = spark.createDataFrame([(t,) for t in texts] + [("N/A",)], "d string")
    got = fill_sentinel(df, {"d": one_place_mean_fill}).collect()[-1]["d"]
    want = _one_place(texts)
    assert Decimal(got) == Decimal(want)
    assert len(got.split(".")[1]) == 6


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**6, max_value=10**6), min_size=1, max_size=30))
def test_integer_mean_truncates_toward_zero(spark, values):
    df = spark.createDataFrame([(str(v),) for v in values] + [("N/A",)], "i string")
    got = fill_sentinel(df, {"i": integer_mean_fill}).collect()[-1]["i"]
    total, n = sum(values), len(values)
    want = abs(total) // n * (1 if total >= 0 else -1)
    assert got == str(want)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**4, 10**4)), min_size=1, max_size=30))
def test_truncating_div(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(truncating_div(F.col("a"), F.col("b"))).collect()]
    want = [None if b == 0 else abs(a) // abs(b) * (1 if (a >= 0) == (b > 0) else -1) for a, b in pairs]
    assert got == want
