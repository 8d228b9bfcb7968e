"""Jobs on rows made up here, against plain Python that compares every row with every other."""

import datetime as dt
import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablewright.plans import atm, card_use, cash_demand, cash_forecast, daily_series, machine_time, nearest_rival, product_pairs, profiles, review_words
from tablewright.sources.store import TableStore
from tablewright.sources.tables import FEED_COLUMNS
from tablewright.streaming import history
from tests.oracle import assert_same_rows, data_dir

FEED = ", ".join(f"{c} string" for c in FEED_COLUMNS)


@pytest.fixture
def unbroadcast(spark):
    """Joins are planned as for large tables."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    yield
    spark.conf.set(name, before)


def _text(second):
    return str(dt.datetime(2021, 3, 1) + dt.timedelta(seconds=second))


def test_card_conflicts_with_a_hot_card_and_instant_transactions(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        # A third of all rows have one card; many start or end at the same second, over three days.
        start = rng.choice([rng.randrange(200), 86_400 * rng.randrange(3) + rng.randrange(-20, 20)]) + 100
        end = start + rng.choice([0, 0, 1, 5, 60, 90_000])
        card = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None])
        rows.append((f"t{i % 390}", _text(start), _text(end), card, "L", "1", str(i), rng.choice(["M1", "M2", "M3", None])))
    expected = {}
    for a in rows:
        n = sum(
            a[3] is not None and a[3] == b[3] and None not in (a[7], b[7]) and a[7] != b[7] and a[1] < b[2] and b[1] < a[2] for b in rows
        )
        if n:
            expected[a] = n
    found = {tuple(r)[:8]: r.conflicts for r in card_use.card_conflicts(spark.createDataFrame(rows, FEED)).collect()}
    assert found == expected and any(a[1] == a[2] for a in expected)


def test_card_conflicts_deal_a_busy_card_by_days(spark, unbroadcast):
    # One card made up for the test holds all rows.
    rows = [(str(i), _text(60 * i), _text(60 * i + 90), "busy", "L", "1", "5", f"M{i % 2}") for i in range(50)]
    found = card_use.card_conflicts(spark.createDataFrame(rows, FEED))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(card#\d+, day#\d+", plan) and "LeftSemi" not in plan
    assert found.count() == 50


def test_peak_demand_over_spans_of_dates(spark):
    paid = [("W", "2021-03-01", 500), ("W", "2021-03-07", 700), ("W", "2021-03-08", 600), ("D", "2021-03-02", 5), ("D", "2021-03-05", 5)]
    paid += [("M", "2021-01-01", 1), ("M", "2021-01-31", 1), ("Z", "2021-01-01", 0), ("U", "2021-01-01", 9)]
    rows = [(str(i), f"{day} 23:59:00", f"{day} 23:59:30", "c", "L", "1", str(n), atm) for i, (atm, day, n) in enumerate(paid)]
    rows.append(("x", "2021-03-01 00:00:00", "2021-03-01 00:00:00", "c", "L", "2", "10000", "W"))
    machines = [("W", "Weekly"), ("W", "Weekly"), ("D", "Daily"), ("M", "Monthly"), ("Z", "Daily"), ("U", "weekly"), ("N", "Bi-Weekly")]
    maintenance = spark.createDataFrame([(a, c, "High") for a, c in machines], "atm_id string, replenishment_cycle string, cash_availability string")
    found = cash_demand.replenishment_demand(spark.createDataFrame(rows, FEED), maintenance).collect()
    assert sorted((r.atm_id, r.cycle_days, r.peak_amount, str(r.peak_end)) for r in found) == [
        ("D", 1, 5, "2021-03-02"),
        ("M", 30, 1, "2021-01-01"),
        ("N", 14, 0, "None"),
        ("U", None, None, "None"),
        ("W", 7, 1300, "2021-03-08"),
        ("Z", 1, 0, "None"),
    ]


def test_series_is_completed(spark):
    day = lambda n: dt.datetime(2021, 1, n)
    rows = [
        ("Europe", "A", day(1), 1000.0, None, 5.0, None),
        ("Europe", "A", day(2), None, 10.0, None, "1,234"),
        ("Europe", "A", day(2), None, 10.0, 7.0, "n/a"),
        ("Europe", "A", day(10), None, None, 1.0, ""),
        ("", "B", day(3), None, None, None, None),
        (None, "World", day(1), 1.0, 1.0, 1.0, "1"),
    ]
    schema = "continent string, location string, date timestamp_ntz, population double, total_cases double, new_cases double, total_deaths string"
    found = sorted(map(tuple, daily_series.complete_daily(spark.createDataFrame(rows, schema)).collect()))
    assert [r[1].day for r in found] == [*range(1, 11), 3]
    assert found[0][2:] == (True, 5.0, None, None, 1000.0, 500.0)
    assert found[6][2:] == (False, None, 10.0, 1234, 1000.0, 1200.0)
    assert found[7][2:] == (False, None, 10.0, 1234, 1000.0, 700.0)
    assert found[8][7] is None and found[9][2:] == (True, 1.0, 10.0, 1234, 1000.0, 100.0)
    assert found[10] == ("B", dt.date(2021, 1, 3), True, None, None, None, None, None)


def test_pairs_of_orders_cut_into_blocks(spark):
    rng = random.Random(2)
    orders = {i: rng.sample(range(12), rng.randint(1, 11)) for i in range(30)}
    rows = [(i, 100 * i + p, p) for i, held in orders.items() for p in held]
    rows += rows[:20] + [(1, 9999, 77), (500, 9998, 77)]
    lines = spark.createDataFrame(rows, "sales_order_id long, sales_order_detail_id long, product_id int")
    products = spark.createDataFrame([(p, f"P{p}") for p in range(13)], "product_id int, name string")
    both = Counter(pair for held in orders.values() for pair in combinations(sorted(held), 2))
    single = Counter(p for held in orders.values() for p in held)
    expected = {(a, b): (n, f"P{a}", f"P{b}", round(n * 30 / (single[a] * single[b]), 9)) for (a, b), n in both.items()}
    for block in (3, 128):
        found = product_pairs.product_pairs(lines, products, block).collect()
        got = {(r.product_id, r.other_product_id): (r.orders, r.product_name, r.other_product_name, round(r.lift, 9)) for r in found}
        assert got == expected and len(found) == len(expected)


def test_nearest_rivals_anywhere_on_the_sphere(spark):
    rng = random.Random(4)
    places = [(90.0, 0.0), (-90.0, 50.0), (0.0, 180.0), (0.001, -179.999), (52.5, 13.4), (-52.5, -166.6)]
    rows = []
    for i in range(260):
        lat, lon = rng.choice(places)
        if i % 3:
            spread = 10 ** rng.uniform(-6, 1.5)
            lat, lon = max(-90.0, min(90.0, lat + rng.gauss(0, spread))), lon + rng.gauss(0, spread)
        kinds = rng.sample(["Bar", "Café", "Food", "Gym"], rng.randint(0, 2)) + ["Lone"] * (i == 7)
        rows.append((f"b{i:03}", int(i % 9 > 0), ", ".join(kinds) or None, lat, lon, rng.choice([None, 3.5, 4.0])))
    # One crowded address that holds a third of all businesses.
    rows += [(f"c{i:03}", 1, "Bar", 10.0, 20.0, 1.0) for i in range(130)] + [("solo", 1, "Only", 1.0, 1.0, 2.0)]
    schema = "business_id string, is_open int, categories string, latitude double, longitude double, stars double"

    def distance(a, b):
        p, q, r, s = map(math.radians, (a[3], a[4], b[3], b[4]))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * nearest_rival.RADIUS_KM * math.asin(math.sqrt(min(1, h)))

    kinds = {r[0]: set((r[2] or "").split(", ")) - {""} for r in rows}
    found = {r.business_id: r for r in nearest_rival.nearest_rivals(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {r[0] for r in rows if r[1]}
    for a in rows:
        if a[1]:
            rivals = [(distance(a, b), b[0]) for b in rows if b[1] and b[0] != a[0] and kinds[a[0]] & kinds[b[0]]]
            best = min(rivals, default=None)
            if best is None:
                assert found[a[0]].rival_id is None and found[a[0]].distance_km is None
            else:
                assert math.isclose(found[a[0]].distance_km, best[0], rel_tol=1e-6, abs_tol=1e-6)
                assert math.isclose(dict((i, d) for d, i in rivals)[found[a[0]].rival_id], best[0], rel_tol=1e-6, abs_tol=1e-6)
                assert best[0] or found[a[0]].rival_id == best[1]


def test_words_by_unicode_rules(spark):
    texts = ["Don't GLOVE crème crème", "glove2glove ÉTÉ 😀", "été", None, "", "123"]
    rows = [(f"r{i}", i, text) for i, text in enumerate(texts)] + [("r0", 0, texts[0])]
    found = review_words.word_ratings(spark.createDataFrame(rows, "review_id string, stars int, text string")).collect()
    assert {r.word: (r.reviews, r.mean_stars) for r in found} == {
        "don": (1, 0), "t": (1, 0), "glove": (2, 0.5), "crème": (1, 0), "crème": (1, 0), "été": (2, 1.5),
    }


def test_revisions_merge_into_the_parts_they_touch(spark, tmp_path):
    headers = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "order_headers.parquet"))
    store = TableStore(spark, str(tmp_path))
    whole = sorted(map(str, history.merge_revisions(store, "whole", headers).collect()))
    late = F.pmod(F.xxhash64("sales_order_id", "revision_number"), F.lit(3)) == 0
    history.merge_revisions(store, "steps", headers.filter(~late))
    assert sorted(map(str, history.merge_revisions(store, "steps", headers.filter(late)).collect())) == whole
    versions = lambda: sorted(p.name for p in (tmp_path / "steps").iterdir())
    before = versions()
    one_order = headers.limit(1)
    assert sorted(map(str, history.merge_revisions(store, "steps", one_order).collect())) == whole
    (new,) = set(versions()) - set(before)
    assert len([p for p in (tmp_path / "steps" / new).iterdir() if p.name.startswith("part=")]) == 1
    assert history.merge_revisions(store, "steps", headers.limit(0)).count() == len(whole)
    assert history.merge_revisions(store, "none", headers.limit(0)).count() == 0


def test_orders_as_of_a_day(spark):
    rows = [(1, 1, 1, dt.datetime(2021, 1, 1)), (1, 4, 5, dt.datetime(2021, 1, 9)), (2, 1, 1, dt.datetime(2021, 1, 5))]
    revisions = history.revision_history(spark.createDataFrame(rows, "sales_order_id long, revision_number int, status int, modified_date timestamp_ntz"))
    as_of = lambda day: sorted((r.sales_order_id, r.status) for r in history.orders_as_of(revisions, F.lit(dt.datetime(2021, 1, day)).cast("timestamp_ntz")).collect())
    assert [as_of(1), as_of(8), as_of(9)] == [[(1, 1)], [(1, 1), (2, 1)], [(1, 5), (2, 1)]]
    assert sorted((r.sales_order_id, r.revision_number, r.changed) for r in revisions.collect()) == [(1, 1, []), (1, 4, ["status"]), (2, 1, [])]


def test_profiles_read_each_column_by_itself(spark):
    table = spark.read.parquet(f"{data_dir('odd')}/epi_cases.parquet")
    plan = profiles.profile("epi_cases", table)._jdf.queryExecution().executedPlan().toString()
    assert sorted(re.findall(r"FileScan parquet \[(\w+)#\d+\]", plan)) == sorted(table.columns)


def test_profiles_are_kept_from_run_to_run(spark):
    tables = ("ship_methods", "epi_cases")
    found = profiles.raw_table_profile(spark, data_dir("odd"), tables)
    assert_same_rows(found, data_dir("odd"), profiles.RAW_TABLE_PROFILE_SQL)
    before = spark.table("raw_table_profiles").count()
    profiles.raw_table_profile(spark, data_dir("odd"), tables)
    assert spark.table("raw_table_profiles").count() == before + 12
    empty = profiles.profile("none", spark.createDataFrame([], "a int, `b c` array<string>")).collect()
    assert sorted(map(tuple, empty)) == [("none", "a", 0, 0, 0, *[None] * 5), ("none", "b c", 0, 0, 0, *[None] * 5)]
    odd = spark.createDataFrame([(0.0, ["x"]), (-0.0, ["x"]), (None, []), (2.0, None)], "a double, b array<string>")
    assert sorted((r.column_name, r.nulls, r.distinct_values, r.mean_number) for r in profiles.profile("odd", odd).collect()) == [
        ("a", 1, 2, 2 / 3), ("b", 1, 2, None),
    ]


def test_machine_time_counts_shared_time_once(spark):
    rng = random.Random(8)
    rows = [("E", 0, 120), ("E", 60, 180), ("E", 540, 600), ("I", 5, 5)]
    # A third of all rows has one machine; some transactions last for days, repeat or take no time.
    for i in range(300):
        start = rng.randrange(400_000)
        rows += [("hot" if i % 3 == 0 else rng.choice("AB"), start, start + rng.choice([0, 30, 500, 3_000, 100_000 if i % 50 == 0 else 9]))] * (1 + i % 2)
    feed = [(str(n), _text(s), _text(e), "c", "L", "1", "5", atm) for n, (atm, s, e) in enumerate(rows)]
    machines = spark.createDataFrame([("E", "40"), ("E", "40"), ("A", "4.5")], "atm_id string, utilization string")
    found = {r.atm_id: r for r in machine_time.measured_utilization(spark.createDataFrame(feed, FEED), machines).collect()}
    for atm in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == atm]
        busy = len({second for _, s, e in own for second in range(s, e)})
        assert (found[atm].transactions, found[atm].busy_seconds) == (len(own), busy)
        assert str(found[atm].first_start) == _text(min(r[1] for r in own)) and str(found[atm].last_end) == _text(max(r[2] for r in own))
    assert (found["E"].busy_seconds, found["E"].measured_pct, found["E"].utilization) == (240, 40.0, 40)
    assert found["I"].measured_pct is None and found["A"].utilization is None


def test_cash_forecast_learns_from_earlier_dates_alone(spark):
    base = data_dir("sf0.01")
    forecast = cash_forecast.atm_cash_forecast(spark, base)
    error = spark.table("atm_cash_forecast_error").first()
    assert 0 < error.squared_error <= 0.99 * error.squared_error_of_month_mean
    daily = cash_forecast.daily_payouts(atm.load_valid_transactions(spark, base))
    last = daily.agg(F.max("date")).first()[0]
    counts = forecast.groupBy("atm_id").agg(F.count("*").alias("n"), F.count("actual_amount").alias("known"), F.min("forecast_amount").alias("least"))
    assert {(r.n, r.known, r.least >= 0) for r in counts.collect()} == {(60, 30, True)}
    # Amounts of the test dates, made a hundred times larger here, change no forecast for them.
    start = last - dt.timedelta(days=29)
    larger = daily.withColumn("amount", F.when(F.col("date") >= F.lit(start), F.col("amount") * 100).otherwise(F.col("amount")))
    guesses = lambda rows: {(r.atm_id, r.date): r.forecast_amount for r in rows.filter("actual_amount is not null").collect()}
    assert guesses(cash_forecast.cash_forecast(larger)) == guesses(forecast)
    assert cash_forecast.cash_forecast(daily.limit(0)).count() == 0
