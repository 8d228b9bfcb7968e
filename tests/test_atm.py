"""Cash-machine jobs on small hand-made feed rows (all values invented for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from tablewright.plans import atm
from tablewright.plans.calendar import calendar_dimension
from tablewright.sources.tables import FEED_COLUMNS, read_feed
from tests.oracle import data_dir

GOOD = ("t1", "2020-05-04 10:00:59", "2020-05-04 10:01:01", "c1", "L1", "1", "2500", "ATM00000001")


def _feed(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS))


def test_first_problem_wins(spark):
    rows = [
        GOOD,
        ("t2", "N/A", "", "c1", "L1", "9", " 2500 ", "A"),  # bad start, end, type and amount
        ("t3", "2020-05-04 10:00:00", "", "c1", "L1", "1", "2500", "A"),
        ("t4", "2020-05-04 10:00:00", None, "c1", "L1", "1", "2500", "A"),
        ("t5", "2020-05-04 10:00:00", "2020-05-04 09:59:00", "c1", "L1", "1", "N/A", "A"),
        ("t6", "2020-05-04 10:00:00", "2020-05-04 10:02:00", "c1", "L1", "1", " 2500 ", "A"),
        ("t7", "2020-05-04 10:00:00", "2020-05-04 10:02:00", "c1", "L1", "5", "0", "A"),
        ("t8", "2021-02-30 10:00:00", "2021-03-01 10:02:00", "c1", "L1", "1", "0", "A"),
        ("t9", "2020-05-04 10:00:00", "2020-05-04 10:02:00", "c1", "L1", None, None, "A"),
    ]
    got = {r["transaction_id"]: r["problem"] for r in atm.validate_transactions(_feed(spark, rows)).collect()}
    assert got == {
        "t1": None,
        "t2": "bad_start",
        "t3": "bad_end",
        "t4": "bad_end",
        "t5": "negative_duration",
        "t6": "bad_amount",
        "t7": "bad_type",
        "t8": "bad_start",
        "t9": "bad_amount",
    }


def test_valid_rows_are_exactly_those_without_problem(spark):
    tx = atm.consolidate_feeds(read_feed(spark, data_dir("odd")))
    valid = atm.valid_transactions(tx).select(*FEED_COLUMNS)
    unproblematic = atm.validate_transactions(tx).where(F.col("problem").isNull()).select(*FEED_COLUMNS)
    assert valid.exceptAll(unproblematic).count() == 0
    assert unproblematic.exceptAll(valid).count() == 0


def test_durations_examples(spark):
    rows = [
        GOOD,
        ("t2", "2020-05-04 23:59:30", "2020-05-05 00:06:10", "c", "L", "1", "1", "A"),
        ("t3", "2020-05-04 10:10:00", "2020-05-04 10:00:00", "c", "L", "1", "1", "A"),
        ("t4", "2020-05-04 10:10:00", "", "c", "L", "1", "1", "A"),
    ]
    got = {r["transaction_id"]: (r["duration_minutes"], r["duration_hours"], r["start_hour"]) for r in atm.add_durations(_feed(spark, rows)).collect()}
    assert got == {"t1": (1, 0.02, 10), "t2": (7, 0.12, 23), "t3": (-10, -0.17, 10), "t4": (None, None, 10)}


def test_consolidate_keeps_reused_ids_and_is_idempotent(spark):
    other_amount = GOOD[:6] + ("3000",) + GOOD[7:]
    rows = [("Ridgeway",) + GOOD, ("Lowmere",) + GOOD, ("Ridgeway",) + GOOD, ("Ridgeway",) + other_amount]
    feed = spark.createDataFrame(rows, "feed string, " + ", ".join(f"{c} string" for c in FEED_COLUMNS))
    once = atm.consolidate_feeds(feed)
    assert once.count() == 2
    assert atm.consolidate_feeds(once).count() == 2


def test_calendar_defaults(spark):
    cal = calendar_dimension(spark)
    rows = {r["date"]: r for r in cal.collect()}
    assert len(rows) == 1826
    assert sum(r["is_holiday"] for r in rows.values()) == 40
    first = rows[dt.date(2019, 1, 1)]
    assert (first["year"], first["month_name"], first["quarter"], first["week_of_year"], first["day_of_week"], first["day_name"]) == (
        2019, "January", "Q1", 1, "3", "Tuesday")
    assert rows[dt.date(2019, 1, 6)]["week_of_year"] == 2
    assert rows[dt.date(2023, 12, 26)]["is_holiday"] == 1


def test_preview_bounds_and_unknown_feed(spark):
    feed = read_feed(spark, data_dir("odd"))
    n = feed.where(F.col("feed") == "Ridgeway").count()
    assert atm.feed_preview(feed, "Ridgeway", 1000).count() == min(1000, n)
    assert atm.feed_preview(feed, "ridgeway").count() == 0
    assert atm.feed_preview(feed).columns == FEED_COLUMNS


def test_value_ranks_other_column(spark):
    from tablewright.sources.tables import read_table

    ranks = atm.maintenance_value_ranks(read_table(spark, data_dir("odd"), "atm_maintenance"), "replenishment_cycle")
    rows = ranks.collect()
    assert min(r["frequency_rank"] for r in rows) == 1
    assert "N/A" not in {r["value"] for r in rows}


def test_reports_from_the_published_validation(spark):
    base = data_dir("odd")
    atm.atm_feed_validation(spark, base)
    from_table = atm.hourly_profile(atm.published_valid_transactions(spark))
    direct = atm.hourly_profile(atm.load_valid_transactions(spark, base))
    assert from_table.exceptAll(direct).count() == 0 and direct.exceptAll(from_table).count() == 0


def test_separate_feeds_with_other_names_consolidate_by_position(spark):
    import os
    import tempfile

    from tablewright.sources.tables import read_regional_feeds

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names_a = ["TransactionID", "Start", "End", "Card", "Loc", "Type", "Amount", "ATM_ID"]
    names_b = ["TransactionID", "Start", "End", "Card", "Loc", "Type", "Amount", "ATMID"]
    spark.createDataFrame([GOOD, GOOD], names_a).write.parquet(os.path.join(folder, "a"))
    spark.createDataFrame([GOOD], names_b).write.parquet(os.path.join(folder, "b"))
    feeds = read_regional_feeds(spark, [os.path.join(folder, "a"), os.path.join(folder, "b")])
    out = atm.consolidate_feeds(*feeds)
    assert out.columns == FEED_COLUMNS
    assert [tuple(r) for r in out.collect()] == [GOOD]


def test_all_reports_share_one_consolidation(spark):
    base = data_dir("odd")
    reports = atm.all_reports(spark, base)
    assert len(reports) == 8
    direct = atm.atm_cardholder_activity(spark, base)
    shared = reports["cardholder_activity"]
    assert shared.exceptAll(direct).count() == 0 and direct.exceptAll(shared).count() == 0


def test_calendar_custom_bounds_and_holidays(spark):
    cal = calendar_dimension(spark, dt.date(2020, 2, 27), dt.date(2020, 3, 2), ("02-29",))
    rows = cal.orderBy("date").collect()
    assert [r["date"].day for r in rows] == [27, 28, 29, 1, 2]
    assert [r["is_holiday"] for r in rows] == [0, 0, 1, 0, 0]
    assert [r["day_name"] for r in rows] == ["Thursday", "Friday", "Saturday", "Sunday", "Monday"]
    assert rows[3]["week_of_year"] == rows[2]["week_of_year"] + 1  # Sunday starts a week
    assert cal.columns == ["date", "year", "month_name", "month", "quarter", "week_of_year", "day_of_week", "day_name", "is_holiday"]
