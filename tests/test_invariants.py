"""Laws the jobs must keep, checked on the small copy with repeats and NULLs."""

from pyspark.sql import functions as F

from tablewright.functions.text import digits_text
from tablewright.plans import atm, epidemic
from tablewright.sources.tables import read_feed, read_table
from tests.oracle import data_dir

ODD = data_dir("odd")


def test_durations_keep_the_row_count(spark):
    consolidated = atm.consolidate_feeds(read_feed(spark, ODD))
    assert atm.add_durations(consolidated).count() == consolidated.count()


def test_cleaning_is_idempotent_and_one_for_one(spark):
    raw = read_table(spark, ODD, "atm_maintenance")
    once = atm.clean_maintenance(raw)
    twice = atm.clean_maintenance(once)
    assert once.count() == raw.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_coverage_and_view_agree(spark):
    cases, vaccs = read_table(spark, ODD, "epi_cases"), read_table(spark, ODD, "epi_vaccinations")
    coverage = epidemic.vaccination_coverage(cases, vaccs).drop("coverage_pct")
    view = epidemic.epi_vaccination_view(spark, ODD)
    assert coverage.exceptAll(view).count() == 0 and view.exceptAll(coverage).count() == 0


def test_last_running_total_is_the_sum(spark):
    cases, vaccs = read_table(spark, ODD, "epi_cases"), read_table(spark, ODD, "epi_vaccinations")
    rows = epidemic.vaccination_running(cases, vaccs)
    last = rows.groupBy("location").agg(F.max_by("running_vaccinations", "date").alias("last"))
    sums = rows.groupBy("location").agg(F.sum(digits_text("new_vaccinations")).alias("total"))
    mismatched = last.join(sums, "location").where(~F.col("last").eqNullSafe(F.col("total")))
    assert mismatched.count() == 0


def test_staged_rows_match_coverage_rows(spark):
    cases, vaccs = read_table(spark, ODD, "epi_cases"), read_table(spark, ODD, "epi_vaccinations")
    staged = epidemic.vaccination_staged(cases, vaccs)
    coverage = epidemic.vaccination_coverage(cases, vaccs)
    assert staged.count() == coverage.count()
    keys = ["location", "date", "running_vaccinations"]
    assert staged.select(keys).exceptAll(coverage.select(keys)).count() == 0
