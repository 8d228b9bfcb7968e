"""Physical plans: no Python in the hot path, no cartesian products, pushdown, top-k."""

import pytest

from tablewright.plans import atm, epidemic, sales
from tablewright.sources.tables import read_table
from tests.oracle import data_dir

BASE = data_dir("sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark):
    cases = read_table(spark, BASE, "epi_cases")
    plan = _plan(epidemic.peak_deaths_groups(cases))
    assert "PushedFilters: [IsNull(continent)]" in plan
    assert "ReadSchema: struct<continent:string,location:string,total_deaths:string>" in plan


def test_maintenance_clean_scans_its_input_twice(spark):
    cleaned = atm.clean_maintenance(read_table(spark, BASE, "atm_maintenance"))
    sc = spark.sparkContext
    sc.setJobGroup("maintenance-scans", "maintenance-scans")
    cleaned.write.format("noop").mode("overwrite").save()
    tracker = sc.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("maintenance-scans") for s in tracker.getJobInfo(j).stageIds]
    # one aggregate over the input for all nine fills (map and reduce stage), one projection
    assert len(stages) <= 4
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_revision_pick_reads_only_needed_header_columns(spark):
    plan = _plan(sales.sales_customer_summary(spark, BASE))
    scan = [line for line in plan.split("\n") if "order_headers" in line and "ReadSchema" in line][0]
    # with every column read, due_date would follow order_date
    assert "ReadSchema: struct<sales_order_id:bigint,revision_number:int,order_date:timestamp_ntz,customer_id:bigint" in scan


def test_small_lookups_are_broadcast_without_hints(spark):
    assert _plan(sales.sales_order_fulfilment(spark, BASE)).count("BroadcastHashJoin") == 2
    assert "BroadcastHashJoin" in _plan(sales.sales_line_details(spark, BASE))


def test_current_orders_need_no_sort(spark):
    plan = _plan(sales.current_orders(read_table(spark, BASE, "order_headers")))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_running_total_joins_its_tables_once(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        plan = _plan(epidemic.epi_vaccination_coverage(spark, BASE))
    finally:
        spark.conf.unset(threshold)
    assert plan.count("Exchange hashpartitioning") == 3
