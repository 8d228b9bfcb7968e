"""A key holding a third of all rows: results stay exact and the plan pre-aggregates it."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tablewright.plans import atm


def _skewed_feed(spark, n=30_000):
    # invented transactions: machine ATM0 carries every third row
    ids = spark.range(n)
    atm_id = F.when(F.col("id") % 3 == 0, F.lit("ATM0")).otherwise(F.concat(F.lit("ATM"), (F.col("id") % 97 + 1).cast("string")))
    minute = (F.col("id") % 50_000).cast("int")
    start = F.date_format(F.timestamp_add("MINUTE", minute, F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss")
    end = F.date_format(F.timestamp_add("MINUTE", minute + 2, F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss")
    return ids.select(
        F.col("id").cast("string").alias("transaction_id"),
        start.alias("start_time"),
        end.alias("end_time"),
        (F.col("id") % 4001).cast("string").alias("cardholder_id"),
        (F.col("id") % 13).cast("string").alias("location_id"),
        (F.col("id") % 4 + 1).cast("string").alias("type_id"),
        (F.col("id") % 20 * 500).cast("string").alias("amount"),
        atm_id.alias("atm_id"),
    )


def test_hot_machine_usage_is_exact(spark):
    feed = _skewed_feed(spark)
    rows = feed.collect()
    count, amount, holders = Counter(), Counter(), defaultdict(set)
    for r in rows:
        count[r["atm_id"]] += 1
        amount[r["atm_id"]] += int(r["amount"])
        holders[r["atm_id"]].add(r["cardholder_id"])
    assert count["ATM0"] == len(rows) // 3
    maintenance = feed.select("atm_id").distinct().select(
        "atm_id", *[F.lit("1").alias(c) for c in ["location_id", "mtbf_hours", "utilization"]]
    )
    usage = atm.machine_usage(atm.valid_transactions(atm.consolidate_feeds(feed)), maintenance)
    got = {r["atm_id"]: (r["transactions"], r["total_amount"], r["cardholders"]) for r in usage.collect()}
    assert got == {k: (count[k], amount[k], len(holders[k])) for k in count}


def test_distinct_count_is_pre_aggregated_on_key_and_value(spark):
    feed = _skewed_feed(spark, 3_000)
    maintenance = feed.select("atm_id").distinct().withColumn("utilization", F.lit("1")).withColumn("mtbf_hours", F.lit("1"))
    usage = atm.machine_usage(atm.valid_transactions(atm.consolidate_feeds(feed)), maintenance)
    plan = usage._jdf.queryExecution().executedPlan().toString()
    # rows are first partially aggregated and shuffled on (machine, cardholder),
    # so the hot machine is spread over many tasks before the per-machine step
    assert re.search(r"Exchange hashpartitioning\(atm_id#\d+, cardholder_id#\d+", plan)
    assert re.search(r"HashAggregate\(keys=\[atm_id#\d+, cardholder_id#\d+\], functions=\[partial_count\(1\)", plan)
