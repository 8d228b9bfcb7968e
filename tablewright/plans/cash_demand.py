"""How much cash each machine must hold to last from one replenishment to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.text import digits_text, parse_timestamp_text
from tablewright.plans.atm import CHECKED_TRANSACTIONS_CTE, MAINTENANCE_CLEAN_SQL, WITHDRAWAL_TYPE, clean_maintenance, load_valid_transactions
from tablewright.sources.tables import read_table

#: Days from one replenishment to the next.
CYCLE_DAYS = {"Daily": 1, "Weekly": 7, "Bi-Weekly": 14, "Monthly": 30}


def replenishment_demand(valid: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per machine of the cleaned ``maintenance``, the most cash that it paid out within one replenishment cycle.

    Returns atm_id, replenishment_cycle, cash_availability, cycle_days (null for an unknown cycle), peak_amount (0
    without withdrawals) and peak_end, the last date of the first span of dates with that sum. Withdrawals are summed
    per machine and date before anything else, so no task holds more than a machine's calendar.
    """
    daily = (
        valid.filter(F.col("type_id") == WITHDRAWAL_TYPE)
        .groupBy("atm_id", F.to_date(parse_timestamp_text("start_time")).alias("date"))
        .agg(F.sum(digits_text("amount")).alias("amount"))
    )
    cycle = F.col("replenishment_cycle")
    days = F.coalesce(*(F.when(cycle == name, F.lit(n)) for name, n in CYCLE_DAYS.items()))
    machines = maintenance.select("atm_id", "replenishment_cycle", "cash_availability").distinct().withColumn("cycle_days", days)
    by_day = Window.partitionBy("atm_id").orderBy(F.unix_date("date"))
    # A span with the largest sum that ends first ends on a day with a withdrawal, so these days are enough.
    spans = {n: F.sum("amount").over(by_day.rangeBetween(1 - n, 0)) for n in CYCLE_DAYS.values()}
    sums = daily.select("atm_id", "date", *(total.alias(f"within_{n}") for n, total in spans.items()))
    best = {n: F.max(F.struct(F.col(f"within_{n}").alias("amount"), (-F.unix_date("date")).alias("day"))) for n in spans}
    peaks = sums.groupBy("atm_id").agg(*(peak.alias(f"peak_{n}") for n, peak in best.items()))
    of_cycle = lambda field: F.coalesce(*(F.when(F.col("cycle_days") == n, F.col(f"peak_{n}.{field}")) for n in spans))
    amount = F.when(F.col("cycle_days").isNotNull(), F.coalesce(of_cycle("amount"), F.lit(0)))
    return machines.join(peaks, "atm_id", "left").select(
        "atm_id",
        "replenishment_cycle",
        "cash_availability",
        "cycle_days",
        amount.alias("peak_amount"),
        F.when(amount > 0, F.date_from_unix_date((-of_cycle("day")).cast("int"))).alias("peak_end"),
    )


def atm_replenishment_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak demand of every machine on file."""
    maintenance = clean_maintenance(read_table(spark, base_dir, "atm_maintenance"))
    return replenishment_demand(load_valid_transactions(spark, base_dir), maintenance)


REPLENISHMENT_DEMAND_SQL = f"""{CHECKED_TRANSACTIONS_CTE},
machines AS (
    SELECT DISTINCT atm_id, replenishment_cycle, cash_availability,
           CASE replenishment_cycle WHEN 'Daily' THEN 1 WHEN 'Weekly' THEN 7 WHEN 'Bi-Weekly' THEN 14 WHEN 'Monthly' THEN 30 END AS cycle_days
    FROM ({MAINTENANCE_CLEAN_SQL})
),
daily AS (
    SELECT atm_id, CAST(s_ts AS DATE) AS day, sum(CAST(amount AS BIGINT)) AS amount
    FROM checked WHERE problem IS NULL AND type_id = '1' GROUP BY ALL
),
spans AS (
    SELECT m.atm_id, d.day, sum(e.amount) AS amount
    FROM machines m JOIN daily d ON d.atm_id = m.atm_id JOIN daily e ON e.atm_id = m.atm_id AND e.day BETWEEN d.day - m.cycle_days + 1 AND d.day
    GROUP BY ALL
),
peaks AS (SELECT atm_id, max(amount) AS amount FROM spans GROUP BY atm_id)
SELECT m.atm_id, m.replenishment_cycle, m.cash_availability, m.cycle_days,
       CASE WHEN m.cycle_days IS NOT NULL THEN coalesce(CAST(p.amount AS BIGINT), 0) END AS peak_amount,
       (SELECT min(s.day) FROM spans s WHERE s.atm_id = m.atm_id AND s.amount = p.amount AND p.amount > 0) AS peak_end
FROM machines m LEFT JOIN peaks p ON p.atm_id = m.atm_id
"""
