"""How much of the time each cash machine is really in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import percent
from tablewright.functions.text import integer_text, parse_timestamp_text
from tablewright.plans.atm import CHECKED_TRANSACTIONS_CTE, MAINTENANCE_CLEAN_SQL, clean_maintenance, load_valid_transactions
from tablewright.sources.tables import read_table


def measured_utilization(valid: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per machine, the seconds in which a transaction runs and their share of its time, beside the utilization on file.

    In order of start, each transaction adds the time that no earlier one had covered yet. This runs machine by machine
    and day by day, and each day opens with the latest end of the days before, so that a machine with a large share
    of all transactions is spread over as many tasks as it has days.
    """
    times = valid.filter("atm_id is not null").select(
        "atm_id", *(F.unix_seconds(parse_timestamp_text(c).cast("timestamp")).alias(n) for c, n in (("start_time", "start"), ("end_time", "end")))
    )
    # Transactions that start and end together are one.
    times = times.groupBy("atm_id", "start", "end").agg(F.count("*").alias("n")).withColumn("day", F.expr("start div 86400"))
    days = times.groupBy("atm_id", "day").agg(F.max("end").alias("end"))
    before = Window.partitionBy("atm_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opened = days.select("atm_id", "day", F.lit(None).cast("long").alias("start"), F.max("end").over(before).alias("end"), F.lit(0).cast("long").alias("n"))
    # The opening has no start, so it comes first.
    earlier = Window.partitionBy("atm_id", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.max("end").over(earlier))
    added = times.unionByName(opened).select("atm_id", "start", "end", "n", F.greatest(F.col("end") - covered, F.lit(0)).alias("added"))
    usage = added.filter("start is not null").groupBy("atm_id").agg(
        F.sum("n").alias("transactions"), F.min("start").alias("first"), F.max("end").alias("last"), F.sum("added").alias("busy_seconds")
    )
    on_file = maintenance.select("atm_id", integer_text("utilization", "int").alias("utilization")).distinct()
    moment = lambda seconds: F.timestamp_seconds(seconds).cast("timestamp_ntz")
    return usage.join(on_file, "atm_id", "left").select(
        "atm_id",
        "transactions",
        moment("first").alias("first_start"),
        moment("last").alias("last_end"),
        "busy_seconds",
        percent(F.col("busy_seconds"), F.col("last") - F.col("first")).alias("measured_pct"),
        "utilization",
    )


def atm_measured_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measured use of every machine with a valid transaction."""
    return measured_utilization(load_valid_transactions(spark, base_dir), clean_maintenance(read_table(spark, base_dir, "atm_maintenance")))


MEASURED_UTILIZATION_SQL = f"""{CHECKED_TRANSACTIONS_CTE},
runs AS (SELECT atm_id, s_ts, e_ts FROM checked WHERE problem IS NULL AND atm_id IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN s_ts <= max(e_ts) OVER (PARTITION BY atm_id ORDER BY s_ts, e_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
    FROM runs
),
spells AS (SELECT *, sum(opens) OVER (PARTITION BY atm_id ORDER BY s_ts, e_ts ROWS UNBOUNDED PRECEDING) AS spell FROM marked),
spans AS (SELECT atm_id, count(*) AS n, min(s_ts) AS s, max(e_ts) AS e FROM spells GROUP BY atm_id, spell),
usage AS (
    SELECT atm_id, CAST(sum(n) AS BIGINT) AS transactions, min(s) AS first_start, max(e) AS last_end,
           CAST(sum(date_diff('second', s, e)) AS BIGINT) AS busy_seconds
    FROM spans GROUP BY atm_id
)
SELECT u.*, busy_seconds / nullif(date_diff('second', first_start, last_end), 0) * 100 AS measured_pct, m.utilization
FROM usage u LEFT JOIN (
    SELECT DISTINCT atm_id, CASE WHEN regexp_full_match(utilization, '-?[0-9]+') THEN TRY_CAST(utilization AS INTEGER) END AS utilization
    FROM ({MAINTENANCE_CLEAN_SQL})
) m USING (atm_id)
"""
