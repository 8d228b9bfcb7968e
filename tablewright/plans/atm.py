"""Cash-machine transactions: consolidate feeds, derive durations, validate, report.

Five regional feeds deliver the same eight text values per transaction. The
pipeline is:

1. **consolidate** - stack the feeds by position and keep one copy of each row
   identical in all eight values (one shuffle, after a per-task partial
   de-duplication);
2. **durations** - add minutes, hours and starting hour (a projection);
3. **validate** - name the first problem of each row, splitting valid
   transactions from a quarantine (a projection);
4. reports over the valid transactions - daily, weekly, hourly, per machine,
   per cardholder, per location - each a single aggregation whose partial
   aggregates collapse hot keys (one machine carries a tenth of all rows)
   before the shuffle.

Machine maintenance records are cleaned separately by replacing the ``N/A``
sentinel with per-column fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import minute_boundaries
from tablewright.functions.numeric import round_half_away
from tablewright.functions.text import DIGITS_PATTERN, digits_text, integer_text, parse_timestamp_text
from tablewright.operators.aggregates import frequency_ranks
from tablewright.operators.impute import (
    fill_sentinel,
    integer_mean_fill,
    mode_fill,
    one_place_mean_fill,
)
from tablewright.operators.relational import distinct_rows
from tablewright.plans.calendar import CALENDAR_SQL, calendar_dimension
from tablewright.sources.store import TableStore
from tablewright.sources.tables import FEED_COLUMNS, read_feed, read_table

TRANSACTION_TYPES = ("1", "2", "3", "4")  # the known transaction type codes
WITHDRAWAL_TYPE = "1"
PROBLEMS = ("bad_start", "bad_end", "negative_duration", "bad_amount", "bad_type")

# --------------------------------------------------------------------- consolidate


def consolidate_feeds(*feeds: DataFrame) -> DataFrame:
    """One row per distinct combination of the eight feed values, compared as stored text.

    Feeds are bound by position; any extra leading ``feed`` column is dropped
    first, so a row sent by two feeds, or twice by one, appears once. Rows that
    share a transaction id but differ elsewhere are all kept.
    """
    texts = []
    for f in feeds:
        cols = f.columns[1:] if f.columns[0] == "feed" and len(f.columns) == 9 else f.columns
        texts.append(f.select(*[F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(cols, FEED_COLUMNS)]))
    return distinct_rows(*texts)


def atm_transactions_consolidate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consolidated transactions, published as the ``atm_transactions`` table (replaced per run)."""
    consolidated = consolidate_feeds(read_feed(spark, base_dir))
    return TableStore(spark).replace("atm_transactions", consolidated)


CONSOLIDATED_SQL = """
SELECT DISTINCT transaction_id, start_time, end_time, cardholder_id, location_id, type_id, amount, atm_id
FROM atm_feed
"""

# ----------------------------------------------------------------------- durations


def add_durations(tx: DataFrame) -> DataFrame:
    """Add duration_minutes (minute boundaries crossed), duration_hours and start_hour.

    Times are strict 'YYYY-MM-DD HH:MM:SS' text; anything else reads as NULL and
    gives NULL in the columns derived from it. Hours are minutes / 60 rounded
    half away from zero to two places.
    """
    start = parse_timestamp_text("start_time")
    end = parse_timestamp_text("end_time")
    minutes = minute_boundaries(start, end)
    return tx.select(
        *FEED_COLUMNS,
        minutes.alias("duration_minutes"),
        round_half_away(minutes.cast("decimal(20,0)") / F.lit(60), 2).cast("double").alias("duration_hours"),
        F.hour(start).cast("tinyint").alias("start_hour"),
    )


def atm_transaction_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consolidated transactions with durations, published as ``atm_transactions_timed``."""
    timed = add_durations(consolidate_feeds(read_feed(spark, base_dir)))
    return TableStore(spark).replace("atm_transactions_timed", timed)


CHECKED_TRANSACTIONS_CTE = f"""
WITH tx AS ({CONSOLIDATED_SQL}),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END AS s_ts,
        CASE WHEN regexp_full_match(end_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') END AS e_ts
    FROM tx
),
timed AS (
    SELECT *,
        TRY_CAST((epoch(date_trunc('minute', e_ts)) - epoch(date_trunc('minute', s_ts))) // 60 AS INTEGER) AS duration_minutes,
        CAST(hour(s_ts) AS TINYINT) AS start_hour
    FROM parsed
),
checked AS (
    SELECT *,
        CASE WHEN s_ts IS NULL THEN 'bad_start'
             WHEN e_ts IS NULL THEN 'bad_end'
             WHEN e_ts < s_ts THEN 'negative_duration'
             WHEN amount IS NULL OR NOT regexp_full_match(amount, '[0-9]+') THEN 'bad_amount'
             WHEN type_id IS NULL OR type_id NOT IN ('1', '2', '3', '4') THEN 'bad_type'
        END AS problem
    FROM timed
),
valid AS (
    SELECT *, CAST(amount AS BIGINT) AS amount_value FROM checked WHERE problem IS NULL
)"""

DURATIONS_SQL = f"""{CHECKED_TRANSACTIONS_CTE}
SELECT transaction_id, start_time, end_time, cardholder_id, location_id, type_id, amount, atm_id,
       duration_minutes, round(duration_minutes / 60.0, 2) AS duration_hours, start_hour
FROM timed
"""

# ---------------------------------------------------------------------- validation


def validate_transactions(tx: DataFrame) -> DataFrame:
    """The eight columns plus ``problem``: the first failing check, or NULL.

    Checks in order: bad_start (start not a valid time), bad_end (end NULL,
    empty or invalid), negative_duration (end before start), bad_amount (not
    one or more ASCII digits, so padded text and ``N/A`` fail), bad_type (not
    a known type code).
    """
    start = parse_timestamp_text("start_time")
    end = parse_timestamp_text("end_time")
    amount_ok = F.col("amount").rlike(DIGITS_PATTERN)
    problem = (
        F.when(start.isNull(), PROBLEMS[0])
        .when(end.isNull(), PROBLEMS[1])
        .when(end < start, PROBLEMS[2])
        .when(F.col("amount").isNull() | ~amount_ok, PROBLEMS[3])
        .when(F.col("type_id").isNull() | ~F.col("type_id").isin(*TRANSACTION_TYPES), PROBLEMS[4])
    )
    return tx.select(*FEED_COLUMNS, problem.alias("problem"))


def valid_transactions(tx: DataFrame) -> DataFrame:
    """Consolidated rows that pass every check, with typed helpers.

    Adds start_ts and end_ts (timestamps), amount_value (bigint),
    duration_minutes and start_hour.
    """
    start = parse_timestamp_text("start_time")
    end = parse_timestamp_text("end_time")
    # The same rows as problem IS NULL: ``end >= start`` is NULL, so false, when
    # either time is unreadable, which covers bad_start, bad_end and
    # negative_duration in one comparison.
    passes = (
        (end >= start)
        & F.col("amount").rlike(DIGITS_PATTERN)
        & F.col("type_id").isin(*TRANSACTION_TYPES)
    )
    return tx.where(passes).select(
        *FEED_COLUMNS,
        start.alias("start_ts"),
        end.alias("end_ts"),
        digits_text("amount").alias("amount_value"),
        minute_boundaries(start, end).alias("duration_minutes"),
        F.hour(start).cast("tinyint").alias("start_hour"),
    )


def load_valid_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid transactions straight from the feeds (consolidation shuffle included)."""
    return valid_transactions(consolidate_feeds(read_feed(spark, base_dir)))


def published_valid_transactions(spark: SparkSession, table: str = "atm_transactions_valid") -> DataFrame:
    """Valid transactions from the table :func:`atm_feed_validation` published.

    The published rows are already distinct and valid, so this adds only the
    typed columns (a projection, no shuffle). Use it to run several reports
    after one validation run instead of consolidating the feeds per report.
    """
    return valid_transactions(spark.table(table))


def atm_feed_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate consolidated transactions; publish valid rows and the quarantine.

    The checked rows are written once, split by outcome, and published as two
    tables: ``atm_transactions_valid`` (the eight columns) and
    ``atm_transactions_quarantine`` (with the problem). Returns every checked
    row with its problem, read back from the two tables.
    """
    checked = validate_transactions(consolidate_feeds(read_feed(spark, base_dir)))
    outcome = F.when(F.col("problem").isNull(), "valid").otherwise("quarantine")
    tables = TableStore(spark).replace_split(
        checked.withColumn("outcome", outcome),
        "outcome",
        {
            "valid": ("atm_transactions_valid", FEED_COLUMNS),
            "quarantine": ("atm_transactions_quarantine", FEED_COLUMNS + ["problem"]),
        },
    )
    valid = tables["atm_transactions_valid"].withColumn("problem", F.lit(None).cast("string"))
    return valid.unionByName(tables["atm_transactions_quarantine"])


VALIDATION_SQL = f"""{CHECKED_TRANSACTIONS_CTE}
SELECT transaction_id, start_time, end_time, cardholder_id, location_id, type_id, amount, atm_id, problem
FROM checked
"""

# ------------------------------------------------------------------------- preview


def feed_preview(feed: DataFrame, name: str = "Ridgeway", n: int = 1000) -> DataFrame:
    """Up to ``n`` rows of feed ``name`` (exact match), as stored, in no particular order."""
    return feed.where(F.col("feed") == name).select(*FEED_COLUMNS).limit(n)


def atm_feed_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_preview(read_feed(spark, base_dir))


# ------------------------------------------------------------------- maintenance

MAINTENANCE_INTEGER_COLUMNS = (
    "mtbf_hours",
    "mttr_hours",
    "service_response_minutes",
    "utilization",
    "dwell_seconds",
)
MAINTENANCE_DECIMAL_COLUMNS = ("success_rate_pct", "error_rate_pct")
MAINTENANCE_CATEGORY_COLUMNS = ("cash_availability", "replenishment_cycle")


def clean_maintenance(maintenance: DataFrame, sentinel: str = "N/A") -> DataFrame:
    """Replace ``sentinel`` in the nine value columns; same rows, one for one.

    Integer columns get the truncated mean, rate columns the one-place mean of
    whole-rounded values, category columns the most frequent value. All nine
    fills come from one aggregate over the uncleaned input, evaluated once.
    """
    rules = {c: integer_mean_fill for c in MAINTENANCE_INTEGER_COLUMNS}
    rules.update({c: one_place_mean_fill for c in MAINTENANCE_DECIMAL_COLUMNS})
    rules.update({c: mode_fill for c in MAINTENANCE_CATEGORY_COLUMNS})
    return fill_sentinel(maintenance, rules, sentinel)


def atm_maintenance_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned maintenance records, published as ``atm_maintenance_clean``."""
    cleaned = clean_maintenance(read_table(spark, base_dir, "atm_maintenance"))
    return TableStore(spark).replace("atm_maintenance_clean", cleaned)


def _int_fill_sql(c: str) -> str:
    v = f"CASE WHEN {c} <> 'N/A' AND regexp_full_match({c}, '-?[0-9]+') THEN CAST({c} AS BIGINT) END"
    return f"CAST(CASE WHEN count({v}) > 0 THEN CAST(trunc(sum({v}) / count({v})) AS BIGINT) END AS VARCHAR) AS {c}"


def _dec_fill_sql(c: str) -> str:
    v = (
        f"CASE WHEN {c} <> 'N/A' AND regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN round(CAST({c} AS DECIMAL(38,12)), 0) END"
    )
    s, n = f"CAST(sum({v}) AS BIGINT)", f"count({v})"
    tenths = f"sign({s}) * ((20 * abs({s}) + {n}) // (2 * {n}))"
    return f"CASE WHEN {n} > 0 THEN CAST(CAST(CAST({tenths} AS DECIMAL(38,0)) / 10 AS DECIMAL(38,6)) AS VARCHAR) END AS {c}"


def _mode_fill_sql(c: str) -> str:
    return f"(SELECT {c} FROM atm_maintenance WHERE {c} <> 'N/A' GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"


_MAINTENANCE_COLUMNS = (
    ("atm_id", "location_id")
    + MAINTENANCE_INTEGER_COLUMNS
    + MAINTENANCE_DECIMAL_COLUMNS
    + MAINTENANCE_CATEGORY_COLUMNS
)

MAINTENANCE_CLEAN_SQL = (
    "WITH fills AS (SELECT "
    + ", ".join(
        [_int_fill_sql(c) for c in MAINTENANCE_INTEGER_COLUMNS]
        + [_dec_fill_sql(c) for c in MAINTENANCE_DECIMAL_COLUMNS]
        + [_mode_fill_sql(c) for c in MAINTENANCE_CATEGORY_COLUMNS]
    )
    + " FROM atm_maintenance)\nSELECT m.atm_id, m.location_id, "
    + ", ".join(
        f"CASE WHEN m.{c} = 'N/A' THEN f.{c} ELSE m.{c} END AS {c}"
        for c in _MAINTENANCE_COLUMNS[2:]
    )
    + "\nFROM atm_maintenance m CROSS JOIN fills f"
)


def maintenance_value_ranks(maintenance: DataFrame, column: str = "cash_availability") -> DataFrame:
    """Values of a category column with occurrences and dense frequency rank (ties shown)."""
    return frequency_ranks(maintenance, column, exclude=["N/A"])


def atm_maintenance_value_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return maintenance_value_ranks(read_table(spark, base_dir, "atm_maintenance"))


MAINTENANCE_VALUE_RANKS_SQL = """
SELECT cash_availability AS value, count(*) AS occurrences,
       CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS frequency_rank
FROM atm_maintenance
WHERE cash_availability IS NOT NULL AND cash_availability <> 'N/A'
GROUP BY cash_availability
"""

# ------------------------------------------------------------------------ reports


def daily_activity(valid: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar day: transactions, total amount and mean duration, with day name and holiday flag.

    Transactions are summed per start date first (one row per day leaves the
    aggregation), then attached to every calendar day; days without
    transactions show 0 transactions and NULL amount and duration.
    """
    per_day = valid.groupBy(F.col("start_ts").cast("date").alias("date")).agg(
        F.count("*").alias("transactions"),
        F.sum("amount_value").alias("total_amount"),
        F.avg("duration_minutes").alias("mean_duration_minutes"),
    )
    days = calendar.select("date", "day_name", "is_holiday")
    return days.join(per_day, "date", "left").select(
        "date",
        "day_name",
        "is_holiday",
        F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        "total_amount",
        "mean_duration_minutes",
    )


def atm_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_activity(load_valid_transactions(spark, base_dir), calendar_dimension(spark))


DAILY_ACTIVITY_SQL = f"""{CHECKED_TRANSACTIONS_CTE},
cal AS ({CALENDAR_SQL}),
per_day AS (
    SELECT CAST(s_ts AS DATE) AS date, count(*) AS transactions, CAST(sum(amount_value) AS BIGINT) AS total_amount,
           avg(duration_minutes) AS mean_duration_minutes
    FROM valid GROUP BY 1
)
SELECT c.date, c.day_name, c.is_holiday, coalesce(p.transactions, 0) AS transactions,
       p.total_amount, p.mean_duration_minutes
FROM cal c LEFT JOIN per_day p ON c.date = p.date
"""


def weekly_activity(valid: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (year, Sunday-start week) of the calendar: days, holidays, transactions, amount."""
    per_day = valid.groupBy(F.col("start_ts").cast("date").alias("date")).agg(
        F.count("*").alias("transactions"), F.sum("amount_value").alias("total_amount")
    )
    days = calendar.select("date", "year", "week_of_year", "is_holiday")
    return days.join(per_day, "date", "left").groupBy("year", "week_of_year").agg(
        F.count("*").alias("days"),
        F.sum(F.col("is_holiday").cast("bigint")).alias("holidays"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.sum("total_amount").alias("total_amount"),
    )


def atm_weekly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_activity(load_valid_transactions(spark, base_dir), calendar_dimension(spark))


WEEKLY_ACTIVITY_SQL = f"""{CHECKED_TRANSACTIONS_CTE},
cal AS ({CALENDAR_SQL}),
per_day AS (
    SELECT CAST(s_ts AS DATE) AS date, count(*) AS transactions, sum(amount_value) AS total_amount
    FROM valid GROUP BY 1
)
SELECT c.year, c.week_of_year, count(*) AS days, CAST(sum(c.is_holiday) AS BIGINT) AS holidays,
       CAST(coalesce(sum(p.transactions), 0) AS BIGINT) AS transactions, CAST(sum(p.total_amount) AS BIGINT) AS total_amount
FROM cal c LEFT JOIN per_day p ON c.date = p.date
GROUP BY c.year, c.week_of_year
"""


def hourly_profile(valid: DataFrame) -> DataFrame:
    """Transactions, total and mean amount per (start hour, transaction type)."""
    return valid.groupBy("start_hour", "type_id").agg(
        F.count("*").alias("transactions"), F.sum("amount_value").alias("total_amount")
    ).withColumn("mean_amount", F.col("total_amount") / F.col("transactions"))


def atm_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_profile(load_valid_transactions(spark, base_dir))


HOURLY_PROFILE_SQL = f"""{CHECKED_TRANSACTIONS_CTE}
SELECT start_hour, type_id, count(*) AS transactions, CAST(sum(amount_value) AS BIGINT) AS total_amount,
       sum(amount_value) / count(*) AS mean_amount
FROM valid GROUP BY start_hour, type_id
"""


def machine_usage(valid: DataFrame, cleaned_maintenance: DataFrame) -> DataFrame:
    """Per machine: transactions, total amount, distinct cardholders, utilization and MTBF.

    The distinct count is planned as an aggregate on (machine, cardholder)
    followed by one on machine, so the machine carrying a tenth of all rows is
    spread over many tasks in the first step. Maintenance rows (identical per
    machine) are kept once and joined to the one-row-per-machine summary.
    """
    usage = valid.groupBy("atm_id").agg(
        F.count("*").alias("transactions"),
        F.sum("amount_value").alias("total_amount"),
        F.count_distinct("cardholder_id").alias("cardholders"),
    )
    maint = cleaned_maintenance.select(
        "atm_id",
        integer_text("utilization", "int").alias("utilization"),
        integer_text("mtbf_hours", "int").alias("mtbf_hours"),
    ).distinct()
    return usage.join(maint, "atm_id", "left")


def atm_machine_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return machine_usage(
        load_valid_transactions(spark, base_dir),
        clean_maintenance(read_table(spark, base_dir, "atm_maintenance")),
    )


MACHINE_USAGE_SQL = f"""{CHECKED_TRANSACTIONS_CTE},
usage AS (
    SELECT atm_id, count(*) AS transactions, CAST(sum(amount_value) AS BIGINT) AS total_amount,
           count(DISTINCT cardholder_id) AS cardholders
    FROM valid GROUP BY atm_id
),
maint AS (
    SELECT DISTINCT atm_id,
        CASE WHEN regexp_full_match(utilization, '-?[0-9]+') THEN TRY_CAST(utilization AS INTEGER) END AS utilization,
        CASE WHEN regexp_full_match(mtbf_hours, '-?[0-9]+') THEN TRY_CAST(mtbf_hours AS INTEGER) END AS mtbf_hours
    FROM ({MAINTENANCE_CLEAN_SQL})
)
SELECT u.atm_id, u.transactions, u.total_amount, u.cardholders, m.utilization, m.mtbf_hours
FROM usage u LEFT JOIN maint m ON u.atm_id = m.atm_id
"""


def cardholder_activity(valid: DataFrame) -> DataFrame:
    """Per cardholder id (as stored): transactions, amount withdrawn, first and last start."""
    withdrawn = F.when(F.col("type_id") == WITHDRAWAL_TYPE, F.col("amount_value"))
    return valid.groupBy("cardholder_id").agg(
        F.count("*").alias("transactions"),
        F.coalesce(F.sum(withdrawn), F.lit(0)).cast("bigint").alias("withdrawn"),
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"),
    )


def atm_cardholder_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return cardholder_activity(load_valid_transactions(spark, base_dir))


CARDHOLDER_ACTIVITY_SQL = f"""{CHECKED_TRANSACTIONS_CTE}
SELECT cardholder_id, count(*) AS transactions,
       CAST(coalesce(sum(amount_value) FILTER (WHERE type_id = '1'), 0) AS BIGINT) AS withdrawn,
       min(s_ts) AS first_start, max(s_ts) AS last_start
FROM valid GROUP BY cardholder_id
"""


def location_type_mix(valid: DataFrame) -> DataFrame:
    """Per (location, type): transactions and their share of the location's transactions.

    The share's denominator is a window over the grouped counts (at most one
    row per type per location), not over the raw rows.
    """
    counts = valid.groupBy("location_id", "type_id").agg(F.count("*").alias("transactions"))
    total = F.sum("transactions").over(Window.partitionBy("location_id"))
    return counts.withColumn("share", F.col("transactions") / total)


def atm_location_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return location_type_mix(load_valid_transactions(spark, base_dir))


LOCATION_TYPE_MIX_SQL = f"""{CHECKED_TRANSACTIONS_CTE}
SELECT location_id, type_id, count(*) AS transactions,
       count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS share
FROM valid GROUP BY location_id, type_id
"""


def distinct_cardholders_approx(valid: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per machine: HyperLogLog estimate of distinct cardholders and the exact row count.

    Uses DataSketches HLL sketches: a sketch stays a short list while a
    machine has few cardholders and is bounded by ``2^lg_config_k`` registers
    however hot the machine is, so partial aggregation per task is cheap.
    ``lg_config_k`` = 14 gives about 0.8% relative error. Sketches skip empty
    text, so every id gets a prefix: an empty id counts as one cardholder.
    """
    cardholder = F.concat(F.lit("#"), "cardholder_id")
    return valid.groupBy("atm_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(cardholder, lg_config_k)).alias("cardholders_estimate"),
        F.count("*").alias("transactions"),
    )


def atm_distinct_cardholders_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_cardholders_approx(load_valid_transactions(spark, base_dir))


def amount_quantiles_approx(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per transaction type: approximate median and 90th percentile amount, exact count.

    Uses Spark's mergeable quantile summaries; rank error is at most
    ``1 / accuracy`` of the type's row count.
    """
    q = F.percentile_approx("amount_value", [0.5, 0.9], accuracy)
    return valid.groupBy("type_id").agg(q.alias("_q"), F.count("*").alias("transactions")).select(
        "type_id",
        F.col("_q")[0].cast("bigint").alias("p50_amount"),
        F.col("_q")[1].cast("bigint").alias("p90_amount"),
        "transactions",
    )


def atm_amount_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return amount_quantiles_approx(load_valid_transactions(spark, base_dir))


# Exact counterparts of the two approximate reports, for checking their error bounds.
EXACT_CARDHOLDERS_SQL = f"""{CHECKED_TRANSACTIONS_CTE}
SELECT atm_id, count(DISTINCT cardholder_id) AS cardholders, count(*) AS transactions FROM valid GROUP BY atm_id
"""
VALID_AMOUNTS_SQL = f"""{CHECKED_TRANSACTIONS_CTE}
SELECT type_id, amount_value FROM valid
"""


def problem_summary(checked: DataFrame) -> DataFrame:
    """Quarantined rows per (machine, problem), to see which machines deliver broken records."""
    return checked.where(F.col("problem").isNotNull()).groupBy("atm_id", "problem").agg(
        F.count("*").alias("rows")
    )


def atm_problem_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return problem_summary(validate_transactions(consolidate_feeds(read_feed(spark, base_dir))))


PROBLEM_SUMMARY_SQL = f"""{CHECKED_TRANSACTIONS_CTE}
SELECT atm_id, problem, count(*) AS rows FROM checked WHERE problem IS NOT NULL GROUP BY atm_id, problem
"""


def all_reports(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Every cash-machine report from one consolidation and validation of the feeds.

    The valid transactions are checkpointed once to the shared checkpoint
    folder (so the distinct over all feed rows runs once, and a lost executor
    recomputes nothing upstream of it); each report is then one aggregation
    over them.
    """
    TableStore(spark)  # makes sure checkpoints have a folder
    valid = load_valid_transactions(spark, base_dir).checkpoint()
    calendar = calendar_dimension(spark)
    maintenance = clean_maintenance(read_table(spark, base_dir, "atm_maintenance"))
    return {
        "daily_activity": daily_activity(valid, calendar),
        "weekly_activity": weekly_activity(valid, calendar),
        "hourly_profile": hourly_profile(valid),
        "machine_usage": machine_usage(valid, maintenance),
        "cardholder_activity": cardholder_activity(valid),
        "location_type_mix": location_type_mix(valid),
        "distinct_cardholders_approx": distinct_cardholders_approx(valid),
        "amount_quantiles_approx": amount_quantiles_approx(valid),
    }
