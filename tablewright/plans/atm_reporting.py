"""The one table that cash-machine reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import minute_boundaries
from tablewright.functions.text import digits_text, integer_text, parse_timestamp_text
from tablewright.plans.atm import CHECKED_TRANSACTIONS_CTE, MAINTENANCE_CLEAN_SQL, clean_maintenance, load_valid_transactions
from tablewright.plans.calendar import CALENDAR_SQL, calendar_dimension
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table

_CALENDAR = ["date", "year", "month", "week_of_year", "day_name", "is_holiday"]
_CATEGORIES, _NUMBERS = ["cash_availability", "replenishment_cycle"], ["utilization", "mtbf_hours"]


def reporting_rows(valid: DataFrame, calendar: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Each valid transaction with typed values, its calendar day and its machine's cleaned maintenance figures.

    None is lost or added: days outside the calendar and machines not on file have nulls. Calendar and machine records have
    one row per key, so a busy machine only makes one side of the join large, which Spark broadcasts or splits.
    """
    start, end = parse_timestamp_text("start_time"), parse_timestamp_text("end_time")
    machines = maintenance.select("atm_id", *_CATEGORIES, *(integer_text(c, "int").alias(c) for c in _NUMBERS)).distinct()
    rows = valid.select(
        "transaction_id",
        "cardholder_id",
        "location_id",
        "type_id",
        "atm_id",
        start.alias("start_time"),
        end.alias("end_time"),
        digits_text("amount").alias("amount"),
        minute_boundaries(start, end).cast("bigint").alias("duration_minutes"),
        F.hour(start).cast("tinyint").alias("start_hour"),
        F.to_date(start).alias("date"),
    )
    joined = rows.join(calendar.select(*_CALENDAR), "date", "left").join(machines, "atm_id", "left")
    return joined.select(*rows.columns, *_CALENDAR[1:], *_CATEGORIES, *_NUMBERS)


def atm_reporting_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reporting rows of all feeds, published as the ``atm_reporting`` table (replaced per run)."""
    maintenance = clean_maintenance(read_table(spark, base_dir, "atm_maintenance"))
    rows = reporting_rows(load_valid_transactions(spark, base_dir), calendar_dimension(spark), maintenance)
    return TableStore(spark).replace("atm_reporting", rows)


_INTEGER = "CASE WHEN regexp_full_match({0}, '-?[0-9]+') THEN TRY_CAST({0} AS INTEGER) END AS {0}"
REPORTING_TABLE_SQL = f"""{CHECKED_TRANSACTIONS_CTE},
machines AS (
    SELECT DISTINCT atm_id, cash_availability, replenishment_cycle, {_INTEGER.format("utilization")}, {_INTEGER.format("mtbf_hours")}
    FROM ({MAINTENANCE_CLEAN_SQL})
)
SELECT transaction_id, cardholder_id, location_id, type_id, c.atm_id, s_ts, e_ts, CAST(amount AS BIGINT), duration_minutes, start_hour,
       CAST(s_ts AS DATE), d.year, d.month, d.week_of_year, d.day_name, d.is_holiday,
       cash_availability, replenishment_cycle, utilization, mtbf_hours
FROM checked c LEFT JOIN ({CALENDAR_SQL}) d ON d.date = CAST(s_ts AS DATE) LEFT JOIN machines m ON m.atm_id = c.atm_id
WHERE problem IS NULL
"""
