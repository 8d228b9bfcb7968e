"""Daily global epidemic totals maintained from the case table read as a stream.

Each input row is counted exactly once, including revised rows that arrive
late for an earlier date: the per-date sums live in streaming state (one entry
per date, so state stays small), and every micro-batch appends the updated
dates to an update log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablewright.functions.numeric import percent
from tablewright.plans.epidemic import countries, deaths
from tablewright.sources.store import TableStore
from tablewright.streaming.sources import progress_folder_for, stream_table
from tablewright.streaming.updates import current_values, publish_current, update_log_writer

CASES_SCHEMA = StructType(
    [
        StructField("continent", StringType()),
        StructField("location", StringType()),
        StructField("date", TimestampNTZType()),
        StructField("population", DoubleType()),
        StructField("total_cases", DoubleType()),
        StructField("new_cases", DoubleType()),
        StructField("total_deaths", StringType()),
        StructField("new_deaths", StringType()),
    ]
)

DAILY_SCHEMA = StructType(
    [
        StructField("date", TimestampNTZType()),
        StructField("cases", DoubleType()),
        StructField("deaths", LongType()),
        StructField("_batch_id", LongType()),
    ]
)


def daily_totals(cases_stream: DataFrame) -> DataFrame:
    """Streaming per-date sums of new cases and deaths over countries."""
    return countries(cases_stream).groupBy("date").agg(
        F.sum("new_cases").alias("cases"), F.sum(deaths("new_deaths")).alias("deaths")
    )


def global_daily_stream(cases_stream: DataFrame, log_path: str, checkpoint_path: str, available_now: bool = True):
    """Start maintaining per-date totals in the update log at ``log_path``; returns the query."""
    writer = (
        daily_totals(cases_stream)
        .writeStream.outputMode("update")
        .foreachBatch(update_log_writer(log_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_global_daily(spark: SparkSession, log_path: str) -> DataFrame:
    """Current per-date totals with deaths as a percentage of cases."""
    current = current_values(spark, log_path, ["date"], DAILY_SCHEMA)
    return current.select("date", "cases", "deaths", percent(F.col("deaths"), F.col("cases")).alias("death_pct"))


def epi_stream_global_daily(
    spark: SparkSession, base_dir: str, progress_folder: str | None = None
) -> DataFrame:
    """Stream ``epi_cases`` from ``base_dir`` into daily totals.

    When the stream has caught up, the current totals are published as the
    ``epi_global_daily_totals`` table, which is returned. A call with the
    ``progress_folder`` of an earlier one adds only files that came since.
    """
    run = progress_folder_for(spark, "epi_global_daily", progress_folder)
    source = stream_table(spark, base_dir, "epi_cases", CASES_SCHEMA)
    global_daily_stream(source, f"{run}/log", f"{run}/checkpoint").awaitTermination()
    return publish_current(TableStore(spark), "epi_global_daily_totals", read_global_daily(spark, f"{run}/log"))
