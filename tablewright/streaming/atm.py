"""Cash-machine feeds read as a stream.

* :func:`consolidate_stream` appends each distinct eight-value row once to a
  transactions table, whatever the batching or arrival order.
* :func:`hourly_counts_stream` also maintains transaction counts and amounts
  per machine and hour; rows arriving late still update their own hour.

A copy may arrive at any time, so what was seen must never be forgotten. The
table itself remembers it: copies share their start time, so the table is split
by start month, and a micro-batch is compared only with the months that it
touches. No streaming state is kept. Each row bears the micro-batch that brought
it, so a micro-batch replayed after a failure adds only what is missing and still
knows all the rows that it added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tablewright.plans.atm import CHECKED_TRANSACTIONS_CTE, valid_transactions
from tablewright.sources.store import TableStore, publish_view
from tablewright.sources.tables import FEED_COLUMNS, FEED_SCHEMA
from tablewright.streaming.sources import progress_folder_for, stream_table
from tablewright.streaming.updates import BATCH_ID, publish_current, update_log_writer

MONTH = "start_month"
OTHER_MONTH = "other"
TRANSACTIONS_SCHEMA = StructType(
    [
        *[StructField(c, StringType()) for c in FEED_COLUMNS],
        StructField(BATCH_ID, LongType()),
        StructField(MONTH, StringType()),
    ]
)

HOURLY_KEYS = ["atm_id", "window_start", "window_end"]
HOURLY_SCHEMA = StructType(
    [
        StructField("atm_id", StringType()),
        StructField("window_start", TimestampNTZType()),
        StructField("window_end", TimestampNTZType()),
        StructField("transactions", LongType()),
        StructField("total_amount", LongType()),
        StructField(BATCH_ID, LongType()),
    ]
)


def _start_month() -> Column:
    """Month of the start text, or one common value for text that names no month of this century."""
    start = F.col("start_time")
    return F.when(start.rlike("^20[0-9]{2}-(0[1-9]|1[0-2])-"), F.substring(start, 1, 7)).otherwise(OTHER_MONTH)


def create_transactions(spark: SparkSession, table_path: str) -> None:
    """Make the table at ``table_path`` readable before its first rows arrive; an existing one stays."""
    empty = spark.createDataFrame([], StructType(TRANSACTIONS_SCHEMA.fields[:-1]))
    empty.write.mode("ignore").parquet(f"{table_path}/{MONTH}={OTHER_MONTH}")


def read_transactions(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed transactions: the eight feed values, the micro-batch that brought them, and the start month."""
    return spark.read.schema(TRANSACTIONS_SCHEMA).parquet(table_path)


def append_new_rows(batch: DataFrame, table_path: str, batch_id: int) -> list[str]:
    """Append the feed rows of ``batch`` that the table lacks (NULL matches NULL).

    Returns the start months that the batch touches.
    """
    spark = batch.sparkSession
    # At most 1,201 values, however many rows there are.
    months = [row[0] for row in batch.select(_start_month()).distinct().collect()]
    known = read_transactions(spark, table_path).where(F.col(MONTH).isin(months))
    known = known.select(*FEED_COLUMNS, F.lit(True).alias("known"))
    # One aggregate both removes copies within the batch and finds the rows that the table has.
    rows = batch.select(*FEED_COLUMNS, F.lit(False).alias("known")).unionByName(known)
    new = rows.groupBy(*FEED_COLUMNS).agg(F.max("known").alias("known")).where(~F.col("known")).drop("known")
    new = new.withColumns({BATCH_ID: F.lit(batch_id).cast("bigint"), MONTH: _start_month()})
    new.hint("rebalance", F.col(MONTH)).write.mode("append").partitionBy(MONTH).parquet(table_path)
    return months


def hourly_additions(batch: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Append the new rows of ``batch`` and count, per hour, all that micro-batch ``batch_id`` has appended.

    Rows that an interrupted attempt at the same micro-batch left in the table count too.
    """
    months = append_new_rows(batch, table_path, batch_id)
    added = F.col(MONTH).isin(months) & (F.col(BATCH_ID) == batch_id)
    return hourly_counts(read_transactions(batch.sparkSession, table_path).where(added))


def consolidate_stream(
    feed_stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
):
    """Start appending distinct feed rows to the Parquet table at ``table_path``.

    Returns the started query. With ``available_now`` the query processes what
    is there and stops; otherwise it keeps running. Restarting with the same
    checkpoint resumes without repeating rows. One query at a time may write a table.
    """
    create_transactions(feed_stream.sparkSession, table_path)

    def append(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(batch, table_path, batch_id)

    writer = feed_stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_counts(transactions: DataFrame) -> DataFrame:
    """Valid transactions per (machine, start hour), from distinct feed rows."""
    hours = valid_transactions(transactions).groupBy("atm_id", F.window("start_ts", "1 hour").alias("w")).agg(
        F.count("*").alias("transactions"), F.sum("amount_value").alias("total_amount")
    )
    return hours.select(
        "atm_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "transactions",
        "total_amount",
    )


def hourly_counts_stream(
    feed_stream: DataFrame, table_path: str, log_path: str, checkpoint_path: str, available_now: bool = True
):
    """Start maintaining hourly counts in the update log at ``log_path``; returns the query.

    Each micro-batch first joins the transactions table at ``table_path``. The rows that are new
    there are counted per hour, and the log takes these additions, never a recount of older rows.
    """
    create_transactions(feed_stream.sparkSession, table_path)
    log = update_log_writer(log_path)

    def count(batch: DataFrame, batch_id: int) -> None:
        log(hourly_additions(batch, table_path, batch_id), batch_id)

    writer = feed_stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Current hourly counts per (atm_id, window_start): the sum of what each micro-batch added.

    A replayed micro-batch logs the same rows again under its id, so these count once.
    """
    added = spark.read.schema(HOURLY_SCHEMA).parquet(log_path).distinct()
    return added.groupBy(*HOURLY_KEYS).agg(
        F.sum("transactions").alias("transactions"), F.sum("total_amount").alias("total_amount")
    )


def atm_feed_stream_consolidate(
    spark: SparkSession, base_dir: str, progress_folder: str | None = None
) -> DataFrame:
    """Stream ``atm_feed`` from ``base_dir`` into the stored view ``atm_transactions_streamed``.

    A call with the ``progress_folder`` of an earlier one reads only files that came since.
    Without it, the job starts from the beginning with an empty table.
    """
    run = progress_folder_for(spark, "atm_transactions", progress_folder)
    source = stream_table(spark, base_dir, "atm_feed", FEED_SCHEMA)
    consolidate_stream(source, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    table = f"parquet.`{run}/table`"
    return publish_view(
        spark, "atm_transactions_streamed", f"SELECT {', '.join(FEED_COLUMNS)} FROM {table}", stored=True
    )


def atm_stream_hourly_counts(
    spark: SparkSession, base_dir: str, progress_folder: str | None = None
) -> DataFrame:
    """Stream ``atm_feed`` from ``base_dir`` into hourly counts.

    When the stream has caught up, the current counts are published as the
    ``atm_hourly_counts`` table, which is returned. ``progress_folder`` resumes
    an earlier call, as in :func:`atm_feed_stream_consolidate`.
    """
    run = progress_folder_for(spark, "atm_hourly_counts", progress_folder)
    source = stream_table(spark, base_dir, "atm_feed", FEED_SCHEMA)
    hourly_counts_stream(source, f"{run}/table", f"{run}/log", f"{run}/checkpoint").awaitTermination()
    return publish_current(TableStore(spark), "atm_hourly_counts", read_hourly_counts(spark, f"{run}/log"))


HOURLY_COUNTS_SQL = CHECKED_TRANSACTIONS_CTE + """
SELECT atm_id, time_bucket(INTERVAL 1 HOUR, s_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, s_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS transactions, CAST(sum(amount_value) AS BIGINT) AS total_amount
FROM valid GROUP BY 1, 2, 3
"""
