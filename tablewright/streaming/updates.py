"""An exactly-once update log for streaming aggregates.

A streaming aggregate in ``update`` mode emits, per micro-batch, the new value
of every key the batch touched. :func:`update_log_writer` appends those rows
with the batch id; if a batch is replayed after a failure, Spark restores the
state of the previous batch, so the replay writes identical rows under the same
id. :func:`current_values` reads the log back as the value with the highest
batch id per key, which makes duplicates from replays harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ID = "_batch_id"


def update_log_writer(log_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log_path)

    return write


def publish_current(store, name: str, current: DataFrame) -> DataFrame:
    """Compact an update log: publish its current values as a new version of table ``name``."""
    return store.replace(name, current)


def current_values(spark: SparkSession, log_path: str, keys: list[str], schema=None) -> DataFrame:
    """The latest value of every key in the update log at ``log_path``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.parquet(log_path)
    values = [c for c in log.columns if c not in keys and c != BATCH_ID]
    latest = log.groupBy(*keys).agg(F.max(F.struct(BATCH_ID, *values)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
