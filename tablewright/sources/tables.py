"""Readers for the input tables.

Tables are Parquet datasets named ``<name>.parquet`` under one base folder.
Reading goes through ``spark.read`` so that Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The eight values every regional cash-machine feed carries, in feed order.
FEED_COLUMNS = [
    "transaction_id",
    "start_time",
    "end_time",
    "cardholder_id",
    "location_id",
    "type_id",
    "amount",
    "atm_id",
]

# Stacked feeds: the feed name, then the eight values, all as delivered text.
FEED_SCHEMA = StructType(
    [StructField("feed", StringType())] + [StructField(c, StringType()) for c in FEED_COLUMNS]
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_in_sql(base_dir: str, name: str) -> str:
    """Table ``name`` under ``base_dir`` as SQL text names it; its files are listed on every read."""
    return "parquet.`" + table_path(base_dir, name).replace("`", "``") + "`"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_text_table(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read a Parquet table, binding its first ``len(names)`` columns to ``names`` by position as text.

    For feeds that each name their columns differently (``ATM_ID``,
    ``ATMID``): the position decides, and every value is kept as stored text.
    """
    raw = spark.read.parquet(path)
    if len(raw.columns) < len(names):
        raise ValueError(f"{path} has {len(raw.columns)} columns, {len(names)} expected")
    return raw.select(*[F.col(f"`{src}`").cast("string").alias(dst) for src, dst in zip(raw.columns, names)])


def read_regional_feeds(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """Read separately stored regional feeds, each as the eight feed values in text."""
    return [read_text_table(spark, p, FEED_COLUMNS) for p in paths]


def read_feed(spark: SparkSession, base_dir: str, name: str = "atm_feed") -> DataFrame:
    """Read the stacked regional feeds with an all-text schema, by position.

    The first column names the feed; the next eight are bound to
    :data:`FEED_COLUMNS` by position whatever a feed calls them (feeds disagree,
    e.g. ``ATM_ID`` and ``ATMID``), and every value is kept as text.
    """
    return read_text_table(spark, table_path(base_dir, name), FEED_SCHEMA.names)
