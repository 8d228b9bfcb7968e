"""Profiles of raw tables, kept from run to run, to see what a delivery changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table

TABLES = (
    "atm_feed atm_maintenance epi_cases epi_vaccinations order_headers order_lines territories ship_methods "
    "products businesses reviews reviewers customers employees albums tracks"
).split()
PROFILE = (
    "table_name string, column_name string, row_count bigint, nulls bigint, distinct_values bigint, min_number double, "
    "max_number double, mean_number double, first_time timestamp_ntz, last_time timestamp_ntz"
)


def profile(name: str, table: DataFrame) -> DataFrame:
    """One row per column of ``table``, with counts and, for numbers and times, the range.

    Every value of the table becomes a row that is counted per column and distinct value before it is shuffled, so a value that a
    third of all rows share is no burden. Each column is read by tasks of its own, which hold the distinct values of that column
    alone. Long texts travel as digests.
    """
    kinds = {field.name: field.dataType for field in table.schema}

    def cells(column: str) -> DataFrame:
        value, kind = F.col(f"`{column}`"), kinds[column]
        number = value.cast("double") if isinstance(kind, NumericType) else F.lit(None).cast("double")
        time = value.cast("timestamp_ntz") if isinstance(kind, (TimestampType, TimestampNTZType)) else F.lit(None).cast("timestamp_ntz")
        text = F.when(value.isNotNull(), F.to_json(F.array(value))) if kind.typeName() in ("array", "struct", "map") else value.cast("string")
        key = F.when(F.length(text) > 64, F.sha2(text, 256)).otherwise(text)
        # Equal numbers have equal text but for the two zeros.
        key = F.when(number == 0, F.lit("0")).otherwise(key) if isinstance(kind, NumericType) else key
        return table.select(F.lit(column).alias("column_name"), key.alias("key"), number.alias("number"), time.alias("time"))

    values = reduce(DataFrame.union, map(cells, kinds)).groupBy("column_name", "key", "number", "time").agg(F.count("*").alias("n"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("key").alias("distinct_values"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        (F.sum(F.col("number") * F.col("n")) / F.sum(F.when(F.col("number").isNotNull(), F.col("n")))).alias("mean_number"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    columns = table.sparkSession.createDataFrame([(name, c) for c in kinds], "table_name string, column_name string")
    return columns.join(found, "column_name", "left").fillna(0, ["row_count", "nulls", "distinct_values"]).select(
        "table_name", *found.columns
    )


def raw_table_profile(spark: SparkSession, base_dir: str, tables: tuple[str, ...] = tuple(TABLES)) -> DataFrame:
    """Profile all raw tables and append the result, with the time of the run, to the ``raw_table_profiles`` table.

    Returns this run's profile alone.
    """
    store = TableStore(spark)
    profiles = reduce(DataFrame.unionByName, [profile(name, read_table(spark, base_dir, name)) for name in tables])
    now = spark.range(1).select(F.current_timestamp().cast("timestamp_ntz")).first()[0]
    current = store.staged("profile", profiles)
    name = "raw_table_profiles"
    if not spark.catalog.tableExists(name):
        store.replace(name, spark.createDataFrame([], f"run_time timestamp_ntz, {PROFILE}"))
    store.append(name, current.select(F.lit(now).alias("run_time"), *current.columns))
    return current


RAW_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS nulls, "
    f"count(DISTINCT {column}) AS distinct_values, "
    + (f"CAST(min({column}) AS DOUBLE), CAST(max({column}) AS DOUBLE), avg({column}), " if kind == "number" else "NULL, NULL, NULL, ")
    + (f"min({column}), max({column}) " if kind == "time" else "NULL, NULL ")
    + f"FROM {table}"
    for table, column, kind in [
        ("ship_methods", "ship_method_id", "number"),
        ("ship_methods", "name", "text"),
        ("ship_methods", "ship_base", "number"),
        ("ship_methods", "ship_rate", "number"),
        ("epi_cases", "continent", "text"),
        ("epi_cases", "location", "text"),
        ("epi_cases", "date", "time"),
        ("epi_cases", "population", "number"),
        ("epi_cases", "total_cases", "number"),
        ("epi_cases", "new_cases", "number"),
        ("epi_cases", "total_deaths", "text"),
        ("epi_cases", "new_deaths", "text"),
    ]
)
