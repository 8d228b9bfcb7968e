"""Aggregates that need more than one built-in call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def frequency_ranks(df: DataFrame, column: str, exclude: list[str] | None = None) -> DataFrame:
    """Distinct values of ``column`` with their row counts and dense frequency rank.

    NULL and values in ``exclude`` are left out. Rank 1 holds the mode (or tied
    modes); tied values share a rank and the next rank follows without a gap.
    The rank is computed over the grouped counts, never the raw rows, so the
    single-partition window sees one row per distinct value.
    """
    values = df.where(F.col(column).isNotNull())
    if exclude:
        values = values.where(~F.col(column).isin(exclude))
    counts = values.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("occurrences"))
    rank = F.dense_rank().over(Window.orderBy(F.desc("occurrences")))
    return counts.select("value", "occurrences", rank.cast("int").alias("frequency_rank"))


def running_total(value: Column, partition: list[str], order: str) -> Column:
    """Cumulative sum per partition up to and including the current ``order`` value.

    Uses the SQL default frame (RANGE ... CURRENT ROW), so rows with equal order
    values share a total. NULL values add nothing, and the total stays NULL
    until the first non-NULL value. One task sorts one partition's rows, so partition by a key
    whose series stays short (a location has one row or so a day), not by one that grows with the data.
    """
    frame = (
        Window.partitionBy(*partition)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(frame)
