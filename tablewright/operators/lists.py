"""Turning list-valued columns into one row per element."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_list(df: DataFrame, keep: list[str], values: Column, name: str) -> DataFrame:
    """One row per element of ``values`` beside the ``keep`` columns; empty or NULL lists give none."""
    return df.select(*keep, F.explode(values).alias(name))


def explode_pairs(
    df: DataFrame, keep: list[str], values: Column, sep: str, names: tuple[str, str]
) -> DataFrame:
    """One row per element of ``values``, split at the first ``sep`` into two columns (the second NULL without ``sep``)."""
    item = F.explode(values).alias("_item")
    rows = df.select(*keep, item)
    parts = F.split(F.col("_item"), _literal_pattern(sep), 2)
    return rows.select(
        *keep,
        parts.getItem(0).alias(names[0]),
        F.get(parts, 1).alias(names[1]),
    )


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
