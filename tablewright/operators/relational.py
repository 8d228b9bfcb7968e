"""Relational building blocks: deduplication, latest revision, joins, top-k."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(*frames: DataFrame) -> DataFrame:
    """Stack frames by position and keep one copy of each fully identical row.

    NULL matches NULL. Binding is positional, like ``UNION`` in SQL, so inputs
    may disagree on column names but must agree on arity. Spark plans this as a
    partial aggregate per task followed by one shuffle on all columns, so
    repeated rows are dropped before they cross the network.
    """
    first = frames[0]
    names = first.columns
    aligned = [first] + [f.toDF(*names) for f in frames[1:]]
    return reduce(DataFrame.union, aligned).distinct()


def copies_once(df: DataFrame, key: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``key`` for tables whose rows of one key are identical copies.

    Only ``key`` and ``columns`` are kept (all columns by default), so the scan
    reads nothing else. Planned as a hash aggregate with every kept column as
    a grouping key: partial de-duplication per task, then one shuffle. (A
    ``dropDuplicates`` on the key would carry the other columns through
    ``first()`` buffers, which for text columns falls back to a sort-based
    aggregate.)
    """
    keep = list(dict.fromkeys(key + (columns if columns is not None else df.columns)))
    return df.select(*keep).distinct()


def latest_by_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """For each key, the row with the largest ``order``, whose rows of one key and order are identical.

    Every other column is its own ``max_by``. With fixed-width columns that is a hash aggregate:
    nothing is sorted, and each task passes on one row per key. ``order`` must not be NULL.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    picked = df.groupBy(*keys).agg(F.max(order).alias(order), *[F.max_by(c, order).alias(c) for c in rest])
    return picked.select(*df.columns)


def join_prefixed(
    left: DataFrame, right: DataFrame, keys: list[str], prefix: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on same-named ``keys``; keys appear once, clashing right columns get ``prefix``.

    Repeated keys multiply, as in SQL: two rows on one side and three on the
    other give six.
    """
    clash = set(left.columns)
    renamed = right.select(
        *[
            F.col(c).alias(c if c in keys or c not in clash else f"{prefix}{c}")
            for c in right.columns
        ]
    )
    return left.join(renamed, keys, how)


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a top-k, not a full sort."""
    return df.orderBy(*order).limit(k)
