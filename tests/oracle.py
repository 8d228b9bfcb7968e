"""Comparing a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

PROJECT_TABLES = [
    "albums",
    "tracks",
    "atm_feed",
    "atm_maintenance",
    "epi_cases",
    "epi_vaccinations",
    "order_headers",
    "order_lines",
    "territories",
    "ship_methods",
    "products",
    "businesses",
    "reviews",
    "reviewers",
    "customer",
    "nation",
    "region",
    "part",
]


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, odd, ...) under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    try:
        for t in PROJECT_TABLES:
            path = os.path.join(base_dir, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sortable(x):
    if isinstance(x, float):
        return float(f"{x:.6g}")
    return x


def _key(row):
    return tuple((x is None, str(type(x)), _sortable(x) if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, base_dir: str, sql: str, ordered_by: int | None = None) -> None:
    """Spark rows equal DuckDB rows as multisets (values normalised for float noise)."""
    got = [tuple(r) for r in spark_df.collect()]
    want = duckdb_rows(base_dir, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = normalised(got), normalised(want)
    if not all(_close(a, b) for a, b in zip(g, w)):
        diff = [(a, b) for a, b in zip(g, w) if not _close(a, b)][:5]
        raise AssertionError(f"rows differ, first mismatches (spark, duckdb): {diff}")
