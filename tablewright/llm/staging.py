"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablewright.sources.store import work_root

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and return the written table.

    Later steps read the files instead of repeating the work, also after executors are lost.
    """
    path = f"{work_root(df.sparkSession)}/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def with_field(df: DataFrame, name: str, kind: str) -> StructType:
    """The schema of ``df`` with one more column, for functions that add it in Python."""
    return StructType([*df.schema.fields, StructField(name, StructType.fromDDL(f"x {kind}")["x"].dataType)])


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches, without copying, into runs of rows whose ``column`` holds about ``limit`` bytes.

    A single longer text stays whole and forms a run of its own.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, end - start)
            start = end
