"""Exact de-duplication that takes very frequent texts out of the shuffle.

Texts are equal when they are identical after lower-casing A-Z. A Misra-Gries summary per
partition, merged over all partitions, finds every text that fills more than
``1 / (counters + 1)`` of the rows. One exact pass over these few verifies their counts and
the row that stays; the result (at most ``counters`` rows) is broadcast, so copies of frequent
texts are settled where they lie. All other texts are grouped by digest in an ordinary shuffle,
where no group can be large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.staging import ascii_lower, staged
from tablewright.sources.tables import read_table

#: Counters of the frequency summary, and so the most rows that are ever broadcast.
COUNTERS = 2048


def misra_gries(counts: dict[str, int], more: dict[str, int], counters: int) -> dict[str, int]:
    """Merge two summaries; a value's count falls short by at most total / (counters + 1)."""
    for value, count in more.items():
        counts[value] = counts.get(value, 0) + count
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return {value: count - cut for value, count in counts.items() if count > cut}


def frequent_values(df: DataFrame, column: str, counters: int) -> DataFrame:
    """At most ``counters`` values of ``column``, among them all that fill over 1/(counters+1) of the rows."""

    def summary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        for batch in batches:
            found = pc.value_counts(batch[0])
            more = dict(zip(found.field(0).to_pylist(), found.field(1).to_pylist(), strict=True))
            counts = misra_gries(counts, more, counters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], [column, "n"]
        )

    return (
        df.select(column)
        .mapInArrow(summary, f"{column} string, n long")
        .groupBy(column)
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), column)
        .limit(counters)
        .select(column)
    )


def frequent_winners(rows: DataFrame, counters: int) -> DataFrame:
    """Exact group size and largest id of each frequent digest: (digest, top_id, copies)."""
    candidates = F.broadcast(frequent_values(rows, "digest", counters))
    return (
        rows.join(candidates, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("id").alias("top_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``: (id, digest, top_id, copies).

    ``digest`` is the SHA-256 of the normalised text in lowercase hex, ``copies`` the number of
    rows with an equal text and ``top_id`` the largest id among them. A null text counts as empty.
    A null id never wins; ``top_id`` is null if all ids of the group are.
    """
    rows = staged(
        docs.select(F.col(id_column).alias("id"), F.sha2(ascii_lower(F.col(text_column)), 256).alias("digest")),
        "digests",
    )
    winners = F.broadcast(staged(frequent_winners(rows, counters), "frequent-texts"))
    group = Window.partitionBy("digest")
    rest = rows.join(winners, "digest", "left_anti").select(
        "id", "digest", F.max("id").over(group).alias("top_id"), F.count("*").over(group).alias("copies")
    )
    return rows.join(winners, "digest").select("id", "digest", "top_id", "copies").unionByName(rest)


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS) -> DataFrame:
    """Keep, of rows with equal texts, the one with the largest id; all columns stay as they are.

    Of rows equal in id and text any one stays. A null text counts as empty, a null id as smallest.
    """
    own = docs.columns
    # Struct fields cannot clash with columns of the input.
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"),
        F.col(f"`{id_column}`").alias("id"),
        F.sha2(ascii_lower(F.col(f"`{text_column}`")), 256).alias("digest"),
    )
    winners = F.broadcast(staged(frequent_winners(rows.select("id", "digest"), counters), "frequent-texts"))
    order = Window.partitionBy("digest").orderBy(F.desc_nulls_last("id"))
    return (
        rows.join(winners, "digest", "left")
        .filter(F.col("copies").isNull() | F.col("id").eqNullSafe(F.col("top_id")))
        .withColumn("place", F.row_number().over(order))
        .filter("place = 1")
        .select(*[F.col("row").getField(c).alias(c) for c in own])
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the row that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per document.
    """
    return copy_groups(read_table(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        F.col("top_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("top_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
