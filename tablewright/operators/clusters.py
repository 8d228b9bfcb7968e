"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.store import TableStore


def linked_groups(links: DataFrame) -> DataFrame:
    """Groups of the links (a, b): (node, group), where ``group`` is the least node that links lead to.

    Each round lets every node point to its least neighbour, follows the pointers to their ends, and merges each
    node into its end. Links within a merged node fall away, so rounds shrink quickly and long chains need few of
    them. A node with very many links is reduced to a minimum before anything is shuffled.
    """
    store = TableStore(links.sparkSession)
    links = store.staged("links", links.select("a", "b").filter("a <> b").distinct())
    groups = links.select(F.col("a").alias("node"), F.col("a").alias("group")).limit(0)
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b"))
        ends = _ends(store, least.select(F.col("a").alias("node"), F.least("a", "b").alias("group")))
        merged = ends.select(F.col("node").alias("group"), F.col("group").alias("end"))
        known = groups.join(merged, "group", "left").select("node", F.coalesce("end", "group").alias("group"))
        groups = store.staged("groups", known.unionByName(ends.join(groups, "node", "left_anti")))
        for side in ("a", "b"):
            links = links.join(merged.withColumnRenamed("group", side), side).drop(side).withColumnRenamed("end", side)
        links = store.staged("links", links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a <> b").distinct())
    return groups


def _ends(store: TableStore, pointers: DataFrame) -> DataFrame:
    """Where the pointers (node, group) end that lead from each node to a lesser one; each round doubles the steps taken."""
    pointers = store.staged("pointers", pointers)
    while True:
        further = pointers.select(F.col("node").alias("group"), F.col("group").alias("next"))
        pointers = store.staged("pointers", pointers.join(further, "group").select("node", F.col("next").alias("group"), (F.col("next") < F.col("group")).alias("moved")))
        if pointers.filter("moved").isEmpty():
            return pointers.drop("moved")
        pointers = pointers.drop("moved")
