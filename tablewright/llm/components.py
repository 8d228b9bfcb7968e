"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Components of links (a, b): (node, component), where component is the least node reachable.

    Alternates two steps until nothing changes: every node hands its least neighbour first to its
    greater, then to its lesser neighbours. Each round is written to the shared folder, and the
    rounds grow with the logarithm of a component's diameter. Links with a null end are ignored.
    """
    links = _distinct(links.select("a", "b"))
    links, state = _measured(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        greater = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        greater = _distinct(greater)
        least = greater.groupBy("a").agg(F.min("b").alias("least"))
        lesser = greater.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links, now = _measured(_distinct(lesser.unionByName(least.select("a", F.col("least").alias("b")))))
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _distinct(links: DataFrame) -> DataFrame:
    """Each link once, from its greater end to its lesser."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _measured(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links, written, with their number and an order-free digest of them."""
    links = staged(links, "links")
    return links, tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(hash(b, a))")).first())
