"""Walking a parent/child hierarchy to any depth with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.store import work_root


class CycleError(ValueError):
    """The hierarchy contains a cycle, so reachability has no finite depth."""


def reachable_pairs(edges: DataFrame, child: str, parent: str) -> DataFrame:
    """All (ancestor_id, descendant_id, depth) pairs of a forest given as child -> parent edges.

    Level 1 is the direct edges; each further level joins the previous level's
    ancestors to their own parents, so the number of joins equals the height of
    the hierarchy, not its size. Each level is checkpointed to cut the lineage,
    and the loop stops when a level is empty. A chain stops at a NULL or unknown
    parent. A pair whose ancestor equals its descendant proves a cycle and
    raises :class:`CycleError` instead of looping forever.
    """
    work_root(edges.sparkSession)  # make sure checkpoints have a folder
    nodes = edges.select(F.col(child).alias("_known")).where(F.col("_known").isNotNull())
    links = (
        edges.where(F.col(parent).isNotNull())
        .select(F.col(child).alias("_child"), F.col(parent).alias("_parent"))
        .join(nodes, F.col("_parent") == F.col("_known"), "left_semi")  # drop unknown parents
        .checkpoint()  # every level joins these edges; compute them once
    )
    level = links.select(
        F.col("_parent").alias("ancestor_id"),
        F.col("_child").alias("descendant_id"),
        F.lit(1).alias("depth"),
    ).checkpoint()
    levels = [level]
    while True:
        stats = level.agg(
            F.count("*").alias("n"),
            F.count_if(F.col("ancestor_id") == F.col("descendant_id")).alias("loops"),
        ).first()
        if stats["loops"]:
            raise CycleError("hierarchy contains a cycle")
        if stats["n"] == 0:
            break
        level = (
            level.join(links, level["ancestor_id"] == links["_child"])
            .select(
                F.col("_parent").alias("ancestor_id"),
                F.col("descendant_id"),
                (F.col("depth") + 1).alias("depth"),
            )
            .checkpoint()
        )
        levels.append(level)
    out = levels[0]
    for lv in levels[1:-1]:
        out = out.unionByName(lv)
    return out
