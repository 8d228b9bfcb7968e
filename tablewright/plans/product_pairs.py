"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.relational import copies_once
from tablewright.sources.tables import read_table

#: Products of one order that are paired in one row; an order with more is split into blocks of this size.
BLOCK = 128


def product_pairs(lines: DataFrame, products: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per pair of products that some order holds both of: the number of such orders, and the lift over chance.

    ``lines`` may repeat rows of a sales_order_detail_id; lines of unknown products are left out. Each order becomes one
    row with its distinct products. Pairs leave it straight into a partial count, so what is shuffled is at most one row
    per pair and task. An order of more than ``block`` products is first cut into pairs of blocks, dealt over all tasks.
    """
    known = copies_once(lines, ["sales_order_detail_id"], ["sales_order_id", "product_id"]).join(products.select("product_id"), "product_id", "left_semi")
    baskets = known.groupBy("sales_order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    # Two blocks meet as (left, right); a block also meets itself.
    size = F.size("items")
    small = baskets.filter(size <= block).select(F.col("items").alias("left"), F.col("items").alias("right"))
    starts = F.sequence(F.lit(1), size, F.lit(block))
    large = baskets.filter(size > block).select("items", F.explode(starts).alias("first"))
    large = large.select("items", "first", F.explode(F.sequence(F.col("first"), size, F.lit(block))).alias("second"))
    large = large.select(*(F.slice("items", F.col(c), F.lit(block)).alias(n) for c, n in (("first", "left"), ("second", "right"))))
    spread = large.repartition(F.xxhash64("left", "right"))
    pairs = (
        small.unionByName(spread)
        .select(F.explode("left").alias("product_id"), "right")
        .select("product_id", F.explode("right").alias("other_product_id"))
        .filter("product_id < other_product_id")
    )
    together = pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("orders"))
    single = baskets.select(F.explode("items").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n"))
    named = single.join(products.select("product_id", "name"), "product_id")
    total = baskets.agg(F.count("*")).scalar()
    other = named.select(F.col("product_id").alias("other_product_id"), F.col("name").alias("other_product_name"), F.col("n").alias("other_n"))
    return (
        together.join(named.withColumnRenamed("name", "product_name"), "product_id")
        .join(other, "other_product_id")
        .select(
            "product_id",
            "other_product_id",
            "product_name",
            "other_product_name",
            "orders",
            (F.col("orders").cast("double") * total / (F.col("n").cast("double") * F.col("other_n"))).alias("lift"),
        )
    )


def sales_product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pairs of products that occur together in an order."""
    return product_pairs(read_table(spark, base_dir, "order_lines"), read_table(spark, base_dir, "products"))


PRODUCT_PAIRS_SQL = """
WITH held AS (SELECT DISTINCT sales_order_id, product_id, name FROM order_lines JOIN products USING (product_id)),
single AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, a.name AS product_name, b.name AS other_product_name, count(*) AS orders
    FROM held a JOIN held b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT p.product_id, other_product_id, product_name, other_product_name, orders,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT sales_order_id) FROM held) / (CAST(s.n AS DOUBLE) * o.n) AS lift
FROM pairs p JOIN single s ON s.product_id = p.product_id JOIN single o ON o.product_id = p.other_product_id
"""
