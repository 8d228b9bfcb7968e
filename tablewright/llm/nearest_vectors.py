"""Nearest neighbours by inner product over randomly rotated one-bit codes.

A vector is scaled to unit length and turned by a random rotation; the signs of its components,
packed into bits, are its code. Two scalars go with it: its length, and how much of the vector
the code captures. From these follow an unbiased estimate of its inner product with any query
and an error bound. Within a block of vectors, those with the best estimates, a few times k, are computed
exactly; the k-th best of these is a floor that the block's k nearest reach. All others whose estimate plus error
bound reaches it are ranked again by their exact inner product too; the rest cannot be among the
nearest, up to the error bound's confidence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.staging import staged
from tablewright.sources.tables import read_table

#: Width of the error bound in standard deviations; a vector among the nearest is missed if its estimate is too low by more.
CONFIDENCE = 2.0
#: Vectors whose inner products give the floor, in multiples of k.
FLOOR = 4
#: Vectors in a block of the index, and queries in a block of queries, about.
INDEX_BLOCK, QUERY_BLOCK = 8192, 512


def rotation(dimension: int) -> np.ndarray:
    """A random rotation, the same for every index of this dimension."""
    q, r = np.linalg.qr(np.random.default_rng(dimension).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits per vector, its length, and the inner product of its direction with its code."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    directions = vectors / lengths[:, None] @ turned
    captured = np.abs(directions).sum(1) / np.sqrt(vectors.shape[1])
    return np.packbits(directions > 0, axis=1), lengths, captured


def estimate(codes: np.ndarray, lengths: np.ndarray, captured: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of rotated ``queries`` with coded vectors, and their error bounds."""
    dimension = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
    products = queries.astype(np.float32) @ signs.T / np.sqrt(dimension)
    scale = lengths / captured
    spread = np.sqrt(np.maximum(0, 1 - captured**2) / max(1, dimension - 1)) * scale
    return products * scale.astype(np.float32), (CONFIDENCE * spread * np.sqrt((queries**2).sum(1))[:, None]).astype(np.float32)


def nearest_in_block(
    ids: np.ndarray, vectors: np.ndarray, coded: tuple, query_ids: np.ndarray, queries: np.ndarray, turned: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` nearest of one block: (query id, vector ids, exact inner products)."""
    products, errors = estimate(*coded, queries @ turned)
    products[ids[None, :] == query_ids[:, None]] = -np.inf
    upper = products + errors
    # Row by row in double precision, so that equal vectors have equal scores.
    exact = lambda chosen, query: (vectors[chosen].astype(np.float64) * query).sum(1)
    for query_id, query, estimates, reach in zip(query_ids, queries, products, upper, strict=True):
        if len(ids) > FLOOR * k:
            best = np.argpartition(estimates, -FLOOR * k)[-FLOOR * k :]
            best = best[estimates[best] > -np.inf]
            floor = np.partition(exact(best, query), -k)[-k] if len(best) >= k else -np.inf
            reach[best] = np.inf
            chosen = np.flatnonzero((reach >= floor) & (estimates > -np.inf))
        else:
            chosen = np.flatnonzero(estimates > -np.inf)
        scores = exact(chosen, query)
        order = np.lexsort((ids[chosen], -scores))[:k]
        yield query_id, ids[chosen][order], scores[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both inputs have (vec_id long, embedding array<float>). Rows with the query's own id are no
    candidates; ties go to the smaller id. Rows without id, and vectors that are null, zero, hold
    null or non-finite components, or differ in length from most others take no part. Of rows
    with the same id the nearest counts.
    """
    usable = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    clean = lambda rows: rows.select("vec_id", F.col("embedding").cast("array<float>")).filter(usable).distinct()
    data, asked = staged(clean(vectors), "vectors"), staged(clean(queries), "queries")
    sizes = data.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimension = sizes["size"] if sizes else 1
    fits = F.size("embedding") == dimension
    turned = data.sparkSession.sparkContext.broadcast(rotation(dimension))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["embedding"].flatten().to_numpy().reshape(-1, dimension)
            coded = encode(rows, turned.value)
            columns = [batch["vec_id"].to_numpy(), rows, *coded]
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names)

    names = ["ids", "vectors", "codes", "lengths", "captured"]
    schema = ", ".join(f"{name} binary" for name in names)

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        rows = rows.filter(fits)
        parts = -(-rows.count() // size) or 1
        return staged(rows.repartition(parts).mapInArrow(index, schema), name)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                own = np.frombuffer(row["vectors"], np.float32).reshape(len(ids), -1)
                asked_for = np.frombuffer(row["query_vectors"], np.float32).reshape(len(query_ids), -1).astype(np.float64)
                codes = np.frombuffer(row["codes"], np.uint8).reshape(len(ids), -1)
                coded = codes, np.frombuffer(row["lengths"]), np.frombuffer(row["captured"])
                found = list(nearest_in_block(ids, own, coded, query_ids, asked_for, turned.value, k))
                columns = [
                    np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                    np.concatenate([f[1] for f in found]),
                    np.concatenate([f[2] for f in found]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    query_blocks = blocks(asked, QUERY_BLOCK, "query-blocks").select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")
    )
    # Every block of queries meets every block of the index; rows themselves are never paired.
    pairs = blocks(data, INDEX_BLOCK, "index-blocks").crossJoin(query_blocks)
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for each one whose vec_id is divisible by 20."""
    rows = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nearest(rows, rows.filter("vec_id % 20 = 0"), 20)
