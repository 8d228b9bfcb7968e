"""Near-duplicate vectors by int8 tile products with certified error bounds.

1. Equal vectors are handled as one, with their number as its weight. Each is scaled to unit length and
   rounded to int8 codes; the length of what rounding leaves out is kept with them.
2. Vectors are dealt to tiles around centres fitted on a bounded sample. A tile's cap (centre and angle)
   tells which other tiles can hold a link at all, and only these meet.
3. Two tiles are multiplied by their codes. By the rounding errors of both vectors, a product proves that
   a pair is linked, or proves that it is not, or leaves a doubt.
4. Only doubtful pairs are computed again from the full vectors, in double precision. Nothing is missed.

Tiles send on counts and a spanning forest of their links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.staging import staged
from tablewright.sources.tables import read_table

#: Least cosine of two linked vectors, if not given.
THRESHOLD = 0.9
#: Vectors in a tile, about, and rows of a tile that are multiplied at once.
TILE, STRIP = 8192, 256
#: Most vectors that centres are fitted on, and most centres.
SAMPLE, CENTRES = 16_384, 256

_LINKS = "node array<long>, n array<long>, a array<long>, b array<long>"


def quantise(directions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, the step of each, and the length of what the codes leave out."""
    step = (np.abs(directions).max(1) / 127).astype(np.float32)
    codes = np.rint(directions / step[:, None]).astype(np.int8)
    return codes, step, np.sqrt(((directions - codes * step[:, None].astype(np.float64)) ** 2).sum(1))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Directions in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def fit_centres(directions: np.ndarray, count: int) -> np.ndarray:
    """Centres of directions by a few rounds of k-means on the sphere."""
    if not len(directions):
        return directions
    centres = directions[np.linspace(0, len(directions) - 1, count).astype(int)]
    for _ in range(8):
        nearest = (directions @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        length = np.sqrt((sums**2).sum(1, keepdims=True))
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


class Links:
    """Links between the vectors of two tiles: weighted counts, and a forest that connects what they connect."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, row_weights: np.ndarray, column_weights: np.ndarray, same: bool):
        self.ids = rows, columns
        self.weights = row_weights.astype(np.float64), column_weights.astype(np.float64)
        self.counts = np.zeros(len(rows)), np.zeros(len(columns))
        self.same = same
        self.tree = np.full(len(columns), -1)  # the tree that each column is in
        self.edges: list[tuple[int, int]] = []

    def add(self, start: int, linked: np.ndarray) -> None:
        """Add a boolean matrix of links between the rows from ``start`` on and all columns."""
        some = np.flatnonzero(linked.any(1))
        if not len(some):
            return
        found = linked[some].astype(np.float64)
        self.counts[0][start + some] += found @ self.weights[1]
        if not self.same:
            self.counts[1][:] += self.weights[0][start + some] @ found
        for row in some.tolist():
            columns = np.flatnonzero(linked[row])
            tree = self.tree[columns]
            new = columns[tree < 0]
            # A column in no tree yet gets an edge of its own; of each tree one column is enough.
            trees, first = np.unique(tree[tree >= 0], return_index=True)
            ends = np.concatenate([new, columns[tree >= 0][first]])
            self.edges += [(start + row, end) for end in ends.tolist()]
            name = trees[0] if len(trees) else start + row
            if len(trees) > 1:
                self.tree[np.isin(self.tree, trees)] = name
            self.tree[new] = name

    def row(self) -> list[np.ndarray]:
        """The vectors with links, their counts, and both ends of the edges."""
        ids = np.concatenate(self.ids)
        counts = np.concatenate(self.counts)
        edges = np.array(self.edges, np.int64).reshape(-1, 2)
        some = np.flatnonzero(counts)
        return [ids[some], counts[some].astype(np.int64), self.ids[0][edges[:, 0]], self.ids[1][edges[:, 1]]]


def screen(codes: list, others: list, threshold: float, links: Links) -> list[tuple[int, bytes]]:
    """Add the links that int8 products prove, and return the doubtful pairs: strips of rows with packed bits.

    ``codes`` and ``others`` have the codes, steps and errors of two tiles. For unit vectors with errors
    e and f the exact cosine differs from the product of their codes by e + f + e * f at most; the
    rounding of the single-precision product, whose terms are bounded too, comes on top.
    """
    size = codes[0].shape[1]
    left, right = (c[0].astype(np.float32) * c[1][:, None] for c in (codes, others))
    slack = size * 2.0**-22 + 1e-7
    widest = others[2].max(initial=0)
    doubts = []
    for start in range(0, len(left), STRIP):
        product = left[start : start + STRIP] @ right.T
        if links.same:
            product[np.arange(len(product)), start + np.arange(len(product))] = -2
        error = codes[2][start : start + STRIP]
        if product.max(initial=-2) < threshold - slack - (error.max() + widest + error.max() * widest):
            continue
        bound = error[:, None] + others[2] + error[:, None] * others[2] + slack
        sure = product >= threshold + bound
        links.add(start, sure)
        doubt = (product >= threshold - bound) & ~sure
        if doubt.any():
            doubts.append((start, np.packbits(doubt, axis=1).tobytes()))
    return doubts


def settle(vectors: np.ndarray, others: np.ndarray, doubts: list[dict], threshold: float, links: Links) -> None:
    """Decide doubtful pairs by their cosine in double precision."""
    left, right = unit(vectors), unit(others)
    for strip in doubts:
        rows = min(STRIP, len(left) - strip["start"])
        bits = np.frombuffer(strip["bits"], np.uint8).reshape(rows, -1)
        doubt = np.unpackbits(bits, axis=1, count=len(right)).astype(bool)
        a, b = np.nonzero(doubt)
        for at in range(0, len(a), 1 << 16):
            i, j = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
            doubt[i, j] = (left[strip["start"] + i] * right[j]).sum(1) >= threshold
        links.add(strip["start"], doubt)


def vector_copies(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Groups of near-duplicate rows of (vec_id long, embedding array<float>), linked from a cosine of ``threshold`` on.

    Returns per row vec_id, n_links (rows linked with it directly), component_id (the smallest vec_id that
    links lead to, itself included) and kept (whether it bears that id). Vectors that are null, zero,
    hold null or non-finite components, or differ in length from most others link with nothing, nor does
    a row without vec_id, whose component is null. Rows that share a vec_id count as separate vectors.
    """
    rows = staged(vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")), "vectors")
    usable = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    usual = rows.filter(usable).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 1
    usable = F.coalesce(usable & (F.size("embedding") == size), F.lit(False))
    distinct = rows.filter(usable).groupBy("embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("weight"))
    distinct = staged(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    tiles = _tiles(distinct, size)
    found = _tile_links(tiles, size, threshold)
    counts = found.select(F.explode(F.arrays_zip("node", "n")).alias("x")).groupBy("x.node").agg(F.sum("x.n").alias("n"))
    edges = found.select(F.explode(F.arrays_zip("a", "b")).alias("x")).select("x.a", "x.b")
    named = distinct.join(connected_components(edges), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    facts = named.join(least, "component").join(counts, "node", "left").select(
        "embedding", "component_id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.filter(usable).join(facts, "embedding").select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")) & F.col("vec_id").isNotNull())


def _tiles(distinct: DataFrame, size: int) -> DataFrame:
    """Deal (node, weight, embedding) to tiles: tile, ids, weights, vectors, codes, steps, errors, centre, angle."""
    count = distinct.count()
    sample = distinct.orderBy(F.xxhash64("node")).limit(SAMPLE if count > TILE else 1).select("embedding").toArrow()
    sample = sample["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    centres = fit_centres(unit(sample), min(CENTRES, -(-count // TILE)))
    shared = distinct.sparkSession.sparkContext.broadcast(centres)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["embedding"].flatten().to_numpy().reshape(-1, size)
            cell = (unit(rows) @ shared.value.T).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], [*batch.schema.names, "cell"])

    columns = "node long, weight long, embedding array<float>"
    dealt = staged(distinct.select("node", "weight", "embedding").mapInArrow(deal, f"{columns}, cell int"), "cells")
    first, parts = [0] * (len(centres) + 1), [1] * (len(centres) + 1)
    at = 0
    for cell, members in sorted(map(tuple, dealt.groupBy("cell").count().collect())):
        first[cell], parts[cell] = at, -(-members // TILE)
        at += parts[cell]
    place = lambda numbers: F.array(*map(F.lit, numbers))[F.col("cell")]
    tile = (place(first) + F.pmod(F.xxhash64("node"), place(parts))).cast("int").alias("tile")
    grouped = dealt.groupBy(tile).agg(F.collect_list(F.struct("node", "weight", "embedding")).alias("rows"))

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, members in zip(batch["tile"], batch["rows"], strict=True):
                node, weight, embedding = members.values.flatten()
                rows = embedding.flatten().to_numpy().reshape(-1, size)
                directions = unit(rows)
                centre = fit_centres(directions, 1)[0]
                angle = float(np.arccos(np.clip((directions @ centre).min(), -1, 1)))
                arrays = [node.to_numpy(), weight.to_numpy(), rows, *quantise(directions)]
                blobs = [pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in arrays]
                yield pa.RecordBatch.from_arrays([pa.array([tile.as_py()], pa.int32()), *blobs, pa.array([centre.tolist()]), pa.array([angle])], names)

    names = ["tile", "ids", "weights", "vectors", "codes", "steps", "errors", "centre", "angle"]
    blobs = ", ".join(f"{name} binary" for name in names[1:7])
    return staged(grouped.mapInArrow(code, f"tile int, {blobs}, centre array<double>, angle double"), "tiles")


def _tile_links(tiles: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links within and between tiles: (node, n) with weighted counts and forest edges (a, b), as arrays."""
    caps = tiles.select("tile", "centre", "angle")
    partner = F.explode(F.sequence("tile", F.lit(tiles.count() - 1))).alias("other")
    pairs = caps.select("tile", "centre", "angle", partner).join(
        caps.select(F.col("tile").alias("other"), F.col("centre").alias("other_centre"), F.col("angle").alias("other_angle")), "other"
    )
    cosine = F.aggregate(F.zip_with("centre", "other_centre", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    apart = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))
    near = apart <= F.col("angle") + F.col("other_angle") + float(np.arccos(threshold)) + 1e-6
    pairs = pairs.filter((F.col("tile") == F.col("other")) | near).select("tile", "other")

    def both(pairs: DataFrame, columns: list[str]) -> DataFrame:
        others = tiles.select(F.col("tile").alias("other"), *(F.col(c).alias(f"other_{c}") for c in columns))
        return pairs.join(tiles.select("tile", *columns), "tile").join(others, "other").repartition("tile", "other")

    def start(row: dict) -> Links:
        numbers = [np.frombuffer(row[x], np.int64) for x in ("ids", "other_ids", "weights", "other_weights")]
        return Links(*numbers, row["tile"] == row["other"])

    def coded(row: dict, side: str) -> list[np.ndarray]:
        kinds = {"codes": np.int8, "steps": np.float32, "errors": np.float64}
        arrays = [np.frombuffer(row[side + name], kind) for name, kind in kinds.items()]
        return [arrays[0].reshape(-1, size), *arrays[1:]]

    lists = lambda links: [pa.array([x.tolist()], pa.list_(pa.int64())) for x in links.row()]
    names = ["node", "n", "a", "b"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                links = start(row)
                doubts = screen(coded(row, ""), coded(row, "other_"), threshold, links)
                doubts = pa.array([[{"start": s, "bits": bits} for s, bits in doubts]], pa.list_(pa.struct({"start": pa.int32(), "bits": pa.binary()})))
                ends = [pa.array([row[x]], pa.int32()) for x in ("tile", "other")]
                yield pa.RecordBatch.from_arrays([*ends, *lists(links), doubts], ["tile", "other", *names, "doubts"])

    def decide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                links = start(row)
                full = [np.frombuffer(row[x], np.float32).reshape(-1, size) for x in ("vectors", "other_vectors")]
                settle(*full, row["doubts"], threshold, links)
                yield pa.RecordBatch.from_arrays(lists(links), names)

    doubts = "doubts array<struct<start: int, bits: binary>>"
    columns = ["ids", "weights", "codes", "steps", "errors"]
    screened = staged(both(pairs, columns).mapInArrow(compare, f"tile int, other int, {_LINKS}, {doubts}"), "tile-links")
    doubtful = screened.filter(F.size("doubts") > 0).select("tile", "other", "doubts")
    settled = staged(both(doubtful, ["ids", "weights", "vectors"]).mapInArrow(decide, _LINKS), "settled-links")
    return screened.select(*names).unionByName(settled)


def embedding_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels: vec_id, n_links, component_id, kept."""
    return vector_copies(read_table(spark, base_dir, "embeddings").select("vec_id", "embedding"))
