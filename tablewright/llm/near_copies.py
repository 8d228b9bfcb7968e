"""Near-duplicate documents by an inverted join over MinHash signatures.

1. Each document's distinct word shingles give a signature: for each of :data:`COORDINATES` hash
   functions the least value over the set. Documents with the same set are handled as one.
2. Sets are posted under each (coordinate, value) pair. Pairs that occur once are dropped, and so
   are sets with too few others to match anything.
3. Two sets with enough common values (``matches``) must share one of their rarest, so only
   this prefix of each posting list is merged; the other lists are skipped and their collisions
   counted by comparing signatures. Sets with enough collisions join the same cluster. Each list
   sends on a spanning forest, never all its pairs, and long lists are split into blocks.
4. Within clusters, again in blocks, links are confirmed on the full shingle sets.

A pair of texts at the default similarity limit has 85% of its signature in common on average; the
chance that it falls below the match threshold is under 1 in 10,000, and less for closer texts. A
lower limit needs a lower threshold: at 80%, 38 matches keep that chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.staging import slices, staged
from tablewright.llm.words import mix, shingle_sets
from tablewright.sources.tables import read_table

#: Words in a shingle.
WIDTH = 5
#: Least share, in percent, of common shingles among all shingles of two linked documents, if not given.
SIMILARITY = 85
#: Hash functions in a signature.
COORDINATES = 64
#: Signature values that two documents must have in common to be compared in full, if not given.
MATCHES = 43
#: Members of a posting list or cluster that one comparison takes at most, from each of two sides.
BLOCK = 512

#: Hash values that stand for the clustered documents when texts are fetched.
FILTER_SLOTS = 1 << 20

_RANDOM = np.random.default_rng(7919)
_MASKS = _RANDOM.integers(0, 2**63, COORDINATES, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row per non-empty set: for each coordinate a hash of the coordinate and its least value."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), COORDINATES), np.uint64)
    for k in range(COORDINATES):
        out[:, k] = mix(np.minimum.reduceat((values ^ _MASKS[k]) * _FACTORS[k], starts) + _MASKS[k])
    return out


def sketches(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_shingles, set_id and signature, both null without words."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch["text"], WIDTH))
            full = [s for s in sets if len(s)]
            rows = signatures(full).view(np.int64) if full else np.zeros((0, COORDINATES), np.int64)
            names = iter(hashlib.blake2b(s.tobytes(), digest_size=8).digest() for s in full)
            set_ids = [int.from_bytes(next(names), "little", signed=True) if len(s) else None for s in sets]
            ends = np.cumsum([0, *(COORDINATES * (len(s) > 0) for s in sets)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(set_ids, pa.int64()), lists],
                ["doc_id", "n_shingles", "set_id", "signature"],
            )

    columns = "doc_id long, n_shingles long, set_id long, signature array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, columns)


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges (member, first member) that connect what a symmetric boolean matrix connects."""
    open_, edges = np.ones(len(linked), bool), []
    for first in range(len(linked)):
        if not open_[first]:
            continue
        open_[first] = False
        new = np.flatnonzero(linked[first] & open_)
        while len(new):
            open_[new] = False
            edges += [(int(x), first) for x in new]
            new = np.flatnonzero(linked[new].any(0) & open_)
    return edges


def in_blocks(members: DataFrame, key: str, size: Column, node: str) -> DataFrame:
    """Add ``block``: members of one key meet pairwise in blocks of about twice :data:`BLOCK` at most.

    A key with more members is split by hash into parts, and each member goes to every pair of
    parts that holds its own.
    """
    parts = F.ceil(size / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(node), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    return (
        members.withColumn("own", own)
        .withColumn("other", other)
        .withColumn("block", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
        .drop("own", "other")
    )


def linked_in_blocks(members: DataFrame, value: str, compare: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Links (a, b) that connect the members (node, block, ``value``) of each block as ``compare`` does."""

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            if len(rows) > 1:
                nodes = rows["node"].to_numpy()
                edges = np.array(forest(compare(rows[value].combine_chunks())), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[edges[:, 0]]), pa.array(nodes[edges[:, 1]])], ["a", "b"])

    sorted_rows = members.select("node", "block", value).repartition("block").sortWithinPartitions("block")
    return sorted_rows.mapInArrow(link, "a long, b long")


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with the same block, across batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
        for start, end in zip(cuts, cuts[1:]):
            if held and start < end and held[-1]["block"][0] != batch["block"][start]:
                yield pa.Table.from_batches(held)
                held = []
            if start < end:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def enough_collisions(signatures: pa.Array, matches: int = MATCHES) -> np.ndarray:
    """Which members have at least ``matches`` signature values in common."""
    values = signatures.values.to_numpy().reshape(len(signatures), COORDINATES)
    counts = np.zeros((len(values), len(values)), np.uint8)
    for column in values.T:
        counts += column[:, None] == column[None, :]
    return counts >= matches


def similar_enough(texts: pa.Array, similarity: int = SIMILARITY) -> np.ndarray:
    """Which texts share at least ``similarity`` percent of their shingles, counted exactly."""
    sets = list(shingle_sets(texts, WIDTH))
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[place] > 1
    owner, place = owner[common], (np.cumsum(counts > 1) - 1)[place[common]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int((counts > 1).sum()), width):
        start, end = np.searchsorted(place, [first, first + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[start:end], place[start:end] - first] = 1
        shared += has @ has.T
    union = sizes[:, None] + sizes[None, :] - shared
    return (100 * shared >= similarity * union) & (shared > 0)


def likely(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` may be among ``keys``: drops most others before a join has to move them.

    Keys are reduced to :data:`FILTER_SLOTS` hash values at most, so the broadcast stays small
    however many keys there are; the join that follows decides exactly.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(FILTER_SLOTS)).alias("slot")
    slots = F.broadcast(keys.select(slot).distinct())
    return rows.withColumn("slot", slot).join(slots, "slot", "left_semi").drop("slot")


def clusters(sets: DataFrame, matches: int = MATCHES) -> DataFrame:
    """Clusters (node, component) of sets (node, signature) whose signatures collide often enough."""
    postings = sets.select("node", F.explode("signature").alias("posting"))
    shared = postings.groupBy("posting").agg(F.count("*").alias("n")).filter("n > 1")
    ranked = (
        postings.join(shared, "posting")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("n", "posting"))).alias("shared"))
        .filter(F.size("shared") >= matches)
    )
    # Two sets with enough common values share one of the rarest of either.
    rarest = F.explode(F.slice("shared", 1, F.size("shared") - matches + 1)).alias("first")
    prefix = ranked.select("node", rarest).select("node", "first.posting", "first.n").join(sets, "node")
    links = linked_in_blocks(in_blocks(prefix, "posting", F.col("n"), "node"), "signature", partial(enough_collisions, matches=matches))
    return connected_components(links)


def near_copy_components(docs: DataFrame, similarity: int = SIMILARITY, matches: int = MATCHES) -> DataFrame:
    """Groups of near-duplicate rows of (doc_id, text): doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that links lead to, itself included, and ``kept`` marks
    the rows that bear it. Rows with the same doc_id count as linked. A text with fewer words than
    a shingle is one shingle. A row without words is linked with nothing, and so is a row without
    doc_id, whose component is null unless an equal text has an id; it is not kept then either.

    Linked texts share at least ``similarity`` percent of their shingles. ``matches`` is how many of the
    :data:`COORDINATES` signature values two texts must have in common to be compared in full.
    """
    rows = staged(sketches(docs), "sketches")
    sets = staged(
        rows.filter("set_id is not null and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")),
        "shingle-sets",
    )
    clustered = clusters(sets.select("node", "signature"), matches)
    sizes = clustered.groupBy("component").agg(F.count("*").alias("n"))
    members = in_blocks(clustered.join(sizes, "component"), "component", F.col("n"), "node")
    texts = likely(docs.select(F.col("doc_id").cast("long").alias("node"), "text"), clustered, "node")
    links = linked_in_blocks(members.join(texts, "node"), "text", partial(similar_enough, similarity=similarity))
    components = connected_components(links)
    named = sets.select("set_id", "node").join(components, "node", "left")
    named = named.select("set_id", F.coalesce("component", "node").alias("component_id"))
    return (
        rows.drop("signature")
        .join(named, "set_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"))
    )


def drop_near_copies(docs: DataFrame, similarity: int = SIMILARITY, matches: int = MATCHES) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest doc_id; all columns stay.

    Rows with a null doc_id stay. Of rows equal in doc_id and text one stays; if the doc_id that stays
    stands for several texts, none of these is lost. The limits are those of :func:`near_copy_components`.
    """
    winners = near_copy_components(docs, similarity, matches).filter("kept and doc_id is not null").select("doc_id")
    named = docs.join(winners, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.filter("doc_id is null"))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id, kept."""
    return near_copy_components(read_table(spark, base_dir, "documents").select("doc_id", "text"))
