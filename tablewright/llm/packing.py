"""Packing documents into training sequences, certified by lower bounds.

Documents are tokenized once. Only documents longer than a sequence are cut, and their full
pieces need no packing. All other pieces are dealt to partitions, and each partition packs its
own by best-fit decreasing. Dual-feasible functions give a lower bound on the number of
sequences that the partition's pieces need. A partition that meets its bound is certified and
final. The others keep their full sequences and exchange the pieces of the rest: these are dealt
anew, over half as many partitions for their number as long as a task can hold them, and packed
again, until all is certified or nothing is gained.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tokens import added_tokens, encoding, rank_file
from tablewright.llm.staging import slices, staged
from tablewright.sources.tables import read_table

#: Tokens in a sequence.
CAPACITY = 2048
#: Token that ends each document.
END_ID = 0
#: Pieces that one task packs at first, about, and at most; the number doubles with each exchange.
PIECES_PER_PARTITION, MOST_PIECES = 32_768, 1 << 20


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY, added: dict[str, int] | None = None) -> DataFrame:
    """Token pieces of each row of (doc_id, text): (doc_id, piece, start, length, ids_crc32).

    ``added`` has strings that are one token wherever they occur, with their ids.

    A document's ids end with :data:`END_ID`, so a null or empty text has one id. If it is longer
    than ``capacity``, the first piece takes what does not fill a sequence and all others are full.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks, tuple((added or {}).items()))
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.array([*coder.encode(text or "", allowed_special="all"), END_ID], "<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [
                    (doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))
                ]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack by best fit, longest first: each piece's bin and offset, and each bin's free space.

    ``open_bins`` lists bins by free space, and ``spaces`` has a bit for each free space that some
    bin has, so the tightest bin that fits is found without a search over bins.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, free = 0, []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[space].pop()
            if not open_bins[space]:
                spaces ^= 1 << space
        else:
            space, chosen = capacity, len(free)
            free.append(capacity)
        bins[item], offsets[item] = chosen, capacity - space
        free[chosen] = space - length
        if not open_bins[space - length]:
            spaces |= 1 << (space - length)
        open_bins[space - length].append(chosen)
    return bins, offsets, np.array(free, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Fewest bins that ``lengths`` can need, by dual-feasible functions.

    Such a function gives each length a weight so that no set of lengths that fits one bin weighs
    more than one bin; total weight then bounds the bins from below. Tried are the identity, the
    threshold functions (lengths over capacity - t count as whole bins, those under t as nothing)
    and the rounding functions with k + 1 steps.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(counts @ size) // capacity)
    total, weight = np.cumsum(counts), np.cumsum(counts * size)
    for t in range(1, capacity // 2 + 1):
        whole = int(total[-1] - total[capacity - t])
        middle = int(weight[capacity - t] - weight[t - 1])
        best = max(best, whole + -(-middle // capacity))
    for k in range(1, 21):
        steps = size * (k + 1)
        weights = np.where(steps % capacity == 0, size * k, steps // capacity * capacity)
        best = max(best, -(-int(counts @ weights) // (capacity * k)))
    return best


def _pack(pieces: DataFrame, turn: int, capacity: int, pieces_per_partition: int) -> DataFrame:
    """Deal pieces evenly and pack each partition; ``settled`` marks what needs no further exchange."""
    parts = -(-pieces.count() // pieces_per_partition) or 1

    def pack(groups: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"key": [], "length": []}, dtype="int64"), *groups], ignore_index=True)
        lengths = rows["length"].to_numpy(np.int64)
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        certified = len(free) <= lower_bound(lengths, capacity)
        part = TaskContext.get().partitionId()
        yield rows.assign(
            sequence_id=((turn << 20 | part) << 22) + bins, offset=offsets, settled=certified | (free[bins] == 0)
        )

    schema = "key long, length long, sequence_id long, offset long, settled boolean"
    return staged(pieces.select("key", "length").repartition(parts).mapInPandas(pack, schema), "packed")


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pieces_per_partition: int = PIECES_PER_PARTITION, rounds: int | None = None
) -> DataFrame:
    """Place pieces (key long, length long) in sequences: (key, sequence_id, offset).

    Keys must be distinct and not negative, lengths between 1 and ``capacity``. Sequences have no
    gaps. Pieces are exchanged until nothing is gained, or ``rounds`` times at most. An empty input gives no rows.
    """
    full = F.col("length") == capacity
    placed = pieces.filter(full).select("key", (-F.col("key") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    sequences = F.count(F.when(F.col("offset") == 0, 1))
    packed = _pack(pieces.filter(~full), 0, capacity, pieces_per_partition)
    for turn in count(1) if rounds is None else range(1, rounds + 1):
        placed = placed.unionByName(packed.filter("settled").select("key", "sequence_id", "offset"))
        packed = packed.filter("not settled")
        parts, before = packed.agg(F.countDistinct(F.shiftright("sequence_id", 22)), sequences).first()
        if parts < 2:
            break
        size = max(pieces_per_partition, min(pieces_per_partition << turn, MOST_PIECES))
        again = _pack(packed, turn, capacity, size)
        if again.agg(sequences).first()[0] >= before:
            break
        packed = again
    return placed.unionByName(packed.select("key", "sequence_id", "offset"))


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY, added: dict[str, int] | None = None) -> DataFrame:
    """Tokenize, with ``added`` tokens as in :func:`token_pieces`, and pack rows of (doc_id, text).

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset. Rows with
    the same or a null doc_id are separate documents.
    """
    pieces = staged(token_pieces(docs, ranks, capacity, added).withColumn("key", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack_pieces(pieces, capacity), "key").drop("key")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    return pack_documents(read_table(spark, base_dir, "documents"), rank_file(), added=added_tokens())
