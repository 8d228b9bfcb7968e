"""Alignment of two tokenizers' tokens over the same texts, and what their tokens mostly stand against.

Both tokenizers cut the bytes of a text, each in its own way. Where both end a token at the same byte,
the text falls into groups; tokens of the two whose bytes overlap are linked. All documents of a batch are
merged in lockstep: one state vector holds a pointer into either token sequence for each, every step
emits a link and perhaps a cut per document and moves one pointer or both, and documents that are done
leave the vector. A long document takes several places in it, as a merge can start at any token.

Over a corpus, the documents with each linked pair are counted. The most frequent pairs, a fixed number, go
to every task; all others meet their documents by a join.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.staging import slices, staged
from tablewright.llm.tokens import encoding, rank_file, read_ranks
from tablewright.sources.tables import read_table

#: Tokens of the first tokenizer that one place of the state vector merges at most.
LANE = 256
#: Pairs whose counts every task holds.
LOCAL_PAIRS = 1 << 20


@dataclass
class Alignment:
    """Tokens, groups and links of several texts in a row."""

    a: np.ndarray  # ids of the first tokenizer
    b: np.ndarray
    a_first: np.ndarray  # each text's first token, the end last
    b_first: np.ndarray
    a_cut: np.ndarray  # whether a group ends after the token
    b_cut: np.ndarray
    link_a: np.ndarray  # linked tokens, by position
    link_b: np.ndarray


def merge(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two token sequences with increasing end offsets over the same bytes, in lockstep.

    ``a_first`` has each text's first token in A, the end last. Returns the linked positions in A and B
    and, for each link, whether both tokens end together.
    """
    sizes = np.diff(a_first)
    lanes = -(-sizes // LANE)
    text = np.repeat(np.arange(len(sizes)), lanes)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    a = a_first[text] + turn * LANE
    stop = np.minimum(a + LANE, a_first[text + 1])
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), "right")
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        found.append((a, b, a_end == b_end))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    empty = np.zeros(0, np.int64)
    link_a, link_b, cuts = (np.concatenate(x) for x in zip(*found or [(empty, empty, empty.astype(bool))]))
    return link_a, link_b, cuts


class Aligner:
    """A rank file's byte-level tokenizer (A) beside a sentencepiece model (B), which puts a space first."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self.coder = encoding(ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        tokens = {rank: token for token, rank in read_ranks(ranks).items()}
        self.a_size = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        self.b_bytes = [self._bytes(i) for i in range(self.pieces.get_piece_size())]
        self.b_size = np.array([len(x) for x in self.b_bytes])
        names = [str(i).encode() for i in range(max(len(self.a_size), len(self.b_size)))]
        self.names = [name + end for name in names for end in (b",", b"|", b";")]

    def _bytes(self, piece: int) -> bytes:
        text = self.pieces.id_to_piece(piece)
        return bytes([int(text[3:-1], 16)]) if self.pieces.is_byte(piece) else text.replace("▁", " ").encode()

    def align(self, texts: list[str]) -> Alignment:
        """Align texts; one that is empty, or that B does not render byte for byte, has no tokens."""
        a, b = [], []
        for text, b_ids in zip(texts, self.pieces.encode(texts, num_threads=1) if texts else [], strict=True):
            same = text and b"".join(map(self.b_bytes.__getitem__, b_ids)) == b" " + text.encode()
            a.append(self.coder.encode_ordinary(" " + text) if same else [])
            b.append(b_ids if same else [])
        flat = lambda rows: np.fromiter((i for row in rows for i in row), np.int64, sum(map(len, rows)))
        first = lambda rows: np.cumsum([0, *map(len, rows)])
        a, a_first, b, b_first = flat(a), first(a), flat(b), first(b)
        link_a, link_b, cuts = merge(np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]), a_first)
        a_cut, b_cut = np.zeros(len(a), bool), np.zeros(len(b), bool)
        a_cut[link_a[cuts]] = b_cut[link_b[cuts]] = True
        return Alignment(a, b, a_first, b_first, a_cut, b_cut, link_a, link_b)

    def written(self, x: Alignment) -> Iterator[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3`` with ids in decimal."""
        a_ends, b_ends = np.flatnonzero(x.a_cut) + 1, np.flatnonzero(x.b_cut) + 1
        a_group, b_group = np.cumsum(x.a_cut) - x.a_cut, np.cumsum(x.b_cut) - x.b_cut
        names = np.empty(len(x.a) + len(x.b), np.int64)
        # A group's A tokens stand after all earlier groups' B tokens, its B tokens after its A tokens.
        names[np.arange(len(x.a)) + np.r_[0, b_ends][a_group]] = 3 * x.a + x.a_cut
        names[np.arange(len(x.b)) + a_ends[b_group]] = 3 * x.b + 2 * x.b_cut
        for start, end in zip(x.a_first[:-1] + x.b_first[:-1], x.a_first[1:] + x.b_first[1:], strict=True):
            yield b"".join(map(self.names.__getitem__, names[start:end].tolist()))[:-1]


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, pieces: bytes) -> Aligner:
    return Aligner(ranks, pieces)


def align_texts(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """Per row of (doc_id, text) its ``groups``: an array of (a array<int>, b array<int>), the ids on either side.

    ``ranks`` and ``pieces`` are the contents of a tiktoken rank file and a sentencepiece model. Texts that are
    null or empty, or that the second tokenizer does not render byte for byte, have no groups.
    """

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = _aligner(ranks, pieces).align(batch["text"].fill_null("").to_pylist())
            sides = []
            for ids, cut in ((x.a, x.a_cut), (x.b, x.b_cut)):
                ends = pa.array(np.r_[0, np.flatnonzero(cut) + 1], pa.int32())
                sides.append(pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32())))
            ends = pa.array(np.r_[0, np.cumsum(x.a_cut)][x.a_first], pa.int32())
            groups = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["a", "b"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], groups], ["doc_id", "groups"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, groups array<struct<a: array<int>, b: array<int>>>")


def link_counts(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """How each text of (doc_id, text) aligns, and how usual its links are in the whole table.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is the most frequent of
    its A token, ties included), count_sum (over links, the number of rows with the pair) and groups_sha256 (of the
    groups as :meth:`Aligner.written`; empty without tokens). Texts without groups in :func:`align_texts` have zeros.
    """

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks, pieces)
        kinds = len(aligner.b_size)
        for batch in slices(batches, "text"):
            x = aligner.align(batch["text"].fill_null("").to_pylist())
            owner = np.repeat(np.arange(len(batch)), np.diff(x.a_first))[x.link_a]
            span = len(aligner.a_size) * kinds
            keys, times = np.unique(owner * span + x.a[x.link_a] * kinds + x.b[x.link_b], return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(batch) + 1) * span), pa.int32())
            digests = [hashlib.sha256(text).hexdigest() if text else "" for text in aligner.written(x)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(x.a_first)),
                    pa.array(np.diff(x.b_first)),
                    pa.array(np.diff(np.r_[0, np.cumsum(x.a_cut)][x.a_first])),
                    pa.array(np.bincount(owner, minlength=len(batch))),
                    pa.array(digests, pa.string()),
                    pa.ListArray.from_arrays(ends, pa.array(keys % span)),
                    pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())),
                ],
                ["doc_id", *sizes, "groups_sha256", "pairs", "times"],
            )

    sizes = ["n_a", "n_b", "n_groups", "n_links"]
    columns = ", ".join(f"{name} long" for name in sizes)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {columns}, groups_sha256 string, pairs array<long>, times array<int>"
    rows = docs.select("doc_id", "text").mapInArrow(summarise, schema)
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "alignments")
    b_kinds = sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size()
    of_token = Window.partitionBy(F.floor(F.col("pair") / b_kinds))
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = staged(counts.withColumn("best", (F.col("n") == F.max("n").over(of_token)).cast("int")), "pair-counts")
    return _weighed(rows, counts).select("doc_id", *sizes, "n_best", "count_sum", "groups_sha256")


def _weighed(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add n_best and count_sum to ``rows`` from the (pair, n, best) of their pairs."""
    top = counts.orderBy(F.desc("n"), "pair").limit(LOCAL_PAIRS).toArrow().sort_by("pair")
    shared = rows.sparkSession.sparkContext.broadcast([top[c].to_numpy() for c in ("pair", "n", "best")])

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            pairs, times = batch["pairs"].flatten().to_numpy(), batch["times"].flatten().to_numpy().astype(np.int64)
            first = np.r_[0, np.cumsum(batch["pairs"].value_lengths().to_numpy())]
            place = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            local = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = lambda x: pa.array(np.diff(np.r_[0, np.cumsum(np.where(local, x * times, 0))][first]))
            ends = pa.array(np.r_[0, np.cumsum(~local)][first], pa.int32())
            rest = pa.StructArray.from_arrays([pa.array(pairs[~local]), pa.array(times[~local])], ["pair", "times"])
            values = (best[place], n[place]) if len(known) else (times, times)
            columns = [batch["row"], *map(sums, values), pa.ListArray.from_arrays(ends, rest)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_best", "count_sum", "rest"])

    schema = "row long, n_best long, count_sum long, rest array<struct<pair: long, times: long>>"
    near = staged(rows.select("row", "pairs", "times").mapInArrow(weigh, schema), "frequent-pairs")
    far = (
        near.select("row", F.explode("rest").alias("x"))
        .select("row", "x.pair", "x.times")
        .join(counts, "pair")
        .groupBy("row")
        .agg(F.sum(F.col("best") * F.col("times")).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more_sum"))
    )
    total = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    sums = near.join(far, "row", "left").select("row", total("n_best", "more_best"), total("count_sum", "more_sum"))
    return rows.drop("pairs", "times").join(sums, "row")


def piece_model(path: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Content of a sentencepiece model; without a path, of ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alignment of the tokens of two published vocabularies over every document."""
    return link_counts(read_table(spark, base_dir, "documents"), rank_file(), piece_model())
