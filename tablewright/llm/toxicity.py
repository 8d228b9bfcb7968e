"""Toxicity by the nearest labelled examples, found by a block-max inverted index.

Words, and the beginnings of words (so that inflected forms are recognised), are terms. Texts
become TF-IDF vectors over all terms of the labelled examples. Each term's weight grows with what it
tells about the label, so insults count for much and common words for little, but none is left
out, and a few wrong labels only lower a weight. One more component is the same in every text, so a
single weak term does not outweigh an otherwise clean text.

Examples stand in blocks of similar length of vector. Each term's largest weight in a block bounds a
text's cosine with all examples of the block by one sum. Exact cosines are computed only in blocks whose
bound reaches the nearest examples found so far. The labels of the nearest, weighted by similarity, give
the score, and they are its evidence.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.staging import slices, staged
from tablewright.llm.words import byte_hashes, word_bounds
from tablewright.sources.tables import read_table

#: Most labelled rows that the classifier is fitted on, taken by a hash of their id.
EXAMPLES = 20_000
#: Bytes of the word beginnings that are terms.
BEGINNINGS = (4, 5, 6)
#: Examples with the average share of toxic ones that are added to those with a term: tames rare terms.
PRIOR = 30
#: Weight of the component that all texts have.
COMMON = 2.0
#: Most terms of all examples together, each counted once per text; bounds the index whatever their length.
TERMS = 40_000_000
#: Examples in a block, and those whose weights stand in memory as a matrix.
BLOCK, PART = 64, 2048
#: A term is frequent if more than this share of all pairs of a text and an example have it in common.
#: This decides on speed alone.
FREQUENT = 0.0015
#: Texts that are compared with the examples at once.
TEXTS = 512
#: Examples that vote on a text, and those that are given as evidence.
NEIGHBOURS, EVIDENCE = 25, 5


def term_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All terms of the texts, repeated ones too, in ascending order, and the position of each one's text."""
    data, starts, ends, first = word_bounds(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(first))
    terms, owners = [byte_hashes(data, starts, ends)], [owner]
    for size in BEGINNINGS:
        long = ends - starts > size
        terms.append(byte_hashes(data, starts[long], starts[long] + size))
        owners.append(owner[long])
    term, owner = np.concatenate(terms).view(np.int64), np.concatenate(owners)
    order = np.argsort(term)
    return term[order], owner[order]


def counted(owner: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of a text's position and a number below 2**32, in order, and how often each occurs."""
    keys = np.sort(owner.astype(np.int64) << 32 | place)
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[new] >> 32, keys[new] & 0xFFFFFFFF, np.diff(np.r_[new, len(keys)])


def term_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms: (text's position, term, count), sorted by text, then term."""
    term, owner = term_places(texts)
    first = np.r_[True, term[1:] != term[:-1]][: len(term)]
    owner, place, counts = counted(owner, np.cumsum(first) - 1)
    return owner, term[first][place], counts


def term_weights(toxic: np.ndarray, total: np.ndarray, toxic_examples: int, examples: int) -> np.ndarray:
    """IDF times the information that a term gives about the label, from the numbers of examples with it."""
    base = np.clip(toxic_examples / examples, 1e-9, 1 - 1e-9)
    share = np.clip((toxic + PRIOR * base) / (total + PRIOR), 1e-9, 1 - 1e-9)
    information = share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base))
    return (np.log((examples + 1) / (total + 1)) + 1) * np.maximum(information, 0)


class ExampleIndex:
    """Unit vectors of labelled examples with a block-max inverted index; EXAMPLES and TERMS bound its size.

    It travels as compressed arrays, which are unpacked on first use: the driver only passes them on.
    """

    ids: np.ndarray
    labels: np.ndarray
    norms: np.ndarray  # per example, ascending
    terms: np.ndarray  # sorted
    weights: np.ndarray  # per term
    pointers: np.ndarray  # per term, where its postings start; the end last
    examples: np.ndarray  # the postings' examples, ascending within a term
    counts: np.ndarray

    def __init__(self, packed: bytes):
        self.packed = packed

    def __getstate__(self) -> dict:
        return {"packed": self.packed}

    def __getattr__(self, name: str):
        if name not in (*ExampleIndex.__annotations__, "values"):
            raise AttributeError(name)
        for key, (kind, size, content) in pickle.loads(self.packed).items():
            setattr(self, key, np.frombuffer(pa.decompress(content, size, "zstd"), kind))
        self.values = np.empty(len(self.counts), np.float32)
        for first in range(0, len(self.weights), 1 << 16):
            places = self.pointers[first : first + (1 << 16) + 1]
            here = slice(places[0], places[-1])
            values = np.repeat(self.weights[first : first + (1 << 16)].astype(np.float32), np.diff(places))
            self.values[here] = values * (1 + np.log(self.counts[here], dtype=np.float32)) / self.norms[self.examples[here]]
        return self.__dict__[name]

    def unpacked(self) -> ExampleIndex:
        """This index without its compressed form, for a task that only searches it."""
        if self.packed:
            self.values
            self.packed, self.counts = b"", self.counts[:0]
        return self

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray, terms: list[np.ndarray], counts: np.ndarray) -> ExampleIndex:
        """Index examples with ``sizes`` distinct terms each, which stand in a row with their counts.

        ``terms`` comes in pieces and is used up, so that few arrays of its length are in memory at once.
        """
        known = np.unique(np.concatenate([np.zeros(0, np.int64), *map(np.unique, terms)]))
        places = np.empty(sum(map(len, terms)), np.int32)
        at = 0
        while terms:
            piece = terms.pop()
            places[len(places) - at - len(piece) : len(places) - at] = np.searchsorted(known, piece)
            at += len(piece)
            del piece
        examples = np.repeat(np.arange(len(ids), dtype=np.min_scalar_type(len(ids))), sizes)
        total = np.bincount(places, minlength=len(known))
        toxic = np.bincount(places[labels.astype(bool)[examples]], minlength=len(known))
        weights = term_weights(toxic, total, labels.sum(), len(ids)) if len(ids) else np.zeros(0)
        values = weights.astype(np.float32)[places]
        values *= 1 + np.log(counts, dtype=np.float32)
        starts = np.cumsum(np.r_[0, sizes])
        squares = [np.dot(values[a:b], values[a:b]) for a, b in zip(starts[:-1], starts[1:])]
        del values
        norms = np.sqrt(np.array(squares, np.float32) + COMMON**2).astype(np.float32)
        # Number the examples by length of vector; sort by term, and within a term by number.
        order = np.lexsort((ids, norms))
        number = np.empty(len(ids), examples.dtype)
        number[order] = np.arange(len(ids))
        examples = number[examples]
        for key in (lambda: examples, lambda: places.astype(np.uint16), lambda: (places >> 16).astype(np.uint16)):
            by = np.argsort(key(), kind="stable")
            places, examples, counts = places[by], examples[by], counts[by]
            del by
        arrays = {
            "ids": ids[order], "labels": labels[order], "norms": norms[order], "terms": known, "weights": weights,
            "pointers": np.cumsum(np.r_[0, total]), "examples": examples, "counts": counts,
        }
        pack = lambda x: (x.dtype.str, x.nbytes, pa.compress(pa.py_buffer(np.ascontiguousarray(x)), "zstd", asbytes=True))
        return cls(pickle.dumps({name: pack(x) for name, x in arrays.items()}))

    def _ends(self, place: np.ndarray, start: np.ndarray, example: int) -> np.ndarray:
        """For each term, from ``start`` on, the first posting of ``example`` or a later one: a binary search over all at once."""
        low, high = start.copy(), self.pointers[place + 1]
        while (open_ := low < high).any():
            middle = np.where(open_, (low + high) // 2, 0)
            before = self.examples[middle] < example
            low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
        return low

    def _postings(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The postings from ``start`` to ``end`` of each term, one term after the other, and how many each has."""
        sizes = end - start
        postings = np.repeat(start - np.cumsum(sizes) + sizes, sizes)
        postings += np.arange(len(postings))
        return postings, sizes

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors: (text's position, term's position, weight) by text, and each text's common component."""
        term, owner = term_places(texts)
        place = np.minimum(np.searchsorted(self.terms, term), max(0, len(self.terms) - 1))
        known = self.terms[place] == term if len(self.terms) else np.zeros(len(term), bool)
        owner, place, counts = counted(owner[known], place[known])
        weight = (1 + np.log(counts)) * self.weights[place]
        norm = np.sqrt(np.bincount(owner, weight**2, len(texts)) + COMMON**2)
        return owner, place, (weight / norm[owner]).astype(np.float32), (COMMON / norm).astype(np.float32)

    def nearest(self, texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Per text the ``k`` examples with the largest cosine, nearest first and of equals the smaller id, and these cosines."""
        owner, place, weight, common = self.vectors(texts)
        terms, column, uses = np.unique(place, return_inverse=True, return_counts=True)
        often = uses * (self.pointers[terms + 1] - self.pointers[terms]) > FREQUENT * len(texts) * len(self.ids)
        row = np.where(often, np.cumsum(often) - 1, -1)[column]
        vectors = np.zeros((len(texts), often.sum()), np.float32)
        vectors[owner[row >= 0], row[row >= 0]] = weight[row >= 0]
        # Rare terms have few postings, so their share of each cosine is computed outright.
        cosines = common[:, None] * (COMMON / self.norms).astype(np.float32)
        owner, place, weight = owner[row < 0], place[row < 0], weight[row < 0]
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        for text, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            postings, sizes = self._postings(self.pointers[place[a:b]], self.pointers[place[a:b] + 1])
            cosines[text] += np.bincount(self.examples[postings], self.values[postings] * np.repeat(weight[a:b], sizes), len(self.ids))
        terms = terms[often]
        done = self.pointers[terms]
        # The first part is short, as nothing is ruled out before it.
        edges = [0, *range(PART // 4, len(self.ids), PART), len(self.ids)]
        least = np.full(len(texts), -1, np.float32)
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            own = cosines[:, start:stop]
            blocks = -(-own.shape[1] // BLOCK)
            matrix = np.zeros((len(terms), blocks * BLOCK), np.float32)
            end = self._ends(terms, done, stop)
            postings, sizes = self._postings(done, end)
            matrix[np.repeat(np.arange(len(terms)), sizes), self.examples[postings].astype(np.int64) - start] = self.values[postings]
            done = end
            firsts = np.arange(0, own.shape[1], BLOCK)
            bounds = vectors @ matrix.reshape(len(terms), blocks, BLOCK).max(2) + np.maximum.reduceat(own, firsts, axis=1)
            # The margin covers the rounding of both sums.
            hopeful = bounds >= least[:, None] - 1e-5
            for block, first in enumerate(firsts.tolist()):
                near = np.flatnonzero(hopeful[:, block])
                here = slice(first, min(first + BLOCK, own.shape[1]))
                own[near, here] += vectors[near] @ matrix[:, here]
                own[np.flatnonzero(~hopeful[:, block]), here] = -1
            # Another look at the nearest pays where much was compared.
            much = np.flatnonzero(hopeful.mean(1) > 0.2)
            if len(much) and own.shape[1] >= k:
                least[much] = np.maximum(least[much], np.partition(own[much], -k, axis=1)[:, -k])
        best = np.empty((len(texts), k), np.int64)
        for text, limit in enumerate(least):
            chosen = np.flatnonzero(cosines[text] >= limit)
            best[text] = chosen[np.lexsort((self.ids[chosen], -cosines[text, chosen]))[:k]]
        return best, np.take_along_axis(cosines, best, 1).astype(np.float64)

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text a score from 0 to 1, its nearest examples and their cosines; without examples 0 and none."""
        shown = min(EVIDENCE, len(self.ids))
        scores, examples, cosines = np.zeros(len(texts)), np.empty((len(texts), shown), np.int64), np.empty((len(texts), shown))
        for start in range(0, len(texts) if len(self.ids) else 0, TEXTS):
            near, found = self.nearest(texts.slice(start, TEXTS), min(NEIGHBOURS, len(self.ids)))
            here = slice(start, start + len(near))
            votes = found**2
            scores[here] = np.minimum(1, (votes * self.labels[near]).sum(1) / votes.sum(1))
            examples[here], cosines[here] = near[:, :shown], found[:, :shown]
        return scores, examples, cosines


def fit_examples(labelled: DataFrame, examples: int = EXAMPLES) -> ExampleIndex:
    """Index examples from rows of (doc_id long, text, toxic 0 or 1).

    Rows with a null doc_id or label are left out. At most ``examples`` rows take part, and fewer if these have more than
    :data:`TERMS` terms. One task builds the index, whose size these bounds limit.
    """
    chosen = labelled.filter("doc_id is not null and toxic is not null").select("doc_id", "text", "toxic")
    chosen = staged(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples), "examples")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owner, term, counts = term_rows(batch["text"])
            ends = pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, x) for x in (pa.array(term), pa.array(counts, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], *lists], ["doc_id", "toxic", "terms", "counts"])

    rows = (
        chosen.select("doc_id", F.col("toxic").cast("int"), "text")
        .repartition(2 * chosen.sparkSession.sparkContext.defaultParallelism, "doc_id")
        .mapInArrow(count, "doc_id long, toxic int, terms array<long>, counts array<int>")
    )
    rows = staged(rows, "example-terms")
    size, number = rows.agg(F.sum(F.size("terms")), F.count("*")).first()
    if (size or 0) > TERMS:
        rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(int(number * TERMS / size))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"doc_id": np.int64, "toxic": np.int8, "size": np.int32, "counts": np.uint16}
        parts = {name: [np.zeros(0, kind)] for name, kind in kinds.items()}
        terms, batch, values = [], None, None
        for batch in batches:
            values = {"doc_id": batch["doc_id"], "toxic": batch["toxic"], "size": batch["terms"].value_lengths(), "counts": batch["counts"].flatten()}
            for name, kind in kinds.items():
                # A term that stands in a text more often counts as the largest number that fits.
                parts[name].append(np.minimum(values[name].to_numpy(), np.iinfo(kind).max).astype(kind))
            terms.append(batch["terms"].flatten().to_numpy().copy())
        ids, labels, sizes, counts = (np.concatenate(parts.pop(name)) for name in kinds)
        yield pa.RecordBatch.from_arrays([pa.array([ExampleIndex.build(ids, labels, sizes, terms, counts).packed], pa.binary())], ["index"])
        del batch, values
        pa.default_memory_pool().release_unused()

    return ExampleIndex(rows.repartition(1).mapInArrow(build, "index binary").toArrow()["index"][0].as_py())


def score_toxicity(docs: DataFrame, index: ExampleIndex, text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: ``row`` (all its columns), ``score`` from 0 to 1, and ``evidence``.

    ``evidence`` has the nearest examples: doc_id, toxic, similarity. A null text counts as empty;
    an empty text is as likely toxic as the examples that say least.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = shared.value.unpacked()
        for batch in slices(batches, "text"):
            scores, near, cosines = examples.judge(batch["text"])
            near_ids, labels = examples.ids[near.ravel()], examples.labels[near.ravel()].astype(np.int32)
            items = pa.StructArray.from_arrays(
                [pa.array(near_ids, pa.int64()), pa.array(labels), pa.array(cosines.ravel())], ["doc_id", "toxic", "similarity"]
            )
            ends = pa.array(np.arange(len(batch) + 1) * near.shape[1], pa.int32())
            evidence = pa.ListArray.from_arrays(ends, items)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(scores), evidence], ["row", "score", "evidence"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text_column}`").alias("text"))
    evidence = "array<struct<doc_id: bigint, toxic: int, similarity: double>>"
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double, evidence {evidence}")


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of each document: the CRC-32 of its id in decimal text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def fit_labels(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Fit on labelled documents outside fold 0 of 5, which is held out; repeated ids count once."""
    training = labels.filter(fold("doc_id", 5) != 0).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    training = training.filter("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    texts = docs.select("doc_id", "text").join(F.broadcast(training), "doc_id")
    return fit_examples(texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, evidence."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    index = fit_labels(docs, read_table(spark, base_dir, "labels"))
    return score_toxicity(docs, index).select(
        "row.doc_id",
        F.coalesce(fold("row.doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )
