"""Byte-level BPE encoding and decoding in two tiers.

A text is split into pre-tokens. Tier one looks each distinct pre-token up whole in a minimal
perfect hash of the vocabulary, for all pre-tokens of a batch at once. What is no token itself
goes to tier two: its bytes form a linked list, and a heap of neighbouring pairs joins the pair
of lowest rank, leftmost first, until no pair is in the vocabulary.
"""

from __future__ import annotations

import hashlib
import heapq
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.staging import slices, with_field
from tablewright.llm.tokens import SPLIT_PATTERN, rank_file, read_ranks
from tablewright.llm.words import mix, byte_hashes, text_bytes
from tablewright.sources.tables import read_table

#: Distinct pre-tokens whose merges a worker remembers, at most twice as many.
REMEMBERED = 1 << 18


class PerfectHash:
    """Minimal perfect hash over distinct 64-bit keys: each key has a slot of its own in 0..n-1.

    Keys fall into small buckets. From the largest bucket on, each gets the first displacement
    that sends all its keys to free slots; a bucket with one key names its slot outright.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        # A displacement, or for a bucket with one key its slot as -slot - 1.
        self.displacement = np.zeros(max(1, self.size // 4), np.int64)
        bucket = self._bucket(keys)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(keys[order], np.flatnonzero(np.diff(bucket[order])) + 1) if self.size else []
        free = np.ones(self.size, bool)
        for group in sorted(groups, key=len, reverse=True):
            if len(group) == 1:
                break
            tries = np.arange(32)
            while True:
                slots = self._displaced(group[None, :], tries[:, None])
                ordered = np.sort(slots, 1)
                fits = free[slots].all(1) & (ordered[:, 1:] != ordered[:, :-1]).all(1)
                if fits.any():
                    break
                tries = np.arange(tries[-1] + 1, 3 * tries[-1])
            best = int(np.argmax(fits))
            free[slots[best]] = False
            self.displacement[self._bucket(group[:1])] = tries[best]
        single = np.concatenate([group for group in groups if len(group) == 1] or [keys[:0]])
        self.displacement[self._bucket(single)] = -np.flatnonzero(free) - 1

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) % np.uint64(len(self.displacement))).astype(np.int64)

    def _displaced(self, keys: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        moved = keys + displacement.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mix(moved) % np.uint64(self.size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key outside the set gets the slot of some other key."""
        displacement = self.displacement[self._bucket(keys)]
        return np.where(displacement < 0, -displacement - 1, self._displaced(keys, displacement))


class BytePairs:
    """Encoder and decoder over one rank file."""

    def __init__(self, ranks: bytes):
        self.ranks = read_ranks(ranks)
        tokens = list(self.ranks)
        keys = _hashes(pa.array(tokens, pa.large_binary()))
        self.whole = PerfectHash(keys)
        slots = self.whole.slots(keys)
        self.slot_key = np.zeros(len(keys), np.uint64)
        self.slot_key[slots] = keys
        self.slot_token = [tokens[i] for i in np.argsort(slots).tolist()]
        self.slot_rank = np.zeros(len(keys), np.int64)
        self.slot_rank[slots] = list(self.ranks.values())
        # All tokens' bytes in a row by id, for decoding many ids at once.
        by_rank = dict(zip(self.ranks.values(), tokens, strict=True))
        in_order = [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)]
        self.token_bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self.token_size = np.array([len(token) for token in in_order], np.int64)
        self.token_start = np.cumsum(self.token_size) - self.token_size
        self.split = regex.compile(SPLIT_PATTERN)
        # Merges done lately and before; what is not asked for again is forgotten.
        self.recent: dict[str, array] = {}
        self.older: dict[str, array] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token by merging: a heap of pairs over the linked list of its parts."""
        rank_of, size = self.ranks.get, len(piece)
        end = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        # One number holds a pair's rank, left end and right end, in this order.
        bits = size.bit_length()
        low = (1 << bits) - 1
        heap = []
        for left in range(size - 1):
            if (rank := rank_of(piece[left : left + 2])) is not None:
                heap.append((rank << bits | left) << bits | left + 2)
        heapq.heapify(heap)
        while heap:
            pair = heapq.heappop(heap)
            left, stop = pair >> bits & low, pair & low
            right = end[left]
            # Out of date if either part has been joined to another since.
            if not right or right == size or end[right] != stop:
                continue
            end[left], end[right] = stop, 0
            if stop < size:
                before[stop] = left
                if (rank := rank_of(piece[left : end[stop]])) is not None:
                    heapq.heappush(heap, (rank << bits | left) << bits | end[stop])
            previous = before[left]
            if previous >= 0 and (rank := rank_of(piece[previous:stop])) is not None:
                heapq.heappush(heap, (rank << bits | previous) << bits | stop)
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[piece[at : end[at]]])
            at = end[at]
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's start with the end last."""
        pieces: list[str] = []
        bounds = [0]
        for text in texts:
            pieces += self.split.findall(text)
            bounds.append(len(pieces))
        if not pieces:
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        column = pa.array(pieces, pa.large_string()).dictionary_encode()
        place, distinct = column.indices.to_numpy(), column.dictionary.to_pylist()
        keys = _hashes(column.dictionary)
        slots = self.whole.slots(keys)
        known = self.slot_key[slots] == keys
        # Equal hashes alone do not make a token.
        for i in np.flatnonzero(known).tolist():
            known[i] = self.slot_token[slots[i]] == distinct[i].encode()
        counts = np.ones(len(keys), np.int64)
        rest = np.flatnonzero(~known)
        merged = self._merged([distinct[i] for i in rest.tolist()])
        counts[rest] = [len(ids) for ids in merged]
        starts = np.concatenate([[0], np.cumsum(counts)])
        ids = np.empty(starts[-1], np.int64)
        ids[starts[:-1][known]] = self.slot_rank[slots[known]]
        if merged:
            long = np.repeat(~known, counts)
            ids[long] = np.concatenate(merged)
        lengths = counts[place]
        ends = np.cumsum(lengths)
        out = ids[np.repeat(starts[place] - (ends - lengths), lengths) + np.arange(ends[-1])]
        return out, np.concatenate([[0], ends])[bounds]

    def _merged(self, pieces: list[str]) -> list[array]:
        found = []
        for piece in pieces:
            ids = self.recent.get(piece)
            if ids is None:
                ids = self.older.get(piece)
                if ids is None:
                    ids = array("i", self.merge(piece.encode()))
                if len(piece) <= 64:
                    self.recent[piece] = ids
                if len(self.recent) >= REMEMBERED:
                    self.recent, self.older = {}, self.recent
            found.append(ids)
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        if not len(ids):
            return b""
        sizes = self.token_size[ids]
        ends = np.cumsum(sizes)
        return self.token_bytes[np.repeat(self.token_start[ids] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()


def _hashes(pieces: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(pieces)
    return byte_hashes(data, offsets[:-1], offsets[1:])


@lru_cache(maxsize=1)
def _coder(ranks: bytes) -> BytePairs:
    return BytePairs(ranks)


def encode_texts(docs: DataFrame, ranks: bytes, text_column: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each whole text; a null or empty text has none.

    ``ranks`` is the content of a tiktoken rank file. An input column named ``ids`` is replaced.
    """
    docs = docs.drop("ids")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in slices(batches, text_column):
            ids, starts = coder.encode(batch[text_column].fill_null("").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "ids"])

    return docs.mapInArrow(encode, with_field(docs, "ids", "array<int>"))


def decode_ids(docs: DataFrame, ranks: bytes, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that each row's ids stand for; null ids decode to no bytes."""
    docs = docs.drop("decoded")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in batches:
            rows = (x.values.to_numpy() if x.is_valid else np.zeros(0, np.int64) for x in batch[ids_column])
            out = pa.array([coder.decode(x) for x in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, out], [*batch.schema.names, "decoded"])

    return docs.mapInArrow(decode, with_field(docs, "decoded", "binary"))


def document_token_digests(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and digest both.

    Returns doc_id, n_tokens, ids_sha256 (over the ids as little-endian unsigned 32-bit numbers)
    and decoded_sha256. The digests are taken where the ids are made, so that ids and texts do
    not travel. ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that
    TOKENIZER_DIR names.
    """
    ranks = rank_file(ranks_path)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in slices(batches, "text"):
            ids, starts = coder.encode(batch["text"].fill_null("").to_pylist())
            rows = [ids[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(starts), pa.int64()),
                    pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in rows]),
                    pa.array([hashlib.sha256(coder.decode(x)).hexdigest() for x in rows]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
