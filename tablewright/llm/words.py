"""Words of whole texts as 64-bit hashes, computed on Arrow buffers without Python strings.

A word is a maximal run of characters other than space and the control characters
tab to carriage return, after lower-casing A-Z only. All of these separators are single
bytes in UTF-8, so the work runs on the bytes of a batch at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multiplier that joins the hashes of neighbouring words.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Words of more bytes are hashed one by one.
LONG = 64

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and each text's start with the end last; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased bytes of all texts, where words start and end in them, and each text's first word."""
    data, offsets = text_bytes(texts)
    gap = _SEPARATOR[data]
    # A word starts where a text starts or a separator stands before, and ends likewise.
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.ones(len(data) + 1, bool)
    before[1:] = gap
    after = np.ones(len(data) + 1, bool)
    after[:-1] = gap
    starts = np.flatnonzero((before | edge) & ~after)
    ends = np.flatnonzero((after | edge) & ~before)
    return _LOWER[data], starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and the position of each text's first word with the end last."""
    data, starts, ends, first = word_bounds(texts)
    return byte_hashes(data, starts, ends), first


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte string ``data[start:end]``: eight bytes at a time are mixed into what came before."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    # Eight bytes as one number, from every position on.
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix(sizes.astype(np.uint64) * BASE + np.uint64(1))
    left = np.flatnonzero((sizes > 0) & (sizes <= LONG))
    for done in range(0, LONG, 8):
        left = left[sizes[left] > done]
        if not len(left):
            break
        spare = np.maximum(0, 8 - (sizes[left] - done)).astype(np.uint64) * np.uint64(8)
        # Shifting drops the bytes after the end.
        hashes[left] = mix((hashes[left] ^ (eights[starts[left] + done] << spare)) * BASE)
    for place in np.flatnonzero(sizes > LONG).tolist():
        digest = hashlib.blake2b(data[starts[place] : ends[place]].tobytes(), digest_size=8).digest()
        hashes[place] = int.from_bytes(digest, "little")
    return hashes


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words of one text; all words as one run if there are fewer."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total = total * BASE + hashes[k : k + len(total)]
    return mix(total + np.uint64(width))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    hashes, bounds = word_hashes(texts)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(shingle_hashes(hashes[start:end], width))
