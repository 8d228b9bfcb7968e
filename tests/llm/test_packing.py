"""Packed pieces against the published tokenizer; all texts are made up."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tablewright.llm import packing
from tablewright.llm.tokens import added_tokens, rank_file


def test_pieces_equal_the_published_tokenizer(spark):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    parts = ["word", " ", "  ", "\n", "é", "<|endoftext|>", "<|", "!", "42", "日本"]
    texts = [None, "", "<|endoftext|>", " <|endoftext|>  x", *("".join(rng.choices(parts, k=rng.randint(1, 400))) for _ in range(80))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = packing.pack_documents(docs, rank_file(), 64, added_tokens()).collect()
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*coder.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 64 or 64
        bounds = [0, *range(first, len(ids) + 1, 64)]
        for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
            expected.append((doc_id, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    filled = {}
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 64
