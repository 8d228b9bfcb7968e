"""Token alignment against a comparison of all tokens' byte ranges; all texts are made up."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tablewright.llm import token_alignment
from tablewright.llm.tokens import rank_file, read_ranks

FOLDER = os.environ["TOKENIZER_DIR"]


def spans(tokens):
    ends = [0]
    for token in tokens:
        ends.append(ends[-1] + len(token))
    return list(zip(ends, ends[1:]))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    parts = ["the", " ", "  ", "\n", "\t", "über", "ing", "日本", "😀", "é", "1984", "'s", "<s>", "</s>", "<|endoftext|>", "\x00", "ﬁ", "x" * 30]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(60)]
    return [None, "", " ", "▁a", "a▁", "<0x41>", "plain words " * 900, "z" * 5000, *made, made[0], made[0]]


def brute_force(texts):
    a_coder = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_coder.encode_special_tokens = True
    b_coder = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    a_bytes = {i: token for token, i in read_ranks(rank_file()).items()}
    assert ByteLevel().decode([a_coder.id_to_token(262)]).encode() == a_bytes[262]
    piece = lambda i: bytes([int(b_coder.id_to_piece(i)[3:-1], 16)]) if b_coder.is_byte(i) else b_coder.id_to_piece(i).replace("▁", " ").encode()
    rows = []
    for text in texts:
        whole = " " + (text or "")
        a, b = a_coder.encode(whole, add_special_tokens=False).ids, b_coder.encode(text or "")
        a_parts, b_parts = [a_bytes[i] for i in a], [piece(i) for i in b]
        if not text or b"".join(a_parts) != whole.encode() or b"".join(b_parts) != whole.encode():
            a, b, a_parts, b_parts = [], [], [], []
        a_spans, b_spans = spans(a_parts), spans(b_parts)
        links = []
        for i, (start, end) in enumerate(a_spans):
            links += [(a[i], b[j]) for j, (s, e) in enumerate(b_spans) if s < end and start < e]
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        inside = lambda ids, where, s, e: ",".join(str(i) for i, (x, y) in zip(ids, where) if s <= x and y <= e)
        groups = [inside(a, a_spans, s, e) + "|" + inside(b, b_spans, s, e) for s, e in zip([0, *cuts], cuts)]
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    counts = Counter(pair for row in rows for pair in set(row[3]))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (k, *row[:3], len(row[3]), sum(counts[p] == best[p[0]] for p in row[3]), sum(counts[p] for p in row[3]), hashlib.sha256(row[4].encode()).hexdigest() if row[4] else "")
        for k, row in enumerate(rows)
    ]


@pytest.mark.parametrize("lane, local", [(256, 1 << 20), (3, 20), (3, 0)])
def test_equals_comparing_all_tokens(spark, texts, monkeypatch, lane, local):
    monkeypatch.setattr(token_alignment, "LANE", lane)
    monkeypatch.setattr(token_alignment, "LOCAL_PAIRS", local)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    found = token_alignment.link_counts(docs, rank_file(), token_alignment.piece_model())
    assert sorted(map(tuple, found.collect())) == brute_force(texts)


def test_groups_and_an_empty_table(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = token_alignment.piece_model()
    rows = token_alignment.align_texts(docs, rank_file(), model).collect()
    written = lambda groups: ";".join(",".join(map(str, g.a)) + "|" + ",".join(map(str, g.b)) for g in groups)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest() if text else ""
    assert {r.doc_id: digest(written(r.groups)) for r in rows} == {r[0]: r[-1] for r in brute_force(texts)}
    assert token_alignment.link_counts(docs.limit(0), rank_file(), model).count() == 0
