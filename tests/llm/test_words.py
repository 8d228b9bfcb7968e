"""Word hashes tell different words apart."""

import numpy as np
import pyarrow as pa
import tiktoken

from tablewright.llm import byte_pairs, markov_model, near_copies
from tablewright.llm.tokens import SPLIT_PATTERN, rank_file, read_ranks
from tablewright.llm.words import word_hashes


def two_words():
    """Two made-up words of 1,024 letters that a polynomial modulo a power of two cannot tell apart."""
    signs = [bin(i).count("1") % 2 for i in range(1024)]
    return "".join("ab"[s] for s in signs), "".join("ba"[s] for s in signs)


def test_hashes_depend_on_the_word_alone():
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("ab"), size)) for size in rng.integers(1, 130, 3000)] + [*two_words()]
    hashes, _ = word_hashes(pa.array([" ".join(words)]))
    again, first = word_hashes(pa.array([None, *words[::-1], ""]))
    assert hashes.tolist() == again[::-1].tolist() and first[-1] == len(words)
    assert len(set(hashes.tolist())) == len(set(words))


def test_long_words_are_not_confused(spark):
    a, b = two_words()
    rows = [(1, a), (2, b), (3, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    components = near_copies.near_copy_components(docs).collect()
    assert {r.doc_id: r.component_id for r in components} == {1: 1, 2: 2, 3: 1}
    ranks = rank_file()
    coder = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    ids, starts = byte_pairs.BytePairs(ranks).encode([a, b])
    assert ids[: starts[1]].tolist() == coder.encode_ordinary(a) and ids[starts[1] :].tolist() == coder.encode_ordinary(b)
    counts = markov_model.count_words(docs).collect()
    assert sorted(r.n for r in counts) == [1, 2]
