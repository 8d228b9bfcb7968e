"""Access to published tokenizer rank files."""

from __future__ import annotations

import base64
import hashlib
import json
import os
from functools import lru_cache

import tiktoken

#: Split pattern that belongs to the published rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file(path: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Content of a rank file; without a path, of ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Each token's bytes with its rank, which is its id."""
    pairs = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def added_tokens(path: str | None = None, name: str = "byte_bpe_50k.json") -> dict[str, int]:
    """Tokens that a tokenizer file adds to its vocabulary, with their ids; each stands whole wherever it occurs in a text."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


@lru_cache(maxsize=2)
def encoding(content: bytes, added: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    """Tokenizer over the content of a rank file and ``added`` tokens; a worker builds it once."""
    name = hashlib.sha256(content).hexdigest()
    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(content), special_tokens=dict(added))
