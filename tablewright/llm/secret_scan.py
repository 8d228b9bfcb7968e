"""Secret scan: fixed patterns, and random strings found by how badly a tokenizer compresses them.

A byte-pair vocabulary packs natural words into few tokens, so text runs at several characters
per token, while random keys and passwords fall apart into pieces of one or two characters.
A string of key characters is reported when it has few characters per token and is no known
digest or identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.staging import slices, with_field
from tablewright.llm.tokens import encoding, rank_file
from tablewright.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Strings long enough to be a key, made of the characters of base64 and its URL form.
KEY_LIKE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

#: Identifiers and digests that look random but are no secrets.
KNOWN = re.compile(
    r"""
      [0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}   # UUID
    | [0-9a-fA-F]{32} | [0-9a-fA-F]{40} | [0-9a-fA-F]{56} | [0-9a-fA-F]{64}          # MD5, SHA-1, SHA-224, SHA-256
    | [0-9a-fA-F]{96} | [0-9a-fA-F]{128}                                             # SHA-384, SHA-512
    | sha(256|384|512)-[A-Za-z0-9+/]+=*                                              # subresource integrity
    """,
    re.VERBOSE,
)
#: Dates, names and paths: numbers and single-case words between separators.
PARTS = re.compile(r"[-_/=+]*+(?:(?:[0-9]++|[A-Z]?[a-z]++[0-9]{0,4}+|[A-Z]++)(?:[-_/=+]++|\Z))*+")
#: Runs of letters long enough to tell words from random letters.
LETTERS = re.compile(r"[A-Za-z]{3,}")

#: Fewest characters per token of a string that is taken for language.
CHARS_PER_TOKEN = 2.0

# For Arrow's linear-time matcher, to pass quickly over texts without a possible match.
_MAYBE = r"(?i)(password|passwd|secret|token|api_?key)|[0-9a-f]{16}|[A-Za-z0-9+/_=-]{16}"


def looks_random(found: str, coder: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> bool:
    """Whether a key-like string has few characters per token and is no known digest or identifier.

    Numbers and separators, as in dates and paths, take a token for every few characters, so among
    such parts only the letters are judged.
    """
    if KNOWN.fullmatch(found):
        return False
    parts = LETTERS.findall(found) if PARTS.fullmatch(found) else [found]
    return sum(map(len, parts)) < chars_per_token * sum(len(coder.encode_ordinary(part)) for part in parts)


def find_secrets(text: str, coder: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """Spans (start, kind index, end) in code points, sorted; spans of one kind never overlap."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 16]
    for m in KEY_LIKE.finditer(text):
        if looks_random(m[0], coder, chars_per_token):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def secret_spans(docs: DataFrame, ranks: bytes, text_column: str = "text", chars_per_token: float = CHARS_PER_TOKEN) -> DataFrame:
    """Add ``secrets``: an array of (start, end, kind) per row, in code points, end exclusive.

    ``ranks`` is the content of a tiktoken rank file. Whole texts are read; a null or empty text
    has an empty array. An input column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks)
        for batch in slices(batches, text_column):
            maybe = pc.match_substring_regex(batch[text_column], _MAYBE).fill_null(False).to_pylist()
            texts = batch[text_column]
            found = [
                [{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in find_secrets(texts[i].as_py(), coder, chars_per_token)]
                if hit
                else []
                for i, hit in enumerate(maybe)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "secrets"])

    schema = with_field(docs, "secrets", "array<struct<start:int,end:int,kind:string>>")
    return docs.mapInArrow(scan, schema)


def redact(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by ``mark``."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, ranks: bytes, text_column: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """Replace every secret in ``text_column`` by ``mark``; all rows and all other columns stay as they are."""

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks)
        for batch in slices(batches, text_column):
            place = batch.schema.get_field_index(text_column)
            maybe = pc.match_substring_regex(batch[place], _MAYBE).fill_null(False).to_pylist()
            texts = [
                redact(text, find_secrets(text, coder), mark) if hit else text
                for text, hit in zip(batch[place].to_pylist(), maybe, strict=True)
            ]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch[place].type))

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Secrets in every document: counts per fixed kind, and all spans as ``kind:start:end`` joined by commas.

    ``base_sha256`` digests the spans of the fixed kinds (assign, access, hex) alone.
    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = secret_spans(docs, rank_file(ranks_path))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        count("random"),
    )
