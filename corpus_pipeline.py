"""From raw documents to packed training sequences.

Stages run in order, each over all rows that the one before kept: toxic documents go, then exact
copies, then near copies but one of each group; secrets are blacked out; what is left is packed.
Every stage's result is written as Parquet and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.exact_copies import drop_copies
from tablewright.llm.near_copies import drop_near_copies
from tablewright.llm.packing import pack_documents
from tablewright.llm.secret_scan import redact_secrets
from tablewright.llm.staging import staged
from tablewright.llm.tokens import added_tokens, rank_file
from tablewright.llm.toxicity import fit_labels, score_toxicity
from tablewright.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of a half or more."""
    index = fit_labels(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, index).filter("score < 0.5").select("row.*")


def reject_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    return drop_copies(docs)


def reject_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (80% common shingles), the one with the smallest id."""
    return drop_near_copies(docs, similarity=80, matches=38)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts; every document stays, with its new length."""
    return redact_secrets(docs, rank_file()).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences, one row per piece."""
    return pack_documents(docs, rank_file(), added=added_tokens())


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", reject_copies),
    ("near copies", reject_near_copies),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
