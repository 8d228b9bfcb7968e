"""The corpus pipeline on small tables with planted cases; all texts, insults and secrets are made up."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture
def folder(tmp_path, spark):
    def write(texts, labels):
        rows = [(i, text, "en", "made-up", len(text or "")) for i, text in texts]
        spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(i, 1, toxic) for i, toxic in labels], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_planted_cases_are_caught_and_clean_documents_stay(spark, folder):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(500)]
    plain = lambda: " ".join(rng.choices(words, k=60))
    insult = lambda: f"{plain()} grumblefoo {plain()} snarkbaz"
    clean = [(i, plain()) for i in range(200)]
    toxic = [(i, insult()) for i in range(200, 260)]
    copied, near = plain(), plain()
    planted = [
        (1000, copied), (1001, copied.upper()), (1002, "a different text"),
        (1100, near), (1101, near + " more"), (1102, "more " + near),
        (1200, insult()),
        (1300, f"{plain()} password = hunter2hunter2"),
        (1400, None), (1401, ""), (None, "a text without an id"), (1500, plain() * 100),
    ]
    base = folder(clean + toxic + planted, [(i, int(i >= 200)) for i in range(260)])
    packed = corpus_pipeline.run(spark, base).collect()
    kept = {row.doc_id for row in packed}
    assert kept == {i for i, _ in clean} | {1001, 1002, 1100, 1300, 1401, None, 1500}
    sequences = {}
    for row in packed:
        sequences[row.sequence_id] = sequences.get(row.sequence_id, 0) + row.length
    assert max(sequences.values()) <= 2048


def test_texts_with_four_fifths_in_common_are_near_copies(spark):
    words = [f"word{i}" for i in range(104)]
    # Two changed words far apart leave 90 of 110 shingles in common, four leave 80 of 120.
    changed = lambda *at: " ".join("changed" if i in at else w for i, w in enumerate(words))
    rows = [(i, text, "en", "made-up", len(text)) for i, text in enumerate([changed(), changed(30, 60), changed(20, 40, 60, 80)])]
    kept = corpus_pipeline.reject_near_copies(spark, spark.createDataFrame(rows, DOCUMENTS), "")
    assert sorted(row.doc_id for row in kept.collect()) == [0, 2]


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "token: abcdefabcdef12 end", "en", "s", 25), (2, None, None, None, None)], DOCUMENTS)
    cleaned = corpus_pipeline.redact(spark, docs, "")
    assert cleaned.schema == docs.schema
    assert [tuple(r) for r in cleaned.orderBy("doc_id").collect()] == [
        (1, "[REDACTED] end", "en", "s", 14), (2, None, None, None, None)]


def test_empty_tables_give_an_empty_result(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0


def test_stages_keep_the_columns_of_documents(spark, folder):
    base = folder([(1, "one text"), (2, "another text")], [(1, 0)])
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumn("digest", F.lit("clash")).withColumn("score", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns and kept.count() == 2
