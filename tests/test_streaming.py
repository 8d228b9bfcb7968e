"""Streaming jobs: results independent of batching and order, and resumable after a stop."""

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.plans import atm, epidemic
from tablewright.sources.store import TableStore
from tablewright.sources.tables import FEED_COLUMNS, FEED_SCHEMA
from tablewright.streaming import atm as atm_stream
from tablewright.streaming import epidemic as epi_stream
from tablewright.streaming import upserts
from tablewright.streaming.sources import read_stream
from tablewright.streaming.updates import current_values, update_log_writer
from tests.oracle import assert_same_rows, data_dir

ODD = data_dir("odd")


def _split_table(name: str, pieces: int, reverse: bool = True) -> tuple[str, list[str]]:
    """Copy table ``name`` of the odd data into ``pieces`` files, later rows first."""
    table = pq.read_table(os.path.join(ODD, f"{name}.parquet"))
    step = -(-table.num_rows // pieces)
    chunks = [table.slice(i * step, step) for i in range(pieces)]
    if reverse:
        chunks.reverse()
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return staging, paths


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _arrive(paths, folder, upto):
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def _rows(spark, path):
    return atm_stream.read_transactions(spark, path).select(*FEED_COLUMNS)


@pytest.mark.parametrize("max_files", [None, 1])
def test_consolidate_stream_resumes_and_matches_batch(spark, max_files):
    _, paths = _split_table("atm_feed", 3)
    source, out = _fresh(), _fresh()
    _arrive(paths, source, 1)
    stream = read_stream(spark, source, FEED_SCHEMA, max_files_per_trigger=max_files)
    atm_stream.consolidate_stream(stream, f"{out}/table", f"{out}/cp").awaitTermination()
    first = _rows(spark, f"{out}/table").count()
    _arrive(paths, source, 3)  # the rest arrives while the job is stopped
    stream = read_stream(spark, source, FEED_SCHEMA, max_files_per_trigger=max_files)
    atm_stream.consolidate_stream(stream, f"{out}/table", f"{out}/cp").awaitTermination()
    result = _rows(spark, f"{out}/table")
    assert 0 < first < result.count()
    assert_same_rows(result, ODD, atm.CONSOLIDATED_SQL)
    # a restart with nothing new adds nothing
    stream = read_stream(spark, source, FEED_SCHEMA)
    atm_stream.consolidate_stream(stream, f"{out}/table", f"{out}/cp").awaitTermination()
    assert _rows(spark, f"{out}/table").count() == result.count()


def test_hourly_counts_count_late_rows_in_their_hour(spark):
    _, paths = _split_table("atm_feed", 4)
    source, out = _fresh(), _fresh()
    for upto in (2, 4):
        _arrive(paths, source, upto)
        stream = read_stream(spark, source, FEED_SCHEMA, max_files_per_trigger=1)
        atm_stream.hourly_counts_stream(stream, f"{out}/table", f"{out}/log", f"{out}/cp").awaitTermination()
    got = atm_stream.read_hourly_counts(spark, f"{out}/log")
    assert_same_rows(got, ODD, atm_stream.HOURLY_COUNTS_SQL)


def test_epi_stream_counts_every_row_once(spark):
    _, paths = _split_table("epi_cases", 3)
    source, out = _fresh(), _fresh()
    for upto in (1, 3, 3):
        _arrive(paths, source, upto)
        stream = read_stream(spark, source, epi_stream.CASES_SCHEMA, max_files_per_trigger=1)
        epi_stream.global_daily_stream(stream, f"{out}/log", f"{out}/cp").awaitTermination()
    got = epi_stream.read_global_daily(spark, f"{out}/log")
    assert_same_rows(got, ODD, epidemic.GLOBAL_DAILY_SQL)


def _orders(spark):
    return spark.read.parquet(os.path.join(ODD, "order_headers.parquet"))


def test_upsert_independent_of_batching_and_order(spark):
    headers = _orders(spark)
    store = TableStore(spark, root=f"{_fresh()}/tables")
    whole = sorted(tuple(r) for r in upserts.upsert_orders(store, "orders_a", headers, start_empty=True).collect())
    late_first = headers.where(F.col("revision_number") > 1)
    early = headers.where(F.col("revision_number") <= 1)
    upserts.upsert_orders(store, "orders_b", late_first, start_empty=True)
    upserts.upsert_orders(store, "orders_b", early)  # old revisions arrive after newer ones
    again = upserts.upsert_orders(store, "orders_b", headers)  # the same rows again
    assert sorted(tuple(r) for r in again.collect()) == whole
    assert_same_rows(again, ODD, upserts.CURRENT_ORDERS_TABLE_SQL)


def test_upsert_stream_matches_batch(spark):
    _, paths = _split_table("order_headers", 3)
    source, out = _fresh(), _fresh()
    store = TableStore(spark, root=f"{out}/tables")
    schema = _orders(spark).schema
    for upto in (1, 3):
        _arrive(paths, source, upto)
        stream = read_stream(spark, source, schema, max_files_per_trigger=1)
        upserts.upsert_orders_stream(stream, store, "orders_streamed", f"{out}/cp").awaitTermination()
    assert_same_rows(spark.table("orders_streamed"), ODD, upserts.CURRENT_ORDERS_TABLE_SQL)


def test_replayed_batch_completes_a_half_written_one(spark):
    feed = spark.read.parquet(os.path.join(ODD, "atm_feed.parquet"))
    out = _fresh()
    table, log = f"{out}/table", update_log_writer(f"{out}/log")
    atm_stream.create_transactions(spark, table)
    early = feed.where("start_time < '2021'")
    log(atm_stream.hourly_additions(early, table, 0), 0)
    # made up: the first attempt at the next batch stopped after some of its rows
    atm_stream.append_new_rows(feed.where("atm_id < 'ATM5' OR start_time LIKE '%3'"), table, 1)
    for _ in range(2):
        log(atm_stream.hourly_additions(feed, table, 1), 1)
    assert_same_rows(_rows(spark, table), ODD, atm.CONSOLIDATED_SQL)
    assert_same_rows(atm_stream.read_hourly_counts(spark, f"{out}/log"), ODD, atm_stream.HOURLY_COUNTS_SQL)


STREAM_JOBS = [
    (atm_stream.atm_feed_stream_consolidate, "atm_feed", atm.CONSOLIDATED_SQL),
    (atm_stream.atm_stream_hourly_counts, "atm_feed", atm_stream.HOURLY_COUNTS_SQL),
    (epi_stream.epi_stream_global_daily, "epi_cases", epidemic.GLOBAL_DAILY_SQL),
]


@pytest.mark.parametrize("job,name,sql", STREAM_JOBS, ids=[name.__name__ for name, _, _ in STREAM_JOBS])
def test_jobs_read_folder_tables_and_resume(spark, job, name, sql):
    _, paths = _split_table(name, 3)
    base, progress = _fresh(), _fresh()
    os.mkdir(os.path.join(base, f"{name}.parquet"))
    _arrive(paths, os.path.join(base, f"{name}.parquet"), 2)
    job(spark, base, progress).count()
    _arrive(paths, os.path.join(base, f"{name}.parquet"), 3)
    assert_same_rows(job(spark, base, progress), ODD, sql)
    # nothing new: the same result, and no further micro-batch
    batches = len(os.listdir(os.path.join(progress, "checkpoint", "commits")))
    assert_same_rows(job(spark, base, progress), ODD, sql)
    assert len(os.listdir(os.path.join(progress, "checkpoint", "commits"))) == batches


def test_streamed_job_reads_a_single_file(spark):
    assert_same_rows(atm_stream.atm_feed_stream_consolidate(spark, ODD), ODD, atm.CONSOLIDATED_SQL)


def test_update_log_tolerates_replayed_batches(spark):
    log = f"{_fresh()}/log"
    write = update_log_writer(log)
    first = spark.createDataFrame([("a", 1), ("b", 5)], "k string, total long")
    write(first, 0)
    write(first, 0)  # the same micro-batch replayed after a failure
    write(spark.createDataFrame([("a", 3)], "k string, total long"), 1)
    got = sorted(tuple(r) for r in current_values(spark, log, ["k"]).collect())
    assert got == [("a", 3), ("b", 5)]
