"""Published tables and views replace, never append."""

import os
import tempfile

from tablewright.sources.store import TableStore, publish_view


def test_replace_swaps_versions(spark):
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.replace("t_versions", spark.range(5))
    second = store.replace("t_versions", spark.range(3))
    assert second.count() == 3
    assert spark.table("t_versions").count() == 3


def test_views_show_files_that_arrive_later(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(4).write.mode("append").parquet(source)
    query = f"SELECT count(*) AS n FROM parquet.`{source}`"
    publish_view(spark, "v_session", query)
    publish_view(spark, "v_stored", query, stored=True)
    spark.range(3).write.mode("append").parquet(source)
    assert spark.table("v_session").first().n == 7
    assert spark.newSession().table("v_stored").first().n == 7
    # a new definition replaces the old one
    for stored in (False, True):
        name = "v_stored" if stored else "v_session"
        assert publish_view(spark, name, "SELECT 1 AS one", stored=stored).columns == ["one"]


def test_newest_version_is_found_without_the_catalog(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, root=root)
    assert store.newest("t_newest") is None
    store.replace("t_newest", spark.range(5))
    store.replace("t_newest", spark.range(3))
    # made up: a later version whose writer stopped half way
    unfinished = os.path.join(store.location("t_newest"), "v99999999999999999999-unfinished")
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    spark.sql("DROP TABLE t_newest")
    assert TableStore(spark, root=root).newest("t_newest").count() == 3


def test_replace_may_change_columns(spark):
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.replace("t_columns", spark.range(5))
    assert store.replace("t_columns", spark.range(2).selectExpr("id", "'x' AS label")).columns == ["id", "label"]


def test_never_drops_a_managed_table_or_view(spark):
    import pytest

    store = TableStore(spark, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    spark.range(3).write.saveAsTable("t_managed_elsewhere")
    with pytest.raises(RuntimeError):
        store.replace("t_managed_elsewhere", spark.range(1))
    assert spark.table("t_managed_elsewhere").count() == 3
    publish_view(spark, "v_elsewhere", "SELECT * FROM range(2)")
    with pytest.raises(RuntimeError):
        store.replace("v_elsewhere", spark.range(1))


def test_append_binds_by_position_and_casts(spark):
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.replace("t_append", spark.createDataFrame([(1, "a")], "id long, label string"))
    extra = spark.createDataFrame([("2", "b")], "other_name string, another string")
    out = store.append("t_append", extra)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "b")]
    assert out.schema["id"].dataType.simpleString() == "bigint"


def test_replace_split_writes_once_and_allows_empty_parts(spark):
    from pyspark.sql import functions as F

    store = TableStore(spark, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    df = spark.range(6).withColumn("side", F.when(F.col("id") < 4, "left").otherwise("right"))
    out = store.replace_split(df, "side", {"left": ("t_left", ["id"]), "right": ("t_right", ["id"]), "none": ("t_none", ["id"])})
    assert sorted(r["id"] for r in out["t_left"].collect()) == [0, 1, 2, 3]
    assert out["t_right"].count() == 2 and out["t_none"].count() == 0
    assert out["t_left"].columns == ["id"]
