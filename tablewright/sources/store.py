"""Versioned tables and named views.

Jobs that publish a table write each run into a fresh version folder under a
shared root and then point a catalog table of that name at it. A rerun
therefore replaces the table as readers see it, never appends a second copy,
and never deletes or overwrites files a reader may be scanning: an earlier
version stays intact until an operator prunes it.

The root is the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
so the same setting that makes ``DataFrame.checkpoint()`` safe also decides
where published tables live.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """Shared folder for published tables, stream state and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, a fresh folder on this
    machine is created and registered as the checkpoint folder; on a cluster an
    unset folder is an error, because a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = None
    try:
        sc = spark.sparkContext
        root = root or sc.getCheckpointDir()
    except Exception:
        sc = None
    if not root and sc is not None and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir to a location all "
            "executors can reach."
        )
    return root.rstrip("/")


def new_version() -> str:
    """A version label that sorts by creation time and never repeats."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


#: Parts of a table that is merged by parts, if not given; more suit tables of many terabytes.
PARTS = 16


class TableStore:
    """Publishes DataFrames as versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{work_root(spark)}/tables").rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def fresh_path(self, name: str) -> str:
        """A new, unused folder for one version of ``name``."""
        return f"{self.location(name)}/{new_version()}"

    def staged(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new folder and return it as read from there, so that later steps do not repeat its work."""
        path = self.fresh_path(f"staged/{name}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def newest(self, name: str) -> DataFrame | None:
        """The newest complete version of table ``name`` under this root, or None before the first.

        Found in the folder itself, so it does not depend on what this session's catalog knows.
        """
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(self.location(name))
        files = folder.getFileSystem(context._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return None
        versions = {status.getPath().getName() for status in files.listStatus(folder)}
        for version in sorted(versions, reverse=True):
            path = f"{self.location(name)}/{version}"
            if files.exists(hadoop.Path(f"{path}/_SUCCESS")):
                return self.spark.read.parquet(path)
        return None

    def _part_folders(self, name: str) -> dict[str, str]:
        """The newest complete folder of each part of table ``name``.

        A version holds the parts that it changed; one whose name ends in ``-all`` replaces the whole table.
        """
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(self.location(name))
        files = folder.getFileSystem(context._jsc.hadoopConfiguration())
        newest: dict[str, str] = {}
        if files.exists(folder):
            for version in sorted(status.getPath().getName() for status in files.listStatus(folder)):
                path = f"{self.location(name)}/{version}"
                if files.exists(hadoop.Path(f"{path}/_SUCCESS")):
                    parts = [status.getPath().getName() for status in files.listStatus(hadoop.Path(path))]
                    newest = {} if version.endswith("-all") else newest
                    newest |= {part: f"{path}/{part}" for part in parts if part.startswith("part=")}
        return newest

    def merge_parts(
        self,
        name: str,
        batch: DataFrame,
        key: str,
        merge: Callable[[DataFrame | None, DataFrame], DataFrame],
        parts: int = PARTS,
        start_empty: bool = False,
    ) -> DataFrame:
        """Merge ``batch`` into the parts of table ``name`` that hold its keys, and return the whole table.

        Rows belong to one of ``parts`` by a hash of ``key``; a table keeps the number that it was first written with.
        ``merge`` gets the stored rows of the touched parts, or None without any, and the batch. Its result becomes the
        new version of these parts, which readers see once it is complete; all others stay as they are. With
        ``start_empty`` nothing stored counts. A table has one writer at a time.
        """
        folders = {} if start_empty else self._part_folders(name)
        parts = int(next(iter(folders)).split("of")[1]) if folders else parts
        number = F.pmod(F.xxhash64(key), F.lit(parts)).cast("string")
        part = F.concat(number, F.lit(f"of{parts}")).alias("part")
        touched = {f"part={row[0]}" for row in batch.select(part).distinct().collect()} if folders else set()
        if touched or not folders:
            known = [folders[k] for k in sorted(touched & set(folders))]
            merged = merge(self.spark.read.parquet(*known) if known else None, batch).withColumn("part", part)
            path = self.fresh_path(name) + ("" if folders else "-all")
            # Rebalancing writes few files per part and splits parts that are too large for one task.
            merged.hint("rebalance", "part").write.partitionBy("part").parquet(path)
            folders = self._part_folders(name)
            if not folders:
                return self.spark.createDataFrame([], merged.drop("part").schema)
        return self.spark.read.parquet(*folders.values())

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and return the table.

        The write goes to a folder no earlier run used; the catalog entry is an
        external table that is pointed at the new folder in one step, so readers
        always find it; only a table whose columns change is created anew.
        An existing managed table or view of that name is never dropped: the
        call fails instead, because dropping it would delete data this store
        did not write.
        """
        existing = self._replaceable(name)
        path = self.fresh_path(name)
        df.write.mode("errorifexists").parquet(path)
        self._point(name, path, existing, df.schema)
        return self.spark.table(name)

    def replace_split(self, df: DataFrame, column: str, tables: dict[str, tuple[str, list[str]]]) -> dict[str, DataFrame]:
        """Write ``df`` once, split by the values of ``column``, and publish each part as a table.

        ``tables`` maps a value of ``column`` to (table name, columns kept in
        that table). The data is written in one pass, partitioned by
        ``column``; each table points at its partition folder, and a value with
        no rows gives an empty table. Returns the tables by name.
        """
        existing = {name: self._replaceable(name) for name, _ in tables.values()}
        path = self.fresh_path("+".join(name for name, _ in tables.values()))
        df.write.mode("errorifexists").partitionBy(column).parquet(path)
        for value, (name, columns) in tables.items():
            schema = df.select(*columns).schema
            self._point(name, f"{path}/{column}={value}", existing[name], schema)
        return {name: self.spark.table(name) for name, _ in tables.values()}

    def _replaceable(self, name: str):
        if not self.spark.catalog.tableExists(name):
            return None
        existing = self.spark.catalog.getTable(name)
        if existing.tableType != "EXTERNAL":
            raise RuntimeError(
                f"{name} exists as a {existing.tableType.lower()} table or view; choose another name"
            )
        return existing

    def _point(self, name: str, path: str, existing, schema: StructType) -> None:
        columns = [(f.name, f.dataType) for f in schema]
        if existing is not None and [(f.name, f.dataType) for f in self.spark.table(name).schema] == columns:
            self.spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{_quoted(path)}'")
            self.spark.catalog.refreshTable(name)
            return
        if existing is not None:
            self.spark.sql(f"DROP TABLE `{name}`")  # external: metadata only
        self.spark.catalog.createTable(name, path=path, source="parquet", schema=schema)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the current version of table ``name``, binding columns by position.

        Each column is cast to the type of the table column in the same
        position, as ``INSERT INTO ... SELECT`` does; a column-count mismatch is
        an error. Appending is not idempotent: a rerun appends again, so jobs
        that must survive reruns publish with :meth:`replace` instead.
        """
        target = self.spark.table(name)
        if len(df.columns) != len(target.columns):
            raise ValueError(f"{name} has {len(target.columns)} columns, got {len(df.columns)}")
        typed = df.select(
            *[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.schema.fields)]
        )
        typed.write.insertInto(name)
        return self.spark.table(name)


def publish_view(spark: SparkSession, name: str, query: str, stored: bool = False) -> DataFrame:
    """Publish SQL text ``query`` as view ``name``, replacing any view of that name; returns the view.

    The text is planned again on every read, so a query over paths also sees files that arrive later.
    The view belongs to this session, or with ``stored`` to the catalog, where every session finds it.
    """
    if stored:
        name = f"`{spark.catalog.currentDatabase()}`.`{name}`"  # not a session's view of that name
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    else:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")
    return spark.table(name)
