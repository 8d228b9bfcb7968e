"""Stream sources with fixed schemas, and the folders in which streaming jobs keep their progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.sources.store import new_version, work_root
from tablewright.sources.tables import table_path


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder`` with a fixed ``schema``.

    ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: StructType) -> DataFrame:
    """Stream table ``name`` under ``base_dir``, whether it is one file or a folder of part files."""
    # A stream lists a plain path as a folder; as a pattern, the same path may also be a file.
    path = table_path(base_dir, name)
    return read_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def progress_folder_for(spark: SparkSession, job: str, given: str | None) -> str:
    """The folder ``given`` to resume from, or a fresh one that makes ``job`` start from the beginning."""
    return given.rstrip("/") if given else f"{work_root(spark)}/streams/{job}/{new_version()}"
