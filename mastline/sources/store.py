"""Writing and reading the engine's own tables: compressed Parquet folders.

Every write goes to a new folder and fails if the folder already exists, so no job
replaces data it did not make. The one exception is a stream's per-batch folder,
which a replayed batch (one whose earlier attempt never committed) writes again with
``mode=REPLAY``. Reading back a written table also cuts the lineage, so
a lost executor recomputes from the written files, not from the raw inputs.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

CODEC = "zstd"
# Write mode of a stream batch that replaces the output of its own uncommitted attempt.
REPLAY = "overwrite"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode).option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_written(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def persist(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` and return the written copy (same rows, lineage cut)."""
    write_table(df, path, mode)
    return read_written(df.sparkSession, path, df.schema)


def persist_all(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write tables that don't depend on each other under ``root``, all at a time, and return the written
    copies. Planning and small stages of one then fill the gaps of the others. If one fails, so does the call."""
    session = next(iter(tables.values())).sparkSession
    with ThreadPoolExecutor(len(tables)) as pool:
        # Each thread inherits the caller's job group and local properties.
        writes = {name: pool.submit(inheritable_thread_target(session)(persist), df, join(root, name)) for name, df in tables.items()}
        return {name: written.result() for name, written in writes.items()}


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file, not a folder."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file, which only one caller ever can; false if it is there already."""
    fs, hpath = _file_system(spark, path)
    return not fs.exists(hpath) and fs.createNewFile(hpath)


def empty_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files without content in a folder, which Spark's own readers pass over."""
    fs, hpath = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile() and not s.getLen()]


def written_batches(spark: SparkSession, path: str, column: str) -> list[int]:
    """Numbers of the whole folders ``column=number`` under a path, smallest first."""
    fs, hpath = _file_system(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    found = sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{column}="))
    return [n for n in found if exists(spark, join(path, f"{column}={n}", "_SUCCESS"))]


def join(*parts: str) -> str:
    return os.path.join(*parts)
