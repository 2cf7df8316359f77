"""Versioned snapshots of tables in compressed Parquet, and restoring them.

Every attempt to write a version uses a folder of its own, and the manifest, written last,
names the folders that count. So a version is either whole or absent, an attempt that died
doesn't stand in the way of the next, and nothing is ever deleted. Restored tables work alike:
``_current`` lists all restores, and readers follow the newest."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mastline.sources import store

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "table_name string, version string, n_rows bigint, folder string"
CURRENT = "_current"
CURRENT_SCHEMA = "restored_at bigint, version string, folder string"


def export_snapshot(tables: dict[str, DataFrame], root: str, version: str,
                    names: list[str] | None = None) -> DataFrame:
    """Write the chosen tables as a version under ``root`` and return its manifest. A version
    that is already whole stays as it is, and its manifest is returned. Row counts are observed
    while writing, so a table is read once."""
    spark = next(iter(tables.values())).sparkSession
    manifest = store.join(root, version, MANIFEST)
    if not store.exists(spark, store.join(manifest, "_SUCCESS")):
        attempt, rows = uuid.uuid4().hex[:12], []
        for name in names or list(tables):
            observed = Observation(f"rows_{name}")
            counted = tables[name].observe(observed, F.count(F.lit(1)).alias("n"))
            store.write_table(counted, store.join(root, version, attempt, name))
            rows.append((name, version, int(observed.get["n"]), attempt))
        # An attempt that died while writing its manifest has committed no file of it.
        store.write_table(spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1), manifest, mode="append")
    return read_manifest(spark, root, version).drop("folder")


def read_manifest(spark: SparkSession, root: str, version: str) -> DataFrame:
    path = store.join(root, version, MANIFEST)
    if not store.exists(spark, store.join(path, "_SUCCESS")):
        raise FileNotFoundError(f"snapshot {version} has no manifest under {root}")
    return store.read_written(spark, path, MANIFEST_SCHEMA)


def read_snapshot(spark: SparkSession, root: str, version: str, name: str) -> DataFrame:
    """One table of a whole version."""
    entry = read_manifest(spark, root, version).where(F.col("table_name") == name).first()
    if entry is None:
        raise FileNotFoundError(f"snapshot {version} under {root} has no table {name}")
    return spark.read.parquet(store.join(root, version, entry.folder, name))


def checksum(df: DataFrame) -> DataFrame:
    """Order-insensitive fingerprint of a multiset of rows: the row count and the sums
    of two independent 64-bit row hashes. One pass, no shuffle. The hashes skip NULLs, so
    each column's being NULL is hashed too."""
    cols = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
                  F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"))


def restore_snapshot(spark: SparkSession, root: str, version: str, target_root: str) -> DataFrame:
    """Make a version the current contents of ``target_root``, in place of any tables there, and
    report, per table, its row count and whether it holds exactly the snapshot's rows.

    The tables are written to a new folder and compared first; readers (``read_current``) switch
    to them only if all are equal. A version without a manifest fails before anything is written."""
    rows, folder = [], uuid.uuid4().hex[:12]
    for entry in read_manifest(spark, root, version).collect():
        source = spark.read.parquet(store.join(root, version, entry.folder, entry.table_name))
        restored = store.persist(source, store.join(target_root, folder, entry.table_name))
        same_schema = [(f.name, f.dataType) for f in restored.schema] == [(f.name, f.dataType) for f in source.schema]
        a, b = checksum(source).first(), checksum(restored).first()
        rows.append((entry.table_name, int(b["n"]), bool(same_schema and a == b and b["n"] == entry.n_rows)))
    if all(equal for _, _, equal in rows):
        store.write_table(spark.createDataFrame([(time.time_ns(), version, folder)], CURRENT_SCHEMA),
                          store.join(target_root, CURRENT), mode="append")
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, equal boolean")


def read_current(spark: SparkSession, target_root: str, name: str) -> DataFrame:
    """A table as the newest restore left it."""
    newest = store.read_written(spark, store.join(target_root, CURRENT), CURRENT_SCHEMA).orderBy(F.desc("restored_at")).first()
    return spark.read.parquet(store.join(target_root, newest.folder, name))
