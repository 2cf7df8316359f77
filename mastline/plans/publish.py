"""Publishing registers in a store that several jobs share.

A version holds the ledger, antennas, masts and matrix of one run. An attempt claims its version's name,
checks the row counts that are offered, copies all tables into the version's own folder and checks the
copy. Its outcome is then added to the store's log as one file. That file is what readers go by: they
follow the newest version that the log calls committed, so all its tables come into view at once, and an
attempt that failed or died leaves them on the version before. Nothing is changed or deleted later, so
every committed version can still be read, and the log tells why the others failed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.operators.gates import gate_rows, scaled_bounds, table_counts
from mastline.sources import store

PUBLISHED_TABLES = ("departements", "antennes", "supports", "supports_antennes")
GATED_TABLES = ("supports", "antennes")
LOG, NAMES = "_log", "_names"
LOG_SCHEMA = ("version string, finished_at bigint, table_name string, n bigint, lo bigint, hi bigint, ok boolean, "
              "n_published bigint, committed boolean, n_before bigint")


def _counts(tables: dict[str, DataFrame], bounds: dict[str, tuple[int, int]]) -> dict:
    return {r.table_name: r for r in gate_rows(table_counts(*(tables[name] for name in GATED_TABLES)), bounds=bounds).collect()}


def publish(spark: SparkSession, tables: dict[str, DataFrame], root: str, version: str, f: float = 1.0,
            bounds: dict[str, tuple[int, int]] | None = None, n_missing: int = 0) -> DataFrame:
    """Try to publish tables as a version of the store at ``root``. Returns four rows: the gates of the
    offered and of the published masts and antennas.

    ``bounds`` are the row counts allowed, by default the national ones times ``f``. Nothing is copied
    while ``n_missing`` requested departments have not been imported. A version's name can be used
    once, whatever became of it."""
    bounds = bounds or scaled_bounds(f)
    if not store.claim(spark, store.join(root, NAMES, version)):
        raise FileExistsError(f"version {version} was already published, or tried, under {root}")
    before = {r.table_name: r.n_published for r in read_log(spark, root).where(F.col("version") == current_version(spark, root)).collect()}
    offered, copied = _counts(tables, bounds), {}
    if all(r.ok for r in offered.values()) and not n_missing:
        for name in PUBLISHED_TABLES:
            if name in tables:
                store.write_table(tables[name], store.join(root, version, name))
        copied = _counts({name: spark.read.parquet(store.join(root, version, name)) for name in GATED_TABLES}, bounds)
    committed = bool(copied) and all(r.ok and r.n == offered[name].n for name, r in copied.items())
    rows = [(version, time.time_ns(), name, r.n, r.lo, r.hi, r.ok, copied[name].n if copied else None, committed, before.get(name))
            for name, r in offered.items()]
    store.write_table(spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1), store.join(root, LOG), mode="append")
    report = [("staging", name, r.n, r.lo, r.hi, r.ok) for name, r in offered.items()]
    report += [("published", name, copied[name].n if copied else None, r.lo, r.hi, bool(copied) and copied[name].ok)
               for name, r in offered.items()]
    return spark.createDataFrame(report, "stage string, table_name string, n bigint, lo bigint, hi bigint, ok boolean")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """One row for each attempt that came to an end and gated table."""
    path = store.join(root, LOG)
    return store.read_written(spark, path, LOG_SCHEMA) if store.exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions that readers have seen or see, in the order they were committed."""
    found = read_log(spark, root).where("committed").groupBy("version").agg(F.max("finished_at").alias("at"))
    return [r.version for r in found.orderBy("at").collect()]


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_published(spark: SparkSession, root: str, table: str, version: str | None = None) -> DataFrame:
    """A table of a committed version, by default of the newest one."""
    versions = committed_versions(spark, root)
    if not versions or version is not None and version not in versions:
        raise FileNotFoundError(f"no committed version {version or ''} under {root}")
    return spark.read.parquet(store.join(root, version or versions[-1], table))


def publish_history(spark: SparkSession, root: str) -> DataFrame:
    """All attempts with their gates: n rows offered, the bounds, whether the version was committed and is
    the current one, and how many rows readers saw before the attempt."""
    is_current = F.coalesce(F.col("version") == F.lit(current_version(spark, root)), F.lit(False))
    return read_log(spark, root).select("version", "table_name", "n", "lo", "hi", "ok", "committed", is_current.alias("is_current"), "n_before")
