"""Snapshot, restore and publish jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mastline.operators import matrix as mx
from mastline.operators.common import staged_masts, tracked_operators
from mastline.plans.cycle import run_cycle
from mastline.plans.publish import committed_versions, publish, read_published
from mastline.plans.rebuild import rebuild_and_publish as rebuild
from mastline.session import work_root
from mastline.sources import snapshots, store
from mastline.sources.tables import read_tables

SNAPSHOT_TABLES = ("supports", "antennes", "departements")


def snapshot_version(now: dt.datetime | None = None) -> str:
    """Version names sort in time order: vYYYYMMDDTHHMMSS."""
    return (now or dt.datetime.now(dt.timezone.utc)).strftime("v%Y%m%dT%H%M%S")


def export_snapshot(spark: SparkSession, folder: str, version: str | None = None,
                    names: tuple[str, ...] = SNAPSHOT_TABLES) -> DataFrame:
    """A timestamped, compressed copy of the staging tables with a manifest of row counts."""
    tables = read_tables(spark, folder, *names)
    root = store.join(work_root(spark, "export_snapshot"), "snapshots")
    return snapshots.export_snapshot(tables, root, version or snapshot_version(), list(names))


def restore_snapshot(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    """Write a snapshot of the staging tables, then restore it into a fresh target root."""
    tables = read_tables(spark, folder, *SNAPSHOT_TABLES)
    root = work_root(spark, "restore_snapshot")
    version = version or snapshot_version()
    snapshots.export_snapshot(tables, store.join(root, "snapshots"), version)
    return snapshots.restore_snapshot(spark, store.join(root, "snapshots"), version, store.join(root, "target"))


def publish_snapshot(spark: SparkSession, folder: str, f: float = 1.0, version: str | None = None) -> DataFrame:
    """Gate, copy as a new version, re-gate and commit the staging tables and the matrix."""
    t = read_tables(spark, folder, "supports", "antennes", "departements", "frequences", "exploitants")
    operators = tracked_operators(t["exploitants"])
    masts = staged_masts(t["supports"], ["longitude", "latitude"])
    matrix = mx.dense_matrix(masts, mx.antenna_counts_by_mast(t["antennes"], t["frequences"], operators), operators,
                             ["support_id", "longitude", "latitude"])
    tables = {**t, "supports_antennes": matrix}
    return publish(spark, tables, store.join(work_root(spark, "publish_snapshot"), "published"),
                   version or snapshot_version(), f)


PUBLISH_SNAPSHOT_SQL = """WITH c AS (
  SELECT 'supports' AS table_name, count(*) AS n, 72000 AS lo, 180000 AS hi FROM supports
  UNION ALL SELECT 'antennes', count(*), 2400000, 5000000 FROM antennes
), g AS (SELECT table_name, n, CAST(lo AS BIGINT) AS lo, CAST(hi AS BIGINT) AS hi, n BETWEEN lo AND hi AS ok FROM c)
SELECT 'staging' AS stage, table_name, n, lo, hi, ok FROM g
UNION ALL
SELECT 'published', table_name, CASE WHEN (SELECT bool_and(ok) FROM g) THEN n END, lo, hi,
       CASE WHEN (SELECT bool_and(ok) FROM g) THEN ok ELSE false END FROM g"""


# Start time of the default weekly cycle.
CYCLE_START = dt.datetime(2026, 7, 6, 20, 0, 0)


def run_full_cycle(spark: SparkSession, folder: str, now: dt.datetime = CYCLE_START, f: float = 1.0) -> DataFrame:
    """A whole weekly cycle: reset, requests, mailbox ingest, then post-import and
    publish once no department is pending or missing. Returns the cycle's report."""
    tables = read_tables(spark, folder, "departements", "notices", "downloads", "replies", "supports", "antennes",
                         "frequences", "exploitants")
    return run_cycle(spark, tables, work_root(spark, "run_full_cycle"), now, f)


MATRIX_SCHEMA = ("support_id bigint, exploitant string, longitude decimal(9,6), latitude decimal(9,6), "
                 "nbr_antennes_activees bigint, nbr_antennes_non_activees bigint")


def rebuild_and_publish(spark: SparkSession, folder: str, published: str | None = None, version: str | None = None,
                        now: dt.datetime = CYCLE_START) -> DataFrame:
    """Rebuild the register from every delivered file, run the post-import and publish all of it as one
    version; returns the matrix that readers then see, which has no rows in a store without any version.

    ``published`` is the store to publish to, by default a new one."""
    tables, work = read_tables(spark, folder, "downloads", "departements", "frequences", "exploitants"), work_root(spark, "rebuild")
    published = published or store.join(work, "published")
    rebuild(spark, tables, work, published, version or snapshot_version(), now)
    if not committed_versions(spark, published):
        return spark.createDataFrame([], MATRIX_SCHEMA)
    return read_published(spark, published, "supports_antennes")
