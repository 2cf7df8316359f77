"""Streaming jobs: each runs its stream over everything available (restartable from
its checkpoint) and returns the stream's final result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.functions.departments import final_department
from mastline.functions.replies import is_success
from mastline.operators.antennas import with_operator
from mastline.operators.common import operator_name, tracked_operators
from mastline.operators.notices import usable_notices
from mastline.session import work_root
from mastline.sources import store
from mastline.sources.tables import read_tables
from mastline.streaming import ingest as stream_ingest
from mastline.functions.mail import LINK_PREFIX
from mastline.jobs.mail import LINKS_CTE, USABLE_SQL
from mastline.jobs.sqlparts import FINAL, ROWS
from mastline.streaming.io import append_files, latest_state, stream_table, update_aggregate


def stream_notice_links(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Arriving notices turned into download links, exactly once."""
    root = root or work_root(spark, "stream_notice_links")
    links = usable_notices(stream_table(spark, folder, "notices")).select("msg_index", "token", "url", "received_at")
    append_files(links, store.join(root, "links"), store.join(root, "_checkpoint"))
    return spark.read.parquet(store.join(root, "links"))


def stream_export_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export-log rows appended as successful replies arrive, exactly once."""
    root = root or work_root(spark, "stream_export_log")
    replies = stream_table(spark, folder, "replies")
    log = replies.where(is_success("body")).select(
        "reply_id", F.col("dp_id").alias("exp_departement"), F.col("ts").alias("exp_date"))
    append_files(log, store.join(root, "export"), store.join(root, "_checkpoint"))
    return spark.read.parquet(store.join(root, "export"))


def stream_department_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running count of distinct masts per department as mast rows arrive."""
    root = root or work_root(spark, "stream_department_counts")
    rows = stream_table(spark, folder, "supports").select("support_id", final_department().alias("departement"))
    counts = rows.dropDuplicates(["departement", "support_id"]).groupBy("departement").agg(
        F.count(F.lit(1)).alias("n_masts"))
    update_aggregate(counts, store.join(root, "counts"), store.join(root, "_checkpoint"), ["departement"])
    return latest_state(spark, store.join(root, "counts"), ["departement"])


def stream_load_rate(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Antenna rows loaded per hour of load time; late rows are never dropped."""
    root = root or work_root(spark, "stream_load_rate")
    rows = stream_table(spark, folder, "antennes")
    per_archive = rows.groupBy(F.window("ajout", "1 hour").start.alias("window_start"), "archive").agg(
        F.count(F.lit(1)).alias("n_rows"))
    update_aggregate(per_archive, store.join(root, "per_archive"), store.join(root, "_checkpoint"), ["window_start", "archive"])
    state = latest_state(spark, store.join(root, "per_archive"), ["window_start", "archive"])
    return state.groupBy("window_start").agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                                             F.count_distinct("archive").alias("n_archives"))


def stream_matrix_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Live and pending counts per mast and tracked operator kept up to date as antenna rows arrive.

    The stream counts every mast; unknown ones are left out on reading, so the join sees one row
    per mast and operator, not every antenna row of a crowded mast."""
    root = root or work_root(spark, "stream_matrix_counts")
    t = read_tables(spark, folder, "supports", "frequences", "exploitants")
    operators = tracked_operators(t["exploitants"])
    rows = stream_table(spark, folder, "antennes").select("support_id", "exploitant", "debut", "fin")
    classified = with_operator(rows, t["frequences"], operators).where(F.col("op").isNotNull())
    counts = classified.groupBy("support_id", "op").agg(
        F.count_if(~F.col("pending")).alias("live"), F.count_if(F.col("pending")).alias("pending"))
    update_aggregate(counts, store.join(root, "counts"), store.join(root, "_checkpoint"), ["support_id", "op"])
    state = latest_state(spark, store.join(root, "counts"), ["support_id", "op"]).join(
        t["supports"].select("support_id").distinct(), "support_id", "left_semi")
    return state.select("support_id", operator_name(F.col("op"), operators).alias("exploitant"), "live", "pending")


def stream_archive_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Downloaded files streamed into staging, one file per batch at most; one result row per download."""
    root = root or work_root(spark, "stream_archive_ingest")
    ledger = read_tables(spark, folder, "departements")["departements"]
    return stream_ingest.stream_archive_ingest(spark, folder, ledger, root)


# Import time that the default ledger run stamps.
IMPORTED_AT = dt.datetime(2026, 7, 1)


def stream_archive_ingest_ledger(spark: SparkSession, folder: str, root: str | None = None, now: dt.datetime = IMPORTED_AT) -> DataFrame:
    """The department ledger after streaming every downloaded file into staging: each department that a
    file is labelled with has its import time and the name of its newest file."""
    root = root or work_root(spark, "stream_archive_ingest_ledger")
    ledger = read_tables(spark, folder, "departements")["departements"]
    stream_ingest.stream_archive_ingest(spark, folder, ledger, root, loaded_at=now)
    return stream_ingest.staged_ledger(spark, ledger, root).select(
        "dp_id", "dp_numero", "dp_date_demande_export", "dp_nom_fichier_zip", "dp_date_import")


STREAM_NOTICE_LINKS_SQL = f"""WITH {LINKS_CTE}
SELECT msg_index, token, '{LINK_PREFIX}' || token AS url, received_at FROM l WHERE {USABLE_SQL}"""

STREAM_EXPORT_LOG_SQL = """SELECT reply_id, dp_id AS exp_departement, ts AS exp_date FROM replies
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.success')) = 'BOOLEAN'
  AND CAST(json_extract(body, '$.success') AS BOOLEAN)"""

STREAM_DEPARTMENT_COUNTS_SQL = f"""SELECT ({FINAL}) AS departement, count(DISTINCT support_id) AS n_masts
FROM supports GROUP BY 1"""

STREAM_LOAD_RATE_SQL = """SELECT date_trunc('hour', ajout) AS window_start, count(*) AS n_rows, count(DISTINCT archive) AS n_archives
FROM antennes GROUP BY 1"""

STREAM_MATRIX_COUNTS_SQL = f"""WITH {ROWS}
SELECT support_id, op AS exploitant, count(*) FILTER (WHERE NOT pending) AS live, count(*) FILTER (WHERE pending) AS pending
FROM rows WHERE op IS NOT NULL AND support_id IN (SELECT support_id FROM supports) GROUP BY 1, 2"""
