"""Ingest operators: deliveries, their parsed members, and how they enter staging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastline.functions import mail
from mastline.functions.departments import postal_prefix
from mastline.operators.common import bounded_broadcast, distributed_running_sum, fits_broadcast
from mastline.session import work_root
from mastline.sources import archives as arc
from mastline.sources import store

# Zipped bytes that one task expands, about.
TASK_BYTES = 1 << 25


def deliveries(downloads: DataFrame) -> DataFrame:
    """Each download with its triage status and attachment name (archive)."""
    return downloads.select("download_id", "url", "fetched_at", "length", "content",
                            mail.triage_status("length", "content").alias("status"),
                            mail.attachment_filename("headers").alias("archive"))


def archive_tasks(files: DataFrame) -> int:
    """Number of tasks that expand files: as many as run at a time, or more where each would get too much."""
    count, volume = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    return max(1, min(count, max(files.sparkSession.sparkContext.defaultParallelism, volume // TASK_BYTES)))


def parsed(downloads: DataFrame, members: tuple[str, ...] = arc.MEMBERS) -> dict[str, DataFrame]:
    """Records of the ok downloads (large enough, readable zip with both members); only the
    chosen members are parsed and stored.

    Returns ``records`` (raw), ``supports`` and ``antennes`` (typed, accepted and
    rejected), and ``files`` (one row per ok download with its archive name)."""
    spark = downloads.sparkSession
    d = deliveries(downloads).where(F.col("status") == "ok")
    # Archives are the unit of work: spread them over tasks by their volume, expand them once,
    # and write the records so the typed views below neither unzip again nor read all columns.
    records = store.persist(arc.read_export_archives(d.repartition(archive_tasks(d)), members), work_root(spark, "records"))
    # Written without their content, files are small enough to be joined with the records where those are.
    files = store.persist(d.select("download_id", "archive", "url", "fetched_at").join(records.where("not ok"), "download_id", "left_anti"),
                          work_root(spark, "deliveries"))
    names = files.select("download_id", "archive")
    return {
        "records": records,
        "files": files,
        "supports": arc.typed_records(records, arc.SUPPORTS_MEMBER).join(names, "download_id"),
        "antennes": arc.typed_records(records, arc.ANTENNAS_MEMBER).join(names, "download_id"),
    }


def first_per_mast(masts: DataFrame, columns: list[str]) -> DataFrame:
    """Per support_id, the accepted record of the smallest archive name, then record
    number; records of unnamed files are skipped."""
    named = masts.where(F.col("accepted") & F.col("archive").isNotNull() & F.col("support_id").isNotNull())
    wanted = [c for c in columns if c not in ("support_id", "archive", "row_no")]
    best = F.min(F.struct("archive", "row_no", *wanted)).alias("w")
    return named.groupBy("support_id").agg(best).select(
        "support_id", *[F.col(f"w.{c}").alias(c) for c in ("archive", "row_no", *wanted)])


def rows_by_mast(antennas: DataFrame, masts: DataFrame, how: str) -> DataFrame:
    """Antenna rows whose mast is among ``masts`` (left_semi) or isn't (left_anti).

    One mast can have a large share of all rows, so they aren't sorted: they pass by the few ids of their task."""
    return antennas.join(masts.hint("shuffle_hash"), "support_id", how)


def delivery_labels(masts: DataFrame, code: Column | None = None) -> DataFrame:
    """Per download: most frequent department code (by default the postal prefix) of accepted
    mast records (ties to the lowest), and the number of distinct codes."""
    rows = masts.where(F.col("accepted")).withColumn("_p", postal_prefix() if code is None else code)
    counts = rows.where(F.col("_p").isNotNull()).groupBy("download_id", "_p").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min(F.struct((-F.col("_n")).alias("_n"), "_p")).alias("_first")
    return counts.groupBy("download_id").agg(first, F.count(F.lit(1)).alias("n_prefixes")).select(
        "download_id", F.col("_first._p").alias("departement"), "n_prefixes")


def new_antenna_rows(batch: DataFrame, first_id: int, loaded_at: dt.datetime) -> DataFrame:
    """Accepted antenna records as staged rows: fresh ids from ``first_id`` on in (archive,
    download, record) order, the load time and activee = 1.

    A record's id is its number in the file plus the largest numbers of all files before, so
    only one row per file is ever sorted and no record moves. Rejected records leave gaps."""
    rows = batch.where(F.col("accepted"))
    tops = store.persist(rows.groupBy("archive", "download_id").agg(F.max("row_no").alias("_top")), work_root(batch.sparkSession, "files"))
    order = ["archive", "download_id"]
    if fits_broadcast(tops):  # few enough files to add up in one task
        ends = tops.withColumn("_end", F.sum("_top").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    else:
        ends = distributed_running_sum(tops, order, "_top", "_end")
    offsets = ends.select("download_id", (F.col("_end") - F.col("_top")).alias("_offset"))
    return rows.join(bounded_broadcast(offsets), "download_id").select(
        (F.lit(first_id) + F.col("_offset") + F.col("row_no") - 1).cast("bigint").alias("antenne_id"),
        "support_id", "numero_station", "exploitant", "type_antenne", "numero_antenne", "dimension", "directivite",
        "azimut", "hauteur_sol", "systeme", "debut", "fin", "unite",
        F.lit(loaded_at).cast("timestamp_ntz").alias("ajout"), F.lit(1).alias("activee"), "archive", "row_no")


def next_antenna_id(antennes: DataFrame) -> int:
    """One more than the largest staged antenna id (1 for an empty table)."""
    top = antennes.agg(F.max("antenne_id")).first()[0]
    return int(top or 0) + 1
