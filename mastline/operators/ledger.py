"""Ledger operators: request queue, cycle reset, stamps, trace collection, export log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mastline.functions.replies import is_success
from mastline.functions.times import parse_stamp
from mastline.operators.common import bounded_broadcast
from mastline.sources import store

# Ledger attributes the import trace records, laid out as ledger columns.
TRACED_ATTRIBUTES = ("dp_erreurs", "dp_nom_fichier_zip", "dp_date_demande_export",
                     "dp_date_telechargement_fichiers", "dp_date_import")
# Trace attributes that stamp the request and import times.
STAMP_KINDS = (("dp_date_demande_export", "request"), ("dp_date_import", "import"))


def next_departments(departements: DataFrame, n: int = 1) -> DataFrame:
    """The first n unrequested departments by code in binary string order, ranked.
    The ledger has a fixed size, so ranking the n chosen rows in one place is fine."""
    order = [F.col("dp_numero"), F.col("dp_id")]
    chosen = departements.where(F.col("dp_date_demande_export").isNull()).orderBy(*order).limit(n)
    return chosen.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "dp_id", "dp_numero")


def reset_cycle(departements: DataFrame, now: dt.datetime, only: str | None = None) -> DataFrame:
    """Clear the request, download, file and import fields; with ``only``, mark every
    other department as requested at ``now`` so that only it is pending."""
    if only is None:
        request = F.lit(None).cast("timestamp_ntz")
    else:
        request = F.when(F.col("dp_numero") == F.lit(only), F.lit(None).cast("timestamp_ntz")).otherwise(
            F.lit(now).cast("timestamp_ntz"))
    return departements.withColumns({
        "dp_date_demande_export": request,
        "dp_date_telechargement_fichiers": F.lit(None).cast("timestamp_ntz"),
        "dp_nom_fichier_zip": F.lit(None).cast("string"),
        "dp_date_import": F.lit(None).cast("timestamp_ntz"),
    })


def trace_stamps(trace: DataFrame) -> DataFrame:
    """Latest request and import stamps per dp_id from the import trace."""
    kinds = dict(STAMP_KINDS)
    ts = parse_stamp(F.col("value"))
    rows = trace.where(F.col("attribute").isin(*kinds)).withColumn("_ts", ts).where(F.col("_ts").isNotNull())
    return rows.groupBy("dp_id").agg(*[
        F.max(F.when(F.col("attribute") == attr, F.col("_ts"))).alias(f"_{kind}") for attr, kind in STAMP_KINDS])


def stamp_departments(departements: DataFrame, stamps: DataFrame) -> DataFrame:
    """Each ledger date becomes its latest stamp, else keeps its value."""
    joined = departements.join(bounded_broadcast(stamps), "dp_id", "left")
    return joined.withColumns({
        "dp_date_demande_export": F.coalesce("_request", "dp_date_demande_export"),
        "dp_date_import": F.coalesce("_import", "dp_date_import"),
    }).drop("_request", "_import")


def collect_import_trace(departements: DataFrame, trace: DataFrame) -> DataFrame:
    """Per ledger row, each traced attribute's non-NULL values concatenated in seq order."""
    kept = trace.where(F.col("attribute").isin(*TRACED_ATTRIBUTES) & F.col("value").isNotNull())
    per_attr = kept.groupBy("dp_id", "attribute").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "value"))), lambda x: x["value"]), "")
        .alias("v"))
    wide = per_attr.groupBy("dp_id").pivot("attribute", list(TRACED_ATTRIBUTES)).agg(F.first("v"))
    return departements.select("dp_id").join(wide, "dp_id", "left").select("dp_id", *TRACED_ATTRIBUTES)


def successful_replies(replies: DataFrame) -> DataFrame:
    return replies.where(is_success("body"))


def export_log_rows(replies: DataFrame) -> DataFrame:
    """Export-log rows for successful replies; the reply id keys the log."""
    return successful_replies(replies).select(
        "reply_id", F.col("reply_id").alias("exp_id"), F.col("dp_id").alias("exp_departement"),
        F.col("ts").alias("exp_date"))


def request_round(departements: DataFrame, replies: DataFrame) -> DataFrame:
    """Ledger stamped with the latest successful request per department, with the
    rank of each still-unrequested department in code order."""
    latest = (successful_replies(replies).where(F.col("ts").isNotNull())
              .groupBy("dp_id").agg(F.max("ts").alias("_ts")))
    stamped = departements.join(latest, "dp_id", "left").withColumn(
        "dp_date_demande_export", F.coalesce("_ts", "dp_date_demande_export")).drop("_ts")
    requested = F.col("dp_date_demande_export").isNotNull()
    order = Window.partitionBy(requested).orderBy("dp_numero", "dp_id")
    return stamped.withColumn("requested", requested).withColumn(
        "next_rank", F.when(~requested, F.row_number().over(order)).cast("int"))


def label_ledger(departements: DataFrame, labels: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Ledger rows of labelled departments get the (last-named) archive and the import time."""
    per_dep = labels.where(F.col("departement").isNotNull()).groupBy(
        F.upper(F.rtrim("departement")).alias("_k")).agg(F.max("archive").alias("_archive"))
    joined = departements.withColumn("_k", F.upper(F.rtrim("dp_numero"))).join(per_dep, "_k", "left")
    return joined.withColumns({
        "dp_nom_fichier_zip": F.coalesce("_archive", "dp_nom_fichier_zip"),
        "dp_date_import": F.when(F.col("_archive").isNotNull(), F.lit(loaded_at).cast("timestamp_ntz"))
                          .otherwise(F.col("dp_date_import")),
    }).drop("_k", "_archive")


EXPORT_LOG_SCHEMA = "reply_id bigint, exp_id bigint, exp_departement bigint, exp_date timestamp_ntz"


def append_export_log(spark: SparkSession, log_path: str, rows: DataFrame) -> DataFrame:
    """Append rows to the export log unless their reply is already logged; a replay adds nothing."""
    if store.exists(spark, log_path):
        existing = store.read_written(spark, log_path, EXPORT_LOG_SCHEMA)
        rows = rows.join(existing.select("reply_id"), "reply_id", "left_anti")
    store.write_table(rows, log_path, mode="append")
    return store.read_written(spark, log_path, EXPORT_LOG_SCHEMA)
