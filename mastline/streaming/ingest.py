"""Streaming ingest of downloaded export files into staging.

Each micro-batch (at most one file) is triaged, unzipped and parsed; accepted masts
and antenna rows, rejected lines and the per-file outcome are each written to a folder
named by the batch id. A replayed batch overwrites its own folders, and the checkpoint
makes a restart skip finished batches, so every file lands in staging exactly once.

The ledger is a stored table as well. A batch reads the ledger that the batch before it left,
stamps it and writes its own; a replayed batch starts from that same ledger again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.functions.departments import final_department, ledger_key
from mastline.operators import ingest
from mastline.operators.common import bounded_broadcast
from mastline.sources import archives as arc
from mastline.sources import store
from mastline.streaming.io import BATCH_COLUMN, run_to_end, stream_table

SUPPORT_OUTPUT = [name for name, _ in arc.SUPPORT_FIELDS]
LEDGER = "departements"
RESULT_COLUMNS = ["download_id", "status", "archive", "departement", "dp_id", "n_supports", "n_antennes", "n_rejects"]


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return store.join(root, table, f"{BATCH_COLUMN}={batch_id}")


def process_batch(batch: DataFrame, batch_id: int, departements: DataFrame, root: str,
                  loaded_at: dt.datetime | None = None) -> None:
    """Stage one micro-batch of downloads; safe to run again for the same batch id."""
    spark = batch.sparkSession
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    found = ingest.deliveries(batch)
    # A batch is read whole whatever is asked of it, so what is small is written first. One table file can hold
    # many archives: they are spread over tasks.
    files = store.persist(found.drop("url", "content"), _batch_path(root, "_files", batch_id), mode=store.REPLAY)
    usable = found.where(F.col("status") == "ok").repartition(ingest.archive_tasks(files.where(F.col("status") == "ok")))
    records = store.persist(arc.read_export_archives(usable), _batch_path(root, "_records", batch_id), mode=store.REPLAY)
    corrupt = records.where("not ok").select("download_id", F.lit(True).alias("_corrupt"))
    names = files.select("download_id", "archive")
    masts = arc.typed_records(records, arc.SUPPORTS_MEMBER).join(names, "download_id")
    antennas = arc.typed_records(records, arc.ANTENNAS_MEMBER).join(names, "download_id")
    labels = ingest.delivery_labels(masts)
    ledger = departements.select("dp_id", F.upper(F.rtrim("dp_numero")).alias("_k"))
    labelled = labels.join(bounded_broadcast(ledger), F.upper(F.rtrim("departement")) == F.col("_k"), "left").drop("_k")

    staged_masts = masts.where("accepted").join(labels.select("download_id", "departement"), "download_id", "left")
    store.write_table(staged_masts.select(*SUPPORT_OUTPUT, "departement", "archive", "row_no"),
                      _batch_path(root, "supports", batch_id), mode=store.REPLAY)
    # Each batch has 2^40 ids of its own, more than a batch can hold rows.
    store.write_table(ingest.new_antenna_rows(antennas, (batch_id + 1) << 40, loaded_at),
                      _batch_path(root, "antennes", batch_id), mode=store.REPLAY)
    rejects = (masts.where(~F.col("accepted")).select("download_id", F.lit(arc.SUPPORTS_MEMBER).alias("member"), "row_no")
               .unionByName(antennas.where(~F.col("accepted"))
                            .select("download_id", F.lit(arc.ANTENNAS_MEMBER).alias("member"), "row_no")))
    store.write_table(rejects, _batch_path(root, "rejects", batch_id), mode=store.REPLAY)

    counts = (masts.select("download_id", "accepted", F.lit(1).alias("_m"))
              .unionByName(antennas.select("download_id", "accepted", F.lit(0).alias("_m")))
              .groupBy("download_id").agg(F.count_if(F.col("accepted") & (F.col("_m") == 1)).alias("n_supports"),
                                          F.count_if(F.col("accepted") & (F.col("_m") == 0)).alias("n_antennes"),
                                          F.count_if(~F.col("accepted")).alias("n_rejects")))
    status = F.when(F.col("_corrupt"), "corrupt").otherwise(F.col("status"))
    ok = status == "ok"
    results = (files.select("download_id", "status", "archive").join(corrupt, "download_id", "left")
               .join(counts, "download_id", "left").join(labelled, "download_id", "left")
               .select("download_id", status.alias("status"), "archive",
                       F.when(ok, F.col("departement")).alias("departement"), F.when(ok, F.col("dp_id")).alias("dp_id"),
                       *[F.when(ok, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(c)
                         for c in ("n_supports", "n_antennes", "n_rejects")]))
    results = store.persist(results, _batch_path(root, "results", batch_id), mode=store.REPLAY)
    final = ingest.delivery_labels(masts, final_department(F.lit(None).cast("string"))).join(files, "download_id")
    before = staged_ledger(spark, departements, root, batch_id)
    store.write_table(stamp_ledger(before, final, loaded_at), _batch_path(root, LEDGER, batch_id), mode=store.REPLAY)


def stamp_ledger(ledger: DataFrame, deliveries: DataFrame, now: dt.datetime) -> DataFrame:
    """Stamp the departments that deliveries (download_id, fetched_at, archive, departement) are labelled
    with: the import time becomes ``now``, and the file name that of the delivery fetched last so far.
    The ledger remembers which one that was in ``last_file``, so deliveries may come in any order."""
    fetch = F.struct("fetched_at", "download_id")
    newest = deliveries.groupBy(ledger_key("departement").alias("_key")).agg(
        F.max(fetch).alias("_file"), F.max_by(F.struct("archive"), fetch).alias("_name"))
    stamped, newer = F.col("_key").isNotNull(), F.col("last_file").isNull() | (F.col("_file") >= F.col("last_file"))
    return ledger.join(newest, ledger_key("dp_numero") == F.col("_key"), "left").withColumns({
        "dp_date_import": F.when(stamped, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("dp_date_import")),
        "dp_nom_fichier_zip": F.when(stamped & newer, F.col("_name.archive")).otherwise(F.col("dp_nom_fichier_zip")),
        "last_file": F.when(stamped & newer, F.col("_file")).otherwise(F.col("last_file")),
    }).select(*ledger.columns)


def staged_ledger(spark: SparkSession, departements: DataFrame, root: str, before: int | None = None) -> DataFrame:
    """The ledger as the newest batch left it, or the newest one ``before`` a batch; the given one before any."""
    done = [i for i in store.written_batches(spark, store.join(root, LEDGER), BATCH_COLUMN) if before is None or i < before]
    if done:
        return spark.read.parquet(_batch_path(root, LEDGER, done[-1]))
    return departements.withColumn("last_file", F.lit(None).cast("struct<fetched_at: timestamp_ntz, download_id: bigint>"))


def stream_archive_ingest(spark: SparkSession, folder: str, departements: DataFrame, root: str,
                          max_files_per_trigger: int = 1, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Run the ingest stream over everything available and return one row per download."""
    source = stream_table(spark, folder, "downloads", max_files_per_trigger)
    query = (source.writeStream.foreachBatch(lambda b, i: process_batch(b, i, departements, root, loaded_at))
             .option("checkpointLocation", store.join(root, "_checkpoint")).trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(store.join(root, "results")).select(*RESULT_COLUMNS)
