"""Import ticks over the mailbox.

A tick reads notices in mailbox order, deleting each, and stops after processing the
first usable export notice: it fetches the download the notice links to, triages it,
stages it when ok and records the outcome. Draining the mailbox runs ticks until no
notice is left; the tick that deletes a notice is one more than the number of usable
notices before it, so all ticks are computed at once from a running count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.functions import mail
from mastline.operators import ingest
from mastline.operators.common import distributed_running_sum
from mastline.operators.notices import download_for_urls, with_links
from mastline.sources import archives as arc
from mastline.sources import store
from mastline.sources.tables import column_names

SUPPORT_OUTPUT = [name for name, _ in arc.SUPPORT_FIELDS]


def ticks(notices: DataFrame, downloads: DataFrame) -> DataFrame:
    """Every notice with the tick that deletes it, its action and, for processed
    notices, the matched download and its status."""
    linked = with_links(notices).withColumn(
        "usable", mail.is_export_subject("subject") & F.col("token").isNotNull())
    counted = distributed_running_sum(linked, ["msg_index"], F.col("usable").cast("int"), "_seen")
    ticked = counted.withColumn("tick", (F.col("_seen") - F.col("usable").cast("int") + 1).cast("int"))
    urls = ticked.where("usable").select("url").distinct()
    matched = download_for_urls(urls, downloads)
    out = ticked.join(matched, "url", "left")
    return out.select("msg_index", "tick", F.when(F.col("usable"), "processed").otherwise("discarded").alias("action"),
                      F.when(F.col("usable"), F.col("status")).alias("status"),
                      F.when(F.col("usable"), F.col("download_id")).alias("download_id"), "token")


def stage_files(supports: DataFrame, antennes: DataFrame, p: dict[str, DataFrame], order: DataFrame,
                root: str, loaded_at: dt.datetime) -> dict[str, DataFrame]:
    """Stage the parsed files of processed notices: new masts insert-ignored in tick order (then
    record number), every accepted antenna record appended with fresh ids."""
    ticks_ = order.select("download_id", "tick")
    masts = (p["supports"].where(F.col("accepted") & F.col("support_id").isNotNull()).join(ticks_, "download_id")
             .groupBy("support_id").agg(F.min(F.struct("tick", "row_no", "archive", *SUPPORT_OUTPUT[1:])).alias("w"))
             .select("support_id", *[F.col(f"w.{c}").alias(c) for c in ("archive", "row_no", *SUPPORT_OUTPUT[1:])]))
    new = masts.join(supports.select("support_id").distinct(), "support_id", "left_anti")
    staged_supports = supports.select(*column_names("supports")).unionByName(
        new.select(*SUPPORT_OUTPUT, F.substring("code_postal", 1, 2).alias("departement"), "archive", "row_no"))
    batch = ingest.new_antenna_rows(p["antennes"], ingest.next_antenna_id(antennes), loaded_at)
    staged_antennes = antennes.select(*column_names("antennes")).unionByName(batch)
    return {"supports": store.persist(staged_supports, store.join(root, "supports")),
            "antennes": store.persist(staged_antennes, store.join(root, "antennes"))}


def trace_rows(processed: DataFrame, departements: DataFrame, trace: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Import-trace rows recording each processed tick's outcome for the department its
    delivery is labelled with, or for department 0 when it has none, as an unusable file."""
    labels = processed.select("download_id", "tick", "status", "departement")
    keyed = labels.join(departements.select("dp_id", F.upper(F.rtrim("dp_numero")).alias("_k")),
                        F.upper(F.rtrim("departement")) == F.col("_k"), "left")
    first_seq = trace.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0] + 1
    rows = keyed.select(F.coalesce("dp_id", F.lit(0)).alias("dp_id"), "tick", F.explode(F.array(
        F.struct(F.lit("dp_erreurs").alias("attribute"), F.concat(F.lit("statut: "), F.col("status")).alias("value")),
        F.struct(F.lit("dp_date_import").alias("attribute"),
                 F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S")).alias("value")))).alias("r"))
    return rows.select("dp_id", (F.lit(first_seq) + F.col("tick") * 2 - 2 +
                                 F.when(F.col("r.attribute") == "dp_date_import", 1).otherwise(0)).cast("bigint").alias("seq"),
                       "r.attribute", "r.value")
