"""A whole weekly import cycle as one batch job.

Reset the ledger and staging; stamp the departments whose export requests succeeded;
process the mailbox (every usable notice's file is triaged and, when ok, staged);
label each staged delivery's department and stamp its import; then, only when no
department is pending or requested-but-missing, run the post-import and publish.
Each step reads what the previous one wrote, so a failed run can be resumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.functions.departments import final_department
from mastline.operators import ingest
from mastline.operators import ledger as ledger_ops
from mastline.operators.gates import missing_imports_verdict, requested_not_imported
from mastline.operators.ledger import append_export_log, label_ledger
from mastline.plans import mailbox
from mastline.plans.post_import import post_import
from mastline.plans.publish import publish
from mastline.sources import store
from mastline.sources.tables import SCHEMAS


def run_cycle(spark: SparkSession, tables: dict[str, DataFrame], root: str, now: dt.datetime,
              f: float = 1.0, version: str = "cycle") -> DataFrame:
    """Run the cycle and return its report: one row per (step, measure, n)."""
    report: list[tuple[str, str, int]] = []
    ledger = ledger_ops.reset_cycle(tables["departements"], now)
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("supports", "antennes")}
    report.append(("reset", "departments", ledger.count()))

    append_export_log(spark, store.join(root, "export"), ledger_ops.export_log_rows(tables["replies"]))
    ledger = store.persist(ledger_ops.request_round(ledger, tables["replies"]).drop("requested", "next_rank"),
                           store.join(root, "ledger_requested"))
    report.append(("request", "requested", ledger.where(F.col("dp_date_demande_export").isNotNull()).count()))

    ticks = store.persist(mailbox.ticks(tables["notices"], tables["downloads"]), store.join(root, "ticks"))
    ok = ticks.where(F.col("status") == "ok")
    files = ingest.parsed(tables["downloads"].join(ok, "download_id", "left_semi"))
    staged = mailbox.stage_files(empty["supports"], empty["antennes"], files, ok, store.join(root, "staging"), now)
    # The ledger names Corsican and overseas departments by their final codes.
    final = final_department(F.lit(None).cast("string"))
    labels = ingest.delivery_labels(files["supports"], final).join(files["files"].select("download_id", "archive"),
                                                            "download_id")
    ledger = store.persist(label_ledger(ledger, labels, now), store.join(root, "ledger_imported"))
    report += [("ingest", "processed_notices", ticks.where(F.col("action") == "processed").count()),
               ("ingest", "files_staged", files["files"].count()),
               ("ingest", "supports", staged["supports"].count()),
               ("ingest", "antennes", staged["antennes"].count())]

    pending = ledger.where(F.col("dp_date_demande_export").isNull()).count()
    missing = missing_imports_verdict(requested_not_imported(ledger)).first()["n_missing"]
    report += [("check", "pending", pending), ("check", "missing", missing)]
    committed = 0
    if pending == 0 and missing == 0:
        result = post_import({**tables, **staged, "departements": ledger}, store.join(root, "post_import"))
        report.append(("post_import", "matrix_rows", result.matrix.count()))
        gate = publish(spark, {"departements": result.departements, "antennes": result.antennes,
                               "supports": result.supports, "supports_antennes": result.matrix},
                       store.join(root, "published"), version, f)
        committed = int(all(r.ok for r in gate.collect()))
    report.append(("publish", "committed", committed))
    return spark.createDataFrame(report, "step string, measure string, n bigint")
