"""Rebuilding the whole register from the delivered files and publishing it.

Staging starts empty and the ledger is reset, so nothing of an earlier run is left in the result. Every
step reads what the one before it wrote. Readers see the new register only once all of it is published;
until then, and after any failure, they stay on the version before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.functions.departments import final_department, postal_prefix
from mastline.operators import ingest
from mastline.operators.gates import requested_not_imported
from mastline.operators.ledger import label_ledger, reset_cycle
from mastline.plans.post_import import post_import
from mastline.plans.publish import publish
from mastline.sources import archives as arc
from mastline.sources import store

# A rebuilt register needs a mast and an antenna; it may hold as many as the country has at most.
REBUILD_BOUNDS = {"supports": (1, 180_000), "antennes": (1, 5_000_000)}
SUPPORT_OUTPUT = [name for name, _ in arc.SUPPORT_FIELDS]


def rebuild_and_publish(spark: SparkSession, tables: dict[str, DataFrame], work: str, published: str, version: str,
                        now: dt.datetime, bounds: dict[str, tuple[int, int]] = REBUILD_BOUNDS) -> DataFrame:
    """Rebuild from ``downloads`` and publish to the store at ``published``; returns the gates.

    Also needs departements, frequences and exploitants. ``work`` is a new folder for the run."""
    ledger = reset_cycle(tables["departements"], now)
    parsed = ingest.parsed(tables["downloads"])
    masts = ingest.first_per_mast(parsed["supports"], SUPPORT_OUTPUT).select(
        *SUPPORT_OUTPUT, postal_prefix().alias("departement"), "archive", "row_no")
    supports = store.persist(masts, store.join(work, "staging", "supports"))
    named = parsed["antennes"].where("archive is not null")
    antennes = store.persist(ingest.new_antenna_rows(named, 1, now), store.join(work, "staging", "antennes"))
    # The ledger names Corsican and overseas departments by their final codes.
    labels = ingest.delivery_labels(parsed["supports"].where("archive is not null"), final_department(F.lit(None).cast("string")))
    imported = store.persist(label_ledger(ledger, labels.join(parsed["files"].select("download_id", "archive"), "download_id"), now),
                             store.join(work, "staging", "departements"))
    result = post_import({**tables, "supports": supports, "antennes": antennes, "departements": imported}, store.join(work, "post_import"))
    missing = requested_not_imported(result.departements).count()
    return publish(spark, {"departements": result.departements, "antennes": result.antennes, "supports": result.supports,
                           "supports_antennes": result.matrix}, published, version, bounds=bounds, n_missing=missing)
