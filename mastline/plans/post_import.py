"""Weekly post-import.

In the order the register has always applied them: flag pending antennas, recover
their operators by band, build the dense mast-by-operator matrix, purge masts whose
department reads as zero (with their antennas), finish departments (overseas and
Corsica rules) and refresh the ledger's mast and antenna-row counts.

Plan shape: antenna rows are read once for the per-mast aggregate and once for the
cleaned copy. The per-mast aggregate and the mast selection are both keyed by
support_id and meet in one co-partitioned join; that joined summary is written once
and every output (matrix, purge, ledger counts) derives from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.functions.departments import filled_department, final_department, is_numeric_zero
from mastline.operators import matrix as mx
from mastline.operators.antennas import infer_operator_by_band
from mastline.operators.common import staged_masts, tracked_operators
from mastline.operators.departments import ledger_totals
from mastline.sources import store

SUPPORT_COLUMNS = ["longitude", "latitude", "position", "insee", "lieu_dit", "adresse", "code_postal", "commune",
                   "nature_support", "hauteur", "proprietaire", "departement"]


@dataclass
class PostImportResult:
    matrix: DataFrame
    supports: DataFrame
    antennes: DataFrame
    departements: DataFrame


def mast_summary(supports: DataFrame, antennes: DataFrame, frequences: DataFrame, operators: list[str]) -> DataFrame:
    """One row per mast: its selected row, its antenna-row counts and the purge flag."""
    masts = staged_masts(supports, SUPPORT_COLUMNS)
    counts = mx.antenna_counts_by_mast(antennes, frequences, operators)
    joined = masts.join(counts, "support_id", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    doomed = is_numeric_zero(filled_department()) & (F.col("n_rows") > 0)
    return joined.withColumn("doomed", doomed).withColumn(
        "final_departement", final_department())


def post_import(tables: dict[str, DataFrame], root: str, purge_first: bool = False) -> PostImportResult:
    """Run the post-import over staged tables and write its four outputs under ``root``."""
    operators = tracked_operators(tables["exploitants"])
    summary = store.persist(
        mast_summary(tables["supports"], tables["antennes"], tables["frequences"], operators),
        store.join(root, "_mast_summary"))
    kept = summary.where(~F.col("doomed"))
    grid_source = kept if purge_first else summary
    matrix = mx.explode_operators(grid_source, operators, ["support_id", "longitude", "latitude"], *mx.COUNT_COLUMNS)
    matrix = matrix.select("support_id", "exploitant", "longitude", "latitude", *mx.COUNT_COLUMNS)

    supports = kept.select("support_id", *[c for c in SUPPORT_COLUMNS if c != "departement"],
                           F.col("final_departement").alias("departement"), "archive", "row_no")
    doomed_ids = summary.where(F.col("doomed")).select("support_id")
    antennes = infer_operator_by_band(tables["antennes"], tables["frequences"]).join(
        doomed_ids, "support_id", "left_anti")
    per_mast = kept.select(F.col("final_departement").alias("departement"), F.lit(1).alias("dp_nbr_supports"),
                           F.col("n_rows").alias("dp_nbr_antennes"))
    totals = ledger_totals(tables["departements"], per_mast, ["dp_nbr_supports", "dp_nbr_antennes"])
    ledger = (tables["departements"].drop("dp_nbr_supports", "dp_nbr_antennes")
              .join(totals.drop("dp_numero"), "dp_id", "left"))

    written = store.persist_all({"supports_antennes": matrix, "supports": supports, "antennes": antennes, "departements": ledger}, root)
    return PostImportResult(written["supports_antennes"], written["supports"], written["antennes"], written["departements"])
