"""What staged tables must pass before they are published: row counts and finished imports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# National bounds of the publish gate: staged masts and antenna rows, inclusive.
SUPPORT_BOUNDS = (72_000, 180_000)
ANTENNA_BOUNDS = (2_400_000, 5_000_000)


def scaled_bounds(f: float = 1.0) -> dict[str, tuple[int, int]]:
    """Bounds times ``f``, rounded down; in decimal, as 72,000 times 0.35 is 25,200 exactly."""
    scale = Decimal(str(f))
    return {"supports": (int(SUPPORT_BOUNDS[0] * scale), int(SUPPORT_BOUNDS[1] * scale)),
            "antennes": (int(ANTENNA_BOUNDS[0] * scale), int(ANTENNA_BOUNDS[1] * scale))}


def gate_rows(counts: DataFrame, f: float = 1.0, bounds: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Adds lo, hi and ok to rows (table_name, n); ``bounds`` take the place of the national ones."""
    bounds = bounds or scaled_bounds(f)
    lo = F.when(F.col("table_name") == "supports", F.lit(bounds["supports"][0])).otherwise(F.lit(bounds["antennes"][0]))
    hi = F.when(F.col("table_name") == "supports", F.lit(bounds["supports"][1])).otherwise(F.lit(bounds["antennes"][1]))
    return (counts.withColumn("lo", lo.cast("bigint")).withColumn("hi", hi.cast("bigint"))
            .withColumn("ok", F.coalesce(F.col("n").between(F.col("lo"), F.col("hi")), F.lit(False))))


def table_counts(supports: DataFrame, antennes: DataFrame) -> DataFrame:
    """Row counts of the two fact tables, as rows (table_name, n)."""
    return (supports.agg(F.count(F.lit(1)).alias("n")).select(F.lit("supports").alias("table_name"), "n")
            .unionByName(antennes.agg(F.count(F.lit(1)).alias("n")).select(F.lit("antennes").alias("table_name"), "n")))


def requested_not_imported(departements: DataFrame) -> DataFrame:
    return departements.where(F.col("dp_date_demande_export").isNotNull() & F.col("dp_date_import").isNull()).select(
        "dp_id", "dp_numero", "dp_date_demande_export", "dp_date_telechargement_fichiers")


def missing_imports_verdict(missing: DataFrame) -> DataFrame:
    """One row: how many departments block publication, and whether it may go ahead."""
    return missing.agg(F.count(F.lit(1)).alias("n_missing")).withColumn("blocking", F.col("n_missing") > 0)
