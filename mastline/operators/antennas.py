"""Antenna-row operators: pending flag, operator recovery by band, name mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.functions.bands import rounded_end
from mastline.functions.text import is_pending, name_key
from mastline.operators.common import MAX_BROADCAST_ROWS, bounded_broadcast, fits_broadcast, operator_index, operator_name

AMBIGUOUS_BAND = "several allocations hold the band of a pending antenna; operator recovery is ambiguous"


def flag_inactive_antennas(antennes: DataFrame) -> DataFrame:
    """activee = 0 for rows whose operator field is a pending sentinel."""
    return antennes.withColumn("activee", F.when(is_pending("exploitant"), F.lit(0)).otherwise(F.col("activee")))


def band_holders(frequences: DataFrame) -> DataFrame:
    """One row per allocated band: its number of allocation rows and one holder."""
    return (frequences.where(F.col("debut").isNotNull() & F.col("fin").isNotNull())
            .groupBy(F.col("debut").cast("bigint").alias("_band_debut"), F.col("fin").cast("bigint").alias("_band_fin"))
            .agg(F.count(F.lit(1)).alias("_band_rows"), F.min("exploitant").alias("_band_holder")))


def with_recovered_operator(antennes: DataFrame, frequences: DataFrame, out: str = "recovered",
                            max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Adds ``pending`` and ``out``: for pending rows, the allocation holder of the
    band whose ends equal the row's rounded ends (NULL when none or an end is NULL);
    the job fails when several allocation rows hold a band a pending row uses.
    Non-pending rows get NULL.

    The band table is small and is broadcast after a size check, so the antenna rows
    never move. Past the bound, only pending rows join by shuffle: live rows have no
    band key, and shuffling them on a NULL key would put all of them in one task."""
    pending = is_pending("exploitant")
    keyed = (antennes.withColumn("pending", pending)
             .withColumn("_band_debut", F.when(pending, rounded_end("debut")))
             .withColumn("_band_fin", F.when(pending, rounded_end("fin"))))
    holders = band_holders(frequences)
    keys = ["_band_debut", "_band_fin"]
    if fits_broadcast(holders, max_broadcast_rows):
        joined = keyed.join(F.broadcast(holders), keys, "left")
    else:
        live = keyed.where(~F.col("pending")).withColumns(
            {"_band_rows": F.lit(None).cast("bigint"), "_band_holder": F.lit(None).cast("string")})
        joined = live.unionByName(keyed.where(F.col("pending")).join(holders, keys, "left"))
    recovered = (F.when(F.col("_band_rows") > 1, F.raise_error(F.lit(AMBIGUOUS_BAND)).cast("string"))
                 .otherwise(F.col("_band_holder")))
    return joined.withColumn(out, recovered).drop("_band_debut", "_band_fin", "_band_rows", "_band_holder")


def infer_operator_by_band(antennes: DataFrame, frequences: DataFrame) -> DataFrame:
    """Every antenna row, with activee = 0 and the recovered operator for pending rows."""
    rec = with_recovered_operator(antennes, frequences)
    return (rec.withColumn("activee", F.when(F.col("pending"), F.lit(0)).otherwise(F.col("activee")))
            .withColumn("exploitant", F.when(F.col("pending"), F.col("recovered")).otherwise(F.col("exploitant")))
            .drop("pending", "recovered"))


def with_operator(antennes: DataFrame, frequences: DataFrame | None, operators: list[str]) -> DataFrame:
    """Adds ``pending`` and ``op``, the index of the tracked operator a row counts for:
    its own operator when live, its recovered operator when pending. Without
    allocations (live counts only), pending rows count for no operator."""
    if frequences is None:
        rec = antennes.withColumn("pending", is_pending("exploitant")).withColumn("recovered", F.lit(None).cast("string"))
    else:
        rec = with_recovered_operator(antennes, frequences)
    effective = F.when(F.col("pending"), F.col("recovered")).otherwise(F.col("exploitant"))
    return rec.withColumn("op", operator_index(effective, operators)).drop("recovered")


def normalize_operator_names(antennes: DataFrame, exploitants: DataFrame) -> DataFrame:
    """Each distinct delivered spelling with its canonical tracked spelling and row count."""
    counts = antennes.groupBy("exploitant").agg(F.count(F.lit(1)).alias("n_rows"))
    canon = exploitants.select(F.col("exploitant").alias("canonical"), name_key("exploitant").alias("_k"))
    return (counts.withColumn("_k", name_key("exploitant"))
            .join(bounded_broadcast(canon), "_k", "left")
            .select("exploitant", "canonical", "n_rows"))

