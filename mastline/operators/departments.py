"""Department operators: final departments, per-department totals, purges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.functions.departments import (
    corsica_department, filled_department, final_department, is_numeric_zero, ledger_key,
    overseas_department, postal_prefix)
from mastline.operators.common import bounded_broadcast, staged_masts


def with_final_department(df: DataFrame, out: str = "departement") -> DataFrame:
    return df.withColumn(out, final_department("departement", "code_postal"))


def masts_with_department(supports: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Selected mast rows with their final department."""
    masts = staged_masts(supports, ["departement", "code_postal", *columns])
    return with_final_department(masts)


def match_ledger(df: DataFrame, departements: DataFrame, dep_col: str = "departement") -> DataFrame:
    """Adds dp_id of the ledger row whose code equals the department ignoring case
    and trailing spaces. The ledger is a fixed-size table and is broadcast."""
    ledger = departements.select(ledger_key("dp_numero").alias("_key"), "dp_id")
    return (df.withColumn("_key", ledger_key(dep_col))
            .join(bounded_broadcast(ledger), "_key", "left").drop("_key"))


def ledger_totals(departements: DataFrame, per_department: DataFrame, value_cols: list[str],
                  dep_col: str = "departement") -> DataFrame:
    """One row per ledger row with the sums of ``value_cols`` of its department, 0 when none."""
    sums = (per_department.groupBy(ledger_key(dep_col).alias("_key"))
            .agg(*[F.sum(c).alias(c) for c in value_cols]))
    ledger = departements.select("dp_id", "dp_numero", ledger_key("dp_numero").alias("_key"))
    out = ledger.join(sums, "_key", "left")
    return out.select("dp_id", "dp_numero", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in value_cols])


def rows_per_mast(antennes: DataFrame) -> DataFrame:
    return antennes.groupBy("support_id").agg(F.count(F.lit(1)).alias("n_antennes"))


def department_totals(departements: DataFrame, supports: DataFrame, antennes: DataFrame) -> DataFrame:
    """dp_nbr_supports and dp_nbr_antennes for every ledger row (no purge)."""
    masts = masts_with_department(supports)
    per_mast = masts.join(rows_per_mast(antennes), "support_id", "left").select(
        "departement", F.lit(1).alias("dp_nbr_supports"),
        F.coalesce("n_antennes", F.lit(0)).alias("dp_nbr_antennes"))
    return ledger_totals(departements, per_mast, ["dp_nbr_supports", "dp_nbr_antennes"])


def doomed_masts(masts: DataFrame, antennes: DataFrame) -> DataFrame:
    """support_id of masts whose filled department reads as 0 and that carry antennas.
    ``masts`` must hold departement and code_postal as delivered."""
    zero = masts.where(is_numeric_zero(filled_department())).select("support_id")
    carrying = antennes.select("support_id").distinct()
    return zero.join(carrying, "support_id", "left_semi")


def cascade_deleted_ids(supports: DataFrame, department: str) -> DataFrame:
    """support_id of every supports row whose filled department equals ``department``."""
    return supports.where(filled_department() == F.lit(department)).select("support_id").distinct()


def dominant_department(supports: DataFrame, batch_col: str = "archive") -> DataFrame:
    """Per batch, the most frequent postal prefix among rows without a department;
    NULL prefixes only win when alone, ties go to the lowest prefix."""
    from pyspark.sql import Window
    rows = supports.where(F.col("departement").isNull()).withColumn("_prefix", postal_prefix())
    counts = rows.groupBy(batch_col, "_prefix").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(batch_col)
    order = Window.partitionBy(batch_col).orderBy(F.col("_prefix").isNull(), F.col("n").desc(), F.col("_prefix"))
    return (counts.withColumn("n_rows", F.sum("n").over(w))
            .withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1)
            .select(batch_col, F.col("_prefix").alias("departement"), "n", F.col("n_rows").cast("bigint")))


def check_single_department(supports: DataFrame, batch_col: str = "archive") -> DataFrame:
    prefix = postal_prefix()
    return (supports.groupBy(batch_col)
            .agg(F.count_distinct(prefix).alias("n_prefixes"), F.min(prefix).alias("departement"))
            .withColumn("ok", F.col("n_prefixes") == 1))


__all__ = [
    "corsica_department", "overseas_department", "with_final_department", "masts_with_department",
    "match_ledger", "ledger_totals", "department_totals", "doomed_masts", "cascade_deleted_ids",
    "dominant_department", "check_single_department", "rows_per_mast",
]
