"""The mast-by-operator matrix and its parts.

Antenna rows are counted per mast and operator, then gathered into one row per mast with a
map of its operators' counts. A mast that holds a large share of all antenna rows is
pre-aggregated inside each task before anything moves, and the second step sees one row per
mast and operator at most. The map and the mast selection are both keyed by support_id, so
joining them needs no further shuffle. The dense grid is then an explode over the tracked
operators; plans are equally large for any number of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.operators.antennas import with_operator
from mastline.operators.common import operator_array, operator_name

COUNT_COLUMNS = ("nbr_antennes_activees", "nbr_antennes_non_activees")


def antenna_counts_by_mast(antennes: DataFrame, frequences: DataFrame | None, operators: list[str]) -> DataFrame:
    """Per support_id: n_rows (every row) and cells, the live and pending rows of each tracked
    operator that has any, by operator index."""
    rows = with_operator(antennes.select("support_id", "exploitant", "debut", "fin"), frequences, operators)
    by_operator = rows.groupBy("support_id", "op").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("pending")).alias("live"), F.count_if("pending").alias("pending"))
    cell = F.when(F.col("op").isNotNull(), F.struct("op", F.struct("live", "pending").alias("counts")))
    return by_operator.groupBy("support_id").agg(
        F.sum("n").alias("n_rows"), F.map_from_entries(F.collect_list(cell)).alias("cells"))


def explode_operators(df: DataFrame, operators: list[str], keep: list[str],
                      live: str = "live", pending: str = "pending") -> DataFrame:
    """One row per input row and tracked operator, with that operator's two counts
    (0 when the mast has none)."""
    cell = F.try_element_at("cells", F.col("_op"))
    return (df.select(*keep, "cells", F.posexplode(operator_array(operators)).alias("_op", "exploitant"))
            .select(*keep, "exploitant", F.coalesce(cell["live"], F.lit(0)).cast("bigint").alias(live),
                    F.coalesce(cell["pending"], F.lit(0)).cast("bigint").alias(pending)))


def dense_matrix(masts: DataFrame, counts: DataFrame, operators: list[str], keep: list[str]) -> DataFrame:
    """Every mast with every tracked operator and its counts, zeros included."""
    joined = masts.join(counts, "support_id", "left")
    return explode_operators(joined, operators, keep, *COUNT_COLUMNS)


def sparse_matrix(masts: DataFrame, counts: DataFrame, operators: list[str], keep: list[str],
                  live: str = "live", pending: str = "pending") -> DataFrame:
    """Only the cells with a live or pending row."""
    return (masts.join(counts, "support_id").select(*keep, F.explode("cells").alias("_op", "_cell"))
            .select(*keep, operator_name(F.col("_op"), operators).alias("exploitant"),
                    F.col("_cell.live").alias(live), F.col("_cell.pending").alias(pending)))


def support_operator_grid(masts: DataFrame, operators: list[str]) -> DataFrame:
    """Every mast with every tracked operator, coordinates attached, counts at zero."""
    return masts.select("support_id", F.explode(operator_array(operators)).alias("exploitant"), "longitude", "latitude",
                        *[F.lit(0).cast("bigint").alias(c) for c in COUNT_COLUMNS])
