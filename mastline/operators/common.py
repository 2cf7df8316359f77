"""Building blocks shared by the operators: bounded lookups, mast selection and
distributed ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mastline.functions.text import name_key
from mastline.session import checkpoint_dir

# Largest lookup (allocation bands, tracked operators, ledger rows) that is broadcast
# to every task. Larger lookups are joined by shuffling instead.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 1 << 26


def fits_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, size: Column | None = None) -> bool:
    """True when a lookup has at most ``max_rows`` rows (reads at most one row more) and, where its
    rows can be long and ``size`` tells their bytes, at most MAX_BROADCAST_BYTES of them."""
    few = lookup.limit(max_rows + 1)
    if size is None:
        return few.count() <= max_rows
    rows, total = few.agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (total or 0) <= MAX_BROADCAST_BYTES


def bounded_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, size: Column | None = None) -> DataFrame:
    """Broadcast a lookup only after checking that it fits (see ``fits_broadcast``); otherwise
    return it as is, so the join shuffles."""
    return F.broadcast(lookup) if fits_broadcast(lookup, max_rows, size) else lookup


def tracked_operators(exploitants: DataFrame) -> list[str]:
    """Tracked operator spellings, sorted: the columns of the matrix, so to speak. Jobs carry
    them as one array constant, so plans keep their size however many there are."""
    names = exploitants.where(F.col("exploitant").isNotNull()).select("exploitant").distinct()
    return sorted(r[0] for r in names.collect())


def operator_array(operators: list[str]) -> Column:
    return F.array(*map(F.lit, operators)).cast("array<string>")


def operator_index(name_col, operators: list[str]) -> Column:
    """Index in ``operators`` of the first operator a name matches ignoring case, accents
    and trailing spaces; NULL when it matches none. A constant is searched, no table joined."""
    keys = F.array(*(name_key(F.lit(op)) for op in operators)).cast("array<string>")
    return (F.nullif(F.array_position(keys, name_key(name_col)), F.lit(0).cast("bigint")) - 1).cast("int")


def operator_name(index_col, operators: list[str]) -> Column:
    """Canonical spelling for an operator index."""
    return F.get(operator_array(operators), index_col)


MAST_ORDER = ("archive", "row_no")


def staged_masts(supports: DataFrame, columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per support_id: the row with the smallest archive name, then row_no.

    Written as an aggregate (minimum of a struct led by the order columns), so each
    task pre-aggregates before the shuffle and a mast delivered many times never
    concentrates its copies in one task.
    """
    wanted = [c for c in columns if c not in ("support_id",) + MAST_ORDER]
    best = F.min(F.struct(*MAST_ORDER, *wanted)).alias("w")
    return supports.groupBy("support_id").agg(best).select(
        "support_id", *[F.col(f"w.{c}").alias(c) for c in (*MAST_ORDER, *wanted)])


def distributed_running_sum(df: DataFrame, order_cols: list, value, out: str, partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` in the order of ``order_cols`` (inclusive), without a
    global window.

    Rows are range-partitioned on the order and summed inside each partition; each
    partition is then shifted by the totals of the partitions before it. Only the
    per-partition totals (one row per partition) meet in one place. The partitioned
    rows are checkpointed once, so both reads see the same partition of every row.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    value = F.col(value) if isinstance(value, str) else value
    ranged = (df.withColumn("_v", value.cast("bigint")).repartitionByRange(n, *cols)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    local = ranged.withColumn(
        "_local", F.sum("_v").over(Window.partitionBy("_part").orderBy(*cols)
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = ranged.groupBy("_part").agg(F.sum("_v").alias("_n"))
    offsets = totals.select(
        "_part", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
            .drop("_part", "_local", "_offset", "_v"))


def distributed_rank(df: DataFrame, order_cols: list, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in the order of ``order_cols`` without a global window."""
    ranked = distributed_running_sum(df, order_cols, F.lit(1), rank_col, partitions)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
