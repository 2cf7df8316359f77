"""Shows how corpus filters interact: what each one removes in every order they can be applied in.

The orders of n filters are ranked as in a dictionary. All orders that start alike have neighbouring
ranks, and a document is removed where an order first names a filter that it fails. So the orders that
remove it at a given step form a few intervals of ranks. Documents are counted once for each set of failed
filters; these counts are added where the intervals start and taken away where they end, and a running sum
over the ranks gives the totals of every order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mastline.operators.common import bounded_broadcast
from mastline.sources.tables import table_path

MOST_FILTERS = 6  # 720 orders

FEWEST_WORDS = 100
DISTINCT_PERCENT = 80
CAPITALS_PERCENT = 10


def removal_intervals(n: int) -> list[tuple[int, int, int, int]]:
    """(mask, step, first, end): orders of n filters, by rank, that remove a document at a step.

    Bit i of a mask means that the document fails filter i."""
    found = []
    for step in range(1, n + 1):
        size = factorial(n - step)
        for at, prefix in enumerate(permutations(range(n), step)):
            passed, last = sum(1 << i for i in prefix[:-1]), 1 << prefix[-1]
            found += [(mask, step, at * size, (at + 1) * size) for mask in range(1 << n) if mask & last and not mask & passed]
    return found


def audit_orders(groups: DataFrame, names: str, part: str = "part", extra: tuple[str, ...] = ()) -> DataFrame:
    """What each filter removes, by part, order and step, from counted groups of documents.

    ``groups`` has the part, ``mask`` (failed filters, bit i for letter i of ``names``), ``n`` and the
    counts in ``extra``. Returns part, filter_order, step, filter, kept (documents left after the step),
    removed, redundant (failing this filter, but removed before), unique_fails (failing no other filter),
    total (removed by the filter in all orders together) and lost_<name> for each extra count. All orders
    of all parts are there, zeros included. A null part is a part of its own. An empty table gives no rows.
    """
    n, spark = len(names), groups.sparkSession
    if not 1 <= n <= MOST_FILTERS:
        raise ValueError(f"an audit takes 1 to {MOST_FILTERS} filters")
    counts = ["n", *extra]
    groups = groups.groupBy(F.col(part).alias("part"), "mask").agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    intervals = spark.createDataFrame(removal_intervals(n), "mask int, step int, first int, end int")
    # At most n * n! * 2^n rows, set by the number of filters alone.
    edges = (groups.join(F.broadcast(intervals), "mask")
             .select("part", "step", F.explode(F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")),
                                                       F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign")))).alias("e"), *counts)
             .groupBy("part", "step", "e.rank").agg(*[F.sum(F.col(c) * F.col("e.sign")).alias(c) for c in counts]))
    orders = spark.createDataFrame([(r, "".join(p)) for r, p in enumerate(permutations(names))], "rank int, filter_order string")
    letter = F.expr("substring(filter_order, step, 1)")
    fails = [F.sum(F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.col("n")).otherwise(0)) for i in range(n)]
    alone = [F.sum(F.when(F.col("mask") == 1 << i, F.col("n")).otherwise(0)) for i in range(n)]
    parts = groups.groupBy("part").agg(F.sum("n").alias("all"), F.array(*fails).alias("fails"), F.array(*alone).alias("alone"))
    grid = (parts.select("*", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank"))
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")))
    so_far = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = grid.alias("g").join(edges.alias("e"), F.col("g.part").eqNullSafe(F.col("e.part")) & (F.col("g.rank") == F.col("e.rank"))
                                 & (F.col("g.step") == F.col("e.step")), "left").select("g.*", *[f"e.{c}" for c in counts])
    found = found.select("part", "rank", "step", "all", "fails", "alone", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in counts])
    found = found.join(F.broadcast(orders), "rank").withColumn("filter", letter).withColumn("_at", F.instr(F.lit(names), F.col("filter")) - 1)
    steps = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return found.select(
        "part", "filter_order", "step", "filter", (F.col("all") - F.sum("n").over(steps)).alias("kept"), F.col("n").alias("removed"),
        (F.get("fails", F.col("_at")) - F.col("n")).alias("redundant"), F.get("alone", F.col("_at")).alias("unique_fails"),
        F.sum("n").over(Window.partitionBy("part", "filter")).alias("total"), *[F.col(c).alias(f"lost_{c}") for c in extra])


def failed_filters(conditions: list[Column]) -> Column:
    """Mask of the filters whose failure condition holds; a null condition doesn't."""
    bits = [F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conditions)]
    return sum(bits[1:], bits[0]).cast("int")


def text_failures(text: Column) -> list[Column]:
    """Failure conditions of one text: few words, few distinct words, many capitals, odd signs."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [F.size(words) < FEWEST_WORDS, F.size(F.array_distinct(words)) * 100 < F.size(words) * DISTINCT_PERCENT,
            capitals * 100 > F.length(text) * CAPITALS_PERCENT, text.rlike("[#$%&*|]")]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, mask, n, good and toxic: documents by language and failed filters.

    The five filters are those of ``text_failures`` and, last, having the text of a document with a
    smaller doc_id. All copies of a text fail the same of the first four, so only a digest of the text
    moves, and copies are counted before their first one is looked for. A document that is
    repeated with its id isn't its own copy. Null texts are empty; null languages are ''. Of repeated
    labels of a document, any that says good or toxic counts."""
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                         failed_filters(text_failures(text)).alias("mask"))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("is_good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("is_toxic"))
    known = narrow.join(bounded_broadcast(marks), F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "part", "digest", "mask", F.coalesce("is_good", F.lit(False)).alias("is_good"), F.coalesce("is_toxic", F.lit(False)).alias("is_toxic"))
    kind = ["digest", "part", "mask", "is_good", "is_toxic"]
    # Null ids come after all others, and none of them is smaller than another.
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")
    copies = (known.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct(order.alias("id"), "n")).alias("first")))
    least = F.min("first.id").over(Window.partitionBy("digest"))
    copies = copies.withColumn("least", least)
    firsts = F.when(F.col("first.id") == F.col("least"), F.col("first.n")).otherwise(0)
    later = F.lit(1 << 4)
    each = F.explode(F.array(F.struct(F.col("mask"), firsts.alias("n")),
                             F.struct((F.col("mask") + later).alias("mask"), (F.col("n") - firsts).alias("n"))))
    return (copies.select("part", "is_good", "is_toxic", each.alias("e")).where("e.n > 0").groupBy("part", "e.mask").agg(
        F.sum("e.n").alias("n"), F.sum(F.when(F.col("is_good"), F.col("e.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("is_toxic"), F.col("e.n")).otherwise(0)).alias("toxic")))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five common filters remove from each language's documents, in all 120 orders."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text", "lang")
    found = audit_orders(failure_counts(docs, spark.read.parquet(table_path(folder, "labels"))), "ABCDE", extra=("good", "toxic"))
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                        F.col("lost_good").alias("good_lost"), F.col("lost_toxic").alias("toxic_lost"), F.col("total").alias("shapley"))
