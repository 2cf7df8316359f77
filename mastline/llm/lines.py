"""Removes lines that a site repeats over many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.operators.common import bounded_broadcast
from mastline.session import work_root
from mastline.sources.store import persist
from mastline.sources.tables import table_path

# A line is boilerplate above this share of its host's pages, and from so many pages on.
RATIO = 0.01
FEWEST_PAGES = 5


WHITE = " \t\r\x0b\x0c"


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(WHITE))


def _line_key(line: Column) -> Column:
    return F.xxhash64(line, F.length(line))


def _frequent(pages: DataFrame, ratio: float, fewest: int) -> DataFrame:
    """host and lines of every host with lines on at least ``fewest`` and over ``ratio`` of its distinct pages.

    Counting distinct pages spreads even one line of one host over many tasks.
    """
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    counts = (pages.select("host", "page", F.explode("lines.key").alias("line"))
              .groupBy("host", "line").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= fewest))
    return (counts.join(bounded_broadcast(totals), counts["host"].eqNullSafe(totals["host"]))
            .where(F.col("n") > F.lit(ratio) * F.col("pages"))
            .groupBy(counts["host"]).agg(F.collect_set("line").alias("lines")))


def boilerplate_lines(pages: DataFrame, host: str, text: str, ratio: float, fewest: int) -> DataFrame:
    """host and lines (keys of its boilerplate lines) of every host that has any.

    Pages of a host with the same text count as one page, so a page stored many times doesn't
    turn its own lines into boilerplate. Nor do near copies: a page that consists mostly of
    lines that are frequent on its host doesn't count, so only pages with other text of their
    own show that a line is boilerplate. A host can't have more such lines than its average page
    has lines, divided by ``ratio``.
    """
    work = work_root(pages.sparkSession, "lines")
    lines = F.array_distinct(F.filter(F.transform(F.split(text, "\n"), _trimmed), lambda s: s != ""))
    pages = persist(pages.where(F.col(text).isNotNull()).select(
        F.col(host).alias("host"), F.xxhash64(text, F.length(text)).alias("page"),
        F.transform(lines, lambda s: F.struct(_line_key(s).alias("key"), F.length(s).alias("size"))).alias("lines")), f"{work}/pages")
    frequent = persist(_frequent(pages, ratio, fewest), f"{work}/frequent").toDF("_host", "_frequent")

    def size(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda n, s: n + s["size"])

    shared = F.filter("lines", lambda s: F.array_contains("_frequent", s["key"]))
    telling = (pages.join(bounded_broadcast(frequent, size=F.size("_frequent") * 8), pages["host"].eqNullSafe(F.col("_host")))
               .select("host", "page", size(F.col("lines")).alias("size"), shared.alias("lines"))
               .where(size(F.col("lines")) * 2 <= F.col("size")).select("host", "page", "lines"))
    return persist(_frequent(persist(telling, f"{work}/telling"), ratio, fewest), f"{work}/boilerplate")


def drop_boilerplate(pages: DataFrame, host: str, text: str = "text", ratio: float = RATIO,
                     fewest: int = FEWEST_PAGES) -> DataFrame:
    """Take boilerplate lines out of every page; append n_dropped, the number of lines taken out.

    Lines are compared without white space at their ends; empty lines always stay. Pages stay,
    even if no line is left. Null texts stay null, and pages without a host form one host.
    An existing n_dropped is replaced.
    """
    pages = pages.drop("n_dropped")
    known = boilerplate_lines(pages, host, text, ratio, fewest).select(F.col("host").alias("_host"), F.col("lines").alias("_drop"))
    # Joined by host only while they are few; a page's text moves only beyond that.
    joined = pages.join(bounded_broadcast(known, size=F.size("_drop") * 8), pages[host].eqNullSafe(F.col("_host")), "left")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda s: ~F.array_contains("_drop", _line_key(_trimmed(s))))
    cleaned = F.when(F.col("_drop").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    dropped = F.when(F.col("_drop").isNull() | F.col(text).isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    return joined.select(*[cleaned.alias(c) if c == text else pages[c] for c in pages.columns], dropped.alias("n_dropped"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on over a hundredth of its documents."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "source", "text")
    return drop_boilerplate(docs, "source")
