"""What happened to masts and requests over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMBERS = ("longitude", "latitude", "hauteur")
TEXTS = ("code_postal", "commune", "adresse", "nature_support", "proprietaire")
ATTRIBUTES = ("longitude", "latitude", "code_postal", "commune", "adresse", "nature_support", "hauteur", "proprietaire")


def mast_versions(records: DataFrame) -> DataFrame:
    """Versions of each mast from rows (support_id, at, attributes), one for each mast and time.

    A version is a longest run of equal records; NULL texts equal empty ones. It shows its first record and
    is valid until the next version starts. Times without the mast end nothing."""
    same = F.struct(*[F.col(c) for c in NUMBERS], *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TEXTS])
    by_time = Window.partitionBy("support_id").orderBy("at")
    changed = F.lag("_same").over(by_time).isNull() | ~F.lag("_same").over(by_time).eqNullSafe(F.col("_same"))
    numbered = records.withColumn("_same", same).withColumn("_new", changed.cast("int")).withColumn(
        "version", F.sum("_new").over(by_time).cast("int"))
    versions = numbered.groupBy("support_id", "version").agg(
        F.min_by(F.struct("at", *ATTRIBUTES), "at").alias("first"), F.count(F.lit(1)).alias("n_deliveries"))
    until = F.lead("first.at").over(Window.partitionBy("support_id").orderBy("version"))
    return versions.select("support_id", "version", F.col("first.at").alias("valid_from"), until.alias("valid_to"), "n_deliveries",
                           *[F.col(f"first.{c}").alias(c) for c in ATTRIBUTES])


def answered_requests(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Requests (reply_id, dp_id, ts) with the deliveries (dp_id, download_id, fetched_at) that answered them.

    A delivery answers the latest request of its department before it, or at the same time. Both are put in
    one order by department, in which each delivery looks back for a request, so no pairs are made."""
    none = F.lit(None).cast("bigint")
    events = requests.select("dp_id", F.col("ts").alias("at"), "reply_id", none.alias("download_id")).unionByName(
        deliveries.select("dp_id", F.col("fetched_at").alias("at"), none.alias("reply_id"), "download_id"))
    order = Window.partitionBy("dp_id").orderBy("at", F.col("reply_id").isNull(), "reply_id", "download_id")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = (events.withColumn("asked", F.last("reply_id", ignorenulls=True).over(before)).where("download_id is not null and asked is not null")
               .groupBy(F.col("asked").alias("reply_id")).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("at", "download_id")).alias("first")))
    is_last = F.lead("reply_id").over(Window.partitionBy("dp_id").orderBy("ts", "reply_id")).isNull()
    return requests.withColumn("_last", is_last).join(answers, "reply_id", "left").select(
        "reply_id", "dp_id", "ts", F.coalesce("n", F.lit(0)).alias("n_deliveries"), F.col("first.download_id").alias("download_id"),
        F.timestamp_diff("SECOND", F.col("ts"), F.col("first.at")).alias("wait_s"), (F.col("n").isNull() & F.col("_last")).alias("to_repeat"))
