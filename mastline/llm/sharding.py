"""Weighted rendezvous hashing of records onto shards, with gapless positions inside each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mastline.sources.tables import table_path

SHARDS = 24
# Parts in which the rows of one shard are numbered independently. At 24 shards this makes
# about 25,000 groups, so even 10^11 rows give groups that one task sorts with ease, and the
# table of group offsets stays below a megabyte.
PARTS = 1024


def rendezvous_shard(key: list[str], weights: list[float]) -> Column:
    """Shard number of a key: the shard with the highest score weight / -ln(u), where u in
    (0, 1) is hashed from the key and the shard number alone.

    A shard's scores don't depend on the other shards, so adding one moves only the keys
    it wins, in proportion to its weight. Equal scores go to the lower shard number.
    """
    top = F.lit(1 << 53)
    score = [F.struct((F.lit(float(w)) / -F.log((F.pmod(F.xxhash64(*key, F.lit(s)), top) + F.lit(0.5)) / top)).alias("v"),
                      F.lit(-s).alias("s")) for s, w in enumerate(weights)]
    return (-(F.greatest(*score) if len(score) > 1 else score[0])["s"]).cast("int")


def assign_shards(rows: DataFrame, key: list[str], weights: list[float], new_weight: float | None = None) -> DataFrame:
    """Append shard, slot (0, 1, ... without gaps in each shard) and grown_shard, the shard
    once another of ``new_weight`` (by default the mean weight) is added.

    The shard depends on the key columns and the weights only; null keys are keys like any
    other. Rows are numbered by key, then by a hash of all their columns, inside hashed parts
    of each shard; a running count over the parts, one row each, shifts the numbers. So no
    task holds a shard, and only equal rows can trade places. Rows that share one key value
    share a part: keys should be nearly unique. Existing columns of these names are replaced.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    grown = weights + [new_weight or sum(weights) / len(weights)]
    rows = rows.drop("shard", "slot", "grown_shard")
    placed = (rows.withColumn("shard", rendezvous_shard(key, weights))
              .withColumn("grown_shard", rendezvous_shard(key, grown))
              .withColumn("_part", F.pmod(F.xxhash64(*key, F.lit("part")), F.lit(PARTS)).cast("int")))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_part").count()
               .select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    order = Window.partitionBy("shard", "_part").orderBy(*key, F.xxhash64(*rows.columns))
    # At most shards x PARTS rows, whatever the input.
    return (placed.withColumn("_n", F.row_number().over(order))
            .join(F.broadcast(offsets), ["shard", "_part"])
            .select(*rows.columns, "shard", (F.col("_offset") + F.col("_n") - 1).alias("slot"), "grown_shard"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places every document in one of 24 equal shards by its id, with its size (UTF-8 bytes
    plus an 8-byte length) and checksum, and tells where it would lie among 25 shards.

    Only these narrow columns are shuffled, never the texts. A null text has size 8 and
    checksum 0, as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(folder, "documents")).select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return assign_shards(docs, ["doc_id"], [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
