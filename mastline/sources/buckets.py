"""Staged tables dealt into buckets by mast.

Everything about a mast, its rows and its antennas', then lies in files of one number. Counting antennas and
joining them with masts needs no shuffle, however often it is done. A mast that holds a large share of all
antennas makes its bucket as large, so this suits registers whose masts are alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mastline.sources import store

KEY = "support_id"


def persist_by_mast(tables: dict[str, DataFrame], root: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Write tables under ``root`` in the same ``buckets`` (by default as many as the session shuffles into)
    and return the written copies. Their bucketing is known to the session's catalog, under new names."""
    spark: SparkSession = next(iter(tables.values())).sparkSession
    buckets, run, out = buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), uuid.uuid4().hex[:12], {}
    for name, df in tables.items():
        table = f"mastline_{name}_{run}"
        # Dealing rows out first gives one file for each bucket instead of one for each task and bucket.
        (df.repartition(buckets, KEY).write.bucketBy(buckets, KEY).sortBy(KEY).format("parquet").option("compression", store.CODEC)
         .option("path", store.join(root, name)).saveAsTable(table))
        out[name] = spark.table(table)
    return out
