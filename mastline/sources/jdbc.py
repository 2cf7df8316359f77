"""Relational serving database: reading staging tables and bulk-loading published ones.

Reads are split across tasks on a numeric column's range; writes go in batches of
1,000 rows per statement from every task in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 1000


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Read a table; with ``partition_column`` and bounds, in ``num_partitions`` parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions or 1))
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "overwrite", batch_rows: int = BATCH_ROWS) -> None:
    """Bulk-load ``df`` into ``table`` in batches of ``batch_rows`` rows per statement."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_rows).option("truncate", "true"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
