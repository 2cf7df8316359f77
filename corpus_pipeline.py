"""Turns raw documents into encoded training text, stage by stage.

Each stage works on all documents that the one before it kept, written as Parquet and read
again, so a lost executor repeats one stage at most. Run it with ``run(spark, folder)``; the
folder holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.llm import decontaminate, lines, neardup, subwords, toxicity
from mastline.llm.tokens import tokenizer_path
from mastline.session import work_root
from mastline.sources.store import persist
from mastline.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; it learns from the labelled ones."""
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats everywhere."""
    cleaned = lines.drop_boilerplate(docs, "source")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return neardup.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, with the text they decode to."""
    return subwords.add_subwords(docs, tokenizer_path(subwords.PIECE_MODEL)).select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), F.col("decoded").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the encoded ones."""
    docs, work = spark.read.parquet(table_path(sf_dir, "documents")), work_root(spark, "corpus")
    for name, stage in STAGES:
        docs = persist(stage(spark, docs, sf_dir), os.path.join(work, name))
    return docs
