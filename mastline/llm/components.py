"""Connected components of links, on one worker's arrays and on whole tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mastline.session import checkpoint_dir


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1, the smallest node each one is linked with, directly or not."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in links (a, b: long).

    Each round every node joins the neighbour that comes first in some order, and links between
    joined nodes vanish. The first round takes the order of the ids themselves, in which a star
    around its smallest node collapses at once. Each later round takes a new hashed order, so
    even long chains shrink by a constant factor and the rounds grow with the log of the
    longest one. Only minima per node and plain joins are used, so a node with very many
    links is spread over tasks. Links that hold a null are ignored, as are links of a node with
    itself.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        seed = len(rounds)
        order = lambda c: F.struct((F.xxhash64(c, F.lit(seed)) if seed else F.col(c)).alias("h"), F.col(c).alias("id"))
        both = links.select("a", "b").union(links.select("b", "a"))
        joined = (both.groupBy("a").agg(F.min(order("b")).alias("first"))
                  .select(F.col("a").alias("node"), F.least("first", order("a"))["id"].alias("into")).checkpoint())
        rounds.append(joined)
        links = (links.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b").where("x <> y")
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().checkpoint())
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last round back, each of which knows far fewer nodes than the one before it.
    found = rounds.pop()
    while rounds:
        found = (rounds.pop().join(found.toDF("into", "next"), "into", "left")
                 .select("node", F.coalesce("next", "into").alias("into")).checkpoint())
    names = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(names, "into").select("node", "component")
