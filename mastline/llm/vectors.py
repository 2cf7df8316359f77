"""Finds all pairs of similar embeddings by an epsilon grid order join.

Unit vectors are turned onto their principal axes and cut into cells as wide as the largest
distance of a linked pair. Sorted by their cells, they form sequences in which only neighbouring
cells can hold links. Blocks of the sequence are joined with each other by halving both until a
part is provably too far away or small enough to compare. Blocks that lie too far apart along all
axes together are never brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.llm.components import components, forest
from mastline.session import work_root
from mastline.sources.store import persist
from mastline.sources.tables import table_path

SIMILAR = 0.9
BLOCK = 8192  # vectors in a block: a task holds two blocks
LEAF = 512  # vectors compared at once
GRID_AXES = 6
ROUNDING = 1e-15  # cosines this close to the limit are equal to it
FREQUENT = 1000  # vectors that fill more than one in so many rows, of which there are fewer, are joined by broadcast
AXES_SAMPLE = 20_000  # vectors the axes are fitted on at most; they decide speed, not results


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Unit rows of a column of float lists; shorter lists are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Axes of a matrix of unit rows, the one along which they spread most first."""
    _, axes = np.linalg.eigh(np.cov(sample.T).reshape(sample.shape[1], -1)) if len(sample) > 1 else (0, np.eye(sample.shape[1]))
    return np.ascontiguousarray(axes[:, ::-1])


def block_links(a: np.ndarray, b: np.ndarray | None, similar: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of pairs that may be linked between two matrices, or inside ``a``, by recursive halving.
    Turning vectors onto other axes rounds them, so pairs just below the limit come along."""
    same, b = b is None, a if b is None else b
    far = 2 - 2 * similar + 1e-9
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        if same and m <= i:
            continue
        x, y = a[i:j], b[k:m]
        gap = np.maximum(0, np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0)))
        if gap @ gap > far:
            continue
        if max(j - i, m - k) > LEAF:
            h, v = (i + j) // 2, (k + m) // 2
            todo += [(i, h, k, v), (i, h, v, m), (h, j, k, v), (h, j, v, m)]
            continue
        left, right = np.nonzero(x @ y.T >= similar - 1e-9)
        left, right = left + i, right + k
        if same:
            left, right = left[left < right], right[left < right]
        if len(left):
            yield left, right


def near_blocks(placed: DataFrame, axes: np.ndarray, similar: float) -> DataFrame:
    """block and other (not smaller) of all blocks that may hold links between them.

    ``placed`` has the block and vector (v) of every row. Each block is bounded along all axes. Blocks
    meet by the cells of the first axis, and only those stay whose bounds are near enough.
    """
    far, width = 2 - 2 * similar + 1e-9, axes.shape[0]
    schema = pa.schema({"block": pa.int32(), "low": pa.list_(pa.float64()), "high": pa.list_(pa.float64())})

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            turned, block = matrix(batch.column(1), width) @ axes, batch.column(0).to_numpy()
            for b in np.unique(block).tolist():
                low, high = known.get(b, (np.inf, -np.inf))
                rows = turned[block == b]
                known[b] = np.minimum(low, rows.min(0)), np.maximum(high, rows.max(0))
        yield pa.RecordBatch.from_pylist([{"block": b, "low": low, "high": high} for b, (low, high) in known.items()], schema)

    def whole(table: pa.Table) -> pa.Table:
        low, high = (np.array(table[c].to_pylist()) for c in ("low", "high"))
        return pa.Table.from_pylist([{"block": table["block"][0].as_py(), "low": low.min(0), "high": high.max(0)}], schema)

    columns = "block int, low array<double>, high array<double>"
    boxes = persist(placed.select("block", "v").mapInArrow(bounds, columns).groupBy("block").applyInArrow(whole, columns),
                    work_root(placed.sparkSession, "blocks"))
    cell = float(np.sqrt(far))
    first, last = (F.floor(F.get(c, F.lit(0)) / cell) for c in ("low", "high"))
    one = boxes.select("*", F.explode(F.sequence(first, last)).alias("cell"))
    two = boxes.select(F.col("block").alias("other"), F.col("low").alias("low2"), F.col("high").alias("high2"),
                       F.explode(F.sequence(first - 1, last + 1)).alias("cell"))
    minus = lambda a, b: F.zip_with(a, b, lambda x, y: x - y)
    gaps = F.zip_with(minus("low", "high2"), minus("low2", "high"), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    return (one.join(two, "cell").where("block <= other")
            .where(F.aggregate(gaps, F.lit(0.0), lambda n, g: n + g * g) <= far).select("block", "other").distinct())


def similar_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding",
                    similar: float = SIMILAR, block: int = BLOCK) -> DataFrame:
    """key, n_links (other rows with a cosine of at least ``similar``) and component (smallest
    key reachable by links, its own included) of every row.

    Keys are distinct integers. Null vectors, zero vectors and vectors with null or non-finite
    components have no links. Equal vectors are compared once, as one vector that counts for
    many, so a vector that fills a third of the table costs no more than another. No pair leaves
    the task that finds it: only its count and a spanning forest do. Work still grows with the
    square of the vectors that share a region of the grid.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(embedding).alias("v"))
    usable = (F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("v", lambda x: x != 0))
    known = rows.where(F.coalesce(usable, F.lit(False)))
    work = work_root(spark, "vectors")
    distinct = persist(known.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), f"{work}/distinct")
    total, width, n_rows = distinct.agg(F.count(F.lit(1)), F.max(F.size("v")), F.sum("n")).first()
    if not total:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    share = F.pmod(F.xxhash64("id"), F.lit(max(1, total // AXES_SAMPLE))) == 0
    sample = distinct.where(share).select("v").limit(AXES_SAMPLE).toArrow().column("v").combine_chunks()
    axes = principal_axes(matrix(sample, width)) if len(sample) else np.eye(width)
    cell, blocks = np.sqrt(2 - 2 * similar), -(-total // block)

    @F.arrow_udf("double")
    def place(v: pa.Array) -> pa.Array:
        """Place in the grid order: cells of the first axes, most telling first."""
        cells = np.floor(matrix(v, width) @ axes[:, :GRID_AXES] / cell) - np.floor(-1 / cell)
        base = np.floor(1 / cell) - np.floor(-1 / cell) + 1
        return pa.array(cells @ base ** -np.arange(cells.shape[1]))

    # Rows of one cell are told apart by a small hash, so that no cell is too large for a block.
    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / F.lit(float(1 << 20)) * 1e-6
    ordered = distinct.withColumn("at", place("v") + spread)
    edges = ordered.approxQuantile("at", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []

    @F.arrow_udf("int")
    def block_of(at: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, at.to_numpy(), "right").astype(np.int32))

    placed = persist(ordered.withColumn("block", block_of("at")), f"{work}/placed")

    pairs = near_blocks(placed, axes, similar)
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("block", "other"))).alias("side"))

    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("at")
        side = table["side"].to_numpy()
        two = table["block"][0].as_py() != table["other"][0].as_py()
        left = np.flatnonzero(side == table["block"][0].as_py())
        right = np.flatnonzero(side == table["other"][0].as_py())
        unit = matrix(table["v"].combine_chunks(), width)
        turned = unit @ axes
        n, links, tree = table["n"].to_numpy(), np.zeros(len(side), np.int64), [np.zeros((2, 0), np.int64)]
        for i, j in block_links(turned[left], turned[right] if two else None, similar):
            i, j = left[i], right[j]
            linked = np.concatenate([np.einsum("ij,ij->i", unit[i[k:k + BLOCK]], unit[j[k:k + BLOCK]]) for k in range(0, len(i), BLOCK)]) >= similar - ROUNDING
            i, j = i[linked], j[linked]
            links += np.bincount(i, n[j], len(side)).astype(np.int64) + np.bincount(j, n[i], len(side)).astype(np.int64)
            used, codes = np.unique(np.concatenate((i, j)), return_inverse=True)
            root = forest(codes[:len(i)], codes[len(i):], len(used))
            tree.append(np.stack((used, used[root])))
        root = forest(*np.concatenate(tree, 1), len(side))
        ids, told = table["id"].to_numpy(), np.flatnonzero(links)
        least = ids.copy()  # of each tree; stars around their smallest id merge in the fewest rounds
        np.minimum.at(least, root, ids)
        return pa.table({"id": ids[told], "links": links[told], "root": least[root[told]]})

    found = persist(
        placed.withColumnRenamed("block", "side").join(F.broadcast(sides) if blocks < 200 else sides, "side")
        .groupBy("block", "other").applyInArrow(join, "id long, links long, root long"), f"{work}/found")
    linked = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    result = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(linked, "id", "left")
              .select("v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component"), (F.col("n") * FREQUENT > n_rows).alias("frequent")))
    if distinct.where(F.col("n") * FREQUENT > n_rows).isEmpty():
        told = rows.join(result, "v")
    else:  # rows of frequent vectors never move, so none of these fills a task
        result = persist(result, f"{work}/result")
        often = F.broadcast(result.where("frequent"))
        told = rows.join(often, "v", "left_anti").join(result.where("NOT frequent"), "v").unionByName(rows.join(often, "v"))
    lone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long"), "id")
    return told.select("id", "n_links", "component").union(lone).toDF(key, "n_links", "component")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the smallest id of a group is kept."""
    found = similar_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        (F.col("vec_id") == F.col("component")).alias("kept"))
