"""Groups near-duplicate texts with weighted MinHash signatures made of hashed darts.

Every shingle owns a region of the plane as high as its weight, on which its hash throws the same
darts in every text. A dart's place along the region is its rank, and it belongs to one of COORDS
coordinates; the dart of lowest rank in each coordinate is the signature. Two texts agree in a
coordinate as often as their weighted Jaccard similarity says. A text takes about COORDS log COORDS
darts, however many shingles it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.llm.components import components, forest
from mastline.llm.pieces import mix, slices, word_hashes
from mastline.operators.common import bounded_broadcast
from mastline.session import work_root
from mastline.sources.store import persist
from mastline.sources.tables import table_path

SHINGLE = 5
SIMILAR = 0.8
# At a similarity of 0.8, 32 bands of 6 coordinates miss one pair in 17,000.
BANDS, ROWS = 32, 6
COORDS = BANDS * ROWS
BLOCK = 2048  # texts of one family compared in one task with as many others
COLUMNS = 4096  # shingles compared at once
FEWEST_DARTS = COORDS * (np.log(COORDS) + 3)
_FINEST = -6  # the first cell along the rank axis is 2^-6 wide


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of SHINGLE words; a shorter text is one shingle."""
    size = min(SHINGLE, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    out = words[:n].copy()
    for j in range(1, size):
        out = out * np.uint64(0x100000001B3) + words[j:j + n]
    return mix(out)


@lru_cache(maxsize=64)
def _cells(low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cells of the rank axis between 2^low and 2^high (from 0 for the finest): start, width,
    hash salt and the chances of having at most 0, 1, ... darts. None is wider than 1."""
    edges = [0.0] if low < _FINEST else []
    edges += [2.0 ** e for e in range(max(low, _FINEST), min(high, 0) + 1)]
    edges += list(range(max(2 ** max(low, 0), 1) + (low <= 0), 2 ** high + 1)) if high > 0 else []
    edges = np.unique(np.array(edges, float))
    start, width = edges[:-1], np.diff(edges)
    chance, most = np.exp(-width), [np.exp(-width)]
    for k in range(1, 9):
        chance = chance * width / k
        most.append(most[-1] + chance)
    return start, width, mix((start * 64).astype(np.uint64) + np.uint64(1)), np.array(most)


def dart_signature(elements: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """COORDS dart hashes of a set of distinct 64-bit elements with positive weights (by default 1)."""
    if weights is not None:  # cut each region into cells of height 1, the last one perhaps lower
        cells = np.ceil(weights).astype(np.int64)
        row = np.arange(int(cells.sum())) - np.repeat(np.cumsum(cells) - cells, cells)
        top = np.minimum(np.repeat(weights, cells) - row, 1.0)
        elements = mix(np.repeat(elements, cells) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    else:
        top, elements = None, mix(elements)
    total = float(len(elements) if top is None else top.sum())
    signature, missing = np.zeros(COORDS, np.uint64), np.ones(COORDS, bool)
    low, high = _FINEST - 1, max(_FINEST, int(np.ceil(np.log2(FEWEST_DARTS / total))))
    while missing.any():
        start, width, salt, most = _cells(low, high)
        thrown = mix(elements[:, None] ^ salt[None, :])
        chance = (thrown >> np.uint64(11)).astype(np.float64) / (1 << 53)
        counts = np.zeros(thrown.shape, np.int64)
        for bound in most:
            more = chance >= bound
            if not more.any():
                break
            counts += more
        at, cell = np.nonzero(counts)
        times = counts[at, cell]
        number = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        at, cell = np.repeat(at, times), np.repeat(cell, times)
        darts = mix(thrown[at, cell] + (number + 1).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
        place = mix(darts)
        rank = start[cell] + width[cell] * ((place >> np.uint64(32)).astype(np.float64) / (1 << 32))
        coordinate = (darts % np.uint64(COORDS)).astype(np.int64)
        if top is not None:
            kept = (place & np.uint64(0xFFFFFFFF)).astype(np.float64) / (1 << 32) < top[at]
            darts, rank, coordinate = darts[kept], rank[kept], coordinate[kept]
        order = np.argsort(-rank, kind="stable")
        order = order[missing[coordinate[order]]]
        signature[coordinate[order]] = darts[order]  # the lowest rank is written last
        missing[coordinate] = False
        low, high = high, high + 1
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    rows = signature.reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for j in range(ROWS):
        keys = mix(keys * np.uint64(0x100000001B3) + rows[:, j])
    return keys


def similar_sets(a: list[np.ndarray], b: list[np.ndarray] | None, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs between two lists of sets, or within ``a``, whose Jaccard
    similarity is at least ``similar``, counted exactly."""
    sets = a if b is None else a + b
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, codes, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(often > 1, np.cumsum(often > 1) - 1, -1)[codes]
    owner = np.repeat(np.arange(len(sets)), sizes)[column >= 0]
    column = column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(a), len(a) if b is None else len(b)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        lo, hi = np.searchsorted(column, (first, first + COLUMNS))
        table = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        table[owner[lo:hi], column[lo:hi] - first] = 1
        common += table[:len(a)] @ (table if b is None else table[len(a):]).T
    other = sizes[:len(a)] if b is None else sizes[len(a):]
    i, j = np.nonzero(common >= similar * (sizes[:len(a), None] + other[None, :] - common) - 1e-3)
    exact = common[i, j].astype(np.int64)
    linked = exact >= similar * (sizes[i] + other[j] - exact) - 1e-9
    if b is None:
        linked &= i < j
    return i[linked], j[linked]


def sketch(docs: DataFrame, key: str, text: str) -> DataFrame:
    """id, a 128-bit digest of the words (null without words) and the band keys of every text."""
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "text")):
            words, offsets = word_hashes(part.column(1))
            place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
            spread = mix(words + mix(place.astype(np.uint64)))
            sums = [np.concatenate(([0], np.cumsum(s))).astype(np.uint64) for s in (spread, mix(spread + np.uint64(1)))]
            digests = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
            keys = [band_keys(dart_signature(np.unique(shingles(words[a:b])))).view(np.int64) if b > a else None
                    for a, b in zip(offsets[:-1], offsets[1:])]
            empty = np.diff(offsets) == 0
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(d, mask=empty) for d in digests), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "d1", "d2", "bands"])

    return (docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
            .mapInArrow(signatures, "id long, d1 long, d2 long, bands array<long>"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: float = SIMILAR) -> DataFrame:
    """key and group (smallest key of its near duplicates, its own included) of every row.

    Texts are linked when the sets of their word 5-grams have a Jaccard similarity of at least
    ``similar``; groups are the connected components of these links. Case, punctuation and
    white space don't count. Keys are integers; rows that share a key get the same group.
    Texts without words (null, empty, only signs) are each a group of their own.

    Texts with the same words are handled once. Texts that share a band form a family, and only
    within families are shingles compared, exactly and in blocks, so that thousands of near
    copies neither meet in one task nor leave a row for every pair. No fingerprint or link
    reaches the driver.
    """
    spark = docs.sparkSession
    work = work_root(spark, "near_duplicates")
    sketches = persist(sketch(docs, key, text), f"{work}/sketches")
    distinct = persist(sketches.where("d1 is not null").groupBy("d1", "d2").agg(F.min("id").alias("id"), F.first("bands").alias("bands")),
                       f"{work}/distinct")
    bands = distinct.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    family = components(bands.join(shared, "band").select(F.col("id").alias("a"), F.col("first").alias("b")))
    sizes = family.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))

    @F.arrow_udf("binary")
    def shingle_set(texts: pa.Array) -> pa.Array:
        words, offsets = word_hashes(texts)
        return pa.array([np.unique(shingles(words[a:b])).tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())

    members = (family.join(sizes, "component")
               .select(F.col("node").alias("id"), F.col("component").alias("family"), "blocks",
                       F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")))
    texts = (docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
             .join(bounded_broadcast(members, 1_000_000), "id").dropDuplicates(["id"])
             .withColumn("set", shingle_set("text")).drop("text"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    # Small families share a task; a large one gets a task for every pair of its blocks.
    sides = texts.select("id", "family", "block", "set", "blocks", other).select(
        "id", "family", "set", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        F.when(F.col("blocks") > 1, F.col("family")).otherwise(-1 - F.pmod(F.xxhash64("family"), F.lit(_bundles(members)))).alias("task"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("family", "ascending"), ("id", "ascending")])
        ids, family, block = (table[c].to_numpy() for c in ("id", "family", "block"))
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["set"]]
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        edges = [0, *(np.flatnonzero(np.diff(family)) + 1).tolist(), len(ids)]
        a, b = [], []
        for lo, hi in zip(edges[:-1], edges[1:]):
            left = np.arange(lo, hi)[block[lo:hi] == i]
            right = left if i == j else np.arange(lo, hi)[block[lo:hi] == j]
            if len(left) and len(right):
                x, y = similar_sets([sets[k] for k in left], None if i == j else [sets[k] for k in right], similar)
                a.append(left[x])
                b.append(right[y])
        root = forest(np.concatenate(a), np.concatenate(b), len(ids)) if a else np.arange(len(ids))
        linked = root != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[linked]), "b": pa.array(ids[root[linked]])})

    links = persist(sides.groupBy("task", "i", "j").applyInArrow(compare, "a long, b long"), f"{work}/links")
    groups = distinct.select("d1", "d2", "id").join(components(links).withColumnRenamed("node", "id"), "id", "left") \
        .select("d1", "d2", F.coalesce("component", "id").alias("group"))
    return (sketches.select("id", "d1", "d2").join(groups, ["d1", "d2"], "left")
            .select(F.col("id").alias(key), F.coalesce("group", "id").alias("group")))


def _bundles(members: DataFrame) -> int:
    """Tasks for the small families: one for about BLOCK texts."""
    return members.count() // BLOCK + 1


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document; the document with the smallest id is kept."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return near_duplicates(docs).select("doc_id", F.col("group").alias("group_id"), (F.col("doc_id") == F.col("group")).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest doc_id.

    Rows are told apart by a number of their own, so repeated rows count as copies, and rows
    without a doc_id stay if they have no near duplicate with one.
    """
    # Written, as the numbers would change if the rows were computed again.
    rows = persist(docs.withColumn("_row", F.monotonically_increasing_id()), f"{work_root(docs.sparkSession, 'numbered')}/rows")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = (near_duplicates(rows, "_row").join(rows.select("_row", "doc_id"), "_row")
            .groupBy("group").agg(first.alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
