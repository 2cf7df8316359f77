"""Compresses vectors to short codes: each of their parts is replaced by the nearest entry of a codebook.

Codebooks are refined over a few rounds, each a pass over all vectors. A vector remembers, for every
group of entries, a lower bound of its distance to them and the round in which that bound was measured.
The driver keeps the codebooks of all rounds, so a later round knows how far each entry really lies from
where it was then. This is never more than the sum of its steps since, and a group that can't have come
near enough is skipped. The others are measured anew, in exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from mastline.operators.common import bounded_broadcast
from mastline.session import work_root
from mastline.sources.store import persist
from mastline.sources.tables import table_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024  # a component x becomes the integer floor(SCALE * x)
GROUP = 32  # entries that share a bound
ROWS = 8192  # vectors looked at together
FARTHEST = np.iinfo(np.uint16).max  # bounds are stored in two bytes; a lower one is still a bound

# Whole numbers up to this size have squared distances that doubles, or else long integers, hold exactly.
EXACT_DOUBLE, EXACT_LONG = 1 << 22, 1 << 27


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] + (entries * entries).sum(1) - 2 * (x @ entries.T)


def displacements(history: list[np.ndarray]) -> np.ndarray:
    """Per round so far and group, the farthest that an entry now lies from where it was then, rounded up."""
    now = history[-1]
    moved = np.array([np.sqrt(((now - then).astype(float) ** 2).sum(1)) for then in history])
    return np.ceil(np.maximum.reduceat(moved, np.arange(0, len(now), GROUP), axis=1) * (1 + 1e-12)).astype(np.int64)


def assign(x: np.ndarray, history: list[np.ndarray], code: np.ndarray, lower: np.ndarray,
           stamp: np.ndarray) -> tuple[np.ndarray, int]:
    """Squared distance of each row to its nearest entry, and how many groups were measured.

    ``code``, the nearest entries of the round before, is brought up to date, and so are ``lower``
    and ``stamp``, the bound of each row and group and its round. Bounds leave out the nearest entry
    itself. Equally near entries: the first one wins."""
    entries, now = history[-1].astype(x.dtype), len(history) - 1
    old, rows = code.copy(), np.arange(len(x))
    before = ((x - entries[old]) ** 2).sum(1)
    best = before.copy()
    still = lower - displacements(history)[stamp, np.arange(lower.shape[1])]
    near = (still <= 0) | (still * still <= before[:, None])
    first, second = np.zeros(lower.shape, np.int64), np.zeros((2, *lower.shape))
    for g in range(lower.shape[1]):
        at = np.flatnonzero(near[:, g])
        if not len(at):
            continue
        found = squared_distances(x[at], entries[g * GROUP:(g + 1) * GROUP])
        least = found.argmin(1)
        low = found[np.arange(len(at)), least]
        found = found.astype(float)
        found[np.arange(len(at)), least] = np.inf
        first[at, g] = least + g * GROUP
        second[0, at, g], second[1, at, g] = low, found.min(1)
        wins = (low < best[at]) | (low == best[at]) & (first[at, g] < code[at])
        code[at[wins]], best[at[wins]] = first[at[wins], g], low[wins]
    others = np.sqrt(np.where(first == code[:, None], second[1], second[0]))
    # The entry left for another one counts among its group's again.
    left = rows[(old != code) & ~near[rows, old // GROUP]]
    group = old[left] // GROUP
    lower[left, group] = np.minimum(still[left, group], np.floor(np.sqrt(before[left].astype(float))))
    stamp[left, group] = now
    lower[near] = np.minimum(np.floor(others[near] * (1 - 1e-12)), FARTHEST)
    stamp[near] = now
    return best, int(near.sum())


def read_rows(column: pa.Array, width: int) -> np.ndarray:
    """A column of integer lists as a matrix, filled up with zeros, in a type that is exact for it."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    largest = np.abs(rows).max(initial=0)
    if largest > EXACT_LONG:
        raise ValueError(f"components of {EXACT_LONG // SCALE} or more are too large to compress exactly")
    return rows.astype(float) if largest <= EXACT_DOUBLE else rows


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to tables of about ROWS rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= ROWS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held).combine_chunks()


def _bytes(column: pa.ChunkedArray, shape: tuple[int, ...], dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(shape).copy()


def _packed(values: np.ndarray, dtype) -> pa.Array:
    raw, size = values.astype(dtype).tobytes(), values[0].size * np.dtype(dtype).itemsize
    return pa.array([raw[i:i + size] for i in range(0, len(raw), size)], pa.binary())


def _assigned(rows: DataFrame, history: list[list[np.ndarray]], width: int) -> DataFrame:
    """One round: codes, bounds and errors of all rows (row, v and, after the first round, code, lower, stamp)."""
    parts, size = len(history), width // len(history)
    groups = -(-len(history[0][0]) // GROUP)
    known = "code" in rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            n = table.num_rows
            x = read_rows(table["v"].combine_chunks(), width)
            code = _bytes(table["code"], (n, parts), np.uint8).astype(np.int64) if known else np.zeros((n, parts), np.int64)
            lower = _bytes(table["lower"], (n, parts, groups), np.uint16).astype(np.int64) if known else np.zeros((n, parts, groups), np.int64)
            stamp = _bytes(table["stamp"], (n, parts, groups), np.uint8) if known else np.zeros((n, parts, groups), np.uint8)
            error = np.zeros(n, np.int64)
            for p in range(parts):
                error += assign(x[:, p * size:(p + 1) * size], history[p], code[:, p], lower[:, p], stamp[:, p])[0].astype(np.int64)
            out = {"row": table["row"], "v": table["v"], "code": _packed(code, np.uint8), "lower": _packed(lower, np.uint16),
                   "stamp": _packed(stamp, np.uint8), "error": pa.array(error)}
            yield from pa.table(out).to_batches()

    schema = StructType([rows.schema["row"], rows.schema["v"]])
    for name, kind in (("code", BinaryType()), ("lower", BinaryType()), ("stamp", BinaryType()), ("error", LongType())):
        schema.add(name, kind)
    return rows.mapInArrow(run, schema)


def _refined(rows: DataFrame, codebooks: list[np.ndarray], width: int) -> list[np.ndarray]:
    """Codebooks whose entries are the means, rounded down, of the parts that are nearest to them."""
    parts, size = len(codebooks), width // len(codebooks)
    entries = len(codebooks[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, size), np.int64), np.zeros((parts, entries), np.int64)
        for table in _gathered(batches):
            x, code = read_rows(table["v"].combine_chunks(), width), _bytes(table["code"], (-1, parts), np.uint8)
            for p in range(parts):
                counts[p] += np.bincount(code[:, p], minlength=entries)
                order = np.argsort(code[:, p], kind="stable")
                used, starts = np.unique(code[order, p], return_index=True)
                sums[p, used] += np.add.reduceat(x[order, p * size:(p + 1) * size], starts).astype(np.int64)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
                                          "n": pa.array(counts[part, entry]),
                                          "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    partial = rows.select("v", "code").mapInArrow(run, "part int, entry int, n long, sums array<long>")
    totals = partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(size)])
    out = [c.copy() for c in codebooks]
    for part, entry, n, *sums in totals.collect():  # parts x entries rows, whatever the table holds
        out[part][entry] = [s // n for s in sums]
    return out


def compress_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Code of every vector, and the codebook of each part.

    Returns rows of ``row`` (a struct of all columns but the embedding), ``code`` (one byte for each
    part) and ``error`` (squared distance to what the code stands for). Codebooks start with the vectors of
    the smallest keys, nulls last; entries that no vector uses stay as they are. Vectors that are null or
    hold null or non-finite components are left out. Shorter vectors count as filled up with zeros, and
    all are as long as the longest, rounded up to full parts. Repeated rows count each time. An empty
    table gives no rows and empty codebooks. Every round is written, so a lost executor repeats only its own part of one.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    others = [F.col(c) for c in vectors.columns if c != embedding]
    rows = vectors.where(F.col(embedding).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.struct(*others).alias("row"), numbers.alias("v"))
    width = max(1, -(-(rows.agg(F.max(F.size("v"))).first()[0] or 0) // parts)) * parts
    seeds = rows.orderBy(F.asc_nulls_last(f"row.{key}"), "v").limit(entries).select("v").collect()
    if not seeds:
        return _assigned(rows, [[np.zeros((1, 1))]] * parts, width).select("row", "code", "error"), []
    start = np.array([r.v + [0] * (width - len(r.v)) for r in seeds], np.int64)
    history, work = [[c] for c in np.split(start, parts, axis=1)], work_root(vectors.sparkSession, "codes")
    for r in range(rounds):
        rows = persist(_assigned(rows, history, width), f"{work}/round{r}")
        for past, refined in zip(history, _refined(rows, [h[-1] for h in history], width)):
            past.append(refined)
    final = _assigned(rows, history, width).select("row", "code", "error")
    return persist(final, f"{work}/codes"), [h[-1] for h in history]


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every embedding, its error and the summed error of its label, with a digest
    of the codebooks behind all codes."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "label", "embedding")
    coded, codebooks = compress_vectors(vectors)
    numbers = ",".join(str(n) for book in codebooks for n in book.ravel().tolist())
    coded = coded.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(bounded_broadcast(labels), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
