"""A compact file of token ids: frequent ids take one byte, and control bytes lie apart.

Ids are replaced by their rank of frequency and each rank is stored in 1 to 4 little-endian
bytes. The lengths are kept apart from the data, four 2-bit lengths to a control byte, so
numpy decodes a block with a table lookup and no loop over ids.

A written folder is a Parquet table, so any store that Spark writes to will do and a lost
executor's files are written again. One row is one block of documents in key order:
``part`` and ``first`` (its place: the number of its file, and the ids before it in that
file), ``keys`` and ``counts`` (documents and their numbers of ids, 64-bit), ``ranked`` (its
distinct ids, most frequent first, 32-bit), ``control`` and ``data``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mastline.llm.pieces import WHITE, expand, slices, text_buffer, windows
from mastline.llm.tokens import CUT, WORD_TOKENIZER, tokenizer_path, word_tokenizer
from mastline.session import work_root
from mastline.sources.store import write_table
from mastline.sources.tables import table_path

END_ID = 1
BLOCK_SCHEMA = ("part int, first long, n_ids long, keys binary, counts binary, ranked binary, control binary, "
                "data binary")
_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# For each control byte, the lengths of its four ranks.
LENGTHS = ((np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ranks below 2^32."""
    ranks = ranks.astype("<u4")
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = size - 1
    control = (padded.reshape(-1, 4) << _SHIFTS).sum(1, dtype=np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks behind control and data bytes."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    raw = np.zeros((n, 4), np.uint8)
    raw[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return raw.view("<u4").ravel()


def text_ids(column: pa.Array, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of a text column, one after the other, and how many each text has."""
    buf, offsets = text_buffer(column)
    parts, counts = [], np.zeros(len(column), np.int64)
    for w, starts, ends, text in windows(buf, offsets, CUT, ~WHITE):
        codes, known = word_tokenizer(tokenizer).memory.look_up(w, starts, ends)
        ids, sizes = expand(codes, known)
        parts.append(ids)
        counts += np.bincount(text, sizes, len(column)).astype(np.int64)
    return np.concatenate(parts) if parts else np.zeros(0, "<u4"), counts


def write_ids(docs: DataFrame, key: str, text: str, tokenizer: str, path: str, end_id: int = END_ID) -> str:
    """Encode every text, append ``end_id`` to each and write them to ``path`` by ascending key.

    Texts are range-partitioned by their integer key before they are encoded, so they cross
    the network once and are tokenized once. Null texts count as empty and null keys come
    first; documents that share a key keep an order that depends only on their text.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, part = 0, TaskContext.get().partitionId()
        for batch in (s for b in batches for s in slices(b, "text")):
            ids, counts = text_ids(batch.column(1), tokenizer)
            ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
            distinct, codes, often = np.unique(ids, return_inverse=True, return_counts=True)
            order = np.argsort(-often, kind="stable")
            rank = np.empty(len(order), "<u4")
            rank[order] = np.arange(len(order))
            control, data = encode_ranks(rank[codes])
            keys = batch.column(0).cast(pa.int64())
            yield pa.RecordBatch.from_pylist([{
                "part": part, "first": first, "n_ids": len(ids), "keys": pa.array(keys).fill_null(_NULL).to_numpy().tobytes(),
                "counts": counts.tobytes(), "ranked": distinct[order].astype("<u4").tobytes(), "control": control,
                "data": data}], _BLOCKS)
            first += len(ids)

    ordered = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text")))
    return write_table(ordered.mapInArrow(blocks, BLOCK_SCHEMA), path)


_NULL = -(1 << 63)
_BLOCKS = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                     *((c, pa.binary()) for c in ("keys", "counts", "ranked", "control", "data"))])


def placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a written folder, each with ``start``, the ids of all blocks before it."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    files = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    return blocks.join(F.broadcast(files), "part").withColumn("start", F.col("start") + F.col("first"))


def documents_of(row: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(key, start, ids) of every document of a block."""
    counts = np.frombuffer(row["counts"], np.int64)
    ids = np.frombuffer(row["ranked"], "<u4")[decode_ranks(row["control"], row["data"], int(counts.sum()))]
    ends = np.cumsum(counts)
    for key, a, b in zip(np.frombuffer(row["keys"], np.int64).tolist(), (ends - counts).tolist(), ends.tolist()):
        yield None if key == _NULL else key, row["start"] + a, ids[a:b]


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """key, start and ids of every document of a folder that ``write_ids`` made."""
    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("ids", pa.list_(pa.int64()))])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            rows = list(documents_of(row))
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

    return placed_blocks(spark, path).mapInArrow(decode, "key long, start long, ids array<long>")


def id_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from a written folder."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            rows = [(key, start, len(ids), zlib.crc32(ids.tobytes())) for key, start, ids in documents_of(row)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed_blocks(spark, path).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_id_file(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of every document, each closed by id 1, in document order, and
    returns where each document lies in the files as read back, with a checksum of its ids."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    path = os.path.join(work_root(spark, "document_ids"), "ids")
    return id_checksums(spark, write_ids(docs, "doc_id", "text", tokenizer_path(WORD_TOKENIZER), path))
