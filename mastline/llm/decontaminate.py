"""Finds the words of documents that repeat passages of benchmark items.

Both sides are fingerprinted by winnowing: of every GUARANTEE - GRAM + 1 consecutive word
5-grams the smallest hash is kept, so two texts that share at least GUARANTEE words in a row
share a fingerprint. Documents look their fingerprints up among the items', and every match is
extended to all shared runs of GUARANTEE words around it. Items shorter than that count only as
a whole; for these, every gram of their length is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.llm.pieces import mix, slices, word_hashes
from mastline.session import work_root
from mastline.sources.store import persist
from mastline.sources.tables import table_path

GUARANTEE = 10
GRAM = 5
# Item text that is broadcast at once; more items are looked for in further passes.
ITEM_BYTES = 1 << 26


def gram_hashes(words: np.ndarray, starts: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` words from each start on."""
    hashes = words[starts]
    for j in range(1, gram):
        hashes = hashes * np.uint64(0x100000001B3) + words[starts + j]
    return mix(hashes)


def whole_grams(starts: np.ndarray, offsets: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Those starts whose ``gram`` words lie in one text, and that text."""
    text = np.searchsorted(offsets, starts, "right") - 1
    whole = starts + gram <= offsets[np.minimum(text + 1, len(offsets) - 1)]
    return starts[whole], text[whole]


def fingerprints(words: np.ndarray, offsets: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are smallest in some run of ``window`` grams."""
    n = len(words) - gram + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, _ = whole_grams(np.arange(n), offsets, gram)
    if window == 1:
        return at, gram_hashes(words, at, gram)
    padded = np.full(n + window - 1, np.iinfo(np.uint64).max, np.uint64)
    padded[at] = gram_hashes(words, at, gram)
    least = padded[:n].copy()
    for j in range(1, window):
        np.minimum(least, padded[j:j + n], out=least)
    kept = padded[:n] == least
    for j in range(1, window):
        kept[j:] |= padded[j:n] == least[:-j]
    at = at[kept[at]]
    return at, padded[at]


@dataclass
class Passages:
    """What the items of one length hold: sorted fingerprints, and the hash and item of every window."""

    length: int  # words in a window
    gram: int
    window: int  # grams in a window
    known: np.ndarray
    hashes: np.ndarray
    items: np.ndarray


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


@dataclass
class ItemIndex:
    """Fingerprints and windows of a block of items."""

    ids: list[str]
    passages: list[Passages]

    @staticmethod
    def build(ids: list[str], texts: list[str | None]) -> ItemIndex:
        words, offsets = word_hashes(pa.array(texts, pa.large_string()))
        lengths, index = np.minimum(np.diff(offsets), GUARANTEE), ItemIndex(ids, [])
        for length in np.unique(lengths[lengths > 0]).tolist():
            gram, window = (GRAM, GUARANTEE - GRAM + 1) if length == GUARANTEE else (length, 1)
            at, known = fingerprints(words, offsets, gram, window)
            known = np.unique(known[lengths[np.searchsorted(offsets, at, "right") - 1] == length])
            starts, item = whole_grams(np.arange(len(words)), offsets, length)
            starts, item = starts[lengths[item] == length], item[lengths[item] == length]
            hashes = gram_hashes(words, starts, length)
            order = np.lexsort((item, hashes))
            hashes, item = hashes[order], item[order].astype(np.int32)
            new = np.ones(len(item), bool)  # a window that an item repeats is kept once
            new[1:] = (hashes[1:] != hashes[:-1]) | (item[1:] != item[:-1])
            index.passages.append(Passages(length, gram, window, known, hashes[new], item[new]))
        return index

    def find(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of text, first word and end of every shared passage, and of text and item. Words count
        from the text's start. Work grows with the words and the results, however often words repeat."""
        spans, items = [np.zeros((0, 3), np.int64)], [np.zeros((0, 2), np.int64)]
        for p in self.passages:
            at, hashes = fingerprints(words, offsets, p.gram, p.window)
            at = at[p.known[np.minimum(np.searchsorted(p.known, hashes), len(p.known) - 1)] == hashes]
            around = np.unique(at[:, None] - np.arange(p.window))  # every window that a found gram can lie in
            starts, text = whole_grams(around[around >= 0], offsets, p.length)
            hashes = gram_hashes(words, starts, p.length)
            low, high = np.searchsorted(p.hashes, hashes), np.searchsorted(p.hashes, hashes, "right")
            shared = low < high
            if not shared.any():
                continue
            starts, text, low, high = starts[shared], text[shared], low[shared], high[shared]
            first = np.ones(len(starts), bool)
            if p.length == GUARANTEE:  # windows that follow each other are one passage
                first[1:] = (np.diff(starts) > 1) | (np.diff(text) > 0)
            last = np.append(first[1:], True)
            spans.append(np.stack((text[first], starts[first] - offsets[text[first]], starts[last] + p.length - offsets[text[last]]), 1))
            _, once = np.unique(text * len(p.hashes) + low, return_index=True)
            counts = high[once] - low[once]
            items.append(np.stack((np.repeat(text[once], counts), p.items[runs(low[once], counts)]), 1))
        pairs = np.concatenate(items)
        pairs = np.unique(pairs[:, 0] * len(self.ids) + pairs[:, 1])
        return np.concatenate(spans), np.stack(np.divmod(pairs, max(1, len(self.ids))), 1)


def _hits(spark: SparkSession, items: list, text: str) -> Column:
    index = spark.sparkContext.broadcast(ItemIndex.build([r[0] for r in items], [r[1] for r in items]))

    @F.arrow_udf("struct<n_words: long, spans: array<struct<first: int, end: int>>, items: array<string>>")
    def hits(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["t"]), "t"):
            words, offsets = word_hashes(part.column(0))
            rows = [{"n_words": n, "spans": [], "items": []} for n in np.diff(offsets).tolist()]
            spans, found = index.value.find(words, offsets)
            for row, first, end in spans.tolist():
                rows[row]["spans"].append({"first": first, "end": end})
            for row, item in found.tolist():
                rows[row]["items"].append(index.value.ids[item])
            out += rows
        return pa.array(out, _HITS)

    return hits(F.col(text))


_HITS = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                   ("items", pa.list_(pa.string()))])


def add_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", block_bytes: int = ITEM_BYTES) -> DataFrame:
    """Append n_words, n_hit (words inside a shared passage), spans (first word and end of each
    passage) and items (sorted distinct ids of the items found) to every document.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. A passage
    is GUARANTEE words in a row, or a whole shorter item. Null or empty texts and items have no
    words. Documents never move: items are broadcast, ``block_bytes`` of text at a time, and
    the documents are written between passes when there are more. Repeated items and
    documents are each reported; existing columns with these names are replaced.
    """
    spark = docs.sparkSession
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(item_text)).toDF("id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "spans", "items")]
    docs = docs.select(*kept)
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        found = docs.withColumn("_hit", _hits(spark, part.collect(), text))
        before = [F.col(c) for c in ("spans", "items")] if block else []
        docs = found.select(*kept, "_hit.n_words", *(
            F.concat(*([b] if before else []), F.col(f"_hit.{c}")).alias(c)
            for c, b in zip(("spans", "items"), before or (None, None))))
        if block + 1 < blocks:
            docs = persist(docs, work_root(spark, "decontaminate"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n")),
        lambda seen, s: F.struct(F.greatest(seen["to"], s["end"]).alias("to"),
                                 (seen["n"] + F.greatest(s["end"] - F.greatest(seen["to"], s["first"]), F.lit(0))).alias("n")),
        lambda seen: seen["n"])
    return docs.select(*kept, "n_words", covered.alias("n_hit"), "spans",
                       F.array_sort(F.array_distinct("items")).alias("items"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and which items these are."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return add_contamination(docs, spark.read.parquet(table_path(folder, "benchmark"))).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, least: int = GRAM) -> DataFrame:
    """Only the documents that share no passage of ``least`` words or more with an item, with
    their own columns. Shorter ones, which only very short items have, are mere phrases."""
    found = add_contamination(docs.withColumn("_all", F.struct(*docs.columns)), items)
    leaked = F.exists("spans", lambda s: s["end"] - s["first"] >= F.lit(least))
    return found.where(~leaked).select("_all.*")
