"""Finds toxic passages as maximal scoring runs of words, and scores whole documents by them.

Each word carries the log of how much likelier it is in toxic than in clean documents. Ordinary
words cost a little and telling ones gain a lot, so a linear-time scan yields every run of words
whose sum can't be raised by moving its ends. Clean texts hold such runs too: in the number that chance
gives, which grows with their length and falls exponentially with the sum (the extreme-value law of
such sums). Its two parameters are fitted on the clean documents, and only runs count of which a clean text
of the same length holds less than one on average. Their sums are added up, and a logistic function of the logs of
this total and the length gives the probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.llm.pieces import mix, slices, word_hashes
from mastline.session import work_root
from mastline.sources.store import persist
from mastline.sources.tables import table_path

# Labelled rows a model is fitted on at most, the first in order of a hash of their ids.
MOST_LABELLED = 40_000
# Bytes of a word's beginnings that count as tokens too: a new word takes the odds of its stem.
STEMS = (4, 5, 6)
# Documents' worth of prior belief that a token is as common in toxic texts as its stem.
PRIOR = 10.0
# Standard errors by which a token's log-odds must exceed 0 to count.
SIGNIFICANT = 3.0
# Log-odds from which a token counts as telling; weaker ones only add up to noise in long texts.
TELLING = 1.5
# Runs expected at most in a clean text of the same length for a run to count, and for it to be reported.
COUNTED, REPORTED = 1.0, 0.05
DECISION = 0.3


@dataclass
class ToxicityModel:
    """Sorted token hashes with their log-odds, the cost of other words, and the calibration.

    A clean text has ``rate`` runs of at least TELLING for each word, and those of a higher sum are rarer
    by a factor of e for each 1 / ``decay``."""

    tokens: np.ndarray
    odds: np.ndarray
    other: float
    rate: float = 1.0
    decay: float = 1.0
    weights: tuple[float, float, float] = (0.0, 1.0, -1.0)

    def word_scores(self, levels: list[np.ndarray]) -> np.ndarray:
        """Score of every word: that of its longest known token, else ``other``."""
        scores = np.full(len(levels[0]), self.other)
        if len(self.tokens):
            for hashes in levels:  # from the shortest stem to the whole word
                at = np.minimum(np.searchsorted(self.tokens, hashes), len(self.tokens) - 1)
                known = self.tokens[at] == hashes
                scores[known] = self.odds[at[known]]
        return scores

    def expected(self, run: float, n_words: int) -> float:
        """Runs of at least this sum that a clean text of this length holds on average."""
        return self.rate * n_words * float(np.exp(-self.decay * (run - TELLING)))

    def probability(self, total: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        base, of_total, of_length = self.weights
        return 1 / (1 + np.exp(-(base + of_total * np.log1p(total) + of_length * np.log1p(n_words))))


def token_levels(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the words' stems and of the words (told apart by length), and text offsets."""
    words, offsets, *stems = word_hashes(column, STEMS)
    return [*(mix(h + np.uint64(n)) for h, n in zip(stems, STEMS)), words], offsets


def maximal_runs(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring runs (first, end, sum) of a sequence, in linear time.

    Runs don't overlap; none can gain by growing or shrinking.
    """
    total, runs = 0.0, []  # (first, end, sum before it, sum at its end)
    for i, score in enumerate(scores):
        if score > 0:
            first, before, after = i, total, total + score
            while True:
                j = len(runs) - 1
                while j >= 0 and runs[j][2] >= before:
                    j = runs[j][4]
                if j < 0 or runs[j][3] >= after:
                    break
                first, before = runs[j][0], runs[j][2]
                del runs[j:]
            runs.append((first, i + 1, before, after, j))
        total += score
    return [(a, b, high - low) for a, b, low, high, _ in runs]


def passages(model: ToxicityModel, column: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of words and all maximal runs of every text of a column."""
    levels, offsets = token_levels(column)
    scores = model.word_scores(levels)
    telling = np.flatnonzero(scores > 0)
    edges = np.searchsorted(telling, offsets)
    for a, b, lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist(), edges[:-1].tolist(), edges[1:].tolist()):
        if lo == hi:
            yield b - a, []
            continue
        at = telling[lo:hi]  # ordinary words between telling ones are summed first
        gaps = np.empty(2 * len(at) - 1)
        gaps[::2] = scores[at]
        sums = np.add.reduceat(scores[at[0]:at[-1] + 1], at - at[0]) - scores[at]
        gaps[1::2] = np.where(np.diff(at) > 1, sums[:-1], 0.0)
        yield b - a, [(int(at[i // 2]) - a, int(at[(j - 1) // 2]) + 1 - a, s) for i, j, s in maximal_runs(gaps.tolist())]


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents.

    Labels are broadcast, so no text is shuffled. Only tokens that tell toxic texts reach the
    driver; there are fewer than the sample has words. Without both kinds of labels every
    document gets the share of toxic labels (0 without any) as its score.
    """
    sample = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("_toxic"))
              .orderBy(F.xxhash64("_key"), "_key").limit(most))
    known = (docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
             .join(F.broadcast(sample), "_key").select("text", "_toxic"))
    n = {r["_toxic"]: r["count"] for r in known.groupBy("_toxic").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        share = np.clip(toxic / max(1, toxic + clean), 1e-6, 1 - 1e-6)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, weights=(float(np.log(share / (1 - share))), 0.0, 0.0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of each kind that hold a token; one row per token and 8 MB of text."""
        for part in (s for b in batches for s in slices(b, "text")):
            levels, offsets = token_levels(part.column(0))
            of_text = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            is_toxic = part.column(1).to_numpy()
            for level, parent in zip(range(len(levels)), [None, *levels]):
                pairs = np.unique(np.stack((levels[level], of_text.astype(np.uint64)), 1), axis=0) if len(of_text) else np.zeros((0, 2), np.uint64)
                tokens, first, inverse, n = np.unique(pairs[:, 0], return_index=True, return_inverse=True, return_counts=True)
                hits = np.bincount(inverse, is_toxic[pairs[:, 1].astype(np.int64)], len(tokens)).astype(np.int64)
                up = np.zeros(len(tokens), np.uint64)
                if parent is not None and len(tokens):
                    ordered, at = np.unique(levels[level], return_index=True)
                    up = parent[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(tokens), level, np.int32)), pa.array(tokens.view(np.int64)), pa.array(up.view(np.int64)),
                     pa.array(hits), pa.array(n)], ["level", "token", "stem", "toxic", "n"])

    counts = (known.mapInArrow(count, "level int, token long, stem long, toxic long, n long")
              .groupBy("level", "token").agg(F.min("stem").alias("stem"), F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    rate = toxic / (toxic + clean)
    # Far fewer toxic texts than this can't make a token significant.
    found = counts.where((F.col("toxic") >= 3) & (F.col("toxic") > F.col("n") * rate)).toPandas().sort_values(["level", "token"])
    rates: dict[int, float] = {}
    tokens, odds, held = [], [], [0.0, 0.0]
    base = np.log(rate / (1 - rate))
    for level, token, stem, hits, n_docs in found.itertuples(index=False):
        prior = rates.get(stem, rate)
        a, b = hits + PRIOR * prior, n_docs - hits + PRIOR * (1 - prior)
        rates[token] = a / (a + b)
        score = np.log(a / b) - base
        if score > max(TELLING, SIGNIFICANT * np.sqrt(1 / a + 1 / b)):
            tokens.append(token)
            odds.append(score)
    order = np.argsort(np.array(tokens, np.int64).view(np.uint64))
    model = ToxicityModel(np.array(tokens, np.int64).view(np.uint64)[order], np.array(odds, float)[order], -0.01)
    return calibrate(model, known)


def calibrate(model: ToxicityModel, known: DataFrame) -> ToxicityModel:
    """Fit the law of clean runs on the clean labelled documents, and the logistic function on all."""
    shared = known.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<words: long, runs: array<double>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = [{"words": n, "runs": [s for _, _, s in runs]} for part in slices(pa.RecordBatch.from_arrays([texts], ["t"]), "t")
                for n, runs in passages(shared.value, part.column(0))]
        return pa.array(rows, pa.struct([("words", pa.int64()), ("runs", pa.list_(pa.float64()))]))

    found = persist(known.select(scan("text").alias("f"), "_toxic").select("f.*", "_toxic"), work_root(known.sparkSession, "runs"))
    above = F.transform("runs", lambda s: F.greatest(s - TELLING, F.lit(0.0)))
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    n_words, n_runs, excess = found.where("_toxic = 0").agg(F.sum("words"), F.sum(F.size("runs")), F.sum(add(above))).first()
    model = replace(model, rate=(n_runs + 1) / max(n_words, 1), decay=(n_runs + 1) / (excess + 1))
    # The sum from which a run counts, by the text's length.
    least = F.log(F.greatest(F.col("words"), F.lit(1)) * model.rate / COUNTED) / model.decay + TELLING
    counted = found.withColumn("_least", least).select(add(F.filter("runs", lambda s: s >= F.col("_least"))).alias("total"), F.log1p("words").alias("length"), "_toxic")
    cells = (counted.groupBy(F.round(F.col("total") * 2), F.round("length"))
             .agg(F.avg("total"), F.avg("length"), F.count(F.lit(1)), F.sum("_toxic")).toPandas().to_numpy(float))
    x = np.column_stack((np.ones(len(cells)), np.log1p(cells[:, 2]), cells[:, 3]))
    n, toxic, ridge = cells[:, 4], cells[:, 5], np.diag([1e-3, 0.05, 0.05])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(n @ np.logaddexp(0, z) - toxic @ z + w @ ridge @ w / 2)

    w = np.zeros(3)
    for _ in range(50):  # Newton's method; a step is halved until it helps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + ridge, x.T @ (toxic - n * p) - ridge @ w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return replace(model, weights=tuple(w.tolist()))


_FOUND = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct(
    [("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])


def add_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Append toxicity (0 to 1) and toxic_spans (first word, end and score of every passage
    that a clean text of this length would hardly hold) to every document.

    Null and empty texts have no words and get the score of a text without toxic words.
    Existing columns with these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("toxicity", "toxic_spans")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score: double, spans: array<struct<first: int, end: int, score: double>>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["t"]), "t"):
            rows = [(n, [(i, j, s, shared.value.expected(s, n)) for i, j, s in runs]) for n, runs in passages(shared.value, part.column(0))]
            totals = np.array([sum(s for _, _, s, e in runs if e <= COUNTED) for _, runs in rows], float)
            scores = shared.value.probability(totals, np.array([n for n, _ in rows]))
            for p, (_, runs) in zip(scores.tolist(), rows):
                out.append({"score": p, "spans": [{"first": i, "end": j, "score": s} for i, j, s, e in runs if e <= REPORTED]})
        return pa.array(out, _FOUND)

    return docs.withColumn("_found", scan(F.col(text))).select(
        *kept, F.col("_found.score").alias("toxicity"), F.col("_found.spans").alias("toxic_spans"))


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, by a checksum of its id."""
    return F.crc32(F.encode(F.col(key).cast("string"), "UTF-8")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out())
    return add_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= DECISION).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Only the documents scored below the decision threshold, with their own columns."""
    model = fit_toxicity(docs, labels.where(~held_out()))
    scored = add_toxicity(docs.withColumn("_all", F.struct(*docs.columns)), model)
    return scored.where(F.col("toxicity") < DECISION).select("_all.*")
