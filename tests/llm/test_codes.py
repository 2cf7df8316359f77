import hashlib

import numpy as np
import pytest

from mastline.llm.codes import GROUP, assign, compress_vectors, embedding_codes


def brute_force(rows, parts=4, entries=256, rounds=4):
    """{key: (codes, error)} and the codebooks, by measuring every distance in every round."""
    good = sorted((k, v) for k, v in rows if v is not None and None not in v and np.isfinite(v).all())
    x = np.array([[int(np.floor(1024 * c)) for c in v] for _, v in good], np.int64)
    found, error, books = [], 0, []
    for part in np.split(x, parts, axis=1):
        book = part[:entries].copy()
        for r in range(rounds + 1):
            far = ((part[:, None].astype(np.int64) - book) ** 2).sum(2)
            code = far.argmin(1)
            if r < rounds:
                for e in set(code.tolist()):
                    book[e] = part[code == e].sum(0) // (code == e).sum()
        found.append(code)
        error = error + far.min(1)
        books.append(book)
    return {k: (tuple(int(c[i]) for c in found), int(error[i])) for i, (k, _) in enumerate(good)}, books


def coded(frame, **options):
    rows, books = compress_vectors(frame, **options)
    return {r.row.vec_id: (tuple(r.code), r.error) for r in rows.collect()}, books


@pytest.mark.parametrize("entries", [256, 40, 3])
def test_equals_brute_force(spark, entries):
    rng = np.random.default_rng(entries)
    centres = rng.normal(size=(20, 8))
    rows = [(i, (centres[i % 20] * (1 + i % 2) / 3 + rng.normal(size=8) * 0.1).astype(np.float32).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(200)]  # a vector that many rows share
    rows += [(2000, None), (2001, [float("nan")] * 8), (2002, [None] * 8), (2003, [float("inf")] + [0.0] * 7), (2004, [0.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    got, books = coded(frame, entries=entries)
    want, right = brute_force(rows, entries=entries)
    assert got == want
    assert all((a == b).all() for a, b in zip(books, right))


def test_large_components_and_ties(spark):
    rows = [(i, [float(i % 5) * 9000, -0.0005, 3.0, float(i % 2)]) for i in range(60)]
    got, _ = coded(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), entries=30)
    assert got == brute_force(rows, entries=30)[0]
    huge = spark.createDataFrame([(1, [1e30] * 4)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        coded(huge)


def test_other_columns_lengths_and_repeated_rows(spark):
    rows = [(1, "a", [1.0, 2.0, 3.0], 5), (1, "a", [1.0, 2.0, 3.0], 5), (None, None, [], None), (2, "b", [4.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, code string, embedding array<float>, error int")
    found, books = compress_vectors(frame)
    assert sorted((str(r.row.vec_id), r.row.code, r.row.error, r.error) for r in found.collect()) == [
        ("1", "a", 5, 0), ("1", "a", 5, 0), ("2", "b", 1, 0), ("None", None, None, 0)]
    assert [b.shape for b in books] == [(4, 1)] * 4


def test_empty_table(spark):
    found, books = compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.count() == 0 and books == []


def test_bounds_save_distances():
    """Well separated vectors that hardly move are measured against few groups in later rounds."""
    rng = np.random.default_rng(1)
    centres = np.sort(rng.integers(-900, 900, size=(128, 1)), 0) * np.ones((1, 6), np.int64)
    x = (np.repeat(centres, 20, 0) + rng.integers(-3, 4, size=(2560, 6))).astype(float)
    groups = len(centres) // GROUP
    code, lower, stamp = np.zeros(len(x), np.int64), np.zeros((len(x), groups), np.int64), np.zeros((len(x), groups), np.uint8)
    history, measured = [centres], []
    for _ in range(4):
        best, n = assign(x, history, code, lower, stamp)
        far = ((x[:, None] - history[-1]) ** 2).sum(2)
        assert (code == far.argmin(1)).all() and (best == far.min(1)).all()
        measured.append(n)
        history.append(history[-1] + rng.integers(-1, 2, size=centres.shape))
    assert measured[0] == len(x) * groups and max(measured[1:]) < measured[0] / 2


def test_embeddings(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(sf001 + "/embeddings.parquet").select("vec_id", "embedding").collect()]
    labels = dict(spark.read.parquet(sf001 + "/embeddings.parquet").select("vec_id", "label").collect())
    want, books = brute_force(rows)
    text = ",".join(str(n) for b in books for n in b.ravel().tolist())
    sums = {}
    for k, (_, error) in want.items():
        sums[labels[k]] = sums.get(labels[k], 0) + error
    got = {r.vec_id: tuple(r)[1:] for r in embedding_codes(spark, sf001).collect()}
    assert got == {k: (bytes(c).hex(), e, sums[labels[k]], hashlib.sha256(text.encode()).hexdigest()) for k, (c, e) in want.items()}
