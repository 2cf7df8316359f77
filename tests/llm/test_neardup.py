import random
import re

import numpy as np

from mastline.llm.neardup import COORDS, dart_signature, document_near_duplicates, near_duplicates, without_near_duplicates


def brute_force(docs):
    """Smallest id of each document's group, by comparing all pairs."""
    sets = {}
    for i, text in docs:
        w = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
        n = min(5, len(w))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: root(i) for i in ids}


def made_up(seed=2):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("aeiou") + rng.choice("klmnopqrst") + str(rng.randint(0, 9))
    docs, bases = [], [[word() for _ in range(rng.choice([3, 5, 8, 60, 200, 400]))] for _ in range(60)]
    for base in bases:
        for _ in range(rng.choice([1, 1, 2, 5, 20])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = word()
            docs.append(rng.choice([" ", ", ", "\n"]).join(copy))
    return list(enumerate([None, "", "...", *docs, docs[3].upper()]))


def test_signatures_agree_as_often_as_weighted_sets_do():
    rng = np.random.default_rng(1)
    agree, want = [], []
    for _ in range(60):
        x = rng.integers(0, 1 << 63, 150).astype(np.uint64)
        a, b = rng.uniform(0.2, 3, 150), rng.uniform(0.2, 3, 150)
        agree.append((dart_signature(x, a) == dart_signature(x, b)).mean())
        want.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(agree) - np.mean(want)) < 0.02
    x = rng.integers(0, 1 << 63, 1000).astype(np.uint64)
    same = np.mean([(dart_signature(x[:900] + np.uint64(k)) == dart_signature(x[100:] + np.uint64(k))).mean() for k in range(30)])
    assert abs(same - 0.8) < 0.03 and len(dart_signature(x[:1])) == COORDS


def test_equals_brute_force(spark):
    docs = made_up()
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, d1 string")
    assert dict(near_duplicates(frame).collect()) == brute_force(docs)


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("mastline.llm.neardup.BLOCK", 7)
    docs = made_up(3)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert dict(near_duplicates(frame).collect()) == brute_force(docs)
    assert {r.doc_id for r in without_near_duplicates(frame).collect()} == set(brute_force(docs).values())


def test_rows_without_id_and_repeated_rows(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(30)) for x in "abcd")
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (None, d), (3, None), (3, None)]
    got = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(None, a), (None, b), (7, c), (7, d), (3, None), (3, None)]))


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents(spark, sf001):
    docs = spark.read.parquet(sf001 + "/documents.parquet").select("doc_id", "text").collect()
    assert {r.doc_id: r.group_id for r in document_near_duplicates(spark, sf001).collect()} == brute_force(docs)
