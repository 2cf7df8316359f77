import hashlib
import random
import re

import pytest

from mastline.llm.decontaminate import add_contamination, document_contamination


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items):
    w, hit, found = words(text), set(), set()
    for item_id, item in items:
        v = words(item)
        n = min(10, len(v))
        windows = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else ()
        for i in range(len(w) - n + 1) if n else ():
            if tuple(w[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(w), len(hit), sorted(found)


def made_up(seed=5):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "Été", "x1", "漢字", "the", "of"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 7, 9, 10, 11, 40]) if i > 9 else 40)) for i in range(30)]
    items += [(30, None), (31, ""), (32, "..."), (5, items[5][1]), (33, items[6][1])]
    docs = [None, "", " . "]
    for _ in range(120):
        item = rng.choice(items)[1] or ""
        cut = item[rng.randint(0, 20):rng.randint(40, 200)]
        docs.append(" unique%d " % rng.randint(0, 999) * rng.randint(0, 5) + cut + " end " + (text(30) if rng.random() < .3 else ""))
    return docs + [docs[7]], items


@pytest.mark.parametrize("block_bytes", [1 << 26, 1200])
def test_equals_brute_force(spark, block_bytes):
    docs, items = made_up()
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = add_contamination(frame, bench, block_bytes=block_bytes).collect()
    assert len(rows) == len(docs) and sum(r.n_hit > 0 for r in rows) > 50
    for r in rows:
        assert (r.n_words, r.n_hit, r.items) == brute_force(docs[r.doc_id], items), docs[r.doc_id]


def test_long_repetitive_texts(spark):
    """A word or phrase that fills a document and an item costs no more than other words do."""
    items = [(1, "go " * 30_000), (2, "very " * 9), (3, "one two three " * 10_000), (4, "go " * 12 + "home")]
    docs = ["go " * 300_000, "so " + "very " * 100_000, "two three one " * 100_000 + "end", "go " * 9, "stay"]
    want = [(300_000, 300_000, ["1", "4"]), (100_001, 100_000, ["2"]), (300_001, 300_000, ["3"]), (9, 0, []), (1, 0, [])]
    rows = add_contamination(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.items) for r in rows] == want
    assert [len(r.spans) for r in rows] == [1, 99_992, 1, 0, 0]


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in add_contamination(docs, none).collect()] == [0]
    assert add_contamination(docs.limit(0), none).count() == 0


def test_documents(spark, sf001):
    docs = dict(spark.read.parquet(sf001 + "/documents.parquet").select("doc_id", "text").collect())
    items = spark.read.parquet(sf001 + "/benchmark.parquet").select("item_id", "text").collect()
    for r in document_contamination(spark, sf001).collect():
        n, hit, found = brute_force(docs[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(found), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
