import re

from pyspark.sql import functions as F

from mastline.llm.licenses import COUNTED, TEMPLATES, document_licenses, find_licenses
from tests.llm.samples import odd_texts

LABELS = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def places(words, phrase):
    key = phrase.split()
    return [i for i in range(len(words) - len(key) + 1) if words[i:i + len(key)] == key]


def brute_force(text):
    words = text_words(text)
    found = {p: places(words, p) for p in LABELS}
    at = [i for p in found.values() for i in p]
    labels = {t.label for t in TEMPLATES if places(words, t.key)}
    return (len(words), len(at), min(at, default=None), max(at, default=None),
            ",".join(sorted({LABELS[p] for p, i in found.items() if i})), ",".join(sorted(labels)))


def test_documents(spark, sf01):
    want = {r.doc_id: brute_force(r.text) for r in spark.read.parquet(sf01 + "/documents.parquet").select("doc_id", "text").collect()}
    got = {r.doc_id: r for r in document_licenses(spark, sf01).collect()}
    assert {i: tuple(r)[1:-1] for i, r in got.items()} == want
    assert sum(r.n_base for r in got.values()) > 0 and all((r.score > 0) == (r.labels != "") and 0 <= r.score <= 1 for r in got.values())


def test_odd_texts(spark, scratch):
    # Notices made up for the test, at both ends, overlapping, repeated, cut short and with odd letters.
    notices = ["CC-BY-NC", "cc by nc cc by nc", "cc cc by nc", "by nc", "Under the MIT\nLicense", "under the mit licenses", "apache license version 2.0",
               "apache\x00license,version(2)", "APACHE LICENSE VERSION 2É", "under THE Kit license mit", "nc by cc", "all rights reserved"]
    long = "mit the " * 50_000 + "under the mit license" + " license under" * 50_000
    texts = [*odd_texts(40), *notices, long, " ".join(notices)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, notices[0], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, licenses string").write.parquet(scratch + "/documents")
    got = {r.doc_id: tuple(r)[1:-1] for r in document_licenses(spark, scratch).collect()}
    assert got == {i: brute_force(t) for i, t, _ in rows}


def test_scores_and_places(spark):
    text = "Note: licensed under the Apache License, Version 2.0. Apache License Version 2"
    docs = spark.createDataFrame([(text, 1), ("none", 2)], "text string, n_words int").withColumn("licenses", F.lit(1))
    found = {r.text: r.licenses for r in find_licenses(docs).collect()}
    assert [(x.label, x.at, round(x.score, 3)) for x in found[text]] == [("apache-2", 4, 1.0), ("apache-2", 9, 0.5)]
    assert found["none"] == []
    assert set(COUNTED) == set(LABELS) <= {t.key for t in TEMPLATES}


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "text string")).collect() == []
