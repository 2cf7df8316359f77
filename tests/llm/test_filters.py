import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from mastline.llm.filters import audit_orders, document_filter_audit, failure_counts

CAPITALS = re.compile("[A-Z]")


def failures(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {f for f, bad in zip("ABCDE", (
        len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(CAPITALS.findall(text)) > 10 * len(text),
        bool(re.search(r"[#$%&*|]", text)), earlier)) if bad}


def brute_force(docs, labels):
    """Every order applied to every document, one filter after the other."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    known = [(lang or "", failures(text or "", first[text or ""] < i), *labels.get(i, (None, None))) for i, text, lang in docs]
    out = {}
    for part in {k[0] for k in known}:
        rows = [k for k in known if k[0] == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                removed_by[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[1] for r in rows) - len(gone), sum(r[1] == {f} for r in rows),
                    sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def as_dict(found):
    rows = found.collect()
    out = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_documents_in_every_order(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(sf001 + "/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(sf001 + "/labels.parquet").collect()}
    assert as_dict(document_filter_audit(spark, sf001)) == brute_force(docs, labels)


def test_odd_texts(spark, scratch):
    long = " ".join(f"w{i}" for i in range(200_000))
    texts = [None, "", " ", long, long + " A", "A" * 50, "a\x0bb\x1cc " * 60, "x | y", "É " * 120, long, "", None, "a#b " * 200]
    docs = [(100 - i, t, [None, "", "fr", "de"][i % 4]) for i, t in enumerate(texts)]
    labels = [(100, 1, 0), (97, 1, None), (91, None, 1), (5, 1, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("mask", F.lit("x")).write.parquet(scratch + "/documents")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels")
    assert as_dict(document_filter_audit(spark, scratch)) == brute_force(docs, {i: (q, t) for i, q, t in labels})


def test_repeated_rows_aren_t_copies_of_themselves(spark):
    docs = spark.createDataFrame([(1, "#", "x"), (1, "#", "x"), (2, "#", "x"), (None, "#", "x"), (None, "#", "x")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 0, 1), (1, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = {r.mask: (r.n, r.good, r.toxic) for r in failure_counts(docs, labels).collect()}
    assert rows == {0b01001: (2, 2, 2), 0b11001: (3, 0, 0)}


def test_empty_tables_and_other_filters(spark):
    empty = spark.createDataFrame([], "part string, mask int, n long")
    assert audit_orders(empty, "AB").count() == 0
    groups = spark.createDataFrame([(None, 3, 5), (None, 3, 1), (None, 0, 2), ("", 1, 4)], "part string, mask int, n long")
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.total) for r in audit_orders(groups, "AB").collect()}
    assert got == {(None, "AB", 1): (2, 6, 0, 0, 6), (None, "AB", 2): (2, 0, 6, 0, 6), (None, "BA", 1): (2, 6, 0, 0, 6),
                   (None, "BA", 2): (2, 0, 6, 0, 6), ("", "AB", 1): (0, 4, 0, 4, 8), ("", "AB", 2): (0, 0, 0, 0, 0),
                   ("", "BA", 1): (4, 0, 0, 0, 0), ("", "BA", 2): (0, 4, 0, 4, 8)}
    with pytest.raises(ValueError):
        audit_orders(groups, "ABCDEFG")
