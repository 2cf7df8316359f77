import random

import pytest

from mastline.llm.toxicity import add_toxicity, document_toxicity, fit_toxicity, maximal_runs


def brute_force(scores):
    """Runs by their definition: take the best run, then do the same on either side of it."""
    best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    i, j = best[3:]
    shift = lambda runs, by: [(a + by, b + by) for a, b in runs]
    return brute_force(scores[:i]) + [(i, j)] + shift(brute_force(scores[j:]), j)


def test_maximal_runs_equal_their_definition():
    rng = random.Random(6)
    for _ in range(300):
        scores = [rng.uniform(-3, 3) for _ in range(rng.randint(0, 14))]
        runs = maximal_runs(scores)
        assert [(a, b) for a, b, _ in runs] == brute_force(scores)
        assert all(abs(s - sum(scores[a:b])) < 1e-9 for a, b, s in runs)


@pytest.fixture(scope="module")
def made_up(spark):
    """Invented words; "grumbly" and its forms stand for abuse."""
    rng, rows, labels = random.Random(9), [], []
    for i in range(400):
        words = [rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("klmnp") + rng.choice("aeiou") for _ in range(rng.randint(5, 200))]
        if i % 8 == 0:
            words[rng.randrange(len(words))] = "grumbly" + rng.choice(["", "er", "est", "ness"])
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 8 == 0)))
    return (spark.createDataFrame(rows, "doc_id long, text string, toxicity string"),
            spark.createDataFrame(labels + [(None, 1), (999, 1), (3, None)], "doc_id long, toxic int"))


def test_finds_the_passage_and_new_forms(spark, made_up):
    docs, labels = made_up
    model = fit_toxicity(docs, labels)
    new = [(1, "bake dole grumblyish fano"), (2, "bake dole fano"), (3, None), (4, ""), (5, "GRUMBLY, " * 3 + "bake " * 5000)]
    got = {r.doc_id: r for r in add_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert got[1].toxicity > 0.5 > got[2].toxicity and got[5].toxicity > 0.5
    assert [(s.first, s.end) for s in got[5].toxic_spans] == [(0, 3)]
    assert got[3].toxicity == got[4].toxicity < 0.3 and got[3].toxic_spans == []


def test_without_labels_or_rows(spark, made_up):
    docs, labels = made_up
    model = fit_toxicity(docs, labels.limit(0))
    assert add_toxicity(docs, model).where("toxicity >= 0.3").count() == 0
    assert add_toxicity(docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(sf01 + "/labels.parquet")
    rows = document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in rows)
    assert right >= 0.95 * len(rows)
