from itertools import permutations

import numpy as np
import pytest

from mastline.llm.components import components
from mastline.llm.vectors import embedding_duplicates, near_blocks, principal_axes, similar_vectors


def brute_force(rows, similar=0.9):
    """{id: (links, component)} by comparing all pairs."""
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([v / np.linalg.norm(v) for _, v in good])
    linked = x @ x.T >= similar
    np.fill_diagonal(linked, False)
    ids = np.array([i for i, _ in good])
    group = ids.copy()
    for _ in ids:
        group = np.minimum(group, np.where(linked, group[None, :], group[:, None]).min(1))
    return {i: (0, i) for i, _ in rows} | {int(i): (int(n), int(g)) for i, n, g in zip(ids, linked.sum(1), group)}


@pytest.mark.parametrize("block", [8192, 40])
def test_equals_brute_force(spark, block):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * (0.05 + 0.3 * (i % 3))).astype(np.float32).tolist()) for i in range(240)]
    rows += [(300 + i, rows[5][1]) for i in range(30)]
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] + [1.0] * 7), (404, [float("inf")] * 8), (405, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component) for r in similar_vectors(frame, block=block).collect()}
    assert got == brute_force(rows)


def test_only_near_blocks_meet(spark):
    """Sixteen clusters, each around its own direction: no axis alone tells them apart."""
    rng = np.random.default_rng(2)
    x = np.repeat(np.eye(16), 30, 0) + rng.normal(size=(480, 16)) * 0.01
    axes = principal_axes(x / np.linalg.norm(x, axis=1, keepdims=True))
    placed = spark.createDataFrame([(i // 30, v) for i, v in enumerate(x.tolist())], "block int, v array<double>")
    assert sorted(map(tuple, near_blocks(placed, axes, 0.9).collect())) == [(b, b) for b in range(16)]


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 400)] + [(7, i) for i in range(1000, 1500)] + [(None, 3), (5, 5), (101, 100)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 401)}, 7: 7, **{i: 7 for i in range(1000, 1500)}}


def test_embeddings(spark, sf001):
    rows = spark.read.parquet(sf001 + "/embeddings.parquet").select("vec_id", "embedding").collect()
    want = brute_force([tuple(r) for r in rows])
    assert {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates(spark, sf001).collect()} == want


def test_links_at_exactly_the_limit(spark):
    """Vectors of whole numbers whose cosine is 9/10, in every order of their components."""
    rows = []
    for n, order in enumerate(sorted(set(permutations((9, 3, 3, 1))))):
        rows += [(2 * n, [float(x) for x in order]), (2 * n + 1, [float(x == 9) for x in order])]
    found = {r.vec_id: r.n_links for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    x = np.array([v for _, v in rows])
    exact = (10 * (x @ x.T)) ** 2 >= 81 * np.outer((x * x).sum(1), (x * x).sum(1))
    assert found == {i: int(n) - 1 for (i, _), n in zip(rows, exact.sum(1))}
