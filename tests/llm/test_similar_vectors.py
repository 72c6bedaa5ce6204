"""Linked vectors and their groups, against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from wattcast.llm import similar_vectors
from wattcast.llm.similar_vectors import cover_tree, group_similar_vectors, meeting_leaves


def compared(rows: list[tuple], cosine: float = 0.93) -> dict:
    """(links, smallest reachable id) of each row (id, vector, label)."""
    ids = [r[0] for r in rows]
    vectors = np.array([r[1] for r in rows], "float64")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (vectors @ vectors.T >= cosine) & np.equal.outer([r[2] for r in rows], [r[2] for r in rows])
    np.fill_diagonal(linked, False)
    root = np.array(ids)
    for _ in rows:
        root = np.minimum(root, np.where(linked, root, np.iinfo("int64").max).min(axis=1))
    return {i: (int(n), int(r)) for i, n, r in zip(ids, linked.sum(axis=1), root)}


def made_up(seed: int, labels: int) -> list[tuple]:
    """Random vectors, dense groups, chains of neighbours and equal copies, all made up for the test."""
    random = np.random.default_rng(seed)
    vectors = [*random.normal(size=(150, 6))]
    for spread, size in ((0.02, 120), (0.15, 80), (0.4, 60)):
        vectors += [*(random.normal(size=6) + spread * random.normal(size=(size, 6)))]
    vectors += [vectors[0]] * 20 + [3 * vectors[200]]
    return [(i, [float(x) for x in np.float32(v)], i % labels) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("sizes", [{}, {"BLOCK": 50, "SAMPLE": 200, "LEAST_NODE": 8}, {"BLOCK": 40, "SAMPLE": 5}])
def test_links_equal_all_pairs(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(similar_vectors, name, value)
    rows = made_up(1, 2)
    found = group_similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"))
    assert {r.id: (r.n_links, r.component_id) for r in found.collect()} == compared(rows)


def test_odd_vectors_link_with_nothing(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, float("nan")], [float("inf"), 1.0], [1.0, 0.0, 0.0]]
    rows = [(i, v, "a", "extra") for i, v in enumerate(odd)] + [
        (10, [1.0, 0.0], "a", ""), (11, [2.0, 0.0], "a", ""), (12, [1.0, 0.0], None, ""), (None, [1.0, 0.0], "a", ""), (13, [1e300, 0.0], "a", None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label string, space string")
    found = {r.id: (r.n_links, r.component_id) for r in group_similar_vectors(df).collect()}
    assert found == {i: (0, i) for i in [*range(7), 12, None]} | {10: (2, 10), 11: (2, 10), 13: (2, 10)}
    assert group_similar_vectors(df.limit(0)).collect() == []


def test_no_close_pair_is_pruned():
    vectors = np.array([v for _, v, _ in made_up(2, 1)])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = cover_tree(vectors, np.arange(len(vectors)), np.zeros(6), 1.0, least=4)
    met = np.zeros((len(vectors), len(vectors)), int)
    for a, b in meeting_leaves(tree, tree, 0.3):
        met[np.ix_(a, b)] += 1
    distance = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert met.max() == 1 and met[distance <= 0.3].all() and not met.all()
