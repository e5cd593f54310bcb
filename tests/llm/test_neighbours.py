"""Recall of the tree search against brute force, and its odd vectors."""

import numpy as np
import pytest

from keycube.llm.neighbours import grow_tree, nearest_neighbours


def exact(rows, queries, k):
    """(query, rank, id, score) by comparing all pairs."""
    usable = sorted({(i, tuple(v)) for i, v in rows})
    out = []
    for q in queries:
        own = np.array(min(v for i, v in usable if i == q))
        scored = sorted((-float((own * np.array(v)).sum()), i) for i, v in usable if i != q)[:k]
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scored, 1)]
    return out


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, leaf int")


def test_recall(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + 0.3 * rng.normal(size=16)).astype(np.float32).tolist()) for i in range(3000)]
    found = nearest_neighbours(frame(spark, rows), lambda i: i % 20 == 0, 10).collect()
    truth = exact(rows, range(0, 3000, 20), 10)
    assert len(found) == len(truth)
    scores = {(q, i): s for q, _, i, s in truth}
    hits = [r for r in found if (r.query_id, r.id) in scores]
    assert len(hits) / len(truth) >= 0.9
    assert all(r.score == pytest.approx(scores[r.query_id, r.id], abs=1e-12) for r in hits)


def test_small_and_odd_tables(spark):
    same = [(i, [0.1, 0.2, 0.7]) for i in range(40)]
    rows = [*same, (40, [1.0, 0.0, 0.5]), (40, [1.0, 0.0, 0.5]), (7, [0.1, 0.2, 0.7])]
    odd = [(60, None), (61, []), (62, [0.0, 0.0, 0.0]), (63, [1.0, None, 0.0]), (64, [float("nan"), 1.0, 1.0]),
           (65, [float("inf"), 1.0, 1.0]), (66, [1.0, 1.0]), (None, [1.0, 1.0, 1.0])]
    found = nearest_neighbours(frame(spark, rows + odd), lambda i: i % 20 == 0, 5)
    assert sorted((r.query_id, r["rank"], r.id) for r in found.collect()) == [t[:3] for t in exact(rows, (0, 20, 40), 5)]
    assert nearest_neighbours(frame(spark, rows[:1]), lambda i: i % 20 == 0, 5).count() == 0
    assert nearest_neighbours(frame(spark, odd[:3]), lambda i: i % 20 == 0, 5).count() == 0


def test_search_visits_every_leaf_once():
    tree = grow_tree(np.random.default_rng(0).normal(size=(2000, 4)))
    order = list(tree.best_bins(np.ones(4)))
    assert len(order) > 20 and sorted(order) == list(range(len(order)))


def test_lonely_vectors_find_as_many_neighbours(spark):
    """Leaves around outliers hold few vectors, so their queries visit more."""
    rng = np.random.default_rng(8)
    crowds = np.concatenate([rng.normal(0, 0.01, (600, 8)) + 5 * np.eye(8)[i] for i in range(3)])
    lonely = np.repeat(-40 * np.eye(8), 3, axis=0) + rng.normal(0, 0.01, (24, 8))
    rows = list(enumerate(np.concatenate([crowds, lonely]).tolist()))
    found = nearest_neighbours(frame(spark, rows), lambda i: (i % 20 == 0) | (i >= len(crowds)), k=20, recall=0.5).collect()
    asked = {i for i, _ in rows if i % 20 == 0 or i >= len(crowds)}
    assert {q: sum(r.query_id == q for r in found) for q in asked} == dict.fromkeys(asked, 20)
