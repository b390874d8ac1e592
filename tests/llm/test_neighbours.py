"""Nearest neighbours against brute force, with copies, ties and unusable vectors."""

import numpy as np

from newsflow.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, id long, vector string"


def brute_force(rows, queries, k):
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 8]
    expected = {}
    for q, point in usable:
        if q in queries:
            far = sorted((float(np.sqrt(((v - point) ** 2).sum())), i) for i, v in usable if i != q)
            expected[q] = far[:k]
    return expected


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, "") for i, v in rows], SCHEMA).repartition(3)


def test_exact_on_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-2, 3, 8).astype(float).tolist()) for i in range(300)]
    same = rng.normal(size=8).tolist()
    rows += [(1000 + i, same) for i in range(60)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [float("nan")] * 8), (2004, [None] * 8),
             (2005, [float("inf")] * 8), (2006, [1.0] * 5), (None, same)]
    vectors = table(spark, rows)
    found = neighbours.search(spark, vectors, vectors.where("vec_id % 20 = 0"), neighbours=7).collect()
    expected = brute_force(rows, {i for i, _ in rows if i is not None and i % 20 == 0}, 7)
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    assert {q: [i for _, i in v] for q, v in got.items()} == {q: [i for _, i in v] for q, v in expected.items()}
    assert all(abs(a[0] - b[0]) < 1e-12 for q in got for a, b in zip(got[q], expected[q]))


def test_recall_over_many_lists():
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(20, 32)) * 2)[rng.integers(0, 20, 20000)] + rng.normal(size=(20000, 32))
    centres = np.array(neighbours._halve(points, 40, rng))
    graph = neighbours.CentreGraph.build(centres)
    found, far = graph.nearest(points[:200], 20)
    exact = np.argsort(((points[:200, None] - centres) ** 2).sum(2), axis=1)[:, :20]
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(found, exact)]) > 0.95
    assert (np.diff(far, axis=1) >= 0).all()


def test_small_tight_groups_are_reached():
    rng = np.random.default_rng(3)
    spread = rng.normal(size=(9000, 16))
    tight = rng.normal(size=(5, 16)).repeat(200, axis=0) * 3 + rng.normal(size=(1000, 16)) * 0.01
    points = np.concatenate((spread, tight))
    graph = neighbours.CentreGraph.build(np.array(neighbours._halve(points, 40, rng)))
    for count in (1, 4, 100):
        found, _ = graph.nearest(tight[::50], count)
        exact = ((tight[::50, None] - graph.centres) ** 2).sum(2).argmin(1)
        assert (found[:, 0] == exact).all()


def test_few_or_no_vectors(spark):
    one = table(spark, [(5, [1.0] * 8)])
    assert neighbours.search(spark, one, one).count() == 0
    assert neighbours.search(spark, one.limit(0), one).count() == 0
    pair = table(spark, [(5, [1.0] * 8), (6, [2.0] * 8)])
    assert [r.vec_id for r in neighbours.search(spark, pair, pair.where("vec_id = 5")).collect()] == [6]
