"""Whitening against the eigenvectors of the full covariance matrix, on small made-up tables."""

import numpy as np

from newsflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "", "") for i, v in rows], SCHEMA).repartition(3)


def check(spark, rows, usable, components=8):
    """Compare with numpy; returns the rows per vector."""
    got = whitening.whiten(spark, table(spark, rows), components).collect()
    x = np.floor(1024 * np.array([np.float32(v) for _, v in usable], dtype=float)).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    values, vectors = values[::-1], vectors[:, ::-1]
    rank = min(components, int((values > 1e-12 * values[0]).sum()))
    assert len(got) == n * rank
    white = {}
    for r in got:
        white.setdefault(r.component, {}).setdefault(r.vec_id, []).append(r.whitened)
        assert r.n == n and r.identity_error < 1e-9
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-10
    ids = [i for i, _ in usable]
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for i, v in zip(ids, x)}
    assert {r.vec_id: int(r.deviation) for r in got} == exact
    return white, (x - sums / n) @ vectors / np.sqrt(np.maximum(values, 1e-30)), ids, rank


def test_equals_the_full_decomposition(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=12) * np.arange(1, 13) ** 0.5).tolist()) for i in range(400)]
    odd = [(900, None), (901, []), (902, [float("nan")] * 12), (903, [1.0] * 11 + [None]), (904, [float("inf")] * 12),
           (905, [1.0] * 5)]
    white, expected, ids, rank = check(spark, rows + odd, rows)
    assert rank == 8
    for component in range(1, 9):
        got = np.array([white[component][i][0] for i in ids])
        want = expected[:, component - 1]
        assert np.abs(got * np.sign(got @ want) - want).max() < 1e-8


def test_equal_variances_few_directions_and_repeated_rows(spark):
    # Six directions of the same variance: one start alone would find a single one of them.
    corners = [(2 * i + (s > 0), [s * 1.0 if j == i else 0.0 for j in range(9)]) for i in range(6) for s in (-1, 1)]
    *_, rank = check(spark, corners, corners)
    assert rank == 6
    twice = corners[:3] * 2
    assert check(spark, twice, twice)[-1] == 2


def test_stops_early_when_few_directions_matter(spark, monkeypatch):
    rng = np.random.default_rng(3)
    strong = rng.normal(size=(3, 40))
    rows = [(i, (rng.normal(size=3) * (9, 5, 3) @ strong + rng.normal(size=40) * 0.01).tolist()) for i in range(300)]
    passes, summed = [], whitening._summed
    monkeypatch.setattr(whitening, "_summed", lambda *a: passes.append(1) or summed(*a))
    check(spark, rows, rows, 3)
    assert len(passes) < 15


def test_tables_without_variation(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])]):
        assert whitening.whiten(spark, table(spark, rows)).count() == 0


def test_large_sums_stay_exact():
    x = np.array([[3, -5], [2 ** 40, 7]])
    assert whitening._squares(10 ** 9, x, [12345, 10 ** 20]).tolist() == [
        sum((10 ** 9 * int(a) - s) ** 2 for a, s in zip(row, [12345, 10 ** 20])) for row in x]
