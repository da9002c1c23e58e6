"""Fitted centres are the means of their vectors and never cost more than known ones."""

import random

import pytest

from riverbed.operators import centre_fit
from riverbed.operators.centre_fit import fit_centres, one_pass


def cost(vectors, centres):
    return sum(min(sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres) for v in vectors)


def assert_fitted(vectors, fitted, known=()):
    own = {k: [] for k in range(len(fitted))}
    for v in vectors:
        own[min(own, key=lambda k: (sum((a - b) ** 2 for a, b in zip(v, fitted[k].center)), k))].append(v)
    for k, c in enumerate(fitted):
        assert len(own[k]) == c.vectors > 0
        assert c.cost == pytest.approx(cost(own[k], [c.center]))
        assert all(abs(sum(x) / len(own[k]) - m) < 0.01 for x, m in zip(zip(*own[k]), c.center))
    total = sum(c.cost for c in fitted)
    assert all(total <= cost(vectors, k) + 1e-6 for k in known)


def test_groups_and_bad_starts(spark):
    rng = random.Random(2)
    middles = [(0.0, 0.0), (9.0, 0.0), (0.0, 9.0), (9.0, 9.0)]
    vectors = [tuple(m + rng.gauss(0, 1) for m in middles[k % 4]) for k in range(200)] + [(1.0, 1.0)] * 50
    df = spark.createDataFrame([(list(v),) for v in vectors], "vector array<double>")
    known = [[(500.0, 500.0)] * 4, middles, [(0.0, 0.0), (1.0, 1.0)]]
    assert_fitted(vectors, fit_centres(df, known), known)


def test_few_distinct_vectors(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([1.0, 2.0],), ([3.0, 4.0],)], "vector array<double>")
    assert [tuple(c) for c in fit_centres(df, [])] == [((1.0, 2.0), 2, 0.0), ((3.0, 4.0), 1, 0.0)]
    assert fit_centres(df.limit(0), []) == []


def test_a_pass_gives_the_blocks_of_vectors_together(spark):
    df = spark.range(0, 42_000, numPartitions=2).selectExpr("array(id % 100D, id % 7D) AS vector", "2L AS n")
    found = one_pass(df, {0: [(10.0, 1.0), (80.0, 1.0)], 5: [(0.0, 0.0), (0.0, 0.0)]}, 2)
    assert {s: set(c) for s, c in found.items()} == {0: {0, 1}, 5: {0}}  # of equal centres the first has all vectors
    # Vectors at 45 are equally near to both.
    assert [found[0][i]["vectors"] for i in (0, 1)] == [46 * 840, 54 * 840]
    only = found[5][0]
    assert only["vectors"] == 84_000 and only["mean"] == pytest.approx([49.5, 3.0])
    assert only["cost"] == pytest.approx(840 * sum(x * x for x in range(100)) + 12_000 * sum(y * y for y in range(7)))
    assert tuple(only["farthest"]["vector"]) == (99.0, 6.0)


def test_passes_run_in_few_tasks(spark, monkeypatch):
    tasks, run = [], centre_fit.one_pass
    monkeypatch.setattr(centre_fit, "one_pass", lambda points, *args: tasks.append(points.rdd.getNumPartitions()) or run(points, *args))
    df = spark.range(0, 500, numPartitions=2).selectExpr("array(id % 100D, id % 7D) AS vector")
    assert sum(c.vectors for c in fit_centres(df, [])) == 500
    assert set(tasks) == {1}


def test_evenly_spread_vectors_settle_in_few_passes(spark, monkeypatch):
    passes, run = [], centre_fit.one_pass
    monkeypatch.setattr(centre_fit, "one_pass", lambda *args: passes.append(1) or run(*args))
    rng = random.Random(5)
    vectors = [tuple(8 * rng.random() for _ in range(4)) for _ in range(40_000)]
    start = [(0.5 * k, 0.4 * k, 1.0, 7.0) for k in range(4)]
    fitted = fit_centres(spark.createDataFrame([(list(v),) for v in vectors], "vector array<double>"), [start])
    assert_fitted(vectors, fitted, [start])
    assert len(passes) < 80
