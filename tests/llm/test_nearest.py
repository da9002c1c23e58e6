import numpy as np
from pyspark.sql import functions as F

from riverbed.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def cosines(rows):
    ids = [i for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    vectors = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if i in ids}
    return {q: sorted(((-(vectors[q] @ v) / np.linalg.norm(v) / np.linalg.norm(vectors[q]), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])))[:5]
            for q in ids if q % 10 == 0}


def table(count, width=16):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=width).round(3).tolist(), "x") for i in range(count)]
    rows += [(90_000 + i, [1.0] * width, "x") for i in range(30)]
    return rows + [(92000, None, "x"), (92010, [0.0] * width, "x"), (92020, [float("nan")] * width, "x"), (92030, [1.0, None], "x"), (None, [1.0] * width, "x"), (92040, [1.0, 2.0], "x")]


def test_equals_brute_force_on_a_small_table(spark):
    rows = table(200)
    got = {}
    for r in nearest.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r)
    expected = {q: found for q, found in cosines(rows).items() if found}
    assert got.keys() == expected.keys()
    for q, found in expected.items():
        assert [r["rank"] for r in got[q]] == list(range(1, len(found) + 1))
        assert np.allclose([r["score"] for r in got[q]], [-s for s, _ in found])
    assert [r["vec_id"] for r in got[90_010]] == [90_000, 90_001, 90_002, 90_003, 90_004]


def test_recall_with_many_tasks_and_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TASK_ROWS", 700)
    monkeypatch.setattr(nearest, "TASK_QUERIES", 50)
    rows = table(3000)
    got = nearest.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, candidates=500).collect()
    right = {(q, i) for q, found in cosines(rows).items() for _, i in found}
    assert len({(r["query_id"], r["vec_id"]) for r in got} & right) >= 0.9 * len(right)


def test_queries_far_from_most_rows_find_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TASK_ROWS", 300)
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=16) * 0.1 + (1 if i % 1000 else -1)).tolist(), "x") for i in range(3000)]
    got = nearest.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 1000 == 0, candidates=200).collect()
    right = {(q, i) for q, found in cosines(rows).items() if q % 1000 == 0 for _, i in found}
    assert len(right) == len(got) == 15
    assert {(r["query_id"], r["vec_id"]) for r in got} == right


def test_candidates_grow_until_neighbours_are_found(spark):
    rows = table(3000)
    got = nearest.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, candidates=20).collect()
    right = {(q, i) for q, found in cosines(rows).items() for _, i in found}
    assert len({(r["query_id"], r["vec_id"]) for r in got} & right) >= 0.9 * len(right)


def test_empty_table(spark):
    assert nearest.nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).isEmpty()
