import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from riverbed.llm import centroids


def brute_force(rows, clusters=8, rounds=10, width=64):
    """The same clusters with Python's whole numbers, every distance in full."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest()
    centres = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        own = [k for _, k in assign()]
        for k in set(own):
            mine = [v for (_, v), o in zip(kept, own) if o == k]
            centres[k] = [sum(x) // len(mine) for x in zip(*mine)]
    found = assign()
    inertia = [sum(d for d, o in found if o == k) for k in range(len(centres))]
    text = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, k, d, inertia[k], sum(inertia), text[k]) for (i, _), (d, k) in zip(kept, found))


def vectors(n, seed=1, width=64):
    """Vectors around a few centres, some repeated, and odd ones that take no part."""
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = [(i, [float(np.float32(m + rng.gauss(0, 0.4))) for m in middles[i % 5]]) for i in range(n)]
    rows += [(n + k, rows[0][1]) for k in range(n // 4)]
    bad = rows[1][1]
    return rows + [(9001, None), (9002, []), (9003, bad[1:]), (9004, [None, *bad[1:]]), (9005, [math.nan, *bad[1:]]), (9006, [math.inf, *bad[1:]])]


def job(spark, rows, tmp_path):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("x", F.lit("own")).repartition(3)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    return sorted(map(tuple, centroids.clusters_job(spark, str(tmp_path)).collect()))


def test_equals_brute_force(spark, tmp_path):
    assert job(spark, vectors(160), tmp_path / "a") == brute_force(vectors(160))
    few = [(1, [0.5] * 64), (2, [0.5] * 64), (3, [-0.25] * 64), (3, [-0.25] * 64)]
    assert job(spark, few, tmp_path / "b") == brute_force(few)


def test_no_usable_vectors(spark, tmp_path):
    assert job(spark, [(1, None), (2, [1.0])], tmp_path) == []


def test_bound_never_rules_out_the_nearest():
    rng = np.random.default_rng(4)
    for size in (3, 1000, 1 << 26):
        x = rng.integers(-size, size, (3000, 64))
        x[:500] = x[0] + rng.integers(-1, 2, (500, 64))
        chosen = x[[0, 1, 2, 3, 600, 600, 700, 800]]
        axes = np.linalg.qr(rng.normal(size=(64, 64)))[0][:, :8]
        best, distance = centroids.nearest(x, centroids.turned(x, axes), chosen, axes)
        full = ((x[:, None, :] - chosen) ** 2).sum(2)
        assert (best == full.argmin(1)).all() and (distance == full.min(1)).all()


def test_whole_table(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, centroids.clusters_job(spark, small).collect())) == brute_force(rows)
