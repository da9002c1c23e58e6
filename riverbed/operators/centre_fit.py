"""Fitting centre-based models: every centre becomes the mean of the vectors nearest to it.

A pass over the vectors is one aggregation, whose result has a row for each centre. Several
sets of starting centres are improved in the same passes, and the best one wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Centres that move less than this in every coordinate have settled.
SETTLED = 1e-3
MAX_PASSES = 200
#: Passes after which sets that still move are sent ahead of their means.
PLAIN_PASSES = 30
#: Different vectors that one task compares with the centres; many small tasks would take longer to start than to run.
TASK_VECTORS = 100_000

Vector = tuple[float, ...]

#: What a block of vectors tells of a centre.
PASS = pa.schema([("start", pa.int64()), ("id", pa.int64()), ("vectors", pa.int64()), ("cost", pa.float64()),
                  ("total", pa.list_(pa.float64())), ("farthest", pa.struct([("d", pa.float64()), ("vector", pa.list_(pa.float64()))]))])


class Centre(NamedTuple):
    center: Vector
    vectors: int
    cost: float


def near_centres(vectors: np.ndarray, n: np.ndarray, centres: np.ndarray) -> Iterator[dict]:
    """For every centre with vectors: their number, cost, sum and farthest one. Of equally near centres the first counts."""
    apart = np.stack([np.square(vectors - c).sum(1) for c in centres], axis=1)
    own = apart.argmin(1)
    away = apart[np.arange(len(own)), own]
    for i in np.unique(own):
        mine = np.flatnonzero(own == i)
        far = mine[away[mine].argmax()]
        yield {"id": int(i), "vectors": int(n[mine].sum()), "cost": float(n[mine] @ away[mine]), "total": n[mine] @ vectors[mine],
               "farthest": {"d": float(away[far]), "vector": vectors[far]}}


def one_pass(points: DataFrame, starts: dict[int, list[Vector]], dims: int) -> dict[int, dict[int, dict]]:
    """For every set of centres and every centre with vectors: their number, cost, mean and farthest one.

    Each block of vectors is compared with all centres at once and gives a row for each centre.
    """
    sets = {s: np.array(c) for s, c in starts.items()}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for b in batches if len(b)):
            vectors, n = np.asarray(block.column(0).flatten()).reshape(-1, dims), np.asarray(block.column(1))
            rows = [{"start": s} | near for s, c in sets.items() for near in near_centres(vectors, n, c)]
            yield pa.RecordBatch.from_pylist(rows, schema=PASS)

    stats = points.select("vector", "n").mapInArrow(blocks, "start long, id long, vectors long, cost double, total array<double>, farthest struct<d: double, vector: array<double>>").groupBy("start", "id").agg(
        F.sum("vectors").alias("vectors"), F.sum("cost").alias("cost"),
        F.array(*[F.sum(F.col("total")[i]) / F.sum("vectors") for i in range(dims)]).alias("mean"), F.max("farthest").alias("farthest"))
    found = {s: {} for s in starts}
    for row in stats.collect():
        found[row["start"]][row["id"]] = row.asDict()
    return found


def ahead(path: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Where centres are heading, from the last sets of them and the means of their vectors.

    The mix of the last sets that would leave the smallest way to the means is sought, and
    its means are returned (Anderson acceleration).
    """
    centres, means = (np.array(x).reshape(len(path), -1) for x in zip(*path))
    way = means - centres
    shares = np.linalg.lstsq(np.diff(way, axis=0).T, way[-1], rcond=None)[0]
    return (means[-1] - shares @ np.diff(means, axis=0)).reshape(path[-1][1].shape)


def fit_centres(vectors: DataFrame, known: list[list[Vector]], clusters: int = 4, seed: int = 7) -> list[Centre]:
    """Fit ``clusters`` centres to the column ``vector``, with the number of vectors and the cost of each.

    ``known`` are sets of centres to start from, besides one that Spark ML finds; the result
    costs no more than any of them. A centre without vectors moves to the vector farthest from
    all centres. With fewer distinct vectors than ``clusters``, each is a centre of its own.

    Among many evenly spread vectors, centres creep towards their place. So after some passes
    they skip ahead, and go back to the means whenever that costs more.
    """
    points = vectors.groupBy("vector").agg(F.count(F.lit(1)).alias("n")).persist()
    few = points.limit(clusters).collect()
    if len(few) < clusters:
        return [Centre(tuple(r["vector"]), r["n"], 0.0) for r in sorted(few)]
    dims = len(few[0]["vector"])
    found = KMeans(k=clusters, seed=seed, weightCol="n").fit(points.select(array_to_vector("vector").alias("features"), F.col("n").cast("double")))
    begin = [*known, [tuple(map(float, c)) for c in found.clusterCenters()]]
    # Missing centres repeat the first, get no vectors and so move away.
    dealt = points.coalesce(points.count() // TASK_VECTORS + 1)
    open_ = {s: (c + [c[0]] * clusters)[:clusters] for s, c in enumerate(begin) if c and all(len(x) == dims for x in c)}
    settled, lowest, paths = [], {}, {s: [] for s in open_}
    for done in range(MAX_PASSES):
        moved = {}
        for s, stats in one_pass(dealt, open_, dims).items():
            centres, missing = open_[s], [i for i in range(clusters) if i not in stats]
            cost = sum(r["cost"] for r in stats.values())
            if paths[s] and cost > lowest[s]:
                moved[s], paths[s] = [tuple(m) for m in paths[s][-1][1].tolist()], []
                continue
            lowest[s] = cost
            means = [tuple(stats[i]["mean"]) if i in stats else centres[i] for i in range(clusters)]
            if missing:
                far = sorted((r["farthest"] for r in stats.values()), reverse=True)
                for i, (_, vector) in zip(missing, far):
                    means[i] = tuple(vector)
                paths[s] = []
            elif max(abs(a - b) for m, c in zip(means, centres) for a, b in zip(m, c)) < SETTLED:
                settled.append([Centre(centres[i], stats[i]["vectors"], stats[i]["cost"]) for i in range(clusters)])
                continue
            elif done >= PLAIN_PASSES:
                paths[s] = [*paths[s][-5:], (np.array(centres), np.array(means))]
                if len(paths[s]) > 1:
                    means = [tuple(c) for c in ahead(paths[s]).tolist()]
            moved[s] = means
        open_ = moved
        if not open_:
            break
    points.unpersist()
    if not settled:
        raise RuntimeError(f"no set of centres settled in {MAX_PASSES} passes")
    return min(settled, key=lambda centres: sum(c.cost for c in centres))
