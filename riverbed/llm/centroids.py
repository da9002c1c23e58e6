"""Centroid clustering of vectors in whole numbers, with a cheap test of distant centroids.

Vectors are turned so that their leading coordinates carry most of the variance. These few
coordinates, and the length of what they leave out, are stored with each vector: the distance
between two vectors is never less than that between their leading coordinates and those
lengths. Only centroids that this bound can't rule out are compared in full, in whole numbers.
So the result is exact and the same on every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.storage import read_table, stored

WIDTH = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
#: Leading coordinates that are stored.
LEADING = 8
#: Vectors that a task works on at once.
BLOCK = 4096
#: Larger components would not leave room for a sum of squares in 64 bits.
LARGEST = 1 << 27


def usable(vector: Column, width: int = WIDTH, scale: int = SCALE) -> Column:
    """Whether a vector has exactly ``width`` components, all of them finite numbers of usable size."""
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False)))
    return F.coalesce((F.size(vector) == width) & good, F.lit(False))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            yield batch.slice(start, BLOCK)


def matrix(column: pa.Array, kind=np.int64) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=kind).reshape(len(column), -1)


def list_column(rows: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel(), kind))


def scaled(scale: int):
    """``vec_id, x``: vectors in whole numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            x = np.floor(matrix(part.column("vector"), np.float64) * scale)
            yield pa.record_batch([part.column("vec_id"), list_column(x, pa.int32())], ["vec_id", "x"])

    return run


def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``place, value``: a task's sums of all products of two components, a constant 1 being the last."""
    total = 0.0
    for part in blocks(batches):
        x = matrix(part.column("x"), np.float64)
        x = np.column_stack([x, np.ones(len(x))])
        total = total + x.T @ x
    if np.ndim(total):
        yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])


def leading_axes(vectors: DataFrame, leading: int) -> np.ndarray:
    """The axes of greatest variance as columns, from sums over all vectors."""
    sums = vectors.select("x").mapInArrow(moments, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
    size = int(len(sums) ** 0.5)
    total = np.zeros(size * size)
    for place, value in sums:
        total[place] = value
    total = total.reshape(size, size) / total[-1]
    _, axes = np.linalg.eigh(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]))
    return axes[:, ::-1][:, :leading]


def turned(x: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leading coordinates, the length of the rest, and the squared length of the whole."""
    lead = x @ axes
    whole = np.einsum("ij,ij->i", x.astype(np.float64), x.astype(np.float64))
    return lead, np.sqrt(np.maximum(0, whole - np.einsum("ij,ij->i", lead, lead))), whole


def with_leading(axes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            lead, rest, whole = turned(matrix(part.column("x")), axes)
            yield pa.record_batch([*part.columns, list_column(lead, pa.float64()), pa.array(rest), pa.array(whole)],
                                  ["vec_id", "x", "lead", "rest", "whole"])

    return run


def nearest(x: np.ndarray, own: tuple[np.ndarray, np.ndarray, np.ndarray], centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    lead, rest, whole = own
    c_lead, c_rest, c_whole = turned(centroids, axes)
    least = ((lead[:, None, :] - c_lead) ** 2).sum(2) + (rest[:, None] - c_rest) ** 2
    # More than rounding can add to the bound; a length near 0 is the root of a rounding error.
    least -= 1e-7 * (whole[:, None] + c_whole) + 1e-3
    order, every = np.argsort(least, axis=1, kind="stable"), np.arange(len(x))
    best, distance = np.full(len(x), len(centroids)), np.full(len(x), np.iinfo(np.int64).max)
    for k in range(len(centroids)):
        near = order[:, k]
        open_ = np.flatnonzero(least[every, near] <= distance)
        if not len(open_):
            break
        gap = x[open_] - centroids[near[open_]]
        found = np.einsum("ij,ij->i", gap, gap)
        better = (found < distance[open_]) | ((found == distance[open_]) & (near[open_] < best[open_]))
        best[open_[better]], distance[open_[better]] = near[open_[better]], found[better]
    return best, distance


def prepared(part: pa.RecordBatch) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    return matrix(part.column("x")), (matrix(part.column("lead"), np.float64), np.asarray(part.column("rest")), np.asarray(part.column("whole")))


def cluster_sums(centroids: np.ndarray, axes: np.ndarray):
    """``cluster, component, total``: sums of a task's vectors by nearest centroid; the last component counts them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for part in blocks(batches):
            x, own = prepared(part)
            best, _ = nearest(x, own, centroids, axes)
            for k in range(len(centroids)):
                mine = x[best == k]
                total[k] += np.append(mine.sum(0), len(mine))
        cluster, component = np.indices(total.shape)
        yield pa.record_batch([pa.array(a.ravel()) for a in (cluster, component, total)], ["cluster", "component", "total"])

    return run


def assigned(centroids: np.ndarray, axes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            best, distance = nearest(*prepared(part), centroids, axes)
            yield pa.record_batch([part.column("vec_id"), pa.array(best, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def first_centroids(vectors: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors whose ids have the smallest digests, in order of digest."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r["x"] for r in vectors.select("x", digest.alias("digest")).orderBy("digest", "x").limit(clusters).collect()], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of its vectors; one without vectors stays."""
    sums = vectors.drop("vec_id").mapInArrow(cluster_sums(centroids, axes), "cluster long, component long, total long")
    total = np.zeros((len(centroids), centroids.shape[1] + 1), object)  # whole numbers of any size
    for cluster, component, value in sums.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        total[cluster, component] = int(value)
    return np.array([[int(v) // int(row[-1]) for v in row[:-1]] if row[-1] else old for row, old in zip(total, centroids)], np.int64)


def cluster_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, width: int = WIDTH, scale: int = SCALE, leading: int = LEADING,
                    seed: str = "3") -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to ``clusters`` centroids after ``rounds`` of moving them.

    Returns ``vec_id, cluster, distance`` (squared, in units of 1 / ``scale``) and the
    centroids. Components are ``floor(scale * x)``. Vectors that are null, of another width, or
    hold a null, infinite, NaN or extremely large component (2 ** 27 / ``scale``) take no part. Repeated
    rows count each time, and equally near centroids go by number. With fewer vectors than
    ``clusters`` each is a centroid; an empty table has none and gives no rows.
    """
    kind = table.schema[id_col].dataType.simpleString()
    rows = table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    whole = stored(rows.where(usable(F.col("vector"), width, scale)).mapInArrow(scaled(scale), f"vec_id {kind}, x array<int>"), "vectors")
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return table.sparkSession.createDataFrame([], f"vec_id {kind}, cluster int, distance long"), np.zeros((0, width), np.int64)
    axes = leading_axes(whole, leading)
    vectors = stored(whole.mapInArrow(with_leading(axes), f"vec_id {kind}, x array<int>, lead array<double>, rest double, whole double"), "turned")
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids, axes)
    return stored(vectors.mapInArrow(assigned(centroids, axes), f"vec_id {kind}, cluster int, distance long"), "clusters"), centroids


def clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector of the ``embeddings`` table, with the inertia and a digest of the centroid."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    totals = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = F.array(*[F.struct(F.lit(totals.get(k, 0)).cast("long").alias("inertia"), F.lit(d).alias("digest")) for k, d in enumerate(digests)]) \
        if digests else F.array(F.struct(F.lit(0).cast("long").alias("inertia"), F.lit("").alias("digest")))
    own = clusters[F.col("cluster")]
    return found.select("vec_id", "cluster", "distance", own["inertia"].alias("cluster_inertia"),
                        F.lit(sum(totals.values())).cast("long").alias("inertia"), own["digest"].alias("centroid_sha256"))
