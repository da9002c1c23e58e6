"""Random forests on sparse features, at a cost in proportion to the features that rows have.

Spark ML's own fit holds every row as a number for each feature, which for texts are nearly
all zero. Here trees grow a level at a time: tasks count the labels of their rows by the values
of the features that each open node may split on, and the counts of a tree meet in one task that
picks its splits. The fitted model is Spark ML's, so it scores, saves and loads as usual.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from math import gcd, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.workspace import fresh_dir

#: A feature's values are told apart in so many ranges.
BINS = 32
#: Feature values that a block of rows holds, about.
BLOCK_VALUES = 1 << 20
#: Bytes of the matrix in which a part of a block goes down the trees.
MATRIX_SIZE = 1 << 22
#: How often a row is drawn into a tree's sample (Poisson with mean 1), for each of 65,536 equally likely numbers.
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16))


@dataclass
class Node:
    """``path`` is 1 for a root, 2n and 2n + 1 for the children of n; ``split`` is ``feature, cut, left bins, gain``."""

    tree: int
    path: int
    counts: tuple[int, int] = (1, 1)  # a tree whose sample is empty is undecided
    split: tuple[int, int, int, float] | None = None
    left: int = -1
    right: int = -1


class Level(NamedTuple):
    """Trees as arrays over nodes, and which features the open nodes may split on.

    Feature f is the choice ``(f * factor + shift) % size`` of a node if that is below
    ``choices``. As the factor has no divisor in common with the size, a node has exactly so many.
    """

    roots: np.ndarray
    depth: int
    features: np.ndarray  # that any node splits on
    feature: np.ndarray  # a node's place in ``features``
    child: np.ndarray  # by node and bin; a leaf is its own child
    place: np.ndarray  # an open node's place in its tree, else -1
    factor: list[np.ndarray]  # for each tree, by place
    shift: list[np.ndarray]
    size: int
    choices: int


def category_counts(dataset: DataFrame, features_col: str) -> dict[int, int]:
    """Number of categories of every feature that the column's metadata marks as categorical."""
    kinds = dataset.schema[features_col].metadata.get("ml_attr", {}).get("attrs", {})
    found = {a["idx"]: a.get("num_vals") or len(a.get("vals", "01")) for k in ("nominal", "binary") for a in kinds.get(k, [])}
    return {feature: n for feature, n in found.items() if n <= BINS}


def cut_points(rows: DataFrame, size: int, categorical: list[int]) -> np.ndarray:
    """Upper bounds of each feature's bins but the last: zero and quantiles of its other values, to three decimals."""
    values = rows.select(F.explode(F.arrays_zip("indices", "values")).alias("v")).groupBy(
        F.col("v.indices").alias("feature"), F.round("v.values", 3).alias("value")).count()
    shares = [(i + 0.5) / (BINS - 2) for i in range(BINS - 2)]
    found = values.groupBy("feature").agg(F.array_distinct(F.percentile("value", shares, F.col("count"))).alias("cuts")).toArrow()
    cuts = np.full((size, BINS - 1), np.inf, np.float32)
    cuts[:, 0] = 0
    lists = found["cuts"].combine_chunks()
    lengths = np.diff(np.asarray(lists.offsets))
    cuts[np.repeat(np.asarray(found["feature"]), lengths), 1 + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = lists.flatten()
    cuts[categorical] = np.arange(BINS - 1)  # a category is its own bin
    return np.sort(cuts, axis=1)


def blocks_of(batches: Iterator[pa.RecordBatch], cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``block, label, sizes, feature, bin``: many rows (``label, indices, values``) in one, their values as bins."""
    held, values, number = [], 0, TaskContext.get().partitionId() << 32

    def block() -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*held)]
        return pa.record_batch([pa.array([number]), *(pa.array([c]) for c in columns)], ["block", "label", "sizes", "feature", "bin"])

    for batch in batches:
        feature, value = (np.asarray(batch.column(c).flatten()) for c in (1, 2))
        bins = np.zeros(len(value), np.int8)
        for cut in range(BINS - 1):
            bins += value > cuts[feature, cut]
        held.append((np.asarray(batch.column(0)), np.diff(np.asarray(batch.column(1).offsets)), feature, bins))
        values += len(value)
        if values >= BLOCK_VALUES:
            yield block()
            held, values, number = [], 0, number + 1
    if held:
        yield block()


def nodes_reached(level: Level, zero: np.ndarray, sizes: np.ndarray, row: np.ndarray, feature: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The node of every tree (columns) that each row of a block comes to."""
    nodes = np.tile(level.roots, (len(sizes), 1))
    if not level.depth:
        return nodes
    column = np.minimum(np.searchsorted(level.features, feature), len(level.features) - 1)
    used = level.features[column] == feature
    row, column, bins = row[used], column[used], bins[used]
    rows = max(1, MATRIX_SIZE // max(len(level.features), 8 * len(level.roots)))
    for start in range(0, len(sizes), rows):
        part = nodes[start:start + rows]
        mine = slice(*np.searchsorted(row, (start, start + rows)))
        values = np.tile(zero[level.features], (len(part), 1))
        values[row[mine] - start, column[mine]] = bins[mine]
        first = np.arange(len(part))[:, None] * len(level.features)
        for _ in range(level.depth):
            part[:] = level.child[part * BINS + values.ravel()[first + level.feature[part]]]
    return nodes


def label_counts(blocks: Iterator[pa.RecordBatch], level: Level, zero: np.ndarray, seed: int) -> Iterator[pa.RecordBatch]:
    """``tree, key, n``: for each block and tree, sampled rows by open node, choice, bin and label.

    The choice after the last counts all rows of a node.
    """
    for block in (b.slice(i, 1) for b in blocks for i in range(len(b))):
        number = block.column(0)[0].as_py()
        label, sizes, feature, bins = (np.asarray(c.flatten()) for c in block.columns[1:])
        row, wide = np.repeat(np.arange(len(label)), sizes), feature.astype(np.int64)
        nodes = nodes_reached(level, zero, sizes, row, feature, bins)
        for tree in range(len(level.roots)):
            times = DRAWS[np.random.default_rng([seed, tree, number]).integers(0, 1 << 16, len(label), np.uint16)]
            place = np.where(times > 0, level.place[nodes[:, tree]], -1)
            drawn = np.flatnonzero(place >= 0)
            if not len(drawn):
                continue
            at = place[row]
            choice = wide * level.factor[tree][at] + level.shift[tree][at]
            choice -= choice // level.size * level.size
            hit = np.flatnonzero((choice < level.choices) & (at >= 0))
            own = (place[drawn] * (level.choices + 1) + level.choices) * BINS
            keys = np.concatenate([(at[hit] * (level.choices + 1) + choice[hit]) * BINS + bins[hit], own]) * 2
            rows = np.concatenate([row[hit], drawn])
            keys, same = np.unique(keys + label[rows], return_inverse=True)
            counts = np.bincount(same, times[rows]).astype(np.int64)
            yield pa.record_batch([pa.array([tree]), pa.array([keys]), pa.array([counts])], ["tree", "key", "n"])


def best_splits(found: pa.Table, level: Level, zero: np.ndarray, categorical: np.ndarray) -> pa.Table:
    """The split of each open node of a tree that lowers Gini impurity most; its feature is -1 if none does."""
    tree = found["tree"][0].as_py()
    factor, shift = level.factor[tree], level.shift[tree]
    keys, n = (np.asarray(found[c].combine_chunks().flatten()) for c in ("key", "n"))
    counts = np.bincount(keys, n, len(factor) * (level.choices + 1) * BINS * 2).reshape(len(factor), -1, BINS, 2)
    total, counts = counts[:, -1, 0], counts[:, :-1]
    inverse = np.array([pow(int(f), -1, level.size) if level.size > 1 else 0 for f in factor])
    feature = (np.arange(level.choices) - shift[:, None]) % level.size * inverse[:, None] % level.size
    node, choice = np.indices(feature.shape)
    counts[node, choice, zero[feature]] += total[:, None] - counts.sum(2)  # rows without the feature
    rows = counts.sum(3)
    # Categories are put in the order of their share of label 1, absent ones last.
    share = np.where(rows > 0, counts[..., 1] / np.maximum(rows, 1), 2.0)
    order = np.where(categorical[feature][..., None], np.argsort(share, axis=2, kind="stable"), np.arange(BINS))
    left = np.cumsum(np.take_along_axis(counts, order[..., None], 2), axis=2)[:, :, :-1]
    right = total[:, None, None] - left
    size = total.sum(1)
    sides = [(side ** 2).sum(3) / np.maximum(side.sum(3), 1) for side in (left, right)]
    before = (total ** 2).sum(1) / np.maximum(size, 1)
    gain = (sides[0] + sides[1] - before[:, None, None]) / np.maximum(size, 1)[:, None, None]
    gain = np.where((left.sum(3) > 0) & (right.sum(3) > 0), gain, 0).reshape(len(total), -1)
    place, best = np.arange(len(total)), gain.argmax(1)
    choice, cut = np.divmod(best, BINS - 1)
    gain = gain[place, best]
    goes_left = ((1 << order[place, choice]) * (np.arange(BINS) <= cut[:, None])).sum(1)
    sent = left[place, choice, cut].astype(np.int64)
    return pa.table({"tree": np.full(len(total), tree), "place": place, "n0": total[:, 0].astype(np.int64), "n1": total[:, 1].astype(np.int64),
                     "feature": np.where(gain > 1e-12, feature[place, choice], -1), "cut": cut, "goes_left": goes_left, "gain": gain,
                     "left0": sent[:, 0], "left1": sent[:, 1]})


def next_level(nodes: list[Node], opened: list[list[int]], depth: int, size: int, seed: int) -> Level:
    features, feature = np.unique([n.split[0] if n.split else 0 for n in nodes], return_inverse=True)
    own = np.arange(len(nodes))
    left, right = (np.array([getattr(n, side) for n in nodes]) for side in ("left", "right"))
    goes_left = np.array([n.split[2] if n.split else 0 for n in nodes])[:, None] >> np.arange(BINS) & 1
    child = np.where((left < 0)[:, None], own[:, None], np.where(goes_left, left[:, None], right[:, None]))
    place, factors, shifts = np.full(len(nodes), -1), [], []
    for tree, mine in enumerate(opened):
        place[mine] = np.arange(len(mine))
        factor, shift = np.ones(len(mine), np.int64), np.zeros(len(mine), np.int64)
        for i, node in enumerate(mine):
            draw = np.random.default_rng([seed, tree, nodes[node].path])
            shift[i], factor[i] = draw.integers(size), draw.integers(1, max(2, size))
            while gcd(int(factor[i]), size) > 1:
                factor[i] = draw.integers(1, size)
        factors.append(factor)
        shifts.append(shift)
    return Level(np.arange(len(opened)), depth, features, feature, child.ravel(), place, factors, shifts, size, isqrt(size - 1) + 1)


def grow(blocks: DataFrame, trees: int, depth: int, seed: int, zero: np.ndarray, categorical: np.ndarray) -> list[Node]:
    """The nodes of all trees, the roots first and every node before its children."""
    nodes = [Node(tree, 1) for tree in range(trees)]
    opened = [[tree] for tree in range(trees)]
    for done in range(max(1, depth)):
        shipped = blocks.sparkSession.sparkContext.broadcast((next_level(nodes, opened, done, len(zero), seed), zero, categorical))
        counts = blocks.mapInArrow(lambda b: label_counts(b, *shipped.value[:2], seed), "tree long, key array<long>, n array<long>")
        splits = counts.groupBy("tree").applyInArrow(
            lambda found: best_splits(found, *shipped.value),
            "tree long, place long, n0 long, n1 long, feature long, cut long, goes_left long, gain double, left0 long, left1 long")
        following = [[] for _ in opened]
        for s in sorted(splits.collect()):
            node = nodes[opened[s.tree][s.place]]
            node.counts = (s.n0, s.n1)
            if s.feature < 0 or not depth:
                continue
            node.split, node.left, node.right = (s.feature, s.cut, s.goes_left, s.gain), len(nodes), len(nodes) + 1
            for side, n in enumerate(((s.left0, s.left1), (s.n0 - s.left0, s.n1 - s.left1))):
                if min(n) > 0:
                    following[s.tree].append(len(nodes))
                nodes.append(Node(s.tree, 2 * node.path + side, n))
        shipped.unpersist()
        opened = following
        if not any(opened):
            break
    for node in reversed(nodes):  # two leaves of a node that predict the same label become one
        pair = [nodes[i] for i in (node.left, node.right) if i >= 0]
        if pair and all(n.left < 0 for n in pair) and len({n.counts[1] > n.counts[0] for n in pair}) == 1:
            node.split, node.left, node.right = None, -1, -1
    return nodes


def node_rows(nodes: list[Node], cuts: np.ndarray, categories: dict[int, int]) -> Iterator[tuple]:
    """Nodes as Spark ML saves them, numbered within their tree; those cut off are left out."""
    numbers, kept, sizes = {}, [n.tree for n in nodes if n.path == 1], [0] * len(nodes)
    for i in kept:  # grows while it is read
        numbers[i] = sizes[nodes[i].tree]
        sizes[nodes[i].tree] += 1
        kept += [c for c in (nodes[i].left, nodes[i].right) if c >= 0]
    for i in kept:
        node, n = nodes[i], sum(nodes[i].counts)
        split, gain = (-1, [], -1), -1.0
        if node.split:
            feature, cut, goes_left, gain = node.split
            arity = categories.get(feature, -1)
            split = (feature, [float(b) for b in range(arity) if goes_left >> b & 1] if arity > 0 else [float(cuts[feature, cut])], arity)
        yield node.tree, (numbers[i], float(node.counts[1] > node.counts[0]), 1 - sum((c / n) ** 2 for c in node.counts),
                          [float(c) for c in node.counts], n, gain, numbers.get(node.left, -1), numbers.get(node.right, -1), split)


class SparseForest(Estimator):
    """Random forest for labels 0 and 1 with Spark ML's defaults: Gini impurity, 32 bins, and the
    square root of the number of features to choose from at each node.

    A tree depends on the seed and its number only, and its upper levels not on the depth.
    """

    def __init__(self, featuresCol: str, labelCol: str, numTrees: int, maxDepth: int = 5, seed: int = 7):
        super().__init__()
        self.features_col, self.label_col, self.trees, self.depth, self.seed = featuresCol, labelCol, numTrees, maxDepth, seed

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        size = dataset.select(self.features_col).first()[0].size
        vector = dataset.select(F.col(self.label_col).cast("tinyint").alias("label"), F.unwrap_udt(self.features_col).alias("v"))
        every = F.sequence(F.lit(0), F.lit(size - 1))  # dense vectors have no indices
        # Read for the cut points and again for the blocks.
        rows = vector.select("label", F.coalesce("v.indices", every).alias("indices"), "v.values").persist(StorageLevel.DISK_ONLY)
        categories = category_counts(dataset, self.features_col)
        cuts = cut_points(rows, size, list(categories))
        shipped = dataset.sparkSession.sparkContext.broadcast(cuts)
        blocks = rows.mapInArrow(lambda b: blocks_of(b, shipped.value), "block long, label array<tinyint>, sizes array<int>, "
                                 "feature array<int>, bin array<tinyint>").persist()
        try:
            nodes = grow(blocks, self.trees, self.depth, self.seed, (cuts < 0).sum(1).astype(np.int8), np.isin(np.arange(size), list(categories)))
        finally:
            blocks.unpersist()
            rows.unpersist()
            shipped.unpersist()
        return self.saved_model(dataset, list(node_rows(nodes, cuts, categories)), size)

    def saved_model(self, dataset: DataFrame, nodes: list[tuple], size: int) -> RandomForestClassificationModel:
        """Spark ML's model of these nodes, by way of its saved form."""
        spark, path = dataset.sparkSession, fresh_dir(dataset.sparkSession, "forest")

        def about(kind: str, uid: str, **more) -> str:
            return json.dumps({"class": f"org.apache.spark.ml.classification.{kind}", "timestamp": 0, "sparkVersion": spark.version,
                               "uid": uid, "paramMap": {"impurity": "gini", "maxDepth": self.depth, "seed": self.seed}, "defaultParamMap": {}} | more)

        params = {"featuresCol": self.features_col, "labelCol": self.label_col, "impurity": "gini", "maxDepth": self.depth, "numTrees": self.trees, "seed": self.seed}
        forest = about("RandomForestClassificationModel", self.uid, paramMap=params, numFeatures=size, numClasses=2, numTrees=self.trees)
        trees = [(t, about("DecisionTreeClassificationModel", f"{self.uid}_{t}"), 1.0) for t in range(self.trees)]
        spark.createDataFrame([(forest,)], "value string").coalesce(1).write.text(f"{path}/metadata")
        spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
        spark.createDataFrame(nodes, "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
                              "rawCount: bigint, gain: double, leftChild: int, rightChild: int, split: struct<featureIndex: int, "
                              "leftCategoriesOrThreshold: array<double>, numCategories: int>>").coalesce(1).write.parquet(f"{path}/data")
        return RandomForestClassificationModel.load(path)

    def copy(self, extra=None):
        return SparseForest(self.features_col, self.label_col, self.trees, self.depth, self.seed)
