"""A fitted TF-IDF random forest as NumPy arrays, to score blocks of texts outside Spark ML.

The forest's nodes lie in one array. All texts of a block go down all trees together, one
level at a time. Every text is scored on its own, so block sizes don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Numbers in a block's feature matrix.
MATRIX_SIZE = 1 << 22


class TextForest(NamedTuple):
    """``weights`` belong to the terms; the other arrays describe nodes, a leaf being its own child."""

    vocabulary: pa.Array
    weights: np.ndarray
    features: np.ndarray  # terms that any node looks at
    feature: np.ndarray  # a node's place in ``features``
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive: np.ndarray
    roots: np.ndarray
    depth: int


def load_text_forest(spark: SparkSession, path: str) -> TextForest:
    """The saved pipeline of counts, term weights, normalizer and forest (labels 0 and 1) at ``path``."""
    counts, scale, _, forest = PipelineModel.load(path).stages
    nodes = spark.read.parquet(f"{path}/stages/*_{forest.uid}/data").selectExpr(
        "treeID", "nodeData.id", "nodeData.leftChild AS left", "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS term", "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        "coalesce(get(nodeData.impurityStats, 1), 0) / aggregate(nodeData.impurityStats, 0D, (a, x) -> a + x) AS positive",
    ).orderBy("treeID", "id").toArrow()  # a few hundred nodes for each tree
    tree, left, right, term, threshold, positive = (
        nodes[c].to_numpy() for c in ("treeID", "left", "right", "term", "threshold", "positive"))
    own, roots = np.arange(len(tree)), np.searchsorted(tree, np.unique(tree))
    first, leaf = np.searchsorted(tree, tree), left < 0
    features, feature = np.unique(np.where(leaf, 0, term), return_inverse=True)
    return TextForest(pa.array(counts.vocabulary, pa.string()), scale.getScalingVec().toArray(), features, feature,
                      np.where(leaf, np.inf, threshold), np.where(leaf, own, first + left), np.where(leaf, own, first + right),
                      positive, roots, forest.getMaxDepth())


def term_weights(model: TextForest, tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, term, weight`` of every known term of every text; a text's weights have length 1."""
    coded = tokens.flatten().dictionary_encode()
    known = np.asarray(pc.fill_null(pc.index_in(coded.dictionary, value_set=model.vocabulary), -1), dtype=np.int64)
    term = known[np.asarray(coded.indices)] if len(known) else np.zeros(0, np.int64)
    text = np.asarray(pc.list_parent_indices(tokens), dtype=np.int64)
    size = len(model.vocabulary)
    pairs, times = np.unique((text * size + term)[term >= 0], return_counts=True)
    text, term = np.divmod(pairs, size)
    weight = times * model.weights[term]
    length = np.sqrt(np.bincount(text, weight * weight, minlength=len(tokens)))
    return text, term, weight / length[text]


def cut_back(model: TextForest, depth: int) -> TextForest:
    """The forest as it would be had its trees stopped growing at ``depth``.

    As in every fitted tree, two leaves of one node that predict the same label become one.
    """
    inner = model.left != np.arange(len(model.left))
    levels, at = [], model.roots
    for _ in range(min(depth, model.depth)):
        levels.append(at[inner[at]])
        at = np.concatenate([model.left[levels[-1]], model.right[levels[-1]]])
    leaf = np.ones(len(inner), bool)
    for at in reversed(levels):
        left, right = model.left[at], model.right[at]
        leaf[at] = leaf[left] & leaf[right] & ((model.positive[left] > 0.5) == (model.positive[right] > 0.5))
    own = np.arange(len(leaf))
    return model._replace(threshold=np.where(leaf, np.inf, model.threshold), left=np.where(leaf, own, model.left),
                          right=np.where(leaf, own, model.right), depth=min(depth, model.depth))


def positive_shares(model: TextForest, tokens: pa.ListArray) -> np.ndarray:
    """The forest's probability of label 1 for every list of tokens; a null list is an empty text."""
    return shares_by_trees(model, tokens, (len(model.roots),))[:, 0]


def shares_by_trees(model: TextForest, tokens: pa.ListArray, trees: tuple[int, ...]) -> np.ndarray:
    """``positive_shares`` of the forests that the first ``trees`` trees make, a column for each number."""
    text, term, weight = term_weights(model, tokens)
    place = np.minimum(np.searchsorted(model.features, term), len(model.features) - 1)
    used = model.features[place] == term
    text, place, weight = text[used], place[used], weight[used]
    scores, rows = np.empty((len(tokens), len(trees))), max(1, MATRIX_SIZE // max(len(model.features), len(model.roots)))
    for start in range(0, len(tokens), rows):
        stop = min(start + rows, len(tokens))
        mine = slice(*np.searchsorted(text, (start, stop)))
        values = np.zeros((stop - start, len(model.features)))
        values[text[mine] - start, place[mine]] = weight[mine]
        node, row = np.tile(model.roots, (stop - start, 1)), np.arange(stop - start)[:, None]
        for _ in range(model.depth):
            node = np.where(values[row, model.feature[node]] <= model.threshold[node], model.left[node], model.right[node])
        votes = model.positive[node]
        for i, n in enumerate(trees):
            scores[start:stop, i] = votes[:, :n].mean(1)
    return scores


def score_in_blocks(df: DataFrame, model: TextForest, tokens_col: str = "tokens", key_col: str = "id",
                    batch_size: int = 10_000) -> DataFrame:
    """``p_positive`` for every row, scored by ``model`` in blocks of at most ``batch_size`` rows.

    The model, as large as its vocabulary, is sent to every executor once.
    """
    shipped = df.sparkSession.sparkContext.broadcast(model)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(start, batch_size) for b in batches for start in range(0, len(b), batch_size)):
            yield pa.record_batch([part.column(0), pa.array(positive_shares(shipped.value, part.column(1)))], [key_col, "p_positive"])

    kind = df.schema[key_col].dataType.simpleString()
    return df.select(key_col, tokens_col).mapInArrow(blocks, f"{key_col} {kind}, p_positive double")


def accuracies(df: DataFrame, model: TextForest, trees: tuple[int, ...], depths: tuple[int, ...]) -> dict[tuple[int, int], float]:
    """Share of the rows (``label, tokens``) that the first so many trees, cut back to a depth, label rightly.

    The keys are (trees, depth). All these forests score a text in the same pass.
    """
    shipped = df.sparkSession.sparkContext.broadcast([cut_back(model, d) for d in depths])
    places = [(n, d) for d in depths for n in trees]

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            label = np.asarray(part.column(0))[:, None] == 1
            shares = np.concatenate([shares_by_trees(m, part.column(1), trees) for m in shipped.value], axis=1)
            right = ((shares > 0.5) == label).sum(0)
            yield pa.record_batch([pa.array(np.arange(len(places))), pa.array(right), pa.array(np.full(len(places), len(part)))],
                                  ["place", "right", "rows"])

    found = df.select("label", "tokens").mapInArrow(hits, "place long, right long, rows long").groupBy("place").agg(
        F.sum("right") / F.sum("rows")).collect()
    shipped.unpersist()
    return {places[place]: share for place, share in found}
