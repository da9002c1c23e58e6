"""Sentiment models on Spark ML: pipelines, probability extraction and scoring.

Training and scoring are distributed Spark ML stages. The position of the positive
class in a probability vector is always looked up from the fitted labels, never assumed.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (CountVectorizer, ElementwiseProduct, HashingTF, IDF, IndexToString,
                                Normalizer, StringIndexer, StringIndexerModel, Tokenizer, VectorIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.operators.forest_fit import SparseForest

NUM_FEATURES = 1000
#: Rows that one task reads while a forest is fitted.
FIT_ROWS = 50_000
POSITIVE_LABEL = "1"


def binary_label(target_col: str = "target", positive: int = 4) -> Column:
    """1 for the positive source code, 0 for anything else (null included)."""
    return F.when(F.col(target_col) == positive, 1).otherwise(0).cast("int")


def logistic_pipeline(text_col: str = "tweet", label_col: str = "label", max_iter: int = 10,
                      reg_param: float = 0.001) -> Pipeline:
    """Tokenize (lower case, split on whitespace), hash to 1,000 term counts, logistic regression."""
    return Pipeline(stages=[
        Tokenizer(inputCol=text_col, outputCol="words"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES),
        LogisticRegression(featuresCol="features", labelCol=label_col, maxIter=max_iter, regParam=reg_param),
    ])


def featurizer_stages(text_col: str = "tweet", label_col: str = "label_text"):
    return [
        Tokenizer(inputCol=text_col, outputCol="words"),
        HashingTF(inputCol="words", outputCol="raw_features", numFeatures=NUM_FEATURES),
        StringIndexer(inputCol=label_col, outputCol="indexed_label", handleInvalid="keep"),
        VectorIndexer(inputCol="raw_features", outputCol="features", maxCategories=4, handleInvalid="keep"),
    ]


def labels_by_frequency(df: DataFrame, label_col: str = "label_text") -> list[str]:
    """Distinct labels in StringIndexer's order: most frequent first, ties by text.

    Counted by an aggregate; only the handful of distinct labels reaches the driver.
    """
    counts = df.groupBy(label_col).count().filter(F.col(label_col).isNotNull())
    return [r[0] for r in counts.orderBy(F.desc("count"), F.asc(label_col)).collect()]


def classifier_stages(labels: list[str], num_trees: int = 10, seed: int = 7):
    """Random forest on the indexed label, then predicted indices decoded to source labels."""
    return [
        SparseForest(featuresCol="features", labelCol="indexed_label", numTrees=num_trees, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted_text", labels=labels),
    ]


def forest_pipeline(labels: list[str], num_trees: int = 10, seed: int = 7) -> Pipeline:
    """Six stages: tokenize, hash, index labels by frequency, detect categorical features
    (unseen values kept), random forest, decode predicted indices to labels."""
    return Pipeline(stages=featurizer_stages() + classifier_stages(labels, num_trees, seed))


def dealt_for_forest(rows: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The training rows in partitions of about ``fit_rows``, the same ones in the same order each time.

    A fit depends on the order of rows, as each tree draws a sample of them.
    """
    tasks = -(-rows.count() // fit_rows)
    if tasks < 2:
        return rows
    numbered = rows.withColumn("__row", F.monotonically_increasing_id())
    return numbered.repartition(tasks, "__row").sortWithinPartitions("__row").drop("__row")


def fitted_labels(model: PipelineModel) -> list[str]:
    """Labels of the (first) fitted StringIndexer, in index order."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
    raise ValueError("the model has no fitted label indexer")


def class_probability(prob_col: str, labels: list[str], label: str = POSITIVE_LABEL) -> Column:
    """Probability of ``label`` from a probability vector, at the position the fitted labels give."""
    if label not in labels:
        return F.lit(0.0)
    return F.element_at(vector_to_array(F.col(prob_col)), labels.index(label) + 1)


def positive_flag(p_col: Column) -> Column:
    """1 when the positive probability is strictly above 0.5, else 0 (0.5 itself is 0)."""
    return F.when(p_col > 0.5, 1).otherwise(0).cast("int")


class PlusOneIdf(Estimator):
    """IDF weights ``ln((1+n)/(1+df)) + 1`` (Spark's IDF has no ``+ 1``).

    Fits Spark's IDF and returns an ElementwiseProduct stage scaling term counts by
    ``idf + 1``, a standard stage, so the fitted pipeline saves and loads as usual.
    """

    def __init__(self, inputCol: str, outputCol: str):
        super().__init__()
        self.input_col, self.output_col = inputCol, outputCol

    def _fit(self, dataset):
        idf = IDF(inputCol=self.input_col, outputCol="__idf").fit(dataset)
        scale = Vectors.dense([w + 1.0 for w in idf.idf.toArray()])
        return ElementwiseProduct(scalingVec=scale, inputCol=self.input_col, outputCol=self.output_col)

    def copy(self, extra=None):
        return PlusOneIdf(self.input_col, self.output_col)


#: The largest vocabulary that the vectorizer takes, so that frequency alone drops no term.
ALL_TERMS = (1 << 31) - 1


def tfidf_stages(tokens_col: str, max_df: float) -> list:
    """Clean tokens -> counts (dropping terms above ``max_df``) -> TF-IDF (+1) -> L2.

    ``CountVectorizer(maxDF=1.0)`` would mean one document, so 1.0 leaves the bound unset.
    """
    counts = CountVectorizer(inputCol=tokens_col, outputCol="tf", vocabSize=ALL_TERMS)
    if max_df < 1.0:
        counts.setMaxDF(max_df)
    return [counts, PlusOneIdf(inputCol="tf", outputCol="tfidf"), Normalizer(inputCol="tfidf", outputCol="features", p=2.0)]


def weighted_forest(num_trees: int, max_depth: int, seed: int) -> SparseForest:
    return SparseForest(featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth, seed=seed)
