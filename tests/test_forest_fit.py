"""The forest fit on sparse features: splits it must find, and more features than dense rows could hold."""

import pytest
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F

from riverbed.operators.forest_fit import SparseForest


def right(model, rows):
    return model.transform(rows).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


@pytest.mark.parametrize("dense", [False, True])
def test_one_threshold_is_found(spark, dense):
    values = [(i % 9 - 3.0, int(i % 9 - 3 > 1)) for i in range(300)]  # made up; negative and zero values too
    rows = spark.createDataFrame([(n, Vectors.dense([v]) if dense else Vectors.sparse(1, {0: v} if v else {})) for v, n in values],
                                 ["label", "features"])
    model = SparseForest("features", "label", 3, 1).fit(rows)
    assert right(model, rows) == 1.0
    assert [t.numNodes for t in model.trees] == [3, 3, 3]


def test_categories_are_split_as_a_set(spark):
    rows = spark.createDataFrame([(i % 2, Vectors.sparse(1, {0: float(i % 4)})) for i in range(200)], ["label", "raw"])
    rows = VectorIndexer(inputCol="raw", outputCol="features", maxCategories=4, handleInvalid="keep").fit(rows).transform(rows)
    assert right(SparseForest("features", "label", 3, 1).fit(rows), rows) == 1.0  # no threshold parts 0 and 2 from 1 and 3
    assert right(SparseForest("raw", "label", 3, 1).fit(rows), rows) < 1.0


def test_cost_follows_the_features_that_rows_have(spark):
    size = 1 << 18  # as dense numbers, 20,000 rows would take 21 GB
    rows = spark.range(20_000).rdd.map(lambda r: (r.id % 2, Vectors.sparse(size, {r.id % 2: 1.0, 2 + r.id * 13 % (size - 2): 2.0}))).toDF(["label", "features"])
    model = SparseForest("features", "label", 2, 2).fit(rows)
    assert model.numFeatures == size and len(model.trees) == 2


def test_features_are_computed_once(spark):
    made = spark.sparkContext.accumulator(0)

    def feature(i):
        made.add(1)
        return Vectors.dense([float(i % 2)])

    rows = spark.range(4000).select((F.col("id") % 2).alias("label"), F.udf(feature, VectorUDT())("id").alias("features"))
    SparseForest("features", "label", 1, 1).fit(rows)
    assert 4000 <= made.value < 8000  # some rows are also read to learn the size
