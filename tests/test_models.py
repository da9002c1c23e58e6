"""Sentiment models: laws and quality thresholds on the corpus, split versus single
pipeline, block-size independence of batch inference, histogram totals."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riverbed.operators.sentiment import PlusOneIdf, dealt_for_forest, tfidf_stages
from riverbed.operators.text_forest import accuracies, cut_back, load_text_forest, score_in_blocks
from riverbed.plans import sentiment
from riverbed.sources.files import read_table


def accuracy(df, pred, label="label"):
    return df.select(F.avg((F.col(pred) == F.col(label)).cast("double"))).first()[0]


def test_logistic_law_and_accuracy(spark, medium):
    out = sentiment.sentiment_train_logistic(spark, medium)
    assert out.filter((F.col("prediction") == 1.0) != (F.col("p_positive") > 0.5)).count() == 0
    assert accuracy(out, "prediction") >= 0.62


def test_forest_law_and_accuracy(spark, medium):
    out = sentiment.sentiment_train_forest(spark, medium)
    assert out.filter((F.col("predicted_label") == 1) != (F.col("p_positive") > 0.5)).count() == 0
    assert set(r[0] for r in out.select("predicted_label").distinct().collect()) <= {0, 1}
    assert accuracy(out, "predicted_label") >= 0.55


def test_forest_reads_every_text_once(spark, small, monkeypatch):
    reads, texts = spark.sparkContext.accumulator(0), sentiment.training_frame(spark, small)

    def counted(text):
        reads.add(1)
        return text

    monkeypatch.setattr(sentiment, "training_frame", lambda *_: texts.withColumn("tweet", F.udf(counted)("tweet")))
    sentiment.train_forest(spark, small)
    assert reads.value == texts.count()


def test_split_pipeline_agrees_with_single(spark, small):
    out = sentiment.sentiment_split_model(spark, small)
    assert out.filter(~F.col("agrees")).count() == 0


def test_grid_search_and_block_inference(spark, small, tmp_path, monkeypatch):
    fits, fit = [], PlusOneIdf._fit
    monkeypatch.setattr(PlusOneIdf, "_fit", lambda self, data: fits.append(1) or fit(self, data))
    path = str(tmp_path / "best")
    grid = sentiment.sentiment_grid_search(spark, small, folds=2, trees=(3, 5), depths=(2, 4), max_dfs=(0.02, 1.0), model_path=path).collect()
    assert len(fits) == 2 * 2 + 1  # for each fold and max_df, and for the best model
    assert len(grid) == 8 and all(0.3 < r.mean_accuracy < 1 for r in grid)
    best = max(grid, key=lambda r: (r.mean_accuracy, -r.num_trees, -r.max_depth, -r.max_df))
    assert [r for r in grid if r.is_best] == [best]

    rows = sentiment.grid_corpus(spark, small)
    odd = spark.createDataFrame([(-1, 0, []), (-2, 0, None), (-3, 0, ["unheard"])], rows.schema)
    model = load_text_forest(spark, path)
    assert len(model.roots) == best.num_trees and model.depth == best.max_depth
    scores = [sorted(map(tuple, score_in_blocks(rows.union(odd), model, batch_size=size).collect())) for size in (7, 100_000)]
    assert scores[0] == scores[1]
    own = PipelineModel.load(path).transform(rows.union(odd).withColumn("tokens", F.coalesce("tokens", F.array().cast("array<string>"))))
    spark_scores = sorted(map(tuple, own.select("id", vector_to_array("probability")[1]).collect()))
    assert [i for i, _ in scores[0]] == [i for i, _ in spark_scores]
    assert max(abs(a - b) for (_, a), (_, b) in zip(scores[0], spark_scores)) < 1e-9
    assert len({p for _, p in scores[0]}) > 3


def test_one_forest_serves_all_its_smaller_settings(spark, small, monkeypatch):
    fits, forest = [], sentiment.weighted_forest
    monkeypatch.setattr(sentiment, "weighted_forest", lambda *args: fits.append(args[:2]) or forest(*args))
    grid = sentiment.sentiment_grid_search(spark, small, folds=2, trees=(2, 4), depths=(2, 3), max_dfs=(0.9, 1.0)).collect()
    assert fits[:-1] == [(4, 3)] * 2  # no term is in 90 % of the texts, so both bounds give the same features
    assert len(grid) == 8 and len({(r.num_trees, r.max_depth, r.mean_accuracy) for r in grid}) == 4


def test_cut_back_forest_equals_one_fitted_to_that_depth(spark, small, tmp_path):
    rows = sentiment.grid_corpus(spark, small)
    features = Pipeline(stages=tfidf_stages("tokens", 1.0)).fit(rows)
    for depth in (2, 5):
        sentiment.fitted_text_forest(features, rows, 6, depth, str(tmp_path / str(depth)))
    low, high = (load_text_forest(spark, str(tmp_path / str(depth))) for depth in (2, 5))
    scores = [score_in_blocks(rows, model).toPandas().sort_values("id")["p_positive"] for model in (low, cut_back(high, 2), high)]
    assert abs(scores[0].values - scores[1].values).max() < 1e-12 < abs(scores[0].values - scores[2].values).max()
    own = PipelineModel.load(str(tmp_path / "2")).transform(rows)
    found = accuracies(rows, high, (3, 6), (2, 5))
    assert len(found) == 4 and abs(found[6, 2] - accuracy(own, "prediction")) < 1e-12


def test_models_on_held_out_texts(spark, medium):
    rows = {r.model: r for r in sentiment.sentiment_model_holdout(spark, medium).collect()}
    corpus = read_table(spark, medium, "tweet_corpus").count()
    assert set(rows) == {"logistic", "forest"}
    for r in rows.values():
        assert r.true_positive + r.false_positive + r.true_negative + r.false_negative == r.tested
        assert abs(r.accuracy - (r.true_positive + r.true_negative) / r.tested) < 1e-9
        assert 0.15 * corpus < r.tested < 0.25 * corpus and 0.5 < r.area_under_roc < 1
    a, b = rows["logistic"], rows["forest"]
    assert a.tested == b.tested and a.true_positive + a.false_negative == b.true_positive + b.false_negative
    assert a.accuracy >= 0.56


def test_histogram_counts_every_row(spark, small):
    hist = sentiment.score_histogram(spark, small, bins=10).orderBy("bin").collect()
    assert [r.bin for r in hist] == list(range(1, 11))
    assert sum(r.rows for r in hist) == read_table(spark, small, "tweet_corpus").count()
    assert hist[0].lower == 0.0 and hist[-1].upper == 1.0


def test_tweet_time_parsing(spark):
    df = spark.createDataFrame([("Tue Apr 01 00:40:55 PDT 2025",), ("garbage",), ("Tue Apr 01 00:40:55 XYZ 2025",)], "r string")
    got = [r.t for r in df.select(F.unix_seconds(sentiment.parse_tweet_time("r")).alias("t")).collect()]
    assert got[0] == 1743493255 and got[1] is None and got[2] is None


def test_feed_sample_batches(spark, medium):
    out = sentiment.tweet_feed_sample(spark, medium, fraction=0.05, seed=9, batches=2)
    corpus = {r.tweet for r in read_table(spark, medium, "tweet_corpus").select("tweet").collect()}
    rows = out.collect()
    assert {r.batch for r in rows} <= {0, 1}
    assert all(r.tweet in corpus for r in rows)
    again = sentiment.tweet_feed_sample(spark, medium, fraction=0.05, seed=9, batches=2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_held_out_accuracy_beats_the_majority_class(spark, medium):
    from riverbed.operators.sentiment import forest_pipeline, labels_by_frequency, logistic_pipeline
    data = sentiment.training_frame(spark, medium)
    train, test = data.randomSplit([0.8, 0.2], seed=3)
    share = test.select(F.avg("label")).first()[0]
    majority = max(share, 1 - share)
    lr = sentiment.logistic_scores(logistic_pipeline().fit(train), test)
    rf = sentiment.forest_scores(forest_pipeline(labels_by_frequency(train), seed=7).fit(train), test)
    assert accuracy(lr, "prediction") > majority + 0.05
    assert accuracy(rf, "predicted_label") > majority + 0.03


def test_folds_are_stratified(spark, small):
    data = sentiment.training_frame(spark, small).select("id", "label", "tweet")
    folded = sentiment.stratified_folds(data, "label", 3)
    assert folded.count() == data.count()
    counts = {}
    for r in folded.groupBy("label", "fold").count().collect():
        counts.setdefault(r.label, []).append(r["count"])
    for per_fold in counts.values():
        assert len(per_fold) == 3 and max(per_fold) - min(per_fold) <= 1


def test_forest_rows_are_dealt_evenly_and_alike(spark):
    rows = spark.range(0, 3000, numPartitions=2).selectExpr("id", "'same text' AS tweet")
    assert dealt_for_forest(rows, 3000) is rows
    first, second = (dealt_for_forest(rows, 500).withColumn("part", F.spark_partition_id()).collect() for _ in range(2))
    assert first == second and sorted(r.id for r in first) == list(range(3000))
    sizes = [sum(r.part == p for r in first) for p in range(6)]
    assert sum(sizes) == 3000 and max(sizes) < 700
