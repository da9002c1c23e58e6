"""Sentiment model jobs: training, saving, reloading, tuning and scoring on the corpus."""

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.text import letter_tokens
from riverbed.operators.sequences import POS, number_rows
from riverbed.operators.sentiment import (binary_label, class_probability, classifier_stages,
                                          dealt_for_forest, featurizer_stages, fitted_labels, forest_pipeline, labels_by_frequency,
                                          logistic_pipeline, positive_flag, tfidf_stages, weighted_forest)
from riverbed.operators.text_forest import accuracies, load_text_forest, score_in_blocks
from riverbed.sources.files import read_table
from riverbed.streaming.runner import append_to_parquet, foreach_batch
from riverbed.workspace import fresh_dir

FOREST_SEED = 7
FOLD_SEED = 11


def training_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows with the binary label as number and as text (repeats kept)."""
    return read_table(spark, folder, "tweet_corpus").select(
        "id", "tweet", "raw_timestamp", binary_label().alias("label"),
        binary_label().cast("string").alias("label_text"))


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save with overwrite, then load the saved copy."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def train_logistic(spark: SparkSession, folder: str, model_path: str | None = None) -> tuple[PipelineModel, str]:
    """Fit the hashed-term logistic regression on the corpus and save it; returns (reloaded model, path)."""
    path = model_path or fresh_dir(spark, "model-logistic")
    model = logistic_pipeline().fit(training_frame(spark, folder))
    return save_and_reload(model, path), path


def logistic_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds p_positive (probability of label 1; numeric labels index classes by value)."""
    return model.transform(df).withColumn("p_positive", F.element_at(vector_to_array("probability"), 2))


def sentiment_train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus row scored by the saved-and-reloaded logistic model."""
    model, _ = train_logistic(spark, folder)
    scored = logistic_scores(model, training_frame(spark, folder))
    return scored.select("id", "label", "prediction", "p_positive")


def train_forest(spark: SparkSession, folder: str, model_path: str | None = None) -> tuple[PipelineModel, str]:
    """Fit the random-forest pipeline on the corpus and save it; returns (reloaded model, path).

    Each stage reads the texts again to be fitted, so they are read and dealt once and kept on disk.
    """
    path = model_path or fresh_dir(spark, "model-forest")
    train = dealt_for_forest(training_frame(spark, folder)).select("tweet", "label_text").persist(StorageLevel.DISK_ONLY)
    try:
        model = forest_pipeline(labels_by_frequency(train), seed=FOREST_SEED).fit(train)
    finally:
        train.unpersist()
    return save_and_reload(model, path), path


def forest_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds p_positive from the fitted label order and predicted_label (1 iff p_positive > 0.5)."""
    p = class_probability("probability", fitted_labels(model))
    return model.transform(df).withColumn("p_positive", p).withColumn("predicted_label", positive_flag(F.col("p_positive")))


def sentiment_train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus row scored by the saved random-forest pipeline, labels in source terms."""
    model, _ = train_forest(spark, folder)
    return forest_scores(model, training_frame(spark, folder)).select("id", "label", "predicted_label", "p_positive")


def sentiment_split_model(spark: SparkSession, folder: str) -> DataFrame:
    """Featurizer and classifier fitted and saved apart, chained, and compared row by row
    with the single pipeline fitted on the same data.

    The single pipeline's probability is computed first and carried along as a column,
    so the chained halves score the very same rows without any join.
    """
    rows = training_frame(spark, folder)
    train = dealt_for_forest(rows)
    feat = save_and_reload(Pipeline(stages=featurizer_stages()).fit(train), fresh_dir(spark, "model-featurizer"))
    labels = fitted_labels(feat)
    clf = save_and_reload(Pipeline(stages=classifier_stages(labels, seed=FOREST_SEED)).fit(feat.transform(train)),
                          fresh_dir(spark, "model-classifier"))
    single = forest_pipeline(labels_by_frequency(train), seed=FOREST_SEED).fit(train)
    base = forest_scores(single, rows).select("id", "tweet", "label", "label_text",
                                               F.col("p_positive").alias("p_single"))
    chained = clf.transform(feat.transform(base)).withColumn(
        "p_positive", class_probability("probability", fitted_labels(feat)))
    pred = positive_flag(F.col("p_positive"))
    agrees = (pred == positive_flag(F.col("p_single"))) & (F.col("p_positive") == F.col("p_single"))
    return chained.select("id", pred.alias("predicted_label"), "p_positive", agrees.alias("agrees"))


#: Settings of the grid search, in tie-break order (fewest trees, smaller depth, smaller max_df).
GRID_TREES = (40, 60, 100)
GRID_DEPTHS = (5, 8)
GRID_MAX_DF = (0.5, 0.75, 1.0)

def stratified_folds(df: DataFrame, label: str, folds: int, seed: int = FOLD_SEED) -> DataFrame:
    """Add ``fold``: each label's rows, in a seeded random order, dealt round-robin into
    ``folds`` folds, so every fold holds the same share of every label (within one row).

    Positions inside a label come from range-partitioned numbering, so a label holding
    most of the corpus is still spread over many tasks.
    """
    keyed = df.withColumn("__rand", F.xxhash64(*df.columns, F.lit(seed)))
    numbered = number_rows(keyed, label, ["__rand"])
    return numbered.select(*df.columns, (F.col(POS) % folds).cast("int").alias("fold"))


def fitted_text_forest(features: PipelineModel, rows: DataFrame, trees: int, depth: int, path: str) -> None:
    """Fit a forest to ``rows`` under fitted ``features`` and save both as one pipeline at ``path``."""
    dealt = dealt_for_forest(rows.select("label", "tokens"))
    forest = weighted_forest(trees, depth, FOREST_SEED).fit(features.transform(dealt).select("label", "features"))
    PipelineModel([*features.stages, forest]).write().overwrite().save(path)


def grid_accuracies(data: DataFrame, settings: list[tuple[int, int, float]], folds: int) -> list[float]:
    """Mean accuracy over the folds for every (trees, depth, max_df) setting of a TF-IDF random forest.

    ``data`` has ``label, tokens, fold``. Trees of a forest don't depend on each other, nor a
    tree's upper levels on the lower ones. So for each fold and ``max_df`` one forest of the
    most trees and the largest depth is fitted, and the others are its first trees, cut back.
    A larger ``max_df`` that keeps no further term gives the same features, so the same forests.
    """
    spark = data.sparkSession
    trees, depths, max_dfs = (tuple(sorted(set(values))) for values in zip(*settings))
    total = dict.fromkeys(settings, 0.0)
    for fold in range(folds):
        train, test = data.filter(F.col("fold") != fold), data.filter(F.col("fold") == fold)
        terms, found = None, {}
        for max_df in max_dfs:
            features = Pipeline(stages=tfidf_stages("tokens", max_df)).fit(train)
            if len(features.stages[0].vocabulary) != terms:
                terms, path = len(features.stages[0].vocabulary), fresh_dir(spark, "model-grid-fold")
                fitted_text_forest(features, train, max(trees), max(depths), path)
                found = accuracies(test, load_text_forest(spark, path), trees, depths)
            for setting in (s for s in settings if s[2] == max_df):
                total[setting] += found[setting[:2]] / folds
    return [total[s] for s in settings]


def grid_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return training_frame(spark, folder).select("id", "label", letter_tokens("tweet").alias("tokens"))


def sentiment_grid_search(spark: SparkSession, folder: str, folds: int = 3,
                          trees: tuple[int, ...] = GRID_TREES, depths: tuple[int, ...] = GRID_DEPTHS,
                          max_dfs: tuple[float, ...] = GRID_MAX_DF, model_path: str | None = None) -> DataFrame:
    """Three-fold cross-validation of TF-IDF + random forest over 18 settings.

    Folds are stratified by label (``stratified_folds``). Each setting's mean accuracy is
    reported, and the best one (ties: fewest trees, smaller depth, smaller max_df, which is
    the settings' order) is refitted on all rows and saved to ``model_path``.
    """
    data = stratified_folds(grid_corpus(spark, folder), "label", folds).select("label", "tokens", "fold").persist()
    settings = [(t, d, float(m)) for t in trees for d in depths for m in max_dfs]
    scores = grid_accuracies(data, settings, folds)
    best = max(range(len(settings)), key=lambda i: (scores[i], -i))
    num_trees, depth, max_df = settings[best]
    features = Pipeline(stages=tfidf_stages("tokens", max_df)).fit(data)
    fitted_text_forest(features, data, num_trees, depth, model_path or fresh_dir(spark, "model-grid-best"))
    data.unpersist()
    rows = [(m, t, d, scores[i], i == best) for i, (t, d, m) in enumerate(settings)]
    schema = "max_df double, num_trees int, max_depth int, mean_accuracy double, is_best boolean"
    return spark.createDataFrame(rows, schema)


#: One of so many distinct texts is held out.
HOLDOUT = 5


def sentiment_model_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Both sentiment classifiers judged on texts they were not trained on.

    A seeded hash of the text decides which are held out, so all rows of a text are on one
    side, and on the same one in every run.
    """
    held = F.pmod(F.xxhash64("tweet", F.lit(FOLD_SEED)), F.lit(HOLDOUT)) == 0
    rows = training_frame(spark, folder)
    train, test = rows.filter(~held), rows.filter(held)
    logistic = logistic_scores(logistic_pipeline().fit(train), test).withColumn("predicted", F.col("prediction").cast("int"))
    forest = forest_scores(forest_pipeline(labels_by_frequency(train), seed=FOREST_SEED).fit(dealt_for_forest(train)), test).withColumn(
        "predicted", F.col("predicted_label"))
    # Without bins every distinct score is a point of the curve.
    curve = BinaryClassificationEvaluator(rawPredictionCol="p_positive", labelCol="label", metricName="areaUnderROC", numBins=0)

    def judged(name: str, scored: DataFrame) -> DataFrame:
        scored = scored.select("label", "predicted", "p_positive").persist()
        area = curve.evaluate(scored.withColumn("label", F.col("label").cast("double")))

        def rows_with(predicted: int, label: int) -> Column:
            return F.count_if((F.col("predicted") == predicted) & (F.col("label") == label))

        return scored.agg(
            F.lit(name).alias("model"), F.count(F.lit(1)).alias("tested"), rows_with(1, 1).alias("true_positive"),
            rows_with(1, 0).alias("false_positive"), rows_with(0, 0).alias("true_negative"), rows_with(0, 1).alias("false_negative"),
            F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"), F.lit(area).alias("area_under_roc"))

    return judged("logistic", logistic).unionByName(judged("forest", forest))


def score_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram over [0, 1] of the logistic model's positive probability for
    every corpus row; 1.0 falls in the last bin and empty bins count 0."""
    scores = sentiment_train_logistic(spark, folder).select("p_positive")
    b = F.least(F.floor(F.col("p_positive") * bins) + 1, F.lit(bins)).cast("int")
    counts = scores.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin", ((F.col("bin") - 1) / F.lit(float(bins))).alias("lower"), (F.col("bin") / F.lit(float(bins))).alias("upper"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


STREAM_TWEET_SCHEMA = T.StructType([T.StructField("tweet", T.StringType()),
                                    T.StructField("raw_timestamp", T.StringType())])


def probability_columns(model: PipelineModel, df: DataFrame) -> DataFrame:
    """p_negative and p_positive (labels 0 and 1 of the numeric-label model) and the flag."""
    probs = vector_to_array("probability")
    return (model.transform(df).withColumn("p_negative", F.element_at(probs, 1))
            .withColumn("p_positive", F.element_at(probs, 2))
            .withColumn("is_positive", positive_flag(F.col("p_positive"))))


def score_tweet_stream(spark: SparkSession, source_dir: str, model_path: str, out: str,
                       checkpoint: str | None = None) -> DataFrame:
    """Score JSON-lines files of tweets as a stream (one file per trigger) with a saved
    model; each micro-batch is written under its batch id, so a retried batch is written
    once. The model is loaded once for the query."""
    model = PipelineModel.load(model_path)
    stream = (spark.readStream.schema(STREAM_TWEET_SCHEMA).option("maxFilesPerTrigger", 1).json(source_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = probability_columns(model, batch).select("tweet", "p_negative", "p_positive", "is_positive")
        scored.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    foreach_batch(stream, write, checkpoint=checkpoint or fresh_dir(spark, "ckpt"))
    return spark.read.parquet(out).select("tweet", "p_negative", "p_positive", "is_positive")


#: Fixed UTC offsets of the zone names that appear in the corpus timestamps.
ZONE_OFFSETS = {"PDT": "-07:00", "PST": "-08:00", "UTC": "+00:00", "GMT": "+00:00"}


def parse_tweet_time(raw):
    """Event time of 'EEE MMM dd HH:mm:ss zzz yyyy' text; unknown zones or bad text give null."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    parts = F.split(raw, " ")
    zones = F.create_map(*[F.lit(x) for kv in ZONE_OFFSETS.items() for x in kv])
    text = F.concat_ws(" ", F.get(parts, 1), F.get(parts, 2), F.get(parts, 3), F.get(parts, 5),
                       zones[F.get(parts, 4)])
    return F.try_to_timestamp(text, F.lit("MMM dd HH:mm:ss yyyy XXX"))


def window_counts_stream(spark: SparkSession, source_dir: str, model_path: str, out: str, checkpoint: str,
                         size: str = "10 seconds", slide: str = "10 seconds", delay: str = "1 second") -> DataFrame:
    """Scored texts per event-time window and flag, emitted once each window closes under
    the watermark (append mode, exactly-once file sink).

    All files that are new since the last call with this checkpoint are one micro-batch, so
    rows written together are never late against each other, however many files hold them.
    """
    model = PipelineModel.load(model_path)
    stream = spark.readStream.schema(STREAM_TWEET_SCHEMA).json(source_dir)
    timed = probability_columns(model, stream.withColumn("event_time", parse_tweet_time("raw_timestamp"))) \
        .filter(F.col("event_time").isNotNull())
    counts = (timed.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", size, slide), "is_positive").agg(F.count(F.lit(1)).alias("texts"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "is_positive", "texts"))
    append_to_parquet(counts, out, checkpoint)
    return spark.read.parquet(out)


def tweet_feed_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 5,
                      batches: int = 3, out: str | None = None) -> DataFrame:
    """Feed a file stream: each batch is a Bernoulli sample of the corpus (seed + batch)
    appended as JSON-lines files with the single field ``tweet``; earlier batches are
    never touched. Returns every written line with its batch number."""
    out = out or fresh_dir(spark, "tweet-feed")
    tweets = read_table(spark, folder, "tweet_corpus").select("tweet")
    for b in range(batches):
        tweets.sample(withReplacement=False, fraction=fraction, seed=seed + b).write.mode("append").json(
            f"{out}/batch={b}")
    return spark.read.schema("tweet string, batch int").json(out).select(F.col("batch").cast("int"), "tweet")


def batch_model_inference(spark: SparkSession, folder: str, batch_size: int = 10_000, model_path: str | None = None) -> DataFrame:
    """The whole corpus scored in blocks by the grid search's best model, outside Spark ML.

    ``model_path`` holds a model that ``sentiment_grid_search`` saved; without it, the search is run.
    """
    if model_path is None:
        model_path = fresh_dir(spark, "model-grid-best")
        sentiment_grid_search(spark, folder, model_path=model_path)
    return score_in_blocks(grid_corpus(spark, folder), load_text_forest(spark, model_path), batch_size=batch_size)
