"""Text jobs over the labelled sentiment corpus and the wine review lines.

Tokenizers, label encodings, TF-IDF and hashed term counts are column expressions or
aggregations, so they scale with the corpus and feed the training pipelines unchanged.
"""

from collections.abc import Callable

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.text import letter_tokens, space_tokens, whitespace_tokens
from riverbed.operators.best_value import with_beaten_by
from riverbed.operators.relational import bounded_broadcast
from riverbed.operators.sentiment import NUM_FEATURES, binary_label
from riverbed.sources.files import parse_json_lines, read_table
from riverbed.streaming.runner import MAX_BATCHES, complete_mode_writer, foreach_batch, table_stream
from riverbed.workspace import fresh_dir

WINE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("country", T.StringType()),
    T.StructField("points", T.IntegerType()), T.StructField("price", T.DoubleType()),
    T.StructField("title", T.StringType()), T.StructField("variety", T.StringType()),
    T.StructField("winery", T.StringType()),
])

TWEET_SCHEMA = T.StructType([
    T.StructField("target", T.IntegerType()), T.StructField("id", T.LongType()),
    T.StructField("raw_timestamp", T.StringType()), T.StructField("query_status", T.StringType()),
    T.StructField("author", T.StringType()), T.StructField("tweet", T.StringType()),
])


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweet_corpus")


def label_binarize_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per binary label and their share of the corpus."""
    counts = corpus(spark, folder).groupBy(binary_label().alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("label", "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"))


def text_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased tokens split at single whitespace characters, as the pipelines' tokenizer."""
    return corpus(spark, folder).select("id", whitespace_tokens("tweet").alias("tokens"))


def text_clean_tokens(spark: SparkSession, folder: str, min_len: int = 4) -> DataFrame:
    """Lower-case ASCII-letter words of at least ``min_len`` letters."""
    return corpus(spark, folder).select("id", letter_tokens("tweet", min_len).alias("tokens"))


def tfidf(docs: DataFrame, doc_keys: list[str], tokens_col: str, max_df: float = 1.0) -> DataFrame:
    """TF-IDF weights ``tf * (ln((1+n)/(1+df)) + 1)``, L2-normalized per document.

    Terms found in more than ``max_df`` of the documents are dropped before normalizing.
    Term frequencies and document frequencies are two aggregations; the document
    frequency table, a row for each term, joins back on the term. Where it is measured to be
    small it is broadcast, so the terms stay with their documents and are not shuffled, neither
    for the join nor for the norm. Otherwise it is a shuffle join, in which AQE splits hot terms.
    """
    n = docs.count()
    terms = docs.select(*doc_keys, F.explode(tokens_col).alias("term"))
    tf = terms.groupBy(*doc_keys, "term").agg(F.count(F.lit(1)).alias("tf"))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    if max_df < 1.0:
        df_ = df_.filter(F.col("df") / F.lit(n) <= max_df)
    df_ = df_.persist()  # measured first, then joined
    weighted = tf.join(bounded_broadcast(df_), "term").withColumn(
        "raw", F.col("tf") * (F.log((1 + F.lit(n)) / (1 + F.col("df"))) + 1))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*doc_keys)))
    return weighted.withColumn("weight", F.col("raw") / norm).drop("raw")


def tfidf_weights(spark: SparkSession, folder: str, max_df: float = 1.0) -> DataFrame:
    """TF-IDF term weights of the distinct (id, tweet) documents."""
    docs = corpus(spark, folder).select("id", "tweet").distinct().withColumn("tokens", letter_tokens("tweet"))
    out = tfidf(docs, ["id", "tweet"], "tokens", max_df)
    return out.select("id", "tweet", "term", F.col("tf").cast("bigint"), F.col("df").cast("bigint"), "weight")


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index of each source label by descending frequency (ties by the label's text), as
    StringIndexer assigns it. Counted first, so the ranking sees one row per label."""
    counts = corpus(spark, folder).groupBy("target").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.col("target").cast("string"))
    return counts.select("target", "rows", (F.row_number().over(w) - 1).cast("double").alias("index"))


def hashed_counts(docs: DataFrame, tokens_col: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Size, indices and values of the hashed term counts of a token column, row by row."""
    hashed = HashingTF(inputCol=tokens_col, outputCol="__tf", numFeatures=num_features).transform(docs)
    with_dense = hashed.withColumn("__v", vector_to_array("__tf"))
    idx = F.filter(F.sequence(F.lit(0), F.lit(num_features - 1)), lambda i: F.element_at("__v", i + 1) != 0)
    return (with_dense.withColumn("size", F.lit(num_features)).withColumn("indices", idx)
            .withColumn("values", F.transform("indices", lambda i: F.element_at("__v", i + 1)))
            .drop("__tf", "__v"))


def hashed_term_counts(spark: SparkSession, folder: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Hashed bag-of-words vectors of 1,000 buckets for each corpus row (repeats kept)."""
    docs = corpus(spark, folder).select("id", whitespace_tokens("tweet").alias("tokens"))
    return hashed_counts(docs, "tokens", num_features).select("id", "size", "indices", "values")


def corpus_stem(docs: DataFrame, tokens_col: str, stems: DataFrame | None = None,
                stem_fn: Callable[[str], str] | None = None) -> DataFrame:
    """Replace every token by its stem, keeping token order.

    Stems come from a (token, stem) table, or from ``stem_fn`` applied once per distinct
    token of the corpus (a vectorized UDF over the vocabulary, not over every token).
    Tokens are exploded with their position, joined to the stems and regrouped in order.
    """
    keyed = docs.withColumn("__doc", F.monotonically_increasing_id())
    others = [c for c in docs.columns if c != tokens_col]
    toks = keyed.select("__doc", *others, F.posexplode_outer(tokens_col).alias("__pos", "token"))
    if stems is None:
        if stem_fn is None:
            raise ValueError("give a stem table or a stem function")
        import pandas as pd

        @F.pandas_udf(T.StringType())
        def apply_stem(s: pd.Series) -> pd.Series:
            return s.map(lambda t: None if t is None else stem_fn(t))

        stems = (toks.select("token").filter(F.col("token").isNotNull()).distinct()
                 .select("token", apply_stem("token").alias("stem")))
    joined = toks.join(stems.select("token", "stem"), "token", "left")
    stemmed = F.when(F.col("token").isNotNull(), F.struct("__pos", F.coalesce("stem", "token").alias("t")))
    regrouped = joined.groupBy("__doc").agg(
        *[F.first(c).alias(c) for c in others],
        F.transform(F.array_sort(F.collect_list(stemmed)), lambda s: s["t"]).alias(tokens_col),
    )
    return regrouped.select(*docs.columns)


def suffix_stem(token: str) -> str:
    """A small suffix-stripping stemmer: plural, -ing, -ed and -ly endings."""
    for suffix in ("ingly", "edly", "ing", "ed", "ly", "es", "s"):
        if token.endswith(suffix) and len(token) - len(suffix) >= 3:
            return token[: -len(suffix)]
    return token


def corpus_stem_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean tokens of every corpus row, each replaced by its suffix stem."""
    docs = corpus(spark, folder).select("id", letter_tokens("tweet").alias("tokens"))
    return corpus_stem(docs, "tokens", stem_fn=suffix_stem).select("id", "tokens")


def wine_json_ingest(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Typed wine records from JSON lines; bad lines go to a quarantine beside the output.

    Writes ``records`` and ``quarantine`` Parquet folders and returns the records.
    """
    lines = read_table(spark, folder, "wine_lines")
    good, bad = parse_json_lines(lines, WINE_SCHEMA, keep=("line_id",))
    out = out_path or fresh_dir(spark, "wine")
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    good.write.mode("errorifexists").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def wine_best_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each reviewed wine with the number of wines of its variety that are better value for money.

    Repeated lines are one wine. Records without variety, points or price don't take part.
    """
    records = wine_json_ingest(spark, folder).dropna(subset=["variety", "points", "price"])
    wines = records.drop("line_id").distinct()
    return with_beaten_by(records, wines, "variety", "points", "price").select(
        "line_id", "variety", "title", "points", "price", "beaten_by")


def word_count_stream(stream: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Running count of space-separated tokens (complete-mode aggregate)."""
    return stream.select(F.explode(space_tokens(text_col)).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("count"))


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts over the corpus read as a stream; the final table, most frequent first."""
    out = fresh_dir(spark, "word-count")
    stream = table_stream(spark, folder, "tweet_corpus", max_batches=MAX_BATCHES).select("tweet")
    foreach_batch(word_count_stream(stream), complete_mode_writer(out), output_mode="complete")
    return spark.read.parquet(out).orderBy(F.desc("count"), F.asc("token"))


# DuckDB statements of the same results, used by the tests as independent oracles.

LABEL_BINARIZE_COUNTS_SQL = """
select (case when target = 4 then 1 else 0 end)::int as label, count(*) as rows,
       count(*) / sum(count(*)) over () as share
from tweet_corpus group by 1
"""

_JAVA_SPLIT = """
case when {s} is null then null when {s} = '' then [''] else
  list_slice(regexp_split_to_array({s}, '{p}'), 1,
    coalesce(list_max(list_transform(regexp_split_to_array({s}, '{p}'), lambda x, i: case when x <> '' then i else 0 end)), 0))
end"""

TEXT_TOKENIZE_SQL = f"""
select id, {_JAVA_SPLIT.format(s="lower(tweet)", p="[ \\t\\n\\x0B\\f\\r]")} as tokens from tweet_corpus
"""

TEXT_CLEAN_TOKENS_SQL = """
select id, list_filter(string_split_regex(lower(regexp_replace(tweet, '[^A-Za-z]', ' ', 'g')), ' +'),
                       lambda t: length(t) >= 4) as tokens
from tweet_corpus
"""

TFIDF_WEIGHTS_SQL = """
with d as (select distinct id, tweet from tweet_corpus),
n as (select count(*) as n from d),
t as (select id, tweet, unnest(list_filter(string_split_regex(lower(regexp_replace(tweet, '[^A-Za-z]', ' ', 'g')), ' +'),
                                          lambda t: length(t) >= 4)) as term from d),
tf as (select id, tweet, term, count(*) as tf from t group by all),
df as (select term, count(*) as df from tf group by term),
w as (select tf.id, tf.tweet, tf.term, tf.tf, df.df, tf.tf * (ln((1 + n.n) / (1 + df.df)) + 1) as raw
      from tf join df using (term) cross join n)
select id, tweet, term, tf::bigint as tf, df::bigint as df,
       raw / sqrt(sum(raw * raw) over (partition by id, tweet)) as weight
from w
"""

LABEL_INDEX_SQL = """
with c as (select target, count(*) as rows from tweet_corpus group by target)
select target, rows, (row_number() over (order by rows desc, target::varchar) - 1)::double as index from c
"""

STREAM_WORD_COUNT_SQL = f"""
select token, count(*) as count
from (select unnest({_JAVA_SPLIT.format(s="tweet", p=" ")}) as token from tweet_corpus)
group by token
"""

WINE_JSON_INGEST_SQL = """
with l as (select line_id, try(json(value)) as j from wine_lines),
o as (select * from l where j is not null and json_type(j) = 'OBJECT'),
typed as (select line_id, j,
  json_type(j->'id') as tid, json_type(j->'points') as tpo, json_type(j->'price') as tpr from o)
select line_id, (j->>'id')::bigint as id, j->>'country' as country, (j->>'points')::int as points,
       (j->>'price')::double as price, j->>'title' as title, j->>'variety' as variety, j->>'winery' as winery
from typed
where (tid is null or tid in ('NULL', 'BIGINT', 'UBIGINT'))
  and (tpo is null or tpo = 'NULL' or (tpo in ('BIGINT', 'UBIGINT') and try_cast(j->>'points' as int) is not null))
  and (tpr is null or tpr in ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
"""

CORPUS_STEM_SQL = """
select id, list_transform(
    list_filter(string_split_regex(lower(regexp_replace(tweet, '[^A-Za-z]', ' ', 'g')), ' +'), lambda t: length(t) >= 4),
    lambda t: case when suffix(t, 'ingly') and length(t) - 5 >= 3 then left(t, length(t) - 5) when suffix(t, 'edly') and length(t) - 4 >= 3 then left(t, length(t) - 4) when suffix(t, 'ing') and length(t) - 3 >= 3 then left(t, length(t) - 3) when suffix(t, 'ed') and length(t) - 2 >= 3 then left(t, length(t) - 2) when suffix(t, 'ly') and length(t) - 2 >= 3 then left(t, length(t) - 2) when suffix(t, 'es') and length(t) - 2 >= 3 then left(t, length(t) - 2) when suffix(t, 's') and length(t) - 1 >= 3 then left(t, length(t) - 1) else t end) as tokens
from tweet_corpus
"""

WINE_BEST_VALUE_SQL = f"""
with r as (select * from ({WINE_JSON_INGEST_SQL}) where variety is not null and points is not null and price is not null),
w as (select distinct * exclude (line_id) from r)
select line_id, variety, title, points, price,
       (select count(*) from w where w.variety = r.variety and w.points >= r.points and w.price <= r.price
                                 and (w.points > r.points or w.price < r.price)) as beaten_by
from r
"""
