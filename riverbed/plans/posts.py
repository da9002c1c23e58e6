"""Sentiment mart reports: the country, location and user with the highest summed
post sentiment, and loading the mart's CSV exports into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators.relational import top_k
from riverbed.sources.files import csv_strict_load


def top_country_by_score(posts: DataFrame, locations: DataFrame, countries: DataFrame) -> DataFrame:
    """Country name with the highest summed sentiment (namesakes merge, ties by name).

    Posts are summed per location first, so only one row per location meets the
    dimensions; posts without a location drop out.
    """
    per_loc = posts.filter(F.col("location_id").isNotNull()).groupBy("location_id").agg(F.sum("sentiment").alias("s"))
    loc = locations.select(F.col("id").alias("location_id"), "country_id")
    cty = countries.select(F.col("id").alias("country_id"), F.col("name").alias("country"))
    sums = per_loc.join(loc, "location_id").join(cty, "country_id").groupBy("country").agg(
        F.sum("s").cast("bigint").alias("total_sentiment"))
    return top_k(sums, [F.desc("total_sentiment"), F.asc("country")], 1).select("country", "total_sentiment")


def top_location_by_score(posts: DataFrame, locations: DataFrame) -> DataFrame:
    """Location name with the highest summed sentiment (locations sharing a name merge)."""
    per_loc = posts.filter(F.col("location_id").isNotNull()).groupBy("location_id").agg(F.sum("sentiment").alias("s"))
    loc = locations.select(F.col("id").alias("location_id"), F.col("name").alias("location"))
    sums = per_loc.join(loc, "location_id").groupBy("location").agg(F.sum("s").cast("bigint").alias("total_sentiment"))
    return top_k(sums, [F.desc("total_sentiment"), F.asc("location")], 1).select("location", "total_sentiment")


def top_user_posts(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Every post of the user name with the highest summed sentiment (namesakes merge).

    Sums per user id, then per name; the one winning name selects its user ids, which
    filter the posts through a semi join.
    """
    per_user = posts.groupBy("user_id").agg(F.sum("sentiment").alias("s"))
    named = per_user.join(users.select(F.col("id").alias("user_id"), "name"), "user_id")
    best = top_k(named.groupBy("name").agg(F.sum("s").alias("t")), [F.desc("t"), F.asc("name")], 1).select("name")
    ids = users.join(best, "name", "left_semi").select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    return posts.join(ids, "user_id").select(
        "id", "user_name", "sentiment", "text")


MART_SCHEMAS = {
    "countries": T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
    "locations": T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                               T.StructField("country_id", T.LongType())]),
    "users": T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
    "posts": T.StructType([T.StructField("id", T.LongType()), T.StructField("sentiment", T.LongType()),
                           T.StructField("user_id", T.LongType()), T.StructField("location_id", T.LongType()),
                           T.StructField("text", T.StringType())]),
}


def load_mart(spark: SparkSession, csv_dirs: dict[str, str], out_root: str) -> dict[str, DataFrame]:
    """Load each CSV export into a typed Parquet table; any malformed row aborts the load
    (FAILFAST) before anything of that table is written."""
    tables = {}
    for name, path in csv_dirs.items():
        df = csv_strict_load(spark, path, MART_SCHEMAS[name])
        df.write.mode("errorifexists").parquet(f"{out_root}/{name}")
        tables[name] = spark.read.parquet(f"{out_root}/{name}")
    return tables
