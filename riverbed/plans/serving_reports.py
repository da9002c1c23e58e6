"""Operations jobs of the serving flow: a daily report by route and the replay of failed messages."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.serving import input_ranges, replay_failures, route_input
from riverbed.plans.edits import utc_date_of_millis
from riverbed.sources.files import read_table
from riverbed.workspace import fresh_dir

SENT = ("partition int, offset bigint, replay_version string, target_topic string, value string, model_id string, "
        "run int, topic string")


def serving_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and failures per UTC day and route, with zeros where a route went silent.

    Days run from the first to the last message. Routes are 'default' and all that any valid
    input config names. ``failed_share`` is null without messages.
    """
    control = read_table(spark, folder, "serving_control")
    routed = route_input(read_table(spark, folder, "serving_messages"), control)
    counts = routed.groupBy(utc_date_of_millis(F.unix_millis("timestamp")).alias("day"), "route").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("failed").alias("failed"))
    named = (input_ranges(control).select(F.explode("routes.message_type").alias("route")).filter("route IS NOT NULL")
             .agg(F.array_distinct(F.concat(F.array(F.lit("default")), F.collect_set("route"))).alias("routes")))
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
    # A silent day adds an empty count to each route.
    silent = (span.select(F.explode(F.sequence("first", "last")).alias("day"), named.scalar().alias("routes"))
              .select("day", F.explode("routes").alias("route"), F.lit(0).alias("messages"), F.lit(0).alias("failed")))
    total = counts.unionByName(silent).groupBy("day", "route").agg(F.sum("messages").alias("messages"), F.sum("failed").alias("failed"))
    share = F.round(F.col("failed").cast("decimal(18,0)") / F.when(F.col("messages") > 0, F.col("messages")).cast("decimal(18,0)"), 4)
    return total.select("day", "route", "messages", "failed", share.cast("decimal(5,4)").alias("failed_share"))


def serving_error_replay(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Send failed messages on with another input config that can deliver them.

    Recovered messages are written to ``<out>/sent/run=<n>/topic=<target topic>``. A run counts
    once it is listed under ``<out>/finished``; one that was broken off is replaced by the next.
    Started again with the same ``out``, the job sends only what no finished run has sent, such
    as messages that a new config can deliver. Returns every message that failed, with what was
    sent for it; the rest stays in the error topic with nulls.
    """
    out = out or fresh_dir(spark, "serving-replay")
    try:
        run = spark.read.schema("run int").parquet(f"{out}/finished").agg(F.coalesce(F.max("run") + 1, F.lit(0))).first()[0]
    except AnalysisException:
        run = 0
    failures = replay_failures(read_table(spark, folder, "serving_messages"), read_table(spark, folder, "serving_control"))
    recovered = failures.filter("replay_version IS NOT NULL").drop("failed_version")
    if run:
        sent = spark.read.schema(SENT).parquet(f"{out}/sent").filter(F.col("run") < run)
        recovered = recovered.join(sent, ["partition", "offset"], "left_anti")
    (recovered.withColumn("topic", F.col("target_topic")).write.mode("overwrite").partitionBy("topic")
     .parquet(f"{out}/sent/run={run}"))
    spark.range(1).select(F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{out}/finished")
    sent = spark.read.schema(SENT).parquet(f"{out}/sent").filter(F.col("run") <= run).drop("run", "topic")
    return failures.select("partition", "offset", "failed_version").join(sent, ["partition", "offset"], "left")
