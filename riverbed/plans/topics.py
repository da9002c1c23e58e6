"""Statistics of message topics: throughput and retained messages over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.sources.files import read_table

TOPIC_TABLES = ("serving_messages", "cdc_messages")


def topic_messages(spark: SparkSession, folder: str, tables=TOPIC_TABLES) -> DataFrame:
    """(topic, partition, offset, timestamp, value) of every consumed topic table."""
    frames = [read_table(spark, folder, t).select("topic", "partition", "offset", "timestamp", "value") for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def throughput(messages: DataFrame) -> DataFrame:
    """Per topic: messages, UTF-8 bytes, first and last time, and rates per second."""
    agg = messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
    )
    seconds = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)
    return agg.select("topic", "messages", "bytes", "first_ts", "last_ts",
                      F.when(seconds > 0, F.col("messages") / seconds).alias("msgs_per_sec"),
                      F.when(seconds > 0, F.col("bytes") / seconds).alias("bytes_per_sec"))


def topic_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return throughput(topic_messages(spark, folder))


def retention_rollup(messages: DataFrame) -> DataFrame:
    """Retained messages per topic and UTC hour: summed end offsets minus summed start offsets.

    End offset of a partition at hour h = 1 + its largest offset with a timestamp before
    the end of h; start offset = its smallest offset. Offsets are reduced per
    (topic, partition, hour) first; each partition then expands into the hours of its
    topic's span, and a running maximum over those hours gives the end offsets.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600).cast("bigint")
    m = messages.select("topic", "partition", "offset", hour.alias("h"))
    per_hour = m.groupBy("topic", "partition", "h").agg(F.max("offset").alias("max_off"))
    starts = m.groupBy("topic", "partition").agg(F.min("offset").alias("start_off"))
    spans = m.groupBy("topic").agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    grid = (starts.join(spans, "topic")
            .select("topic", "partition", "start_off", F.explode(F.sequence("lo", "hi")).alias("h")))
    w = Window.partitionBy("topic", "partition").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    ends = (grid.join(per_hour, ["topic", "partition", "h"], "left")
            .withColumn("end_off", F.max("max_off").over(w) + 1)
            .filter(F.col("end_off").isNotNull()))
    out = ends.groupBy("topic", "h").agg((F.sum("end_off") - F.sum("start_off")).cast("bigint").alias("retained"))
    return out.select("topic", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "retained")


def topic_retention_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return retention_rollup(topic_messages(spark, folder))


# DuckDB statements of the same results, used by the tests as independent oracles.

TOPIC_THROUGHPUT_SQL = """
with m as (select topic, "timestamp" as ts, value from serving_messages
           union all select topic, "timestamp", value from cdc_messages),
a as (select topic, count(*) as messages, sum(coalesce(octet_length(encode(value)), 0))::bigint as bytes,
             min(ts) as first_ts, max(ts) as last_ts,
             (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 as seconds from m group by topic)
select topic, messages, bytes, first_ts, last_ts,
       case when seconds > 0 then messages / seconds end as msgs_per_sec,
       case when seconds > 0 then bytes / seconds end as bytes_per_sec
from a
"""

TOPIC_RETENTION_ROLLUP_SQL = """
with m as (select topic, "partition" as p, "offset" as o, floor(epoch("timestamp") / 3600)::bigint as h from serving_messages
           union all select topic, "partition", "offset", floor(epoch("timestamp") / 3600)::bigint from cdc_messages),
spans as (select topic, min(h) as lo, max(h) as hi from m group by topic),
hours as (select topic, unnest(range(lo, hi + 1)) as h from spans),
parts as (select topic, p, min(o) as start_off from m group by topic, p),
samples as (select hours.topic, hours.h, parts.p, parts.start_off,
                   (select max(o) from m where m.topic = hours.topic and m.p = parts.p and m.h <= hours.h) + 1 as end_off
            from hours join parts on hours.topic = parts.topic)
select topic, make_timestamptz(h * 3600 * 1000000) as hour, (sum(end_off) - sum(start_off))::bigint as retained
from samples where end_off is not null group by topic, h
"""
