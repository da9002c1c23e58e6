"""Wiki edit stream jobs: derived streams, an index-like landed table, windows and reports.

The derived streams are stateless filters; the windowed count keeps state only for
windows the watermark has not closed; landing uses Spark's exactly-once file sink
with a checkpoint, so a restarted job neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.relational import top_k, top_k_per_group
from riverbed.sources.files import read_table
from riverbed.streaming.runner import MAX_BATCHES, append_to_parquet, foreach_batch, table_stream
from riverbed.workspace import fresh_dir

ENGLISH_CHANNEL = "#en.wikipedia"

#: Longest channel name kept in the exact-match keyword column.
KEYWORD_MAX_CHARS = 256

LANG_COLUMNS = ["createdat", "channel", "username", "wikipage", "diffurl"]


def non_bot(edits: DataFrame) -> DataFrame:
    """Edits not made by bots; a null ``isbot`` drops the row."""
    return edits.filter(F.col("isbot") != F.lit(True))


def non_english_non_bot(edits: DataFrame) -> DataFrame:
    """Non-bot edits outside the English channel (exact text), five columns."""
    return edits.filter((F.col("channel") != F.lit(ENGLISH_CHANNEL)) & (F.col("isbot") != F.lit(True))).select(*LANG_COLUMNS)


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def index_rows(lang_edits: DataFrame) -> DataFrame:
    """Typed rows of the edit index: event timestamp, its UTC date and a keyword copy of the
    channel that is null above 256 characters."""
    return lang_edits.select(
        F.timestamp_millis("createdat").alias("created_at"),
        utc_date_of_millis(F.col("createdat")).alias("created_date"),
        "channel",
        F.when(F.length("channel") <= KEYWORD_MAX_CHARS, F.col("channel")).alias("channel_keyword"),
        "username", "wikipage", "diffurl",
    )


def _edits_stream(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "wiki_edits", max_batches=MAX_BATCHES)


def edit_nonbot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Non-bot edits written by a streaming query to their own table, read back."""
    out = fresh_dir(spark, "edits-nonbot")
    append_to_parquet(non_bot(_edits_stream(spark, folder)), out)
    return spark.read.parquet(out)


def edit_lang_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Non-English non-bot edits written by a streaming query to their own table, read back."""
    out = fresh_dir(spark, "edits-lang")
    append_to_parquet(non_english_non_bot(_edits_stream(spark, folder)), out)
    return spark.read.parquet(out).select(*LANG_COLUMNS)


def land_edit_index(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append the index rows of a lang-edit stream to a date-partitioned table, exactly once."""
    append_to_parquet(index_rows(stream), table_path, checkpoint, partition_by=["created_date"])


def edit_index_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The non-English non-bot stream landed in a table partitioned by UTC date."""
    out = fresh_dir(spark, "edit-index")
    land_edit_index(non_english_non_bot(_edits_stream(spark, folder)), out, fresh_dir(spark, "ckpt"))
    return spark.read.parquet(out).select("created_at", "created_date", "channel", "channel_keyword",
                                          "username", "wikipage", "diffurl")


def top_channels(index: DataFrame, lo_ms: int | None = None, hi_ms: int | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most frequent channel keywords with lo <= created_at <= hi (epoch ms, inclusive)."""
    ms = F.unix_millis("created_at")
    rows = index.filter(F.col("channel_keyword").isNotNull())
    if lo_ms is not None:
        rows = rows.filter(ms >= lo_ms)
    if hi_ms is not None:
        rows = rows.filter(ms <= hi_ms)
    counts = rows.groupBy(F.col("channel_keyword").alias("channel")).agg(F.count(F.lit(1)).alias("edits"))
    best = top_k(counts, [F.desc("edits"), F.asc("channel")], k)
    return best.select(F.col("rank").cast("int"), "channel", "edits")


def top_channels_in_range(spark: SparkSession, folder: str, lo_ms: int | None = None,
                          hi_ms: int | None = None) -> DataFrame:
    """Top ten channels of the index rows over the whole span (or [lo, hi])."""
    index = index_rows(non_english_non_bot(read_table(spark, folder, "wiki_edits")))
    return top_channels(index, lo_ms, hi_ms)


def windowed_channel_counts(stream: DataFrame, size: str = "1 minute", delay: str = "10 minutes") -> DataFrame:
    """Edits per channel in tumbling event-time windows, closed by a watermark (append mode)."""
    timed = stream.select(F.timestamp_millis("createdat").alias("event_time"), "channel")
    counts = (timed.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", size), "channel").agg(F.count(F.lit(1)).alias("edits")))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "channel", "edits")


def edit_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Closed one-minute windows per channel, written once each in append mode.

    All files that wait are one micro-batch: their order says nothing about the time of
    their edits, so none may move the watermark past the others.
    """
    out = fresh_dir(spark, "edit-windows")
    append_to_parquet(windowed_channel_counts(table_stream(spark, folder, "wiki_edits")), out)
    return spark.read.parquet(out)


#: The live report covers so many slides of so many minutes, and is renewed with each.
SLIDE_MINUTES = 5
SLIDES = 3


def live_top_channels(stream: DataFrame, out: str, k: int = 10) -> DataFrame:
    """Keep the ``k`` most frequent channels of every overlapping window of index rows current.

    A micro-batch adds its counts per slide and channel under ``<out>/counts`` and then ranks
    again only the windows that it touched, under ``<out>/ranks``; the newest ranking of a
    window is the valid one. So an edit corrects the windows already reported, however late
    it comes. Started again with the same ``out``, the stream continues after the last
    finished batch. Returns ``window_start, window_end, rank, channel, edits``.
    """
    spark = stream.sparkSession
    slide = F.expr(f"interval {SLIDE_MINUTES} minutes")
    back = F.explode(F.sequence(F.lit(0), F.lit(SLIDES - 1)))

    def in_windows(slides: DataFrame) -> DataFrame:
        return slides.withColumn("back", back).withColumn("window_start", F.col("slide_start") - F.col("back") * slide)

    def run(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.filter(F.col("channel_keyword").isNotNull())
                  .groupBy(F.window("created_at", f"{SLIDE_MINUTES} minutes")["start"].alias("slide_start"),
                           F.col("channel_keyword").alias("channel")).agg(F.count(F.lit(1)).alias("edits")))
        counts.write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")
        every = spark.read.parquet(f"{out}/counts").filter(F.col("batch") <= batch_id)
        touched = in_windows(every.filter(F.col("batch") == batch_id)).select("window_start").distinct()
        first, last = touched.agg(F.min("window_start"), F.max("window_start") + (SLIDES - 1) * slide).first()
        # The bounds let Spark skip files of other times.
        near = every.filter(F.col("slide_start").between(first, last)) if first else every.limit(0)
        totals = (in_windows(near).join(touched, "window_start", "left_semi")
                  .groupBy("window_start", "channel").agg(F.sum("edits").alias("edits")))
        best = top_k_per_group(totals, ["window_start"], [F.desc("edits"), F.asc("channel")], k, "rank")
        best.write.mode("overwrite").parquet(f"{out}/ranks/batch={batch_id}")

    foreach_batch(stream, run, checkpoint=f"{out}/checkpoint")
    ranks = spark.read.parquet(f"{out}/ranks")
    newest = ranks.groupBy("window_start").agg(F.max("batch").alias("batch"))
    return ranks.join(newest, ["window_start", "batch"]).select(
        "window_start", (F.col("window_start") + SLIDES * slide).alias("window_end"), F.col("rank").cast("int"), "channel", "edits")


def edit_top_channels_live(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Top ten national-language channels of the last 15 minutes, renewed every 5 minutes."""
    stream = index_rows(non_english_non_bot(_edits_stream(spark, folder)))
    return live_top_channels(stream, out or fresh_dir(spark, "edit-top-live"))


#: A longer pause between two edits of a user starts a new session.
SESSION_PAUSE_MS = 30 * 60_000


def user_sessions(edits: DataFrame, pause_ms: int = SESSION_PAUSE_MS) -> DataFrame:
    """Working sessions of each user; edits that share a ``diffurl`` count once.

    Edits of one clock interval as long as the pause always share a session, so they are
    summed first. The window over a user then has a row for each interval, however many
    edits the user made.
    """
    bytes_changed = F.coalesce("bytechange", F.lit(0)).cast("long")
    edits = edits.select("username", "createdat", "channel", "wikipage", "diffurl", bytes_changed.alias("bytes")).dropDuplicates(["diffurl"])
    slots = (edits.groupBy("username", F.floor(F.col("createdat") / pause_ms).alias("slot"), "channel", "wikipage")
             .agg(F.min("createdat").alias("first"), F.max("createdat").alias("last"), F.count(F.lit(1)).alias("edits"), F.sum("bytes").alias("bytes")))
    history = Window.partitionBy("username").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(history) > pause_ms, F.lit(True))
    begins = (slots.groupBy("username", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("opened", F.when(opens, F.col("first")))
              .select("username", "slot", F.last("opened", ignorenulls=True).over(history).alias("session")))
    pages = slots.join(begins, ["username", "slot"]).groupBy("username", "session", "channel", "wikipage").agg(
        F.max("last").alias("last"), F.sum("edits").alias("edits"), F.sum("bytes").alias("bytes"))
    return pages.groupBy("username", "session").agg(
        F.max("last").alias("last"), F.sum("edits").alias("edits"), F.count(F.lit(1)).alias("pages"), F.sum("bytes").alias("bytes")).select(
        "username", F.timestamp_millis("session").alias("session_start"), F.timestamp_millis("last").alias("session_end"), "edits", "pages", "bytes")


def edit_user_sessions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sessions of human editors on the edit stream, late edits included.

    The stream lands its edits under ``<out>/edits``, each once; sessions are formed from all
    that has landed, so a late edit can extend a session or join two. Started again with the
    same ``out``, the stream continues after the last file it read.
    """
    out = out or fresh_dir(spark, "edit-sessions")
    stream = non_bot(_edits_stream(spark, folder)).select("username", "createdat", "channel", "wikipage", "diffurl", "bytechange")
    append_to_parquet(stream, f"{out}/edits", f"{out}/checkpoint")
    return user_sessions(spark.read.parquet(f"{out}/edits"))


def latest_edit_per_page(spark: SparkSession, folder: str) -> DataFrame:
    """Newest edit per page (ties by rowtime, then diffurl) and the page's edit count, in
    one aggregation with map-side combining."""
    edits = read_table(spark, folder, "wiki_edits")
    best = F.max(F.struct("createdat", "rowtime", "diffurl", "channel", "username", "bytechange"))
    agg = edits.groupBy("wikipage").agg(best.alias("b"), F.count(F.lit(1)).alias("edits"))
    return agg.select("wikipage", "b.createdat", "b.channel", "b.username", "b.diffurl", "b.bytechange", "edits")


# DuckDB statements of the same results, used by the tests as independent oracles.

EDIT_NONBOT_STREAM_SQL = "select * from wiki_edits where isbot <> true"

EDIT_LANG_STREAM_SQL = """
select createdat, channel, username, wikipage, diffurl from wiki_edits
where channel <> '#en.wikipedia' and isbot <> true
"""

EDIT_INDEX_SINK_SQL = """
select make_timestamptz(createdat * 1000) as created_at, (make_timestamptz(createdat * 1000) at time zone 'UTC')::date as created_date,
       channel, case when length(channel) <= 256 then channel end as channel_keyword, username, wikipage, diffurl
from wiki_edits where channel <> '#en.wikipedia' and isbot <> true
"""

TOP_CHANNELS_IN_RANGE_SQL = """
with c as (select channel, count(*) as edits from wiki_edits
           where channel <> '#en.wikipedia' and isbot <> true and length(channel) <= 256 group by channel)
select (row_number() over (order by edits desc, channel))::int as rank, channel, edits
from c order by edits desc, channel limit 10
"""

LATEST_EDIT_PER_PAGE_SQL = """
select wikipage, createdat, channel, username, diffurl, bytechange, edits from (
  select *, row_number() over (partition by wikipage order by createdat desc, rowtime desc, diffurl desc) as rn,
         count(*) over (partition by wikipage) as edits
  from wiki_edits)
where rn = 1
"""

EDIT_USER_SESSIONS_SQL = """
with e as (select distinct on (diffurl) * from wiki_edits where isbot <> true),
g as (select *, coalesce(createdat - lag(createdat) over (partition by username order by createdat) > 1800000, true)::int as opens from e),
s as (select *, sum(opens) over (partition by username order by createdat) as session from g)
select username, make_timestamptz(min(createdat) * 1000) as session_start, make_timestamptz(max(createdat) * 1000) as session_end,
       count(*) as edits, count(distinct {'c': channel, 'p': wikipage}) as pages, sum(coalesce(bytechange, 0))::bigint as bytes
from s group by username, session
"""

EDIT_WINDOW_COUNTS_SQL = """
with t as (select make_timestamptz(createdat * 1000) as ts, channel from wiki_edits),
w as (select time_bucket(interval 1 minute, ts) as window_start, channel from t)
select window_start, window_start + interval 1 minute as window_end, channel, count(*) as edits
from w where window_start + interval 1 minute <= (select max(ts) from t) - interval 10 minute
group by window_start, channel
"""

EDIT_TOP_CHANNELS_LIVE_SQL = """
with e as (select make_timestamptz(createdat * 1000) as ts, channel from wiki_edits
           where channel <> '#en.wikipedia' and isbot <> true and length(channel) <= 256),
w as (select time_bucket(interval 5 minute, ts) - to_minutes(5 * back) as window_start, channel
      from e, (values (0), (1), (2)) s(back)),
c as (select window_start, channel, count(*) as edits from w group by all),
r as (select *, row_number() over (partition by window_start order by edits desc, channel) as rank from c)
select window_start, window_start + interval 15 minute as window_end, rank::int as rank, channel, edits from r where rank <= 10
"""


def lang_stream_job(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                    schema=None) -> None:
    """Run the non-English non-bot derived stream from Parquet files in ``source_dir`` into
    ``sink_dir`` until the available input is consumed. Restarting on the same checkpoint
    continues after the files already processed; the file sink commits each batch once."""
    if schema is None:
        schema = spark.read.parquet(source_dir).schema
    stream = spark.readStream.schema(schema).parquet(source_dir)
    append_to_parquet(non_english_non_bot(stream), sink_dir, checkpoint)
