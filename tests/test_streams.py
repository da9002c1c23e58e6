"""Streams: derived streams equal their batch form, restarts neither lose nor repeat
rows, watermark windows stay within the late-row bounds."""

from pyspark.sql import functions as F

from riverbed.plans import edits
from riverbed.plans.text import stream_word_count
from riverbed.sources.files import read_table
from riverbed.streaming.runner import foreach_batch, table_stream


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lang_stream_restart_equals_batch(spark, odd, tmp_path):
    src_table = read_table(spark, odd, "wiki_edits")
    rows = src_table.orderBy("rowtime").collect()
    src, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    thirds = [rows[: len(rows) // 3], rows[len(rows) // 3: 2 * len(rows) // 3], rows[2 * len(rows) // 3:]]
    for chunk in thirds:
        spark.createDataFrame(chunk, src_table.schema).write.mode("append").parquet(src)
        edits.lang_stream_job(spark, src, sink, ckpt, schema=src_table.schema)
    edits.lang_stream_job(spark, src, sink, ckpt, schema=src_table.schema)   # rerun with nothing new
    got = spark.read.parquet(sink).select(*edits.LANG_COLUMNS)
    assert multiset(got) == multiset(edits.non_english_non_bot(src_table))


def test_window_counts_within_late_row_bounds(spark, odd, tmp_path):
    src_table = read_table(spark, odd, "wiki_edits")
    rows = src_table.orderBy("rowtime").collect()
    src = str(tmp_path / "src")
    for i in range(0, len(rows), max(1, len(rows) // 4)):
        spark.createDataFrame(rows[i:i + max(1, len(rows) // 4)], src_table.schema).write.mode("append").parquet(src)
    stream = spark.readStream.schema(src_table.schema).option("maxFilesPerTrigger", 1).parquet(src)
    out = str(tmp_path / "out")
    from riverbed.streaming.runner import append_to_parquet
    append_to_parquet(edits.windowed_channel_counts(stream), out, str(tmp_path / "ckpt"))
    got = {(r.window_start, r.channel): r.edits for r in spark.read.parquet(out).collect()}
    ev = src_table.select(F.timestamp_millis("createdat").alias("t"), "channel")
    upper = {(r.window.start, r.channel): r["count"] for r in ev.groupBy(F.window("t", "1 minute"), "channel").count().collect()}
    max_t = ev.agg(F.max("t")).first()[0]
    assert len(got) == len(set(got))
    for key, n in got.items():
        assert 1 <= n <= upper[key]
    import datetime as dt
    closed = {k for k in upper if k[0] + dt.timedelta(minutes=1) <= max_t - dt.timedelta(minutes=10)}
    assert set(got) <= closed


def test_late_rows_join_open_windows_and_are_dropped_after_emission(spark, tmp_path):
    # Made-up edits in three files, read one file per micro-batch.
    import datetime as dt
    from riverbed.streaming.runner import append_to_parquet
    schema = "createdat long, channel string"
    base = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
    minute = 60_000
    src = str(tmp_path / "src")
    files = [
        [(base + i * minute, "#de") for i in range(30)],                         # watermark -> minute 19
        [(base + 1_000, "#de"), (base + 31 * minute, "#de"), (base + 45 * minute, "#fr")],
        [(base + 2_000, "#de")],                                                 # window 0 already emitted
    ]
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    out = str(tmp_path / "out")
    append_to_parquet(edits.windowed_channel_counts(stream), out, str(tmp_path / "ckpt"))
    got = {(int(r.window_start.timestamp() * 1000), r.channel): r.edits for r in spark.read.parquet(out).collect()}
    assert got[(base, "#de")] == 2               # late, but its window was still open: counted
    assert sorted(got) == [(base + i * minute, "#de") for i in range(30)] + [(base + 31 * minute, "#de")]
    assert all(n == 1 for k, n in got.items() if k != (base, "#de"))   # the row after emission was dropped


def test_batches_do_not_grow_with_the_number_of_files(spark, tmp_path):
    folder, sizes = str(tmp_path), []
    spark.range(0, 90, numPartitions=9).selectExpr("concat('word ', id % 3) AS tweet").write.parquet(f"{folder}/tweet_corpus.parquet")
    foreach_batch(table_stream(spark, folder, "tweet_corpus", max_batches=4), lambda batch, _: sizes.append(batch.count()))
    assert sizes == [30, 30, 30]
    assert [tuple(r) for r in stream_word_count(spark, folder).collect()] == [("word", 90), ("0", 30), ("1", 30), ("2", 30)]
