"""Windowed edit counts must not depend on how the table is stored or when edits arrive."""

import duckdb
from pyspark.sql import functions as F

from riverbed.plans import edits
from tests.oracle import normalize


def expected(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"create view wiki_edits as select * from read_parquet('{folder}/wiki_edits.parquet/*.parquet')")
    return sorted(tuple(normalize(x) for x in r) for r in con.execute(sql).fetchall())


def found(df):
    return sorted(tuple(normalize(x) for x in r) for r in df.collect())


def test_window_counts_with_several_files(spark, small, tmp_path):
    table = spark.read.parquet(f"{small}/wiki_edits.parquet")
    for files in (1, 4):
        folder = str(tmp_path / str(files))
        table.repartition(files, "diffurl").write.parquet(f"{folder}/wiki_edits.parquet")
        rows = found(edits.edit_window_counts(spark, folder).filter("channel IS NOT NULL"))
        assert rows == [r for r in expected(folder, edits.EDIT_WINDOW_COUNTS_SQL) if r[2] is not None]
        assert len(rows) > 50


def test_live_channels_for_any_order_of_arrival(spark, small, tmp_path):
    table = spark.read.parquet(f"{small}/wiki_edits.parquet").withColumn("createdat", F.col("createdat") % 7_200_000)
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    late = F.pmod(F.xxhash64("diffurl"), F.lit(3)) == 0
    table.filter(~late).repartition(2).write.parquet(f"{folder}/wiki_edits.parquet")
    before = found(edits.edit_top_channels_live(spark, folder, out))
    assert before == expected(folder, edits.EDIT_TOP_CHANNELS_LIVE_SQL)
    # Late edits correct windows that were already reported, after a restart.
    table.filter(late).coalesce(1).write.mode("append").parquet(f"{folder}/wiki_edits.parquet")
    after = found(edits.edit_top_channels_live(spark, folder, out))
    assert after == expected(folder, edits.EDIT_TOP_CHANNELS_LIVE_SQL)
    assert {r[0] for r in before} & {r[0] for r in after} and before != after
    assert max(r[2] for r in after) == 10
