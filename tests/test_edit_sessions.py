"""Sessions of editors must not depend on the order of arrival or on restarts."""

from pyspark.sql import functions as F

from riverbed.plans.edits import edit_user_sessions, user_sessions

EDITS = "username string, createdat long, channel string, wikipage string, diffurl string, bytechange int, isbot boolean"
MINUTE = 60_000


def found(df):
    rows = df.select("username", F.unix_millis("session_start"), F.unix_millis("session_end"), "edits", "pages", "bytes").collect()
    return sorted(tuple(r) for r in rows)


def test_late_edit_joins_two_sessions_after_a_restart(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    early = [("ann", 0, "#a", "p", "d0", 5, False), ("ann", 30 * MINUTE, None, "p", "d1", None, False),
             ("ann", 75 * MINUTE, None, "p", "d2", -9, False), ("ann", 75 * MINUTE, None, "p", "d2", -9, False),
             ("Ann", 1, "#a", "p", "d3", 1, False), ("bot", 1, "#a", "p", "d4", 1, True), ("who", 1, "#a", "p", "d5", 1, None)]
    spark.createDataFrame(early, EDITS).repartition(3).write.parquet(f"{folder}/wiki_edits.parquet")
    other = ("Ann", 1, 1, 1, 1, 1)
    assert found(edit_user_sessions(spark, folder, out)) == [
        other, ("ann", 0, 30 * MINUTE, 2, 2, 5), ("ann", 75 * MINUTE, 75 * MINUTE, 1, 1, -9)]
    late = [("ann", 50 * MINUTE, "#a", "q", "d6", 1, False), ("ann", 105 * MINUTE + 1, "#a", "q", "d7", 1, False)]
    spark.createDataFrame(late, EDITS).coalesce(1).write.mode("append").parquet(f"{folder}/wiki_edits.parquet")
    assert found(edit_user_sessions(spark, folder, out)) == [
        other, ("ann", 0, 75 * MINUTE, 4, 3, -3), ("ann", 105 * MINUTE + 1, 105 * MINUTE + 1, 1, 1, 1)]


def test_no_edits(spark):
    assert found(user_sessions(spark.createDataFrame([], EDITS))) == []
