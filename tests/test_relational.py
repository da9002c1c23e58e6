"""Relational building blocks and the flagship district profile on made-up rows."""

from pyspark.sql import functions as F

from riverbed.operators.incidents import crime_types, district_profile
from riverbed.operators.relational import (bounded_broadcast, latest_per_key, lower_median, null_safe_join,
                                           top_k, top_k_per_group)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_takes_greatest_order_with_ties_to_payload(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (1, 7, "c"), (2, None, "x"), (2, 1, "y"), (None, 3, "n")],
                               "k int, o int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("o")], ["v"]).collect()}
    assert got == {1: "c", 2: "y", None: "n"}


def test_top_k_per_group_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("d", "s1", 3), ("d", "s2", 3), ("d", "s3", 1), ("d", "s4", 3), (None, "z", 1)],
                               "g string, s string, n int")
    got = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("s")], 3).orderBy("g", "position").collect()
    assert [(r.g, r.s, r.position) for r in got] == [(None, "z", 1), ("d", "s1", 1), ("d", "s2", 2), ("d", "s4", 3)]


def test_top_k_numbers_rows(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "id int, v int")
    got = top_k(df, [F.desc("v"), F.asc("id")], 4).orderBy("rank").collect()
    assert [(r.rank, r.id) for r in got] == [(1, 2), (2, 5), (3, 8), (4, 1)]


def test_lower_median_is_an_input_value(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x int")
    assert df.agg(lower_median("x").alias("m")).first().m == 2
    df5 = spark.createDataFrame([(5,), (1,), (3,), (4,), (2,)], "x int")
    assert df5.agg(lower_median("x").alias("m")).first().m == 3


def test_bounded_broadcast_only_below_bound(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan_text(big.join(bounded_broadcast(small, 100), "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan_text(big.join(bounded_broadcast(big.alias("b"), 100), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_null_safe_join_matches_null_keys(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a int")
    b = spark.createDataFrame([(None, 10), ("x", 20)], "k string, b int")
    got = sorted((r.k or "", r.a, r.b) for r in null_safe_join(a, b, ["k"]).collect())
    assert got == [("", 1, 10), ("x", 2, 20)]


INCIDENT_SCHEMA = "district string, month int, year int, lat double, long double, offense_code int"


def test_district_profile_edge_cases(spark):
    # Made-up incidents: repeats, a code with two types, an unknown code, null coordinates,
    # -1.0 coordinates, a tie for third place and monthly counts 1, 2, 3, 4.
    rows = []
    for month, n in ((1, 1), (2, 2), (3, 3), (4, 4)):
        for i in range(n):
            rows.append(("A", month, 2020, 40.0 + i, -70.0, 100 + i))
    rows.append(("A", 1, 2020, 40.0, -70.0, 100))          # exact repeat of a fact: counts once
    rows.append(("A", 5, 2020, None, None, 999))            # unknown code: drops out
    rows.append((None, 1, 2021, -1.0, -1.0, 100))           # null district is its own group
    rows.append(("B", 1, 2021, None, None, 200))
    codes = [(100, "LARCENY - X"), (101, "ASSAULT - Y"), (102, "ASSAULT"), (103, "BURGLARY-Z"),
             (200, "FRAUD - A"), (200, "fraud - b")]
    inc = spark.createDataFrame(rows, INCIDENT_SCHEMA)
    cd = spark.createDataFrame(codes, "code int, name string")
    got = {r.district: r for r in district_profile(inc, cd).collect()}
    a = got["A"]
    # month 1: code 100; month 2: 100,101; month 3: 100,101,102; month 4: 100..103 -> 10 rows
    assert a.crimes_total == 10
    assert a.crimes_monthly == 2
    assert a.frequent_crime_types == "ASSAULT, LARCENY, BURGLARY"
    assert got[None].crimes_total == 1 and got[None].lat == -1.0
    b = got["B"]
    assert b.crimes_total == 2 and b.lat is None and b.frequent_crime_types == "FRAUD, fraud"


def test_crime_types_keep_both_types_of_a_code(spark):
    cd = spark.createDataFrame([(1, "A - x"), (1, "B - y"), (1, "A - z"), (2, "  c  ")], "code int, name string")
    assert sorted(tuple(r) for r in crime_types(cd).collect()) == [(1, "A"), (1, "B"), (2, "c")]


def test_district_profile_plan_broadcasts_codes_and_aggregates_once(spark, small):
    from riverbed.plans.incidents import district_profile_tables
    plan = plan_text(district_profile_tables(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
