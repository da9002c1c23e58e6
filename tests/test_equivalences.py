"""Equivalent formulations over the tables: grouping sets and their unions, semi joins
and EXISTS, right and left joins, expression joins, named windows, and join-emulated
set operations against Spark's own set operators."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from riverbed.plans import changes, incidents
from riverbed.sources.files import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_grouping_sets_equal_union_of_group_bys(spark, odd):
    inc = read_table(spark, odd, "incidents")
    sets = incidents.incident_grouping_sets(spark, odd)
    parts = [
        inc.groupBy("district", "year").agg(F.count(F.lit(1)).alias("incidents")).select(
            F.lit(0).alias("set_id"), "district", "year", "incidents"),
        inc.groupBy("district").agg(F.count(F.lit(1)).alias("incidents")).select(
            F.lit(1).alias("set_id"), "district", F.lit(None).cast("int").alias("year"), "incidents"),
        inc.groupBy("year").agg(F.count(F.lit(1)).alias("incidents")).select(
            F.lit(2).alias("set_id"), F.lit(None).cast("string").alias("district"), "year", "incidents"),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert rows(sets.select("set_id", "district", "year", "incidents")) == rows(union)


def test_semi_join_equals_exists(spark, odd):
    cust = read_table(spark, odd, "shop_customers")
    orders = read_table(spark, odd, "shop_orders")
    semi = cust.join(orders, cust.id == orders.purchaser, "left_semi")
    cust.createOrReplaceTempView("c_exists")
    orders.createOrReplaceTempView("o_exists")
    exists = spark.sql("select * from c_exists c where exists (select 1 from o_exists o where o.purchaser = c.id)")
    assert rows(semi) == rows(exists)


def test_right_join_equals_swapped_left_join(spark, odd):
    cust = read_table(spark, odd, "shop_customers").select("id", "email")
    orders = read_table(spark, odd, "shop_orders").select(F.col("id").alias("order_id"), "purchaser")
    right = cust.join(orders, cust.id == orders.purchaser, "right").select("order_id", "email")
    left = orders.join(cust, orders.purchaser == cust.id, "left").select("order_id", "email")
    assert rows(right) == rows(left)


def test_expression_join_on_case_buckets_is_an_equi_join(spark, odd):
    products = read_table(spark, odd, "shop_products")
    orders = read_table(spark, odd, "shop_orders")
    size_of = F.when(F.col("quantity") >= 5, "bulk").otherwise("single")
    weight_of = F.when(F.col("weight") >= 10, "bulk").otherwise("single")
    joined = orders.join(products.select("weight", weight_of.alias("w")), size_of == F.col("w"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    expected = (orders.groupBy(size_of.alias("w")).count()
                .join(products.groupBy(weight_of.alias("w")).count().withColumnRenamed("count", "c2"), "w")
                .select(F.sum(F.col("count") * F.col("c2"))).first()[0])
    assert joined.count() == (expected or 0)


def test_named_window_equals_inline_spec(spark, odd):
    read_table(spark, odd, "shop_orders").createOrReplaceTempView("o_named")
    named = spark.sql("""select id, sum(quantity) over w as s, max(quantity) over w2 as m from o_named
                         window w as (partition by purchaser order by order_date, id), w2 as w""")
    w = Window.partitionBy("purchaser").orderBy("order_date", "id")
    inline = read_table(spark, odd, "shop_orders").select(
        "id", F.sum("quantity").over(w).alias("s"), F.max("quantity").over(w).alias("m"))
    assert rows(named) == rows(inline)


def test_join_emulated_set_ops_against_spark_set_ops(spark, odd):
    got = {r.email: (r.in_both, r.only_snapshot) for r in changes.customer_email_set_ops(spark, odd).collect()}
    a = read_table(spark, odd, "shop_customers").select("email")
    from riverbed.operators.changes import parse_changes
    parsed, _ = parse_changes(changes.dedupe_redeliveries(read_table(spark, odd, "cdc_messages")))
    b = parsed.filter(F.col("op").isin("c", "r", "u")).select(F.col("after_email").alias("email")).dropna()
    both = {r.email for r in a.intersect(b).collect()}
    only = {r.email for r in a.subtract(b).collect()}
    assert {e for e, (n, _) in got.items() if n > 0} == both
    assert {e for e, (_, n) in got.items() if n > 0} == only
