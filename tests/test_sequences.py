"""Positions, neighbours, frames and ranks over sequences that are split between tasks, against plain windows."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riverbed.operators.sequences import PID, POS, number_rows, over_segments, ranked


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def orders(spark):
    # Made-up orders: purchaser 1 holds a third of all rows, some quantities are missing.
    rows = [(i, 1 if i % 3 == 0 else 2 + i % 50, dt.date(2024, 1, 1) + dt.timedelta(days=i % 40), (i * 7) % 13 or None)
            for i in range(3000)]
    return spark.createDataFrame(rows, "id long, purchaser long, order_date date, quantity int")


@pytest.mark.parametrize("partitions", [8, 400])
def test_windows_over_split_histories(orders, partitions):
    numbered = number_rows(orders, "purchaser", ["order_date", "id"], carry=["quantity"], peaks=["quantity"], partitions=partitions)
    assert numbered.filter("purchaser = 1").select(PID).distinct().count() > 1
    columns = {
        "lead": lambda w: F.lead("quantity", 2).over(w), "lag": lambda w: F.lag("quantity", 2, 0).over(w),
        "near": lambda w: F.max("quantity").over(w.rowsBetween(-1, 2)), "after": lambda w: F.max("quantity").over(w.rowsBetween(1, 2)),
        "so_far": lambda w: F.max("quantity").over(w.rowsBetween(Window.unboundedPreceding, 1))}
    history = Window.partitionBy("purchaser").orderBy("order_date", "id")
    want = orders.select("id", (F.row_number().over(history) - 1).alias("place"), *[make(history).alias(n) for n, make in columns.items()])
    got = over_segments(numbered, "purchaser", 2, columns).withColumn("so_far", F.greatest("so_far", "__before_quantity"))
    assert multiset(got.select("id", POS, *columns)) == multiset(want)


@pytest.mark.parametrize("rows", [0, 1, 3, 1000])
def test_ranks_equal_one_window_over_all_rows(spark, rows):
    # Made-up weights: one value holds a third of the rows, and some are missing.
    products = spark.createDataFrame([(i, 5.0 if i % 3 == 0 else None if i % 7 == 0 else float(i % 90)) for i in range(rows)],
                                     "id long, weight double")
    by_weight, by_id = Window.orderBy("weight"), Window.orderBy("weight", "id")
    want = products.select("id", "weight", F.rank().over(by_weight), F.dense_rank().over(by_weight), F.percent_rank().over(by_weight),
                           F.cume_dist().over(by_weight), F.ntile(4).over(by_id))
    assert multiset(ranked(products, "weight", "id", 4, partitions=9)) == multiset(want)
