"""Table jobs: layout laws, exact compaction, round trips of text copies, partition ops."""

import datetime as dt
import math
from riverbed.plans import store
from riverbed.sources.files import read_table


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sample_is_repeatable_and_within_bounds(spark, medium):
    n = read_table(spark, medium, "shop_orders").count()
    a = store.orders_sample(spark, medium, fraction=0.1, seed=3)
    b = store.orders_sample(spark, medium, fraction=0.1, seed=3)
    assert multiset(a) == multiset(b)
    assert abs(a.count() - n * 0.1) <= 4 * math.sqrt(n * 0.1)
    c = store.orders_sample(spark, medium, fraction=0.5, with_replacement=True, seed=3)
    assert abs(c.count() - n * 0.5) <= 4 * math.sqrt(n * 0.5)
