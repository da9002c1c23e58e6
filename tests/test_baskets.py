"""Products bought by the same customers, on made-up orders."""

import pyarrow as pa

from riverbed.operators import baskets


def test_similarity_and_ties(spark):
    orders = spark.createDataFrame(
        [(c, p) for c, ps in {1: [1, 2, 3], 2: [1, 2], 3: [1, 1, 4], 4: [5], None: [2, 3, 99]}.items() for p in ps],
        "purchaser long, product_id long")
    products = spark.range(1, 7)
    got = {(r.product_id, r.rank): (r.other_id, r.customers, r.similarity) for r in baskets.bought_together(orders, products, 2).collect()}
    assert got == {(1, 1): (2, 2, 0.5), (1, 2): (4, 1, 1 / 3), (2, 1): (3, 2, 2 / 3), (2, 2): (1, 2, 0.5),
                   (3, 1): (2, 2, 2 / 3), (3, 2): (1, 1, 0.25), (4, 1): (1, 1, 1 / 3)}


def test_small_blocks_count_the_same(monkeypatch):
    batch = pa.record_batch([pa.array([[3, 1], [1], [], [2, 3, 1], [3]])], ["products"])

    def counts():
        total = {}
        for part in baskets.shared_buyers([batch]):
            for a, b, n in zip(*(c.to_pylist() for c in part.columns)):
                total[a, b] = total.get((a, b), 0) + n
        return total

    whole = counts()
    assert whole[1, 3] == whole[3, 1] == 2 and whole[3, 3] == 3 and (2, 2) in whole
    monkeypatch.setattr(baskets, "CELLS", 6)
    assert counts() == whole


def test_no_orders(spark):
    assert baskets.bought_together(spark.createDataFrame([], "purchaser long, product_id long"), spark.range(3)).count() == 0
