"""Products bought by the same customers, counted with matrices instead of pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.relational import bounded_broadcast, top_k_per_group

#: Most cells of a matrix that a task holds at once.
CELLS = 1 << 23


def shared_buyers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``product_id, other_id, customers`` for the customers of a batch; a product with itself gives its buyers."""
    for batch in batches:
        bought = batch.column("products")
        ids, codes = np.unique(np.asarray(bought.flatten()), return_inverse=True)
        owners = np.repeat(np.arange(len(bought)), np.asarray(bought.value_lengths()))
        if not len(ids):
            continue
        rows = max(1, CELLS // len(ids))
        for start in range(0, len(bought), rows):
            first, last = np.searchsorted(owners, [start, start + rows])
            has = np.zeros((min(rows, len(bought) - start), len(ids)), np.float32)
            has[owners[first:last] - start, codes[first:last]] = 1
            for left in range(0, len(ids), rows):
                both = has[:, left:left + rows].T @ has
                a, b = np.nonzero(both)
                yield pa.record_batch([pa.array(ids[a + left]), pa.array(ids[b]), pa.array(both[a, b].astype(np.int64))],
                                      ["product_id", "other_id", "customers"])


def bought_together(orders: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others whose buyers overlap most with its own.

    ``similarity`` is the share of the buyers of either product who bought both. Ties go to the
    smaller id. A customer's products are at most the catalogue, however many orders they placed.
    """
    known = bounded_broadcast(products.select(F.col("id").alias("product_id")).distinct())
    baskets = (orders.select("purchaser", "product_id").join(known, "product_id").distinct()
               .groupBy("purchaser").agg(F.collect_list("product_id").alias("products")))
    both = (baskets.select("products").mapInArrow(shared_buyers, "product_id long, other_id long, customers long")
            .groupBy("product_id", "other_id").agg(F.sum("customers").alias("customers")))
    # A product's buyers stand in the row that pairs it with itself.
    buyers = both.filter("product_id = other_id").select("product_id", F.col("customers").alias("buyers"))
    pairs = (both.filter("product_id <> other_id").join(buyers, "product_id")
             .join(buyers.select(F.col("product_id").alias("other_id"), F.col("buyers").alias("other_buyers")), "other_id"))
    similarity = F.col("customers") / (F.col("buyers") + F.col("other_buyers") - F.col("customers"))
    best = top_k_per_group(pairs.withColumn("similarity", similarity), ["product_id"], [F.desc("similarity"), F.asc("other_id")], k, "rank")
    return best.select("product_id", F.col("rank").cast("int"), "other_id", "customers", "similarity")
