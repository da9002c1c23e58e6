"""How many others of its group beat an item: at least as good, at most as dear, and better in one of the two."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.relational import bounded_broadcast


def with_beaten_by(rows: DataFrame, items: DataFrame, group: str, score: str, price: str) -> DataFrame:
    """Add ``beaten_by``, the number of ``items`` that beat each row; every row is also an item.

    Items are counted per group, score and price. Each count is added to all scores of its
    group up to its own, so a running sum over prices gives the items that are at least as
    good and at most as dear, without comparing items in pairs.
    """
    counts = items.groupBy(group, score, price).agg(F.count(F.lit(1)).alias("n"))
    scores = counts.groupBy(group).agg(F.collect_set(score).alias("scores"))
    reached = F.explode(F.filter("scores", lambda s: s <= F.col(score)))
    steps = (counts.join(scores, group).select(group, price, "n", F.col(score).alias("own"), reached.alias(score))
             .groupBy(group, score, price).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("own") == F.col(score), F.col("n"))).alias("equal")))
    up_to = Window.partitionBy(group, score).orderBy(price)
    beaten = steps.withColumn("beaten_by", F.sum("n").over(up_to) - F.col("equal")).filter("equal IS NOT NULL")
    return rows.join(bounded_broadcast(beaten.select(group, score, price, "beaten_by")), [group, score, price])
