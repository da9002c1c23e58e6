"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.storage import stored


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every node of ``edges``; a component is named by its smallest node.

    Every round gives a node the smallest label among its neighbours and then follows that
    label one step further, so long chains shorten quickly. A hub with very many edges is
    only ever an aggregated minimum or one side of a join that Spark may split. Edges with a
    null end are ignored; an empty table gives an empty result.
    """
    a, b = F.col(left), F.col(right)
    both = edges.where(a.isNotNull() & b.isNotNull()).select(a.alias("node"), b.alias("other"))
    both = stored(both.union(both.select("other", "node")).distinct(), "edges")
    labels = stored(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        nearer = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                  F.least("component", "near").alias("component"))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = stored(nearer.join(further, "component")
                       .select("node", "old", F.least("component", "next").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where(F.col("component") != F.col("old")).isEmpty():
            return labels
