"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest connected node) for every node of ``edges`` (a, b).

    Each round gives a node the smallest label among its neighbours, then the
    label of that label, so chains shorten by half. Rounds are written as
    tables in the shared checkpoint folder. No edges give no rows.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = cut_lineage(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("component")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        pulled = labels.join(near, labels.node == near.a).select("node", "component", F.least("component", "near").alias("to"))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("of_root"))
        new = pulled.join(roots, F.col("to") == F.col("root")).select(
            "node", F.least("to", "of_root").alias("component"), (F.least("to", "of_root") < F.col("component")).alias("moved")
        )
        new = cut_lineage(new, "labels")
        labels = new.select("node", "component")
        if new.where("moved").isEmpty():
            return labels
