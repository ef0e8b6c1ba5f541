"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.corpus import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links (a, b)``; a component is named by its smallest node.

    In each round a node takes the smallest label among its neighbours and then that label's own label, so
    long chains shrink by halves and stars end after two rounds. Each round is written to shared storage.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        nearest = (
            both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        after = (
            labels.join(nearest, "node")
            .join(jump, "component")
            .select("node", F.least("near", "beyond").alias("component"), (F.least("near", "beyond") != F.col("component")).alias("changed"))
        )
        after = stored(after, "labels")
        labels = after.drop("changed")
        if after.where("changed").isEmpty():
            return labels
