"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercalake.llm.documents import write_once


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node, for ``(a, b)`` links; returns ``(node, component)``.

    Each round a node takes the least label among its neighbours and itself, then the label of
    that label, which halves long paths. Every round is written, so a lost executor never
    costs more than one, and the rounds end when no label changes.
    """
    both = write_once(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links"
    )
    labels = write_once(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("low")
        )
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("further"))
        stepped = write_once(
            lower.join(jump, "low", "left").select("node", "old", F.least("low", "further").alias("component")), "labels"
        )
        labels = stepped.select("node", "component")
        if stepped.where("old != component").isEmpty():
            return labels
