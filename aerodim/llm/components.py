"""Connected components of a link table, by minimum labels with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerodim.llm.common import release, stored


def components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of the links ``(a, b)``: the smallest node it can reach.

    Every round takes the smallest label among a node's neighbours, then the
    label of that label, so long chains shrink by half or more.  Each round is a
    stored table, and neighbours are aggregated before they travel.  The result is
    stored too; release it when it is used up.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "edges")
    if edges.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
        "node", F.least("node", "m").alias("label")), "labels")
    while True:
        near = (edges.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        near = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("label").alias("further"))
        step = stored(near.join(jump, "near").select("node", "old", F.least("near", "further").alias("label")), "labels")
        release(labels)
        if step.where("old != label").isEmpty():
            release(edges)
            return step
        labels = step
