"""Breadth-first search over a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fewest_steps(links: DataFrame, origin: str) -> DataFrame:
    """``(node, steps)`` for every node reachable from ``origin`` over ``links (source, target)``.

    Each round follows the links of the nodes that the last round reached first, so a
    link is followed once and a cycle ends the search.  The rounds' results are
    checkpointed: a lost executor costs one round at most.
    """
    spark = links.sparkSession
    links = links.select("source", "target").where("source <> target").distinct().checkpoint()
    newest = spark.createDataFrame([(origin, 0)], "node string, steps int")
    rounds = [newest]
    while True:
        reached = reduce(DataFrame.unionByName, rounds).select("node")
        newest = (newest.join(links, F.col("node") == F.col("source"))
                  .select(F.col("target").alias("node"), F.lit(len(rounds)).alias("steps")).distinct()
                  .join(reached, "node", "left_anti").checkpoint())
        if newest.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        rounds.append(newest)
