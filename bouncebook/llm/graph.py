"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bouncebook.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b); component is the smallest id reachable.

    Each pass points every node at the neighbour that comes first in a pseudo-random order,
    follows the pointers twice and merges what they join, so the graph shrinks by a constant
    factor a pass, also when it is one long path. Passes are stored and survive the loss
    of executors. Nodes without a link, and links with a null end, are not in the result.
    """
    links = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct())
    owner = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("node", F.col("id"))
    merged = []
    while not links.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(len(merged))).alias("rank"), F.col(node).alias("node"))
        point = links.union(links.select("b", "a")).groupBy("a").agg(F.min(rank("b")).alias("best"))
        point = stored(point.select(F.col("a").alias("node"), F.least("best", rank("a"))["node"].alias("to")))
        for _ in range(2):
            point = point.join(point.toDF("to", "next"), "to").select("node", F.col("next").alias("to"))
        merged.append(point := stored(point))
        links = links.join(point.toDF("a", "to_a"), "a").join(point.toDF("b", "to_b"), "b")
        links = stored(links.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct())
    for point in merged:
        owner = owner.join(point, "node", "left").select("id", F.coalesce("to", "node").alias("node"))
    smallest = owner.groupBy("node").agg(F.min("id").alias("component"))
    return stored(owner.join(smallest, "node").select("id", "component"))
