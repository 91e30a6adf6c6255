"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.storage import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (left, right); component is its smallest node.

    Alternates two steps until nothing changes. Large-star links each node's greater
    neighbours to its smallest neighbour; small-star links the smaller ones and the node
    itself. Both keep the components as they are and shrink distances by a factor, so a
    chain of n nodes takes about log n rounds. Edges with a missing end are left out.
    """
    shared_dir(edges.sparkSession)
    links = edges.select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("to"))
    links = links.where(edges["left"].isNotNull() & edges["right"].isNotNull()).distinct().checkpoint()
    alone = links.where("node = to").select("node")
    links, before = links.where("node > to"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state

        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()

        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node")
        moved = small.where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = moved.unionByName(least.select("node", F.col("least").alias("to"))).distinct().checkpoint()
    found = links.groupBy("node").agg(F.min("to").alias("component"))
    roots = links.select(F.col("to").alias("node")).unionByName(alone).distinct().join(found, "node", "left_anti")
    return found.unionByName(roots.withColumn("component", F.col("node")))
