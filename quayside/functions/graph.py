"""Connected parts of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.joins import shuffled
from quayside.functions.tables import saved


def connected(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, part`` for all ``nodes(node)``; ``part`` is the smallest node reachable by ``edges(a, b)``.

    In each round a node takes over the smallest label around it, and then the label which that label's
    own node has. Long chains therefore need few rounds. Labels only fall, so an unchanged sum ends it.
    """
    around = saved(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).unionByName(
        nodes.select(F.col("node").alias("a"), F.col("node").alias("b"))).distinct(), "edges")
    parts, before = around.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("part")), None
    while True:
        parts = saved(around.join(shuffled(parts), F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("part").alias("part")), "parts")
        labels = parts.select(F.col("node").alias("part"), F.col("part").alias("smaller"))
        parts = saved(parts.join(shuffled(labels), "part").select("node", F.col("smaller").alias("part")), "parts")
        total = parts.agg(F.sum(F.col("part").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return parts
        before = total
