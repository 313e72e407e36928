"""Connected components of large graphs as repeated aggregations and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import saved, spread


def _both_ways(a: str, b: str, c: str, d: str) -> Column:
    """Two rows ``a, b`` from each row, so that a table is read and joined once for both."""
    return F.inline(F.array(F.struct(F.col(a).alias("a"), F.col(b).alias("b")), F.struct(F.col(c).alias("a"), F.col(d).alias("b"))))


def _all_stars(edges: DataFrame) -> bool:
    """Whether each ``a`` of distinct ``edges(a, b)`` has no other edge."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(True).alias("leaf")),
                                          F.struct(F.col("b").alias("node"), F.lit(False).alias("leaf")))).alias("end"))
    return ends.groupBy("end.node").agg(F.max("end.leaf").alias("leaf"), F.count("*").alias("n")).where("leaf and n > 1").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges(a, b)``.

    Each round first hangs the larger neighbours of a node on its smallest one, then the node
    itself and its smaller neighbours, until every component is a star around its smallest node.
    Every stage of a round takes memory of Spark's driver, however few the edges, so none is run
    once all are stars, and no table of nodes is collected there to be broadcast.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(edges):
        both = edges.select(_both_ways("a", "b", "b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(spread(least).hint("merge"), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(spread(least).hint("merge"), "a")
        edges = saved(small.select(_both_ways("a", "least", "b", "least")).where("a <> b").distinct())
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))
