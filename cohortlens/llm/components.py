"""Connected components of a table of links, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (the smallest node reachable) of every node in `links` (`a`, `b`).

    Alternates two steps that hang each node's neighbours on the smallest of them, until every
    component is a star around its smallest node. The number of links never grows, and the
    rounds grow with the logarithm of the longest path. Each round is a written table.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct(), "links")
    before = None
    while True:
        state = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b")).distinct())
        before = state
        ends = edges.select(F.col("b").alias("at"), F.col("b").alias("to")).union(
            edges.select("a", "b"))
        low = ends.groupBy("at").agg(F.min("to").alias("low"))
        large = (edges.join(low, edges["b"] == low["at"]).select("a", F.col("low").alias("b"))
                 .distinct())
        low = large.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
        small = large.join(low, large["a"] == low["at"]).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = materialize(small.select("e.a", "e.b").where("a != b").distinct(), "links")
