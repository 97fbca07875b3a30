"""Connected components of a graph, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edulake.sinks.warehouse import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """`node` and `root`, the smallest node it is connected to, for every linked node but the roots.

    `links` has columns a and b of one orderable type. Each round ties the
    larger neighbours of every node to its smallest neighbour, then does the
    same with the smaller ones, until only stars around the roots are left. Long
    chains shrink by a factor a round. Only a count and a checksum of the links
    reach the driver.
    """
    edges = scratch.write(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = scratch.write(larger)
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = scratch.write(smaller.unionAll(lowest.toDF("a", "b")).distinct())
        scratch.keep_last(1)
