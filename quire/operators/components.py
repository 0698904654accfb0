"""Connected components by alternating star operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, root) for every node of undirected ``links(a, b)``: the smallest node it is connected to.

    Each round first points the larger neighbours of a node at its smallest
    one, then the node itself and its smaller neighbours.  Links turn into
    stars around the smallest nodes in a number of rounds that grows with the
    logarithm of the graph, also along chains.  Only minima are aggregated,
    so no task holds the neighbours of a node.  ``store`` writes a round's
    links and reads them back.
    """
    links = store(links.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # The links as a set: their number and the sum of their hashes.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "root")
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = store(both.join(least, "a").filter(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").filter(F.col("b") != F.col("root")).select(
            F.col("b").alias("a"), F.col("root").alias("b"))
        links = store(small.unionByName(least.toDF("a", "b")).distinct())
