"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``edges(a, b)``: returns ``(node, root)``.

    Nodes that are linked, directly or through others, share a root, which is
    one of them.  Rows with a null end and self-links are ignored; an empty
    graph gives no rows.

    Every round each node joins the neighbour that a fresh hash ranks lowest,
    and links are rewritten between the joined nodes.  A constant share of the
    nodes disappears per round, also along chains, so rounds grow with the
    logarithm of the graph.  A node with very many links is reduced by partial
    aggregation before the shuffle.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "links")
    labels = None
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("h"), F.col(c).alias("n"))
        joined = stored(
            both.groupBy("node").agg(F.min(rank("other")).alias("best"))
            .select("node", F.when(F.col("best") < rank("node"), F.col("best.n")).otherwise(F.col("node")).alias("root")),
            "joined",
        )
        left, right = joined.toDF("a", "ra"), joined.toDF("b", "rb")
        edges = stored(
            edges.join(left, "a").join(right, "b").where("ra != rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(),
            "links",
        )
        if labels is None:
            labels = joined
        else:
            step = joined.toDF("root", "next")
            labels = stored(labels.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "labels")
        turn += 1
    return labels if labels is not None else edges.toDF("node", "root")
