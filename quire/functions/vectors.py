"""Vector expressions over ``array<float>`` embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vector(embedding: Column, dims: Column) -> Column:
    """Not NULL, exactly ``dims`` values, and not all zeros."""
    return (
        embedding.isNotNull()
        & (F.size(embedding) == dims)
        & F.coalesce(F.exists(embedding, lambda x: x != 0), F.lit(False))
    )


def hashed_vectors(weights: DataFrame, dims: int) -> DataFrame:
    """(id, vector) from the rows ``(id, term, weight)`` by signed feature hashing.

    Each term adds its weight to one of ``dims`` components, with a sign that
    also follows from its hash, so that terms which share one cancel on average.
    """
    h = F.xxhash64("term")
    sign = F.when(F.pmod(F.shiftright(h, 32), F.lit(2)) == 0, 1.0).otherwise(-1.0)
    sums = weights.groupBy("id", F.pmod(h, F.lit(dims)).cast("int").alias("b")).agg(F.sum(sign * F.col("weight")).alias("x"))
    end = F.struct(F.lit(dims).alias("b"), F.lit(0.0).alias("x"))
    sparse = sums.groupBy("id").agg(F.array_append(F.sort_array(F.collect_list(F.struct("b", "x"))), end).alias("parts"))

    def with_gap(part: Column, i: Column) -> Column:
        """A component after the zeros that lie between it and the one before."""
        start = F.when(i == 0, F.lit(0)).otherwise(F.get("parts", i - 1)["b"] + 1)
        return F.array_append(F.array_repeat(F.lit(0.0), part["b"] - start), part["x"])

    return sparse.select("id", F.slice(F.flatten(F.transform("parts", with_gap)), 1, dims).alias("vector"))
