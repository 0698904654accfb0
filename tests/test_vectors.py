"""Nearest-neighbour lists, profiles and embeddings against numpy."""

from __future__ import annotations

import math

import brute_force as B
import numpy as np
import pytest
from helpers import data_path
from pyspark.sql import functions as F

from quire.functions.vectors import hashed_vectors
from quire.plans import vectors
from quire.plans.articles import model_vectors


@pytest.fixture(scope="module")
def vecs(spark):
    rows = model_vectors(spark, data_path("sf0.1")).collect()
    return [r["article_id"] for r in rows], [r["embedding"] for r in rows]


def test_exact_knn(spark, vecs):
    ids, v = vecs
    want = B.cosine_topk(ids, v, 10)
    got = {}
    for r in vectors.article_knn(spark, data_path("sf0.1")).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["neighbor_id"], r["score"]))
    assert set(got) == set(ids)
    for i in ids:
        g = sorted(got[i])
        assert [n for _, n, _ in g] == [n for n, _ in want[i]]
        assert all(math.isclose(s, ws, abs_tol=1e-9) for (_, _, s), (_, ws) in zip(g, want[i]))


def test_hashing_embedding_is_unit_length(spark):
    rows = vectors.article_embedding(spark, data_path("sf0.001")).collect()
    assert rows and all(r["embedding_dims"] == 64 and len(r["embedding"]) == 64 for r in rows)
    assert all(abs(np.linalg.norm(r["embedding"]) - 1) < 1e-5 or not any(r["embedding"]) for r in rows)


def test_hashed_vectors_put_each_weight_in_its_place(spark):
    rows = [("a", f"term{i}", float(i)) for i in range(1, 9)] + [("b", "term3", 2.0)]
    weights = spark.createDataFrame(rows, "id string, term string, weight double")
    places = weights.select("id", "weight", F.pmod(F.xxhash64("term"), F.lit(16)).alias("b"), F.when(
        F.pmod(F.shiftright(F.xxhash64("term"), 32), F.lit(2)) == 0, 1.0).otherwise(-1.0).alias("sign")).collect()
    wanted = {i: [0.0] * 16 for i in "ab"}
    for r in places:
        wanted[r["id"]][r["b"]] += r["sign"] * r["weight"]
    assert {r["id"]: r["vector"] for r in hashed_vectors(weights, 16).collect()} == wanted
