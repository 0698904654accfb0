"""Vector jobs: related-article lists, similar readers and article embeddings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import WORD, words
from quire.functions.vectors import hashed_vectors
from quire.operators.knn import block_cosine_topk, ivf_cosine_topk
from quire.operators.latent import text_vectors, train_text_vectors
from quire.plans.articles import model_vectors, silver_rows
from quire.plans.common import DEFAULT_MODEL, DEFAULT_NOW, persist_and_read, ts_lit
from quire.plans.stored import stored_tables

KNN_COLUMNS = ("id", "rank", "neighbor_id", "score")


def article_knn(spark: SparkSession, root: str, k: int = 10, model: str = DEFAULT_MODEL) -> DataFrame:
    """Exact top-k related articles by cosine for every article with a vector."""
    v = persist_and_read(spark, model_vectors(spark, root, model), "related_vectors")
    res = block_cosine_topk(
        v.select(F.col("article_id").alias("qid"), F.col("embedding").alias("qvec")),
        v.select(F.col("article_id").alias("iid"), F.col("embedding").alias("ivec")), k,
    )
    return res.select(F.col("qid").alias("id"), "rank", F.col("iid").alias("neighbor_id"), "score")


def article_ann(spark: SparkSession, root: str, k: int = 10, model: str = DEFAULT_MODEL) -> DataFrame:
    """Approximate top-k related articles through an inverted-file index over k-means buckets."""
    v = model_vectors(spark, root, model).select(F.col("article_id").alias("id"), "embedding")
    res = ivf_cosine_topk(v, k)
    return res.select(F.col("qid").alias("id"), "rank", F.col("iid").alias("neighbor_id"), "score")


def similar_profiles(profiles: DataFrame, k: int = 10) -> DataFrame:
    p = profiles.filter(F.exists("profile_vector", lambda x: x != 0))
    res = block_cosine_topk(
        p.select(F.col("user_id").alias("qid"), F.col("profile_vector").alias("qvec")),
        p.select(F.col("user_id").alias("iid"), F.col("profile_vector").alias("ivec")), k,
    )
    return res.select(F.col("qid").alias("user_id"), "rank", F.col("iid").alias("other_user_id"), "score")


def similar_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every reader profile, the k most similar other profiles by cosine."""
    from quire.plans.recommend import profile_vectors_rows

    profiles = profile_vectors_rows(spark, root).select("user_id", "profile_vector")
    return similar_profiles(persist_and_read(spark, profiles, "similar_profiles"), k)


def hashing_encoder(dims: int = 64) -> Callable[[DataFrame, str], DataFrame]:
    """Default text encoder: signed feature hashing of words, L2-normalised.

    Runs entirely as Spark aggregations: words are hashed to a bucket and a
    sign, summed per (article, bucket), and assembled into a dense vector.
    """
    def encode(df: DataFrame, text_col: str) -> DataFrame:
        toks = df.select("id", F.explode(words(F.col(text_col), WORD)).alias("term"), F.lit(1.0).alias("weight"))
        dense = hashed_vectors(toks, dims).toDF("id", "v")
        norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
        out = dense.select("id", F.transform("v", lambda x: F.when(norm > 0, x / norm).otherwise(0.0)).cast(
            "array<float>").alias("embedding"))
        return df.select("id").join(out, "id", "left").select(
            "id", F.coalesce("embedding", F.array_repeat(F.lit(0.0), dims).cast("array<float>")).alias("embedding"))

    return encode


def embed_articles(silver: DataFrame, encoder: Callable[[DataFrame, str], DataFrame] | None = None,
                   model_name: str = "hashing-64", dims: int = 64, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Attach a vector, its model name, dimension and computation time to every silver article.

    ``encoder`` maps (DataFrame with id and text, text column) to (id, embedding);
    a model-backed encoder would typically be a ``mapInPandas`` over batches.
    """
    enc = encoder or hashing_encoder(dims)
    vec = enc(silver.select("id", "text_combined"), "text_combined")
    return silver.select("id", "source").join(vec, "id", "left").select(
        "id", "source", "embedding", F.lit(model_name).alias("embedding_model"),
        F.lit(dims).alias("embedding_dims"), ts_lit(now).alias("embedding_computed_at"),
    )


def article_embedding(spark: SparkSession, root: str) -> DataFrame:
    """Vectors for every silver article from the default hashing encoder."""
    return embed_articles(silver_rows(spark, root))


LEARNED_MODEL = "corpus-factors"


def learned_text_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of all silver articles, learned from their texts; the model is stored for later articles."""
    texts = persist_and_read(spark, silver_rows(spark, root).select(
        "id", F.concat_ws(" ", "title_clean", "abstract_clean").alias("text")), "vector_texts")
    change = stored_tables(spark, root, "models").begin()
    model = change.upsert("text_vectors", train_text_vectors(texts), ["bucket"])
    change.publish()
    return text_vectors(texts, model).select(
        F.col("id").alias("article_id"), F.lit(LEARNED_MODEL).alias("embedding_model"), F.lit(64).alias("embedding_dims"), "embedding")
