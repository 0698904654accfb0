"""Jobs on enriched articles and profiles: schema audit and learned research domains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import WORD, words
from quire.operators.quality import document_audit
from quire.operators.search import tfidf_keywords
from quire.plans.articles import bronze_rows, latest_article_vectors, silver_from_bronze
from quire.plans.common import DEFAULT_MODEL, EVAL_CUT, persist_and_read, ts_lit
from quire.plans.recommend import user_profiles_build

# Declared types of the enriched article and reader profile collections.
ENRICHED_TYPES = {
    "id": "string", "source": "string", "title_clean": "string", "abstract_clean": "string",
    "text_combined": "string", "authors": "array", "keywords": "array", "keywords_extracted": "array",
    "publication_date": "date", "journal": "string", "citations_count": "int", "language": "string",
    "domain": "string", "embedding_model": "string", "embedding_computed_at": "timestamp",
    "embedding_dims": "int", "spark_job_id": "string", "processed_at": "timestamp",
}
PROFILE_TYPES = {
    "user_id": "string", "profile_vector": "array", "embedding_model": "string", "articles_count": "int",
    "top_domains": "array", "top_keywords": "array", "recent_article_ids": "array", "computed_at": "timestamp",
}


def enriched_articles(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Silver articles with their extracted keywords and what is known of their current vector."""
    silver = persist_and_read(spark, silver_from_bronze(bronze_rows(spark, root)), "enriched_silver")
    keywords = tfidf_keywords(silver.select("id", F.concat_ws(" ", "title_clean", "abstract_clean").alias("doc")), "doc")
    vectors = latest_article_vectors(spark, root).filter(F.col("embedding_model") == model).select(
        F.col("article_id").alias("id"), "embedding_model", "embedding_dims",
        F.col("computed_at").alias("embedding_computed_at"))
    return silver.join(keywords, "id", "left").join(vectors, "id", "left")


def document_schema_audit(spark: SparkSession, root: str) -> DataFrame:
    """Warnings for enriched articles and reader profiles that break their declared schema; none is rejected."""
    articles = document_audit(enriched_articles(spark, root), "articles_enriched", "id", ENRICHED_TYPES)
    return articles.unionByName(
        document_audit(user_profiles_build(spark, root), "user_profiles", "user_id", PROFILE_TYPES))


def predict_domains(articles: DataFrame, features: int = 1 << 14) -> DataFrame:
    """Append ``predicted_domain``, learned from the words of articles whose ``label`` isn't NULL.

    A naive Bayes model counts hashed words in one pass over the articles.
    Without any label all predictions are NULL.
    """
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer

    labelled = articles.filter(F.col("label").isNotNull())
    if labelled.isEmpty():
        return articles.withColumn("predicted_domain", F.lit(None).cast("string"))
    hashing = HashingTF(numFeatures=features, inputCol="words", outputCol="features")
    index = StringIndexer(inputCol="label", outputCol="label_index").fit(labelled)
    model = NaiveBayes(labelCol="label_index").fit(index.transform(hashing.transform(labelled)))
    names = IndexToString(inputCol="prediction", outputCol="predicted_domain", labels=index.labels)
    return names.transform(model.transform(hashing.transform(articles))).select(*articles.columns, "predicted_domain")


def article_domain_model(spark: SparkSession, root: str, cut: dt.datetime = EVAL_CUT) -> DataFrame:
    """One comparable research domain for every article, learned from arXiv articles collected before ``cut``."""
    bronze = persist_and_read(spark, bronze_rows(spark, root), "domain_bronze")
    known = F.when(F.col("source") == "arxiv", F.col("domain"))
    articles = silver_from_bronze(bronze).join(bronze.select("id", "collected_at"), "id").select(
        "id", known.alias("known_domain"),
        F.coalesce(known.isNotNull() & (F.col("collected_at") >= ts_lit(cut)), F.lit(False)).alias("is_test"),
        words(F.concat_ws(" ", "title_clean", "abstract_clean"), WORD).alias("words"))
    articles = articles.withColumn("label", F.when(~F.col("is_test"), F.col("known_domain")))
    found = predict_domains(persist_and_read(spark, articles, "domain_articles"))
    return found.select("id", "known_domain", "is_test", "predicted_domain")
