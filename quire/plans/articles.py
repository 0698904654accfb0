"""Article jobs: topic decoding, validation, bronze, silver, gold and catalog.

Data flow::

    article_messages --decode--> validated --first id wins--> bronze
    bronze --clean/type--> silver --+ latest vectors--> gold search documents
    silver --merge--> articles_metadata catalog
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import multi_format_date, naive_utc_timestamp, strict_iso_date
from quire.functions.text import clean_text
from quire.functions.vectors import usable_vector
from quire.operators.maintenance import insert_if_absent, keep_first, upsert
from quire.operators.quality import schema_audit, validate_articles
from quire.plans.common import (
    DEFAULT_MODEL, DEFAULT_NOW, persist_and_read, table, ts_lit,
)
from quire.plans.stored import append_missing, log_stage, stored_tables
from quire.session import run_dir
from quire.sources.messages import decode_messages

# arXiv categories with a keyword phrase, in the collector's order.
CATEGORY_PHRASES = {
    "cs.LG": "machine learning",
    "cs.AI": "artificial intelligence",
    "cs.CL": "natural language processing",
    "q-bio.GN": "genomics",
    "q-bio.BM": "biomolecules",
    "q-bio.NC": "neurons and cognition",
    "stat.ML": "statistical machine learning",
    "cs.CV": "computer vision",
}

BRONZE_COLUMNS = (
    "id", "source", "title", "abstract", "authors", "keywords", "mesh_terms", "arxiv_categories",
    "publication_date", "journal", "doi", "pmid", "arxiv_id", "citations_count", "language",
    "processing_status", "collected_at", "msg_id",
)


def category_map() -> Column:
    """The category-to-phrase map as a literal MAP column."""
    return F.create_map(*[F.lit(x) for kv in CATEGORY_PHRASES.items() for x in kv])


def category_keywords(categories: Column) -> Column:
    """Mapped phrases of the categories in input order; unknown categories dropped."""
    m = category_map()
    return F.filter(F.transform(F.coalesce(categories, F.array()), lambda c: F.try_element_at(m, c)),
                    lambda x: x.isNotNull())


# -- decode and validate ---------------------------------------------------

def decoded_articles(spark: SparkSession, root: str) -> DataFrame:
    return decode_messages(table(spark, root, "article_messages"))


def article_message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed unified records of every topic message, corrupt ones kept visible."""
    return decoded_articles(spark, root).select(
        "msg_id", "msg_key", "published_at", "is_corrupt", "id", "source", "title", "abstract",
        "authors", "keywords", "mesh_terms", "arxiv_categories", "publication_date", "journal",
        "doi", "pmid", "arxiv_id", "citations_count", "collected_at",
    )


def validated_articles(spark: SparkSession, root: str) -> DataFrame:
    return validate_articles(decoded_articles(spark, root))


def validate_articles_query(spark: SparkSession, root: str) -> DataFrame:
    """Valid flag and first failing rule per topic message."""
    return validated_articles(spark, root).select("msg_id", "id", "is_valid", "reason")


def schema_audit_query(spark: SparkSession, root: str) -> DataFrame:
    """Schema warnings per topic message; nothing is rejected."""
    return schema_audit(table(spark, root, "article_messages"))


def publication_dates_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed publication dates of decoded messages under the multi-format rule."""
    d = decoded_articles(spark, root).filter(~F.col("is_corrupt") & F.col("publication_date").isNotNull())
    return d.select("msg_id", F.col("publication_date").alias("raw"),
                    multi_format_date(F.col("publication_date")).alias("parsed"))


# -- bronze ------------------------------------------------------------------

def bronze_from_validated(validated: DataFrame) -> DataFrame:
    """One row per valid id, the first message by (published_at, msg_id) winning."""
    valid = validated.filter("is_valid")
    first = keep_first(
        valid.select(*[c for c in BRONZE_COLUMNS if c != "collected_at"], "collected_at", "published_at"),
        ["id"], ["published_at", "msg_id"],
    )
    empty = F.array().cast("array<string>")
    return first.select(
        "id", "source", "title",
        F.coalesce("abstract", F.lit("")).alias("abstract"),
        F.coalesce("authors", empty).alias("authors"),
        F.coalesce("keywords", empty).alias("keywords"),
        F.coalesce("mesh_terms", empty).alias("mesh_terms"),
        F.coalesce("arxiv_categories", empty).alias("arxiv_categories"),
        F.coalesce("publication_date", F.lit("")).alias("publication_date"),
        F.coalesce("journal", F.lit("")).alias("journal"),
        F.coalesce("doi", F.lit("")).alias("doi"),
        "pmid", "arxiv_id",
        F.coalesce("citations_count", F.lit(0)).alias("citations_count"),
        F.coalesce("language", F.lit("en")).alias("language"),
        F.coalesce("processing_status", F.lit("raw")).alias("processing_status"),
        naive_utc_timestamp(F.col("collected_at")).alias("collected_at"),
        "msg_id",
    )


def bronze_rows(spark: SparkSession, root: str) -> DataFrame:
    """The bronze article table computed from the topic (lazy)."""
    return bronze_from_validated(validated_articles(spark, root))


def bronze_articles_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the topic into bronze: quarantine invalid messages, first arrival per id wins.

    The bronze table is kept between runs.  Only ids that it lacks are
    appended, so later resends change nothing and a rerun adds no row.
    Returned are the articles of this run's input, stored now or before.
    """
    validated = validated_articles(spark, root).persist()
    rejected = validated.filter(~F.col("is_valid")).select("msg_id", "id", "reason", "published_at")
    change = stored_tables(spark, root).begin()
    append_missing(change, "rejected_messages", rejected, "msg_id")
    bronze = persist_and_read(spark, bronze_from_validated(validated), "bronze_articles")
    append_missing(change, "bronze", bronze)
    change.publish()
    validated.unpersist()
    return bronze.select(*BRONZE_COLUMNS)


# -- partial records ---------------------------------------------------------------

# Template values of the unified record for fields a partial record omits.
TEMPLATE_DEFAULTS = {
    "abstract": "", "authors": [], "keywords": [], "publication_date": "", "journal": "", "doi": "",
    "citations_count": 0, "references": [], "pmid": None, "mesh_terms": [], "arxiv_id": None,
    "arxiv_categories": [], "language": "en", "processing_status": "raw",
}
PARTIAL_SOURCES = ("s2orc", "manual")


def _template_value(name: str, value) -> Column:
    if isinstance(value, list):
        return F.array().cast("array<string>")
    if name == "citations_count":
        return F.lit(value).cast("int")
    return F.lit(value).cast("string")


def article_defaults(spark: SparkSession, root: str, sources: tuple[str, ...] = PARTIAL_SOURCES) -> DataFrame:
    """Valid partial topic records conformed to the 18-field template, with the fields it filled.

    Sources such as s2orc or manual send only a few fields; every absent or
    null optional field takes the template value, and ``filled_fields`` lists
    those fields in template order.
    """
    v = validated_articles(spark, root).filter(F.col("is_valid") & F.col("source").isin(*sources))
    filled = F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in TEMPLATE_DEFAULTS]))
    return v.select(
        "msg_id", "id", "source", "title",
        *[F.coalesce(F.col(n), _template_value(n, d)).alias(n) for n, d in TEMPLATE_DEFAULTS.items()],
        "collected_at", filled.alias("filled_fields"),
    )


# -- topic ---------------------------------------------------------------------

def article_topic_messages(bronze: DataFrame) -> DataFrame:
    """(key, value): the article id and the 18-field record as UTF-8 JSON, nulls kept."""
    from quire.functions.dates import iso_naive_text

    record = F.struct(
        "id", "source", "title", "abstract", "authors", "keywords", "publication_date", "journal", "doi",
        "citations_count", F.array().cast("array<string>").alias("references"), "pmid", "mesh_terms",
        "arxiv_id", "arxiv_categories", "language", iso_naive_text(F.col("collected_at")).alias("collected_at"),
        "processing_status",
    )
    return bronze.select(F.col("id").alias("key"), F.to_json(record, {"ignoreNullFields": "false"}).alias("value"))


def article_topic_publish(spark: SparkSession, root: str, sink_format: str = "parquet") -> DataFrame:
    """Publish the bronze articles to the article topic sink (a folder sink here)."""
    from quire.sources.topics import publish

    path = run_dir(spark, "article_topic")
    publish(article_topic_messages(bronze_rows(spark, root)), sink_format, path)
    return spark.read.format(sink_format).load(path).select("key", "value")


# -- silver ------------------------------------------------------------------

def article_domain() -> Column:
    """The research domain of a bronze article: its first known arXiv category's phrase, else its first MeSH term."""
    first_phrase = F.get(category_keywords(F.col("arxiv_categories")), 0)
    return F.coalesce(F.when(F.col("source") == "arxiv", first_phrase), F.get(F.coalesce(F.col("mesh_terms"), F.array()), 0))


def silver_from_bronze(bronze: DataFrame, job_id: str = "silver", now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Cleaned, typed and enriched articles with lineage."""
    title = clean_text(F.col("title"))
    abstract = clean_text(F.col("abstract"))
    return bronze.select(
        "id", "source",
        title.alias("title_clean"),
        abstract.alias("abstract_clean"),
        F.concat(title, F.lit(" [SEP] "), abstract).alias("text_combined"),
        "authors", "keywords",
        strict_iso_date(F.col("publication_date")).alias("publication_date"),
        clean_text(F.col("journal")).alias("journal"),
        "citations_count", "language",
        article_domain().alias("domain"),
        F.lit(job_id).alias("spark_job_id"),
        ts_lit(now).alias("processed_at"),
    )


def silver_rows(spark: SparkSession, root: str, job_id: str = "silver", now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return silver_from_bronze(bronze_rows(spark, root), job_id, now)


def silver_articles(spark: SparkSession, root: str, job_id: str = "silver",
                    now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Build the silver articles, put them into the stored silver table, mark them 'silver' and log the run."""
    change = stored_tables(spark, root).begin()
    silver = change.upsert("silver", silver_rows(spark, root, job_id, now), ["id"])
    change.upsert("article_status", silver.select("id", F.lit("silver").alias("processing_status")), ["id"])
    log_stage(change, "silver", silver, job_id, now)
    change.publish()
    return silver


# -- vectors -----------------------------------------------------------------

def latest_vectors(vectors: DataFrame) -> DataFrame:
    """One usable vector per (article, model): latest computed_at, then smallest embedding."""
    usable = vectors.filter(usable_vector(F.col("embedding"), F.col("embedding_dims")))
    return keep_first(
        usable.select("article_id", "embedding_model", "embedding_dims", "embedding", "computed_at"),
        ["article_id", "embedding_model"],
        [F.col("computed_at").isNull(), -F.unix_micros("computed_at"), F.col("embedding")],
    )


def latest_article_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Current vector per article and model, unusable and superseded rows dropped."""
    return latest_vectors(table(spark, root, "article_vectors"))


def model_vectors(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """(article_id, embedding) of the current vectors of one model."""
    return latest_article_vectors(spark, root).filter(F.col("embedding_model") == model).select(
        "article_id", "embedding"
    )


def pending_articles(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Bronze articles without a usable vector of ``model``: the embedding work queue."""
    vectors = table(spark, root, "article_vectors")
    done = vectors.filter(
        (F.col("embedding_model") == model) & usable_vector(F.col("embedding"), F.col("embedding_dims"))
    ).select(F.col("article_id").alias("id"))
    return bronze_rows(spark, root).join(done, "id", "left_anti").select("id", "source", "collected_at")


# -- gold --------------------------------------------------------------------

def search_documents(silver: DataFrame, bronze: DataFrame, vectors: DataFrame, model: str) -> DataFrame:
    current = latest_vectors(vectors).filter(F.col("embedding_model") == model).select(
        F.col("article_id").alias("id"), "embedding_model", "embedding"
    )
    b = bronze.select("id", "doi", "pmid", "mesh_terms", "arxiv_id", "arxiv_categories")
    s = silver.select(
        "id", "source", F.col("title_clean").alias("title"), F.col("abstract_clean").alias("abstract"),
        "authors", "keywords", "publication_date", "journal", "citations_count", "domain",
    )
    return s.join(b, "id").join(current, "id", "left").select(
        "id", "source", "title", "abstract", "authors", "keywords", "publication_date", "journal",
        "citations_count", "domain", "doi", "pmid", "mesh_terms", "arxiv_id", "arxiv_categories",
        "embedding_model", "embedding",
    )


def search_index_build(spark: SparkSession, root: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Build the search documents, put them into the stored gold table, and refresh article statuses and catalog flags."""
    bronze = persist_and_read(spark, bronze_rows(spark, root), "search_index_bronze")
    vectors = table(spark, root, "article_vectors")
    change = stored_tables(spark, root).begin()
    gold = change.upsert("gold", search_documents(silver_from_bronze(bronze), bronze, vectors, model), ["id"])
    status = F.when(F.col("embedding").isNotNull(), "gold").otherwise("silver")
    change.upsert("article_status", gold.select("id", status.alias("processing_status")), ["id"])
    catalog = change.read("catalog")
    catalog = table(spark, root, "articles_metadata").select(*CATALOG_COLUMNS) if catalog is None else catalog
    embedded = vectors.filter(usable_vector(F.col("embedding"), F.col("embedding_dims"))).select(
        F.col("article_id").alias("id"), F.lit(True).alias("_embedded")).distinct()
    flag = F.coalesce("_embedded", F.lit(False))
    change.upsert("catalog", catalog.join(embedded, "id", "left").withColumn("is_embedded", flag).select(*CATALOG_COLUMNS), ["id"])
    change.publish()
    return gold


# -- catalog -----------------------------------------------------------------

CATALOG_COLUMNS = ("id", "source", "title", "publication_date", "journal", "citations_count",
                   "is_embedded", "created_at", "updated_at")


def _catalog_source(spark: SparkSession, root: str) -> DataFrame:
    return silver_rows(spark, root).select(
        "id", "source", F.col("title_clean").alias("title"), "publication_date", "journal", "citations_count"
    )


def catalog_upsert(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Merge silver articles into the catalog and write the new snapshot."""
    target = table(spark, root, "articles_metadata").select(*CATALOG_COLUMNS)
    merged = upsert(
        target, _catalog_source(spark, root), "id",
        ["source", "title", "publication_date", "journal", "citations_count"],
        ts_lit(now),
        {"is_embedded": F.lit(False), "created_at": ts_lit(now)},
    )
    return persist_and_read(spark, merged.select(*CATALOG_COLUMNS), "catalog_upsert")


def catalog_insert_new(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Insert only catalog ids that are absent, leaving existing rows untouched."""
    target = table(spark, root, "articles_metadata").select(*CATALOG_COLUMNS)
    new = _catalog_source(spark, root).select(
        "id", "source", "title", "publication_date", "journal", "citations_count",
        F.lit(False).alias("is_embedded"), ts_lit(now).alias("created_at"), ts_lit(now).alias("updated_at"),
    )
    return insert_if_absent(target, new, "id")


def catalog_embedding_status(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed embedded flag per catalog article and where the stored flag drifted."""
    vectors = table(spark, root, "article_vectors")
    usable = vectors.filter(usable_vector(F.col("embedding"), F.col("embedding_dims"))).groupBy(
        F.col("article_id").alias("id")
    ).agg(F.count_distinct("embedding_model").alias("n_models"))
    catalog = table(spark, root, "articles_metadata").select("id", F.col("is_embedded").alias("stored"))
    j = catalog.join(usable, "id", "left")
    is_emb = F.col("n_models").isNotNull()
    return j.select(
        "id", is_emb.alias("is_embedded"), "stored",
        (F.col("stored").isNull() | (F.col("stored") != is_emb)).alias("drift"),
        F.coalesce("n_models", F.lit(0)).cast("bigint").alias("n_models"),
    )


def newest_articles(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n most recently published catalog articles per source."""
    from pyspark.sql import Window

    w = Window.partitionBy("source").orderBy(F.col("publication_date").desc(), F.col("id").asc())
    ranked = table(spark, root, "articles_metadata").filter(F.col("publication_date").isNotNull()).withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.filter(F.col("rank") <= n).select(
        "source", F.col("rank").cast("int").alias("rank"), "id", "title", "publication_date"
    )


# -- facets ------------------------------------------------------------------

FACET_FIELDS = ("source", "journal", "authors", "keywords", "mesh_terms", "arxiv_categories")


def facet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per facet field and value, the number of bronze articles holding that value."""
    values = lambda f: F.array(F.col(f)) if f in ("source", "journal") else F.col(f)
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.array_distinct(values(f)).alias("values")) for f in FACET_FIELDS])
    held = bronze_rows(spark, root).select(F.inline(fields)).select("field", F.explode("values").alias("value"))
    return held.filter(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n_articles"))


def facet_filter(
    articles: DataFrame,
    source: str | None = None,
    journal: str | None = None,
    author: str | None = None,
    keyword: str | None = None,
    mesh_term: str | None = None,
    category: str | None = None,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    min_citations: int | None = None,
    domain: str | None = None,
    ids: list[str] | None = None,
) -> DataFrame:
    """Structured filters of the search index: exact facets, list membership, ranges."""
    cond = F.lit(True)
    if domain is not None:
        cond = cond & F.coalesce(F.col("domain") == domain, F.lit(False))
    if ids is not None:
        cond = cond & F.col("id").isin(ids)
    if source is not None:
        cond = cond & (F.col("source") == source)
    if journal is not None:
        cond = cond & (F.col("journal") == journal)
    for colname, value in (("authors", author), ("keywords", keyword), ("mesh_terms", mesh_term),
                           ("arxiv_categories", category)):
        if value is not None:
            cond = cond & F.coalesce(F.array_contains(colname, value), F.lit(False))
    if date_from is not None:
        cond = cond & F.coalesce(F.col("publication_date") >= F.lit(date_from), F.lit(False))
    if date_to is not None:
        cond = cond & F.coalesce(F.col("publication_date") <= F.lit(date_to), F.lit(False))
    if min_citations is not None:
        cond = cond & F.coalesce(F.col("citations_count") >= min_citations, F.lit(False))
    return articles.filter(cond)


def article_facet_search(
    spark: SparkSession, root: str, source: str | None = "pubmed",
    date_from: dt.date | None = dt.date(2020, 1, 1), date_to: dt.date | None = dt.date(2024, 12, 31),
    min_citations: int | None = 0, embedding_model: str | None = None, **facets,
) -> DataFrame:
    """Bronze articles passing the structured search filters.

    With ``embedding_model``, only those that have a current vector of that model.
    """
    bronze = bronze_rows(spark, root).withColumns({
        "publication_date": strict_iso_date(F.col("publication_date")), "domain": article_domain()})
    if embedding_model is not None:
        embedded = model_vectors(spark, root, embedding_model).select(F.col("article_id").alias("id"))
        bronze = bronze.join(embedded, "id", "left_semi")
    hits = facet_filter(bronze, source=source, date_from=date_from, date_to=date_to,
                        min_citations=min_citations, **facets)
    return hits.select("id", "source", "journal", "publication_date")


# -- the same results stated in SQL (DuckDB, tables registered as views under their names) --

_USABLE_VECTOR_SQL = ("embedding IS NOT NULL AND len(embedding) = embedding_dims"
                      " AND list_bool_or(list_transform(embedding, lambda x: x <> 0))")

LATEST_ARTICLE_VECTORS_SQL = f"""
SELECT article_id, embedding_model, embedding_dims, embedding, computed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id, embedding_model
                                 ORDER BY computed_at DESC NULLS LAST, embedding) AS rn
    FROM article_vectors WHERE {_USABLE_VECTOR_SQL}
) WHERE rn = 1
"""

CATALOG_EMBEDDING_STATUS_SQL = f"""
WITH usable AS (
    SELECT article_id, count(DISTINCT embedding_model) AS n FROM article_vectors
    WHERE {_USABLE_VECTOR_SQL} GROUP BY article_id
)
SELECT m.id, u.article_id IS NOT NULL AS is_embedded, m.is_embedded AS stored,
       m.is_embedded IS NULL OR m.is_embedded <> (u.article_id IS NOT NULL) AS drift,
       coalesce(u.n, 0) AS n_models
FROM articles_metadata m LEFT JOIN usable u ON u.article_id = m.id
"""

NEWEST_ARTICLES_SQL = """
SELECT source, CAST(rank AS INTEGER) AS rank, id, title, publication_date FROM (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY publication_date DESC, id) AS rank
    FROM articles_metadata WHERE publication_date IS NOT NULL
) WHERE rank <= 20
"""
