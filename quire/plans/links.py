"""Jobs that connect articles: works, citations, and where each article is stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import strip_ws
from quire.functions.vectors import usable_vector
from quire.operators.components import smallest_reachable
from quire.plans.articles import bronze_rows
from quire.plans.common import persist_and_read, table
from quire.plans.payloads import accepted_records, arxiv_normalize, arxiv_records, pubmed_normalize, pubmed_records
from quire.plans.stored import stored_tables
from quire.sources.payloads import esearch_ids

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def doi_form(doi: Column) -> Column:
    """The part of a DOI or DOI link that identifies the paper; NULL for a text without one."""
    return F.nullif(F.translate(F.regexp_extract(strip_ws(doi), r"(?s)10\..*", 0), _UPPER, _LOWER), F.lit(""))


# -- works -------------------------------------------------------------------

def works(articles: DataFrame) -> DataFrame:
    """(id, work_id, n_articles): articles that share a PMID, an arXiv paper or a DOI are one work.

    Articles are linked through the smallest id that has the same identifier,
    so an identifier with many articles gives as many links, not all pairs.
    """
    spark = articles.sparkSession
    paper = F.regexp_replace(strip_ws(F.col("arxiv_id")), r"_?v[0-9]+\z", "")
    keys = articles.select("id", F.explode(F.array(
        F.struct(F.lit("pmid").alias("kind"), strip_ws(F.col("pmid")).alias("value")),
        F.struct(F.lit("arxiv").alias("kind"), paper.alias("value")),
        F.struct(F.lit("doi").alias("kind"), doi_form(F.col("doi")).alias("value")),
    )).alias("k")).select("id", "k.kind", "k.value").filter(F.col("value") != "")
    keys = persist_and_read(spark, keys, "article_identifiers")
    first = keys.groupBy("kind", "value").agg(F.min("id").alias("first"))
    links = keys.join(first, ["kind", "value"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    roots = smallest_reachable(links, lambda df: persist_and_read(spark, df, "work_links")).toDF("id", "root")
    named = articles.select("id").join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("work_id"))
    sizes = named.groupBy("work_id").agg(F.count(F.lit(1)).alias("n_articles"))
    return named.join(sizes, "work_id").select("id", "work_id", "n_articles")


def article_works(spark: SparkSession, root: str) -> DataFrame:
    """Groups of stored articles that are one scholarly work, such as a preprint and its publication."""
    return works(persist_and_read(spark, bronze_rows(spark, root).select("id", "pmid", "arxiv_id", "doi"), "works_input"))


# -- citations ---------------------------------------------------------------

def citations(citing: DataFrame, articles: DataFrame) -> DataFrame:
    """Distinct (id, cited_doi) with the stored article it resolves to and how many articles cite it."""
    pairs = citing.select("id", F.explode("cited_dois").alias("doi")).select(
        "id", doi_form(F.col("doi")).alias("cited_doi")).filter(F.col("cited_doi").isNotNull()).distinct()
    stored = articles.select(doi_form(F.col("doi")).alias("cited_doi"), "id").filter(
        F.col("cited_doi").isNotNull()).groupBy("cited_doi").agg(F.min("id").alias("cited_id"))
    counts = pairs.groupBy("cited_doi").agg(F.count(F.lit(1)).alias("n_citing")).join(stored, "cited_doi", "left")
    return pairs.join(counts, "cited_doi").select("id", "cited_doi", "cited_id", "n_citing")


def with_citations(articles: DataFrame, cited: DataFrame) -> DataFrame:
    """Articles with their ``references`` as DOIs, and ``citations_count`` where any citation is known."""
    refs = cited.groupBy("id").agg(F.array_sort(F.collect_list("cited_doi")).alias("references"))
    counts = cited.groupBy(F.col("cited_doi").alias("_doi")).agg(F.max("n_citing").cast("int").alias("_n"))
    out = articles.withColumn("_doi", doi_form(F.col("doi"))).join(refs, "id", "left").join(counts, "_doi", "left")
    return out.select(
        *[F.coalesce("_n", c).alias(c) if c == "citations_count" else F.col(c) for c in articles.columns],
        F.coalesce("references", F.array().cast("array<string>")).alias("references"))


def citation_links(spark: SparkSession, root: str) -> DataFrame:
    """Papers cited by the fetched PubMed articles; stored articles get their references and citation counts from it."""
    citing = accepted_records(pubmed_normalize(pubmed_records(spark, root), references=True))
    bronze = persist_and_read(spark, bronze_rows(spark, root), "citations_bronze")
    cited = persist_and_read(spark, citations(citing, bronze), "citation_links")
    filled = with_citations(bronze, cited).select("id", "references", "citations_count")
    change = stored_tables(spark, root).begin()
    change.upsert("article_citations", filled.where("citations_count > 0 OR size(references) > 0"), ["id"])
    change.publish()
    return cited


# -- lineage -----------------------------------------------------------------

STAGES = ("listed", "fetched", "stored", "cataloged", "embedded", "engaged", "served")


def article_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Which stages hold each article id known anywhere, to find lost articles and dangling references."""
    payloads = table(spark, root, "fetch_payloads")
    vectors = table(spark, root, "article_vectors").filter(usable_vector(F.col("embedding"), F.col("embedding_dims")))
    fetched = [accepted_records(rows).select("id", F.col("collected_at").alias("at")) for rows in (
        pubmed_normalize(pubmed_records(spark, root)), arxiv_normalize(arxiv_records(spark, root)))]
    held = {
        "listed": esearch_ids(payloads).select(F.concat(F.lit("pubmed_"), "pmid").alias("id")),
        "fetched": fetched[0].unionByName(fetched[1]),
        "stored": bronze_rows(spark, root).select("id"),
        "cataloged": table(spark, root, "articles_metadata").select("id"),
        "embedded": vectors.select(F.col("article_id").alias("id")),
        "engaged": table(spark, root, "user_interactions").select(F.col("article_id").alias("id")),
        "served": table(spark, root, "recommendation_logs").select(F.explode("results_ids").alias("id")),
    }
    rows = reduce(DataFrame.unionByName, [
        df.select("id", F.lit(stage).alias("stage"),
                  (F.col("at") if "at" in df.columns else F.lit(None).cast("timestamp")).alias("at"))
        for stage, df in held.items()])
    return rows.filter(F.col("id").isNotNull()).groupBy("id").agg(
        *[F.bool_or(F.col("stage") == s).alias(s) for s in STAGES], F.min("at").alias("first_fetched_at"))
