"""The stored article tables, and their refresh from what has newly arrived.

========================  ===================================================
``bronze``                one record per article id, the first arrival
``rejected_messages``     messages that aren't articles, with the reason
``silver``                cleaned and enriched articles
``vectors``               the current vector of each article and model
``gold``                  search documents
``catalog``               the article catalog
``article_status``        how far each article has come: silver or gold
``article_citations``     references and citation counts, from fetched articles
``runs``                  one row for each stage of each run
========================  ===================================================
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.maintenance import upsert
from quire.operators.quality import validate_articles
from quire.plans.articles import (
    CATALOG_COLUMNS, bronze_from_validated, latest_vectors, search_documents, silver_from_bronze,
)
from quire.plans.common import DEFAULT_MODEL, DEFAULT_NOW, table, ts_lit
from quire.plans.stored import append_missing, log_stage
from quire.session import prepare, run_dir
from quire.sources.messages import decode_messages
from quire.sources.store import Change, TableStore

# Two runs of the refresh over landed tables: what arrived before this instant, then the rest.
REFRESH_CUT = dt.datetime(2025, 1, 1)


def newly_arrived(change: Change, name: str, rows: DataFrame, time: str, until: dt.datetime | None) -> DataFrame:
    """Rows of one input since the last run and before ``until``, or all since; moves the mark.

    Rows without a time count as earliest, so only a first run takes them.
    """
    since = change.now["marks"].get(name)
    if until is None:
        last = rows.agg(F.max(time)).first()[0]
        until = last + dt.timedelta(microseconds=1) if last else dt.datetime.min
    new = rows.where(F.col(time) < ts_lit(until))
    if since is None:
        new = rows.where(F.col(time).isNull() | (F.col(time) < ts_lit(until)))
    else:
        new = new.where(F.col(time) >= F.lit(since).cast("timestamp"))
        until = max(until, dt.datetime.fromisoformat(since))
    change.mark(name, until.isoformat(sep=" "))
    return new


def _gold_rows(change: Change, silver: DataFrame, fresh: DataFrame, new_vectors: DataFrame, model: str) -> DataFrame:
    """Search documents of new articles, and of stored ones whose vector is new."""
    stored, vectors = change.read("gold"), change.read("vectors")
    documents = search_documents(silver, fresh, vectors, model)
    if stored is None:
        return documents
    again = new_vectors.where(F.col("embedding_model") == model).select(
        F.col("article_id").alias("id"), F.col("embedding_model").alias("_model"), F.col("embedding").alias("_embedding"))
    renewed = stored.join(again, "id").withColumns({"embedding_model": F.col("_model"), "embedding": F.col("_embedding")})
    return documents.unionByName(renewed.select(*documents.columns))


def _catalog_rows(change: Change, catalog: DataFrame, silver: DataFrame, new_vectors: DataFrame, now: dt.datetime) -> DataFrame:
    """Catalog rows of new articles and of those with new vectors, flags as the vectors have them."""
    embedded = change.read("vectors").select(F.col("article_id").alias("id"), F.lit(True).alias("_embedded")).distinct()
    source = silver.select("id", "source", F.col("title_clean").alias("title"), "publication_date", "journal", "citations_count")
    stored = change.read("catalog")
    if stored is None:  # the first run takes the whole catalog over
        stored = catalog.select(*CATALOG_COLUMNS)
    else:
        touched = source.select("id").union(new_vectors.select("article_id")).distinct()
        stored = stored.join(touched, "id", "left_semi")
    merged = upsert(stored, source, "id", ["source", "title", "publication_date", "journal", "citations_count"],
                    ts_lit(now), {"is_embedded": F.lit(False), "created_at": ts_lit(now)})
    return merged.join(embedded, "id", "left").withColumn(
        "is_embedded", F.coalesce("_embedded", F.lit(False))).select(*CATALOG_COLUMNS)


def refresh_articles(
    store: TableStore, messages: DataFrame, vectors: DataFrame, catalog: DataFrame,
    until: dt.datetime | None = None, model: str = DEFAULT_MODEL, job_id: str = "refresh", now: dt.datetime = DEFAULT_NOW,
) -> bool:
    """Carry newly arrived messages and vectors through all stored article tables.

    A run takes messages by ``published_at`` and vectors by ``computed_at``,
    from where the last run stopped up to ``until``.  Several runs therefore
    leave the same tables as one over everything: the first message of an id
    stays, the latest usable vector replaces earlier ones, and either may come
    first.  ``catalog`` is only read by the first run.

    All tables change together at the end.  Returns False, and changes nothing,
    if nothing has arrived.  A run that fails is logged, and the next one takes
    in the same rows.
    """
    spark = prepare(store.spark)
    change = store.begin()
    arrived = newly_arrived(change, "messages", messages, "published_at", until)
    embedded = newly_arrived(change, "vectors", vectors, "computed_at", until)
    if arrived.isEmpty() and embedded.isEmpty():
        return False
    stage = "bronze"
    try:
        decoded = validate_articles(decode_messages(arrived)).persist()
        change.append("rejected_messages", decoded.where("NOT is_valid").select("msg_id", "id", "reason", "published_at"))
        fresh = append_missing(change, "bronze", bronze_from_validated(decoded))
        decoded.unpersist()
        log_stage(change, stage, fresh, job_id, now)
        stage = "silver"
        silver = change.upsert("silver", silver_from_bronze(fresh, job_id, now), ["id"])
        log_stage(change, stage, silver, job_id, now)
        stage = "gold"
        new_vectors = change.upsert("vectors", latest_vectors(embedded), ["article_id", "embedding_model"])
        gold = change.upsert("gold", _gold_rows(change, silver, fresh, new_vectors, model), ["id"])
        change.upsert("article_status", gold.select(
            "id", F.when(F.col("embedding").isNotNull(), "gold").otherwise("silver").alias("processing_status")), ["id"])
        log_stage(change, stage, gold, job_id, now)
        stage = "catalog"
        rows = change.upsert("catalog", _catalog_rows(change, catalog, silver, new_vectors, now), ["id"])
        log_stage(change, stage, rows, job_id, now)
    except Exception:
        failed = store.begin()
        log_stage(failed, stage, spark.range(0), job_id, now, "error")
        failed.publish()
        raise
    change.publish()
    return True


def refreshed_articles(store: TableStore) -> DataFrame:
    """One row per stored article: its search document's main fields, how far it has come and its catalog flag."""
    gold = store.read("gold").select("id", "source", "title", "publication_date", "domain", "embedding_model", "embedding")
    return (store.read("bronze").select("id", "msg_id").join(gold, "id").join(store.read("article_status"), "id")
            .join(store.read("catalog").select("id", "is_embedded"), "id")
            .select("id", "msg_id", "source", "title", "publication_date", "domain", "embedding_model", "embedding",
                    "processing_status", "is_embedded"))


def article_refresh(spark: SparkSession, root: str, cut: dt.datetime = REFRESH_CUT) -> DataFrame:
    """New article tables after two refreshes, of what arrived before ``cut`` and of the rest."""
    store = TableStore(spark, run_dir(spark, "article_refresh"))
    inputs = [table(spark, root, name) for name in ("article_messages", "article_vectors", "articles_metadata")]
    for until in (cut, None):
        refresh_articles(store, *inputs, until=until)
    return refreshed_articles(store)
