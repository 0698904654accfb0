"""The tables that jobs keep between runs, one store for each folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans.common import ts_lit, warehouse_table
from quire.session import shared_table
from quire.sources.store import Change, TableStore


def stored_tables(spark: SparkSession, root: str, area: str = "articles") -> TableStore:
    """The store that all jobs over ``root`` share for one area: articles, profiles or logs."""
    return TableStore(spark, shared_table(spark, warehouse_table(root, area)))


def append_missing(change: Change, name: str, rows: DataFrame, key: str = "id", by: str | None = None) -> DataFrame:
    """Append rows whose ``key`` a table lacks, a folder for each value of ``by``; returns those.

    ``rows`` have unique keys.
    """
    stored = change.read(name)
    if stored is not None:
        rows = rows.join(stored.select(key), key, "left_anti").select(*rows.columns)
    return change.append(name, rows, by)


def log_stage(change: Change, stage: str, rows: DataFrame, job_id: str, now: dt.datetime, status: str = "success") -> None:
    """Append a stage's outcome and its number of rows to the runs."""
    change.append("runs", rows.agg(F.count(F.lit(1)).alias("records_processed")).select(
        ts_lit(now).alias("timestamp"), F.lit(stage).alias("stage"), F.lit(status).alias("status"),
        F.lit(job_id).alias("spark_job_id"), "records_processed"))


def stored_articles(store: TableStore) -> DataFrame | None:
    """The bronze articles with what later jobs have found out: status, references and citation counts."""
    articles = store.read("bronze")
    for name in ("article_status", "article_citations"):
        later = store.read(name)
        if articles is None or later is None:
            continue
        own = [c for c in later.columns if c != "id"]
        joined = articles.join(later.withColumnsRenamed({c: f"_{c}" for c in own}), "id", "left")
        articles = joined.select(*[F.coalesce(f"_{c}", c).alias(c) if c in own else F.col(c) for c in articles.columns],
                                 *[F.col(f"_{c}").alias(c) for c in own if c not in articles.columns])
    return articles
