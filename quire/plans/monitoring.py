"""Operational jobs: job-log summaries, retention, table counts and serving latency."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.plans.common import table, ts_lit
from quire.plans.stored import append_missing, stored_tables
from quire.sources.tables import TABLES

RETENTION_AS_OF = dt.datetime(2025, 12, 31, 0, 0, 0)
LOG_TTL = dt.timedelta(days=30)
TOPIC_RETENTION = dt.timedelta(hours=168)


def job_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """Event counts by status, latest status and records processed per job and stage."""
    logs = table(spark, root, "job_logs")
    latest_key = F.struct(F.col("timestamp").isNotNull(), F.col("timestamp"), F.col("log_id"))
    return logs.groupBy("spark_job_id", "stage").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("status") == "success").alias("n_success"),
        F.count_if(F.col("status") == "error").alias("n_error"),
        F.count_if(F.col("status") == "running").alias("n_running"),
        F.max_by("status", latest_key).alias("last_status"),
        F.max_by("timestamp", latest_key).alias("last_at"),
        F.sum(F.when(F.col("status") == "success", F.col("records_processed"))).alias("records"),
    )


def job_runs(spark: SparkSession, root: str) -> DataFrame:
    """The runs of each job and stage, rebuilt from its events: start, end and outcome.

    A run ends with its first success or error; the next event starts another.
    A run that hasn't ended has no outcome.
    """
    group = ["spark_job_id", "stage"]
    logs = table(spark, root, "job_logs").where("spark_job_id IS NOT NULL AND timestamp IS NOT NULL")
    final = F.coalesce(F.col("status").isin("success", "error"), F.lit(False))
    before = Window.partitionBy(*group).orderBy("timestamp", "log_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = logs.withColumns({"final": final, "run": 1 + F.coalesce(F.sum(final.cast("bigint")).over(before), F.lit(0))})
    last = lambda column: F.max(F.when(F.col("final"), F.col(column)))  # a run has one final event at most
    return numbered.groupBy(*group, "run").agg(
        F.min("timestamp").alias("started_at"), last("timestamp").alias("ended_at"), last("status").alias("outcome"),
        F.count(F.lit(1)).alias("n_events"), last("records_processed").alias("records"), last("message").alias("message"))


def log_retention(spark: SparkSession, root: str, as_of: dt.datetime = RETENTION_AS_OF,
                  ttl: dt.timedelta = LOG_TTL) -> DataFrame:
    """Expire stored job log events that are older than ``ttl``; undated ones never expire.

    The log table is stored by day.  Newly landed events are added, days before
    the cut are dropped, and only the day that the cut goes through is written
    anew.
    """
    cut = as_of - ttl
    change = stored_tables(spark, root, "logs").begin()
    logs = table(spark, root, "job_logs").select("log_id", "timestamp", "stage", "status", "spark_job_id").withColumn("day", F.to_date("timestamp"))
    if expired := change.now["marks"].get("expired_before"):
        logs = logs.filter(F.col("timestamp").isNull() | (F.col("timestamp") >= F.lit(expired).cast("timestamp")))
    append_missing(change, "job_logs", logs, "log_id", by="day")
    last = cut.date().isoformat()
    change.replace_parts("job_logs", "day", lambda day: F.col("timestamp") >= ts_lit(cut) if day == last else not day or day > last)
    change.mark("expired_before", max(cut.isoformat(sep=" "), expired or ""))
    kept = change.read("job_logs").drop("day")
    change.publish()
    return kept


def message_retention(spark: SparkSession, root: str, as_of: dt.datetime = RETENTION_AS_OF,
                      retention: dt.timedelta = TOPIC_RETENTION) -> DataFrame:
    """Topic messages published inside the retention window."""
    msgs = table(spark, root, "article_messages")
    return msgs.filter(F.col("published_at") >= ts_lit(as_of - retention)).select(
        "msg_id", "msg_key", "published_at"
    )


def table_stats(spark: SparkSession, root: str, names: tuple[str, ...] = TABLES) -> DataFrame:
    """Row count of every stored table."""
    parts = [table(spark, root, n).agg(F.count(F.lit(1)).alias("doc_count")).select(
        F.lit(n).alias("name"), "doc_count") for n in names]
    return reduce(DataFrame.unionByName, parts)


def served_list_latency(spark: SparkSession, root: str) -> DataFrame:
    """List count, exact mean and approximate median / 95th percentile latency per algorithm."""
    logs = table(spark, root, "recommendation_logs")
    lat = F.col("latency_ms").cast("double")
    return logs.groupBy("algorithm").agg(
        F.count(F.lit(1)).alias("n_lists"),
        F.count("latency_ms").alias("n_timed"),
        F.avg(lat).alias("mean_ms"),
        F.percentile_approx(lat, 0.5, 10000).alias("p50_ms"),
        F.percentile_approx(lat, 0.95, 10000).alias("p95_ms"),
    )


# -- the same results stated in SQL (DuckDB, tables registered as views under their names) --

JOB_LOG_SUMMARY_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY spark_job_id, stage
                                 ORDER BY ("timestamp" IS NULL), "timestamp" DESC, log_id DESC) AS rn
    FROM job_logs
)
SELECT spark_job_id, stage, count(*) AS n_events,
       count(*) FILTER (WHERE status = 'success') AS n_success,
       count(*) FILTER (WHERE status = 'error') AS n_error,
       count(*) FILTER (WHERE status = 'running') AS n_running,
       max(status) FILTER (WHERE rn = 1) AS last_status,
       max("timestamp") FILTER (WHERE rn = 1) AS last_at,
       sum(records_processed) FILTER (WHERE status = 'success') AS records
FROM ranked GROUP BY spark_job_id, stage
"""

JOB_RUNS_SQL = """
WITH events AS (
    SELECT *, coalesce(status IN ('success', 'error'), false) AS final FROM job_logs
    WHERE spark_job_id IS NOT NULL AND "timestamp" IS NOT NULL
), numbered AS (
    SELECT *, 1 + coalesce(sum(CAST(final AS BIGINT)) OVER (
        PARTITION BY spark_job_id, stage ORDER BY "timestamp", log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
    FROM events
)
SELECT spark_job_id, stage, CAST(run AS BIGINT) AS run, min("timestamp") AS started_at,
       max("timestamp") FILTER (WHERE final) AS ended_at, max(status) FILTER (WHERE final) AS outcome, count(*) AS n_events,
       max(records_processed) FILTER (WHERE final) AS records, max(message) FILTER (WHERE final) AS message
FROM numbered GROUP BY spark_job_id, stage, run
"""

LOG_RETENTION_SQL = """
SELECT log_id, "timestamp", stage, status, spark_job_id FROM job_logs
WHERE "timestamp" IS NULL OR "timestamp" >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
"""

MESSAGE_RETENTION_SQL = """
SELECT msg_id, msg_key, published_at FROM article_messages
WHERE published_at >= TIMESTAMPTZ '2025-12-24 00:00:00+00'
"""

TABLE_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS name, count(*) AS doc_count FROM {name}" for name in TABLES)
