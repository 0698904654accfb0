"""Account, session and erasure jobs, plus foreign-key and constraint audits."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.maintenance import (
    apply_change_feed, delete_cascade, delete_set_null, deleted_users, foreign_key_orphans,
)
from quire.operators.quality import constraint_violations
from quire.plans.common import DEFAULT_NOW, persist_and_read, table, ts_lit
from quire.session import run_dir

ACCOUNT_COLUMNS = ("id", "email", "nom", "prenom", "institution", "domaines", "is_active",
                   "created_at", "updated_at", "last_login")
CHANGE_COLUMNS = ("nom", "prenom", "institution", "domaines", "is_active")
SESSIONS_AS_OF = dt.datetime(2025, 6, 30, 0, 0, 0)
RESEARCH_DOMAINS = ("genomics", "bioinformatics")


def users_by_domain(spark: SparkSession, root: str, domains: tuple[str, ...] = RESEARCH_DOMAINS) -> DataFrame:
    """Whether each account's declared domains contain any, and all, of ``domains``."""
    wanted = F.array(*[F.lit(d) for d in domains])
    doms = F.coalesce(F.col("domaines"), F.array().cast("array<string>"))
    has_any = F.coalesce(F.arrays_overlap(doms, wanted), F.lit(False))
    has_all = F.forall(wanted, lambda d: F.coalesce(F.array_contains(doms, d), F.lit(False))) & (F.size(doms) > 0)
    return table(spark, root, "user_accounts").select(
        "id", has_any.alias("matches_any"), has_all.alias("matches_all")
    )


def active_sessions(spark: SparkSession, root: str, as_of: dt.datetime = SESSIONS_AS_OF) -> DataFrame:
    """Sessions valid at ``as_of``: active, created, not revoked, not expired."""
    t = ts_lit(as_of)
    s = table(spark, root, "login_sessions")
    cond = (
        (F.col("is_active") == F.lit(True))
        & (F.col("created_at").isNull() | (F.col("created_at") <= t))
        & (F.col("expires_at") > t)
        & (F.col("revoked_at").isNull() | (F.col("revoked_at") > t))
    )
    return s.filter(cond).select("id", "user_id", "created_at", "expires_at")


def session_activity(spark: SparkSession, root: str, as_of: dt.datetime = SESSIONS_AS_OF) -> DataFrame:
    """Per reader with sessions: sessions opened, sessions valid at ``as_of``, distinct addresses,
    and the first and last session start."""
    t = ts_lit(as_of)
    s = table(spark, root, "login_sessions")
    valid = ((F.col("is_active") == F.lit(True))
             & (F.col("created_at").isNull() | (F.col("created_at") <= t))
             & (F.col("expires_at") > t)
             & (F.col("revoked_at").isNull() | (F.col("revoked_at") > t)))
    return s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(F.coalesce(valid, F.lit(False))).alias("n_active"),
        F.count_distinct("ip_address").alias("n_addresses"),
        F.min("created_at").alias("first_session_at"),
        F.max("created_at").alias("last_session_at"),
    )


def account_changes_merge(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Apply the account change feed and write the new account snapshot."""
    accounts = table(spark, root, "user_accounts").select(*ACCOUNT_COLUMNS)
    merged = apply_change_feed(accounts, table(spark, root, "account_updates"), CHANGE_COLUMNS, ts_lit(now))
    return persist_and_read(spark, merged, "account_changes_merge")


def _deleted(spark: SparkSession, root: str) -> DataFrame:
    return deleted_users(table(spark, root, "account_deletions"), table(spark, root, "user_accounts"))


def erase_user_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Activity without any row of a deleted account (repeats kept)."""
    return delete_cascade(table(spark, root, "user_interactions"), _deleted(spark, root))


def erase_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions without any session of a deleted account."""
    return delete_cascade(table(spark, root, "login_sessions"), _deleted(spark, root))


def anonymize_recommendation_logs(spark: SparkSession, root: str) -> DataFrame:
    """Served lists of deleted accounts kept with a NULL user id."""
    return delete_set_null(table(spark, root, "recommendation_logs"), _deleted(spark, root))


def account_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Carry out deletion requests across the four reader tables and report the counts.

    The deleted-user set is computed once and written, so all four new
    snapshots reflect exactly the same request set.
    """
    base = run_dir(spark, "account_erasure")
    _deleted(spark, root).write.mode("overwrite").parquet(f"{base}/deleted_users")
    deleted = spark.read.parquet(f"{base}/deleted_users")
    accounts = table(spark, root, "user_accounts")
    new_tables = {
        "user_accounts": accounts.join(deleted.select(F.col("user_id").alias("id")), "id", "left_anti"),
        "user_interactions": delete_cascade(table(spark, root, "user_interactions"), deleted),
        "login_sessions": delete_cascade(table(spark, root, "login_sessions"), deleted),
        "recommendation_logs": delete_set_null(table(spark, root, "recommendation_logs"), deleted),
    }
    counts = []
    for name, new in new_tables.items():
        new.write.mode("overwrite").parquet(f"{base}/{name}")
        linked = F.col("user_id").isNotNull().cast("long") if name != "user_accounts" else F.lit(0)
        counts.append(table(spark, root, name).select(
            F.lit(name).alias("table_name"), F.lit(1).alias("b"), F.lit(0).alias("a"),
            linked.alias("b_linked"), F.lit(0).alias("a_linked")))
        counts.append(spark.read.parquet(f"{base}/{name}").select(
            F.lit(name).alias("table_name"), F.lit(0).alias("b"), F.lit(1).alias("a"),
            F.lit(0).alias("b_linked"), linked.alias("a_linked")))
    totals = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"),
        F.sum("b_linked").alias("b_linked"), F.sum("a_linked").alias("a_linked"))
    changed = F.when(F.col("table_name") == "recommendation_logs", F.col("b_linked") - F.col("a_linked")) \
        .otherwise(F.col("rows_before") - F.col("rows_after"))
    return totals.select("table_name", F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
                         changed.cast("bigint").alias("rows_changed"))


def interaction_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the reader tables whose user id has no account."""
    accounts = table(spark, root, "user_accounts")
    parts = []
    for name in ("user_interactions", "login_sessions", "recommendation_logs"):
        orphans = foreign_key_orphans(table(spark, root, name).select("id", "user_id"), accounts)
        parts.append(orphans.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "user_id"))
    return reduce(DataFrame.unionByName, parts).dropDuplicates(["table_name", "row_id"])


def constraint_violations_query(spark: SparkSession, root: str) -> DataFrame:
    """Every row that breaks a declared column constraint."""
    return constraint_violations(
        table(spark, root, "user_interactions"), table(spark, root, "user_accounts"),
        table(spark, root, "login_sessions"), table(spark, root, "article_vectors"),
    )


# -- the same results stated in SQL (DuckDB, tables registered as views under their names) --

USERS_BY_DOMAIN_SQL = """
SELECT id,
       coalesce(list_has_any(domaines, ['genomics', 'bioinformatics']), false) AS matches_any,
       coalesce(len(domaines) > 0 AND list_has_all(domaines, ['genomics', 'bioinformatics']), false) AS matches_all
FROM user_accounts
"""

ACTIVE_SESSIONS_SQL = """
SELECT id, user_id, created_at, expires_at FROM login_sessions
WHERE coalesce(is_active, false)
  AND (created_at IS NULL OR created_at <= TIMESTAMPTZ '2025-06-30 00:00:00+00')
  AND expires_at > TIMESTAMPTZ '2025-06-30 00:00:00+00'
  AND (revoked_at IS NULL OR revoked_at > TIMESTAMPTZ '2025-06-30 00:00:00+00')
"""

DELETED_USERS_SQL = """
SELECT DISTINCT d.user_id FROM account_deletions d JOIN user_accounts a ON a.id = d.user_id
"""

ERASE_USER_INTERACTIONS_SQL = f"""
SELECT * FROM user_interactions WHERE user_id NOT IN ({DELETED_USERS_SQL}) OR user_id IS NULL
"""

ERASE_USER_SESSIONS_SQL = f"""
SELECT * FROM login_sessions WHERE user_id NOT IN ({DELETED_USERS_SQL}) OR user_id IS NULL
"""

ANONYMIZE_RECOMMENDATION_LOGS_SQL = f"""
SELECT id, CASE WHEN user_id IN ({DELETED_USERS_SQL}) THEN NULL ELSE user_id END AS user_id,
       query_text, results_ids, algorithm, embedding_model, alpha_value, results_count, latency_ms, "timestamp"
FROM recommendation_logs
"""

ACCOUNT_ERASURE_SQL = f"""
WITH deleted AS ({DELETED_USERS_SQL})
SELECT 'user_accounts' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE id NOT IN (SELECT user_id FROM deleted)) AS rows_after,
       count(*) FILTER (WHERE id IN (SELECT user_id FROM deleted)) AS rows_changed
FROM user_accounts
UNION ALL
SELECT 'user_interactions', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM deleted)),
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM deleted)) FROM user_interactions
UNION ALL
SELECT 'login_sessions', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM deleted)),
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM deleted)) FROM login_sessions
UNION ALL
SELECT 'recommendation_logs', count(*), count(*),
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM deleted)) FROM recommendation_logs
"""

INTERACTION_ORPHANS_SQL = """
SELECT DISTINCT 'user_interactions' AS table_name, id AS row_id, user_id FROM user_interactions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM user_accounts)
UNION ALL
SELECT 'login_sessions', id, user_id FROM login_sessions
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM user_accounts)
UNION ALL
SELECT 'recommendation_logs', id, user_id FROM recommendation_logs
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM user_accounts)
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
    SELECT 'user_interactions' AS table_name, id AS row_key, 'rating_range' AS rule FROM user_interactions
    WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
    UNION ALL SELECT 'user_interactions', id, 'not_null' FROM user_interactions
    WHERE user_id IS NULL OR article_id IS NULL OR action_type IS NULL
    UNION ALL SELECT 'user_interactions', id, 'length' FROM user_interactions
    WHERE length(action_type) > 50 OR length(article_id) > 255
    UNION ALL SELECT 'user_accounts', id, 'not_null' FROM user_accounts
    WHERE email IS NULL OR nom IS NULL OR mot_de_passe IS NULL
    UNION ALL SELECT 'user_accounts', id, 'length' FROM user_accounts
    WHERE length(email) > 255 OR length(nom) > 255 OR length(prenom) > 255 OR length(mot_de_passe) > 255
       OR length(institution) > 500
    UNION ALL SELECT 'login_sessions', id, 'not_null' FROM login_sessions
    WHERE user_id IS NULL OR token IS NULL OR expires_at IS NULL
    UNION ALL SELECT 'article_vectors', article_id, 'dims' FROM article_vectors
    WHERE embedding IS NOT NULL AND len(embedding) <> 64
)
"""

SESSION_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_sessions,
       count(*) FILTER (WHERE coalesce(is_active, false)
                          AND (created_at IS NULL OR created_at <= TIMESTAMPTZ '2025-06-30 00:00:00+00')
                          AND expires_at > TIMESTAMPTZ '2025-06-30 00:00:00+00'
                          AND (revoked_at IS NULL OR revoked_at > TIMESTAMPTZ '2025-06-30 00:00:00+00')) AS n_active,
       count(DISTINCT ip_address) AS n_addresses, min(created_at) AS first_session_at,
       max(created_at) AS last_session_at
FROM login_sessions GROUP BY user_id
"""

ACCOUNT_CHANGES_MERGE_SQL = """
WITH feed AS (
    SELECT DISTINCT change_id, user_id, nom, prenom, institution, domaines, is_active, changed_at FROM account_updates
), latest AS (
    SELECT DISTINCT user_id,
           last_value(nom IGNORE NULLS) OVER w AS nom,
           last_value(prenom IGNORE NULLS) OVER w AS prenom,
           last_value(institution IGNORE NULLS) OVER w AS institution,
           last_value(domaines IGNORE NULLS) OVER w AS domaines,
           last_value(is_active IGNORE NULLS) OVER w AS is_active
    FROM feed
    WINDOW w AS (PARTITION BY user_id ORDER BY changed_at, change_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT a.id, a.email, coalesce(l.nom, a.nom) AS nom, coalesce(l.prenom, a.prenom) AS prenom,
       coalesce(l.institution, a.institution) AS institution, coalesce(l.domaines, a.domaines) AS domaines,
       coalesce(l.is_active, a.is_active) AS is_active, a.created_at,
       CASE WHEN l.user_id IS NOT NULL THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE a.updated_at END AS updated_at,
       a.last_login
FROM user_accounts a LEFT JOIN latest l ON l.user_id = a.id
"""
