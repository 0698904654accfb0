"""Reader-activity jobs: the interaction load and the statistics built on it.

``accepted_interactions`` is the heart of this module: landed activity is
de-duplicated by event id, given an event time, checked against the table
constraints and the account table, and cut into UTC days.  Every reader
statistic and recommender reads its accepted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators.defaults import column_defaults
from quire.operators.maintenance import keep_first
from quire.operators.quality import first_failure
from quire.operators.recommend import ENGAGED_ACTIONS
from quire.plans.common import append_new, persist_and_read, table, warehouse_table
from quire.session import run_dir

INTERACTION_COLUMNS = (
    "id", "user_id", "article_id", "action_type", "rating", "duration_seconds",
    "recommended_by", "event_time", "event_date",
)


REQUIRED_COLUMNS = ("id", "user_id", "article_id", "action_type", "rating", "timestamp", "ingested_at")


def classify_interactions(interactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Landed activity with ``event_time``, ``event_date`` and a rejection ``reason``.

    One row per event id (the earliest delivery).  The account check is an
    equi-join on user id; the hot reader's partition is split by adaptive
    skew handling, and the account side is broadcast when its measured size
    allows.
    """
    checked = with_rejection(keep_first(interactions, ["id"], ["ingested_at"]), accounts)
    event_time = F.coalesce(F.col("timestamp"), F.col("ingested_at"))
    optional = [c for c in ("duration_seconds", "recommended_by") if c in interactions.columns]
    return checked.select(
        "id", "user_id", "article_id", "action_type", "rating", *optional,
        event_time.alias("event_time"), F.to_date(event_time).alias("event_date"), "ingested_at", "reason",
    )


def with_rejection(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Events with the ``reason`` why the interaction table refuses them, NULL if it doesn't."""
    known = accounts.select(F.col("id").alias("user_id"), F.lit(True).alias("_has_account"))
    reason = first_failure([
        (F.col("_has_account").isNull(), "orphan_user"),
        (F.col("user_id").isNull() | F.col("article_id").isNull() | F.col("action_type").isNull(),
         "missing_field"),
        ((F.length("action_type") > 50) | (F.length("article_id") > 255), "too_long"),
        (F.col("rating").isNotNull() & ~F.col("rating").between(1, 5), "rating_range"),
    ])
    return events.join(known, "user_id", "left").select(*events.columns, reason.alias("reason"))


def accepted_interactions(spark: SparkSession, root: str, extra: tuple[str, ...] | None = None) -> DataFrame:
    """Accepted rows of the interaction load (lazy).

    ``extra`` limits the optional columns
    carried through (default: duration_seconds and recommended_by), so unused
    columns are never read.
    """
    keep = ("duration_seconds", "recommended_by") if extra is None else extra
    raw = table(spark, root, "user_interactions").select(*REQUIRED_COLUMNS, *keep)
    classified = classify_interactions(raw, table(spark, root, "user_accounts"))
    cols = [c for c in INTERACTION_COLUMNS if c in classified.columns]
    return classified.filter(F.col("reason").isNull()).select(*cols)


def engaged(df: DataFrame) -> DataFrame:
    """Rows whose action is exactly one of the engagement actions."""
    return df.filter(F.col("action_type").isin(*ENGAGED_ACTIONS))


def interaction_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load landed activity into the day-partitioned interaction table.

    The table is kept between runs: an id that it or the quarantine already
    holds is not written again.  Range partitioning on (event_date, id) keeps
    the files of a day few and balanced even on hot days.  Returned are the
    accepted events of this run's input, stored now or before.
    """
    events = classify_interactions(table(spark, root, "user_interactions"), table(spark, root, "user_accounts"))
    classified = persist_and_read(spark, events, "classified_interactions")
    accepted = classified.filter(F.col("reason").isNull()).select(*INTERACTION_COLUMNS)
    append_new(spark, accepted, warehouse_table(root, "interactions"), partition_by=["event_date"],
                        spread=["event_date", "id"])
    append_new(spark, classified.filter(F.col("reason").isNotNull()), warehouse_table(root, "rejected_interactions"))
    return accepted


# -- statistics ----------------------------------------------------------------



def popular_articles(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per article: interactions, mean rating and distinct readers, most engaged first."""
    rows = engaged(accepted_interactions(spark, root, extra=()))
    return rows.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("nombre_interactions"),
        F.avg("rating").alias("note_moyenne"),
        F.count_distinct("user_id").alias("nombre_utilisateurs"),
    ).orderBy(F.col("nombre_interactions").desc(), F.col("article_id"))


def user_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per account: distinct articles, mean rating and latest activity; inactive readers included."""
    per_user = accepted_interactions(spark, root, extra=()).groupBy("user_id").agg(
        F.count_distinct("article_id").alias("articles_lus"),
        F.avg("rating").alias("note_moyenne"),
        F.max("event_time").alias("derniere_activite"),
    )
    accounts = table(spark, root, "user_accounts").select("id", "email", "nom")
    j = accounts.join(per_user, accounts["id"] == per_user["user_id"], "left")
    return j.select(
        "id", "email", "nom", F.coalesce("articles_lus", F.lit(0)).cast("bigint").alias("articles_lus"),
        "note_moyenne", "derniere_activite",
    )


def recent_interactions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each reader's n most recent accepted interactions, newest first."""
    w = Window.partitionBy("user_id").orderBy(F.col("event_time").desc(), F.col("id").asc())
    ranked = accepted_interactions(spark, root).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "id", "article_id", "action_type", "event_time"
    )


def recommendation_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Activity per recommending algorithm and action type."""
    rows = accepted_interactions(spark, root, extra=("recommended_by",)).filter(F.col("recommended_by").isNotNull())
    return rows.groupBy("recommended_by", "action_type").agg(
        F.count(F.lit(1)).alias("n_interactions"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("article_id").alias("n_articles"),
        F.avg("rating").alias("mean_rating"),
    )


def domain_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per silver article domain."""
    from quire.plans.articles import silver_rows

    silver = silver_rows(spark, root).filter(F.col("domain").isNotNull()).select(
        F.col("id").alias("article_id"), "domain"
    )
    rows = engaged(accepted_interactions(spark, root, extra=())).join(silver, "article_id")
    return rows.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_interactions"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("article_id").alias("n_articles"),
        F.avg("rating").alias("mean_rating"),
    )


def interaction_topic_messages(interactions: DataFrame) -> DataFrame:
    """Unkeyed JSON messages for the interaction topic, nulls kept, time defaulted."""
    from quire.functions.dates import iso_naive_text

    ts = iso_naive_text(F.coalesce(F.col("timestamp"), F.col("ingested_at")))
    value = F.to_json(
        F.struct("user_id", "article_id", "action_type", "rating", "duration_seconds", "recommended_by",
                 ts.alias("timestamp")),
        {"ignoreNullFields": "false"},
    )
    return interactions.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def interaction_topic_publish(spark: SparkSession, root: str, sink_format: str = "parquet") -> DataFrame:
    """Publish every landed interaction to the topic sink (a folder sink here)."""
    from quire.sources.topics import publish

    msgs = interaction_topic_messages(table(spark, root, "user_interactions"))
    path = run_dir(spark, "interaction_topic")
    publish(msgs, sink_format, path)
    return spark.read.format(sink_format).load(path).select("key", "value")


TOPIC_FIELDS = ("user_id string, article_id string, action_type string, rating double, duration_seconds int, "
                "recommended_by string, timestamp string")


def decoded_interactions(messages: DataFrame) -> DataFrame:
    """Events of topic messages: declared defaults filled in, equal events once, an id from the event's values."""
    now = F.current_timestamp()
    fields = messages.select(F.from_json("value", TOPIC_FIELDS).alias("e")).select("e.*").withColumn(
        "timestamp", F.try_to_timestamp("timestamp"))
    return column_defaults(column_defaults(fields, "interactions", now).drop("id").distinct(), "interactions", now)


def interaction_topic_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the interaction topic into a table kept between runs, with a quarantine beside it.

    Messages carry no id.  It is derived from the event's values, so neither
    redelivered messages nor a rerun add a row.  Returned are the accepted
    events of this run's messages.
    """
    messages = interaction_topic_messages(table(spark, root, "user_interactions"))
    readable = F.coalesce(F.startswith(F.schema_of_variant(F.try_parse_json("value")), F.lit("OBJECT")), F.lit(False))
    events = with_rejection(decoded_interactions(messages.filter(readable)), table(spark, root, "user_accounts"))
    events = persist_and_read(spark, events, "interaction_topic_load")
    accepted = events.filter(F.col("reason").isNull()).select(
        "id", "user_id", "article_id", "action_type", "rating", "duration_seconds", "recommended_by", "timestamp")
    refused = events.filter(F.col("reason").isNotNull()).select(
        "id", F.to_json(F.struct(*accepted.columns[1:])).alias("value"), "reason")
    unreadable = messages.filter(~readable).select(
        F.sha2("value", 256).alias("id"), "value", F.lit("undecodable").alias("reason")).distinct()
    append_new(spark, accepted, warehouse_table(root, "topic_interactions"))
    append_new(spark, refused.unionByName(unreadable), warehouse_table(root, "rejected_topic_interactions"))
    return accepted


def served_list_attribution(spark: SparkSession, root: str) -> DataFrame:
    """The served list that last showed a reader the article they acted on, beside the recommender claimed.

    Events and lists of one reader and article are put in order of time and
    each event takes the last list before it, so the work stays linear where
    joining every event with every earlier list would not.
    """
    lists = table(spark, root, "recommendation_logs").filter(
        F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    shown = lists.select(
        "user_id", F.explode(F.array_distinct("results_ids")).alias("article_id"), F.col("timestamp").alias("at"),
        F.col("id").alias("list_id"), "algorithm", "results_ids",
    ).filter(F.col("article_id").isNotNull()).select(
        "user_id", "article_id", "at",
        F.struct("list_id", "algorithm", F.array_position("results_ids", F.col("article_id")).cast("int").alias("position"))
        .alias("list"))
    events = accepted_interactions(spark, root, extra=("recommended_by",)).select(
        "user_id", "article_id", F.col("event_time").alias("at"), "id", F.col("recommended_by").alias("claimed"))
    # At one instant events come first: a list serves only what happens after it.
    order = Window.partitionBy("user_id", "article_id").orderBy(
        "at", F.col("list").isNotNull(), "list.list_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    traced = events.unionByName(shown, allowMissingColumns=True).withColumn(
        "last", F.last("list", ignorenulls=True).over(order)).filter(F.col("id").isNotNull())
    return traced.filter(F.col("last").isNotNull() | F.col("claimed").isNotNull()).select(
        "id", "user_id", "article_id", "last.list_id", "last.algorithm", "last.position", "claimed",
        F.coalesce(F.col("claimed") == F.col("last.algorithm"), F.lit(False)).alias("agrees"))


# -- the same results stated in SQL (DuckDB, tables registered as views under their names) --

ACCEPTED_INTERACTIONS_SQL = """
WITH first_delivery AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at) AS rn FROM user_interactions
    ) WHERE rn = 1
), classified AS (
    SELECT f.*, coalesce(f."timestamp", f.ingested_at) AS event_time,
           CASE WHEN a.id IS NULL THEN 'orphan_user'
                WHEN f.user_id IS NULL OR f.article_id IS NULL OR f.action_type IS NULL THEN 'missing_field'
                WHEN length(f.action_type) > 50 OR length(f.article_id) > 255 THEN 'too_long'
                WHEN f.rating IS NOT NULL AND (f.rating < 1 OR f.rating > 5) THEN 'rating_range'
           END AS reason
    FROM first_delivery f LEFT JOIN user_accounts a ON a.id = f.user_id
)
SELECT id, user_id, article_id, action_type, rating, duration_seconds, recommended_by, event_time,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM classified WHERE reason IS NULL
"""

POPULAR_ARTICLES_SQL = f"""
WITH accepted AS ({ACCEPTED_INTERACTIONS_SQL})
SELECT article_id, count(*) AS nombre_interactions, avg(rating) AS note_moyenne,
       count(DISTINCT user_id) AS nombre_utilisateurs
FROM accepted WHERE action_type IN ('read', 'download', 'bookmark', 'rating')
GROUP BY article_id ORDER BY nombre_interactions DESC, article_id
"""

USER_STATS_SQL = f"""
WITH accepted AS ({ACCEPTED_INTERACTIONS_SQL}),
per_user AS (
    SELECT user_id, count(DISTINCT article_id) AS n, avg(rating) AS r, max(event_time) AS t
    FROM accepted GROUP BY user_id
)
SELECT a.id, a.email, a.nom, coalesce(p.n, 0) AS articles_lus, p.r AS note_moyenne, p.t AS derniere_activite
FROM user_accounts a LEFT JOIN per_user p ON p.user_id = a.id
"""

RECENT_INTERACTIONS_SQL = f"""
WITH accepted AS ({ACCEPTED_INTERACTIONS_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, id) AS rank FROM accepted
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, article_id, action_type, event_time FROM ranked WHERE rank <= 10
"""

RECOMMENDATION_ATTRIBUTION_SQL = f"""
WITH accepted AS ({ACCEPTED_INTERACTIONS_SQL})
SELECT recommended_by, action_type, count(*) AS n_interactions, count(DISTINCT user_id) AS n_users,
       count(DISTINCT article_id) AS n_articles, avg(rating) AS mean_rating
FROM accepted WHERE recommended_by IS NOT NULL GROUP BY recommended_by, action_type
"""

INTERACTION_TOPIC_SQL = """
SELECT CAST(NULL AS VARCHAR) AS key,
       to_json(struct_pack(user_id := user_id, article_id := article_id, action_type := action_type,
                           rating := rating, duration_seconds := duration_seconds,
                           recommended_by := recommended_by,
                           "timestamp" := strftime(timezone('UTC', coalesce("timestamp", ingested_at)),
                                                   '%Y-%m-%dT%H:%M:%S.%f'))) AS value
FROM user_interactions
"""

INTERACTION_TOPIC_LOAD_SQL = """
WITH events AS (
    SELECT DISTINCT user_id, article_id, action_type, rating, coalesce(duration_seconds, 0) AS duration_seconds,
           recommended_by, coalesce("timestamp", ingested_at) AS "timestamp"
    FROM user_interactions
)
SELECT e.* FROM events e
WHERE user_id IN (SELECT id FROM user_accounts) AND length(article_id) <= 255 AND length(action_type) <= 50
  AND (rating IS NULL OR rating BETWEEN 1 AND 5)
"""

SERVED_LIST_ATTRIBUTION_SQL = f"""
WITH accepted AS ({ACCEPTED_INTERACTIONS_SQL}),
served AS (
    SELECT i.id, l.id AS list_id, l.algorithm, list_position(l.results_ids, i.article_id) AS position,
           row_number() OVER (PARTITION BY i.id ORDER BY l."timestamp" DESC, l.id DESC) AS latest
    FROM accepted i JOIN recommendation_logs l
      ON l.user_id = i.user_id AND l."timestamp" < i.event_time AND list_contains(l.results_ids, i.article_id)
)
SELECT i.id, i.user_id, i.article_id, s.list_id, s.algorithm, CAST(s.position AS INTEGER) AS position,
       i.recommended_by AS claimed, coalesce(i.recommended_by = s.algorithm, false) AS agrees
FROM accepted i LEFT JOIN (SELECT * FROM served WHERE latest = 1) s ON s.id = i.id
WHERE s.list_id IS NOT NULL OR i.recommended_by IS NOT NULL
"""
