"""Jobs run twice, late redeliveries, and rules that small made-up rows show."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from helpers import data_path
from pyspark.sql import functions as F

from quire.functions.text import TOKEN, WORD, words
from quire.operators.defaults import column_defaults
from quire.plans import articles, interactions, monitoring
from quire.plans.common import warehouse_table
from quire.plans.stored import stored_tables
from quire.session import shared_table


def test_interaction_load_twice_keeps_ids_unique(spark):
    root = data_path("odd")
    wanted = Counter(r["id"] for r in interactions.accepted_interactions(spark, root).select("id").collect())
    for _ in range(2):
        assert Counter(r["id"] for r in interactions.interaction_ingest(spark, root).select("id").collect()) == wanted
    stored = spark.read.parquet(shared_table(spark, warehouse_table(root, "interactions")))
    assert stored.groupBy("id").count().where("count > 1").isEmpty()


def test_catalog_flags_written_with_the_index_follow_the_vectors(spark):
    root = data_path("odd")
    articles.search_index_build(spark, root)
    written = stored_tables(spark, root).read("catalog")
    wanted = {(r["id"], r["is_embedded"]) for r in articles.catalog_embedding_status(spark, root).collect()}
    assert {(r["id"], r["is_embedded"]) for r in written.collect()} == wanted


def test_expiry_writes_only_the_day_of_the_cut(spark, tmp_path):
    root, start = str(tmp_path), dt.datetime(2025, 6, 2, 12)
    spark.read.parquet(f"{data_path('odd')}/job_logs.parquet").write.parquet(f"{root}/job_logs.parquet")
    store = stored_tables(spark, root, "logs")
    folders = lambda: dict(map(tuple, store.manifest()["tables"]["job_logs"]["folders"]))
    logs = {r["log_id"]: r["timestamp"] for r in spark.read.parquet(f"{root}/job_logs.parquet").collect()}
    for days in (0, 20, 20):
        cut = start + dt.timedelta(days=days)
        before = folders() if store.version() else {}
        kept = {r["log_id"] for r in monitoring.log_retention(spark, root, cut, dt.timedelta(0)).collect()}
        assert kept == {i for i, t in logs.items() if t is None or t >= cut}
        later = {d: f for d, f in before.items() if not d or d > cut.date().isoformat()}
        assert {d: f for d, f in folders().items() if d in later} == later


def test_words_split_before_simple_lower_case(spark):
    df = spark.createDataFrame([("İstanbul, ΟΔΟΣ",)], "t string")
    for pattern in (TOKEN, WORD):
        assert df.select(words(F.col("t"), pattern)).first()[0] == ["istanbul", "οδοσ"]


def test_generated_ids_tell_apart_events_at_different_times(spark):
    rows = [("u", "a", dt.datetime(2025, 1, 1, h)) for h in (1, 2)]
    df = spark.createDataFrame(rows, "user_id string, article_id string, timestamp timestamp")
    ids = [[r["id"] for r in column_defaults(df, "interactions", F.current_timestamp()).orderBy("timestamp").collect()] for _ in range(2)]
    assert ids[0] == ids[1] and len(set(ids[0])) == 2
