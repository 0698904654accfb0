"""Stored article tables: several refreshes leave what one does, and all tables change together."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import bag, data_path
from pyspark.sql import functions as F

from quire.plans import articles, refresh
from quire.plans.common import table
from quire.sources.store import TableStore


def rows(df):
    return bag(df.columns, [tuple(r) for r in df.collect()], df.columns)


def inputs(spark, root):
    return [table(spark, root, n) for n in ("article_messages", "article_vectors", "articles_metadata")]


def test_runs_in_parts_equal_one_run_and_repeating_changes_nothing(spark, tmp_path):
    given = inputs(spark, data_path("odd"))
    whole, parts = (TableStore(spark, f"{tmp_path}/{n}") for n in ("whole", "parts"))
    assert refresh.refresh_articles(whole, *given)
    for month in (6, 13, 19):
        assert refresh.refresh_articles(parts, *given, until=dt.datetime(2024 + month // 12, month % 12 + 1, 1))
    refresh.refresh_articles(parts, *given)
    expected = rows(refresh.refreshed_articles(whole))
    assert rows(refresh.refreshed_articles(parts)) == expected
    for name in ("bronze", "rejected_messages", "vectors", "gold", "article_status"):
        assert rows(parts.read(name)) == rows(whole.read(name)), name
    version = parts.manifest()
    assert not refresh.refresh_articles(parts, *given)
    assert parts.manifest() == version
    stages = parts.read("runs").groupBy("stage").agg(F.sum("records_processed").alias("n"), F.count_if(F.col("status") != "success").alias("bad")).collect()
    assert {r["stage"] for r in stages} == {"bronze", "silver", "gold", "catalog"} and not any(r["bad"] for r in stages)


def test_refreshed_tables_equal_the_whole_builds(spark):
    root = data_path("odd")
    got = refresh.article_refresh(spark, root).persist()
    bronze = articles.bronze_rows(spark, root)
    gold = articles.search_documents(articles.silver_from_bronze(bronze), bronze, table(spark, root, "article_vectors"), "biobert")
    columns = ["id", "source", "title", "publication_date", "domain", "embedding_model", "embedding"]
    assert rows(got.select(columns)) == rows(gold.select(columns))
    assert rows(got.select("id", "msg_id")) == rows(bronze.select("id", "msg_id"))
    usable = {r["article_id"] for r in articles.latest_article_vectors(spark, root).select("article_id").collect()}
    for r in got.collect():
        assert r["processing_status"] == ("gold" if r["embedding"] else "silver") and r["is_embedded"] == (r["id"] in usable)
    got.unpersist()


def test_failed_run_is_logged_and_repeated(spark, tmp_path, monkeypatch):
    given = inputs(spark, data_path("sf0.001"))
    store = TableStore(spark, f"{tmp_path}/store")
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "_gold_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_articles(store, *given)
    assert store.read("bronze") is None and [tuple(r)[1:3] for r in store.read("runs").collect()] == [("gold", "error")]
    assert refresh.refresh_articles(store, *given) and store.read("bronze").count() > 0


def test_store_reads_the_newest_row_of_each_key(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    expected = {}
    for turn in range(11):
        new = {i: turn for i in range(turn, turn + 3)}
        expected |= new
        change = store.begin()
        change.upsert("t", spark.createDataFrame(list(new.items()), "k long, v long"), ["k"])
        assert dict(map(tuple, change.read("t").collect())) == expected
        change.publish()
    assert dict(map(tuple, store.read("t").collect())) == expected and len(store.manifest()["tables"]["t"]["folders"]) < 9
    (tmp_path / "store" / "manifests" / "00000012").mkdir()  # as a run leaves it that is lost while publishing
    late, change = store.begin(), store.begin()
    change.publish()
    assert store.version() == 13 and dict(map(tuple, store.read("t").collect())) == expected
    with pytest.raises(Exception, match="(?i)exist"):
        late.publish()
