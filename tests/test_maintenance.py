"""Keyed maintenance operators on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quire.operators.maintenance import (
    apply_change_feed, delete_cascade, delete_set_null, deleted_users, insert_if_absent, keep_first, upsert,
)
from quire.operators.quality import constraint_violations
from quire.plans.common import ts_lit


def test_erasure_cascades(spark):
    accounts = spark.createDataFrame([("u1",), ("u2",)], "id string")
    deletions = spark.createDataFrame([("u1",), ("u1",), ("ghost",)], "user_id string")
    gone = deleted_users(deletions, accounts)
    inter = spark.createDataFrame([("e1", "u1"), ("e1", "u1"), ("e2", "u2"), ("e3", "nobody")], "id string, user_id string")
    logs = spark.createDataFrame([("l1", "u1"), ("l2", None), ("l3", "u2")], "id string, user_id string")
    assert sorted(r["id"] for r in delete_cascade(inter, gone).collect()) == ["e2", "e3"]
    assert {(r["id"], r["user_id"]) for r in delete_set_null(logs, gone).collect()} == {
        ("l1", None), ("l2", None), ("l3", "u2")}


def test_insert_if_absent_twice_adds_nothing(spark):
    target = spark.createDataFrame([("a", 1)], "id string, v int")
    new = spark.createDataFrame([("a", 9), ("b", 2)], "id string, v int")
    once = insert_if_absent(target, new, "id")
    twice = insert_if_absent(once, new, "id")
    assert sorted(tuple(r) for r in twice.collect()) == [("a", 1), ("b", 2)]


def test_upsert_stamps_touched_rows(spark):
    t0, now = dt.datetime(2024, 1, 1), dt.datetime(2026, 1, 1)
    target = spark.createDataFrame([("a", "old", t0, t0), ("b", "keep", t0, t0)],
                                   "id string, title string, created_at timestamp, updated_at timestamp")
    source = spark.createDataFrame([("a", "old"), ("c", "new")], "id string, title string")
    got = {r["id"]: r for r in upsert(target, source, "id", ["title"], ts_lit(now), {"created_at": ts_lit(now)})
           .collect()}
    assert got["a"]["title"] == "old" and got["a"]["updated_at"] == now and got["a"]["created_at"] == t0
    assert got["b"]["updated_at"] == t0
    assert got["c"]["created_at"] == now and got["c"]["updated_at"] == now


def test_change_feed_last_non_null_wins(spark):
    t = dt.datetime(2024, 1, 1)
    accounts = spark.createDataFrame([("u", "A", "x", t)], "id string, nom string, prenom string, updated_at timestamp")
    changes = spark.createDataFrame(
        [(1, "u", "B", None, t), (1, "u", "B", None, t), (3, "u", None, "y", t), (2, "u", "C", None, t),
         (4, "ghost", "Z", "Z", t)],
        "change_id long, user_id string, nom string, prenom string, changed_at timestamp")
    got = apply_change_feed(accounts, changes, ["nom", "prenom"], ts_lit(dt.datetime(2026, 1, 1))).collect()
    assert [(r["id"], r["nom"], r["prenom"], r["updated_at"]) for r in got] == [
        ("u", "C", "y", dt.datetime(2026, 1, 1))]


def test_keep_first_is_deterministic_under_ties(spark):
    df = spark.createDataFrame([("k", 1, "b"), ("k", 1, "a"), ("k", 2, "c")], "k string, o int, v string")
    assert keep_first(df.repartition(3), ["k"], ["o", "v"]).first()["v"] == "a"


def test_rating_constraint(spark):
    inter = spark.createDataFrame([(str(i), "u", "a", "read", r) for i, r in enumerate([None, 1.0, 5.0, 0.5, 6.0])],
                                  "id string, user_id string, article_id string, action_type string, rating double")
    empty_acc = spark.createDataFrame([], "id string, email string, nom string, prenom string, mot_de_passe string, "
                                          "institution string")
    empty_ses = spark.createDataFrame([], "id string, user_id string, token string, expires_at timestamp")
    empty_vec = spark.createDataFrame([], "article_id string, embedding array<float>")
    got = constraint_violations(inter, empty_acc, empty_ses, empty_vec).filter(F.col("rule") == "rating_range")
    assert sorted(r["row_key"] for r in got.collect()) == ["3", "4"]


def test_column_defaults_fill_and_keep(spark):
    from quire.operators.defaults import column_defaults

    now = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([("u1", "a", None), (None, "b", 1)], "id string, email string, v int")
    got = {r["email"]: r for r in column_defaults(df, "users", ts_lit(now)).collect()}
    assert got["a"]["id"] == "u1" and got["a"]["domaines"] == [] and got["a"]["is_active"] is True
    assert len(got["b"]["id"]) == 36 and got["b"]["created_at"] == now
    again = {r["email"]: r["id"] for r in column_defaults(df, "users", ts_lit(now)).collect()}
    assert again["b"] == got["b"]["id"]


def test_store_table_recreate(spark, tmp_path):
    from quire.sources.tables import store_table

    path = str(tmp_path / "t")
    store_table(spark.createDataFrame([(1,)], "x int"), path)
    store_table(spark.createDataFrame([(2,)], "x int"), path)
    assert [r["x"] for r in spark.read.parquet(path).collect()] == [1]
    store_table(spark.createDataFrame([(3,)], "x int"), path, recreate=True)
    assert [r["x"] for r in spark.read.parquet(path).collect()] == [3]
