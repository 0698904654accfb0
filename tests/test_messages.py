"""Topic decoding, validation, bronze and schema audit against plain-Python rules."""

from __future__ import annotations

import brute_force as B
import duckdb
import pytest
from helpers import data_path, norm

from quire.operators.quality import schema_audit, validate_articles
from quire.plans import articles
from quire.sources.messages import decode_messages


def messages(folder):
    return duckdb.sql(
        f"select msg_id, published_at, msg_value from '{data_path(folder)}/article_messages.parquet'").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_rules(spark, folder):
    got = {r["msg_id"]: (r["is_valid"], r["reason"]) for r in
           articles.validate_articles_query(spark, data_path(folder)).collect()}
    want = {}
    for msg_id, _, value in messages(folder):
        r = B.reason(B.decode(value))
        want[msg_id] = (r is None, r)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bronze_first_arrival_wins(spark, folder):
    got = {r["id"]: r.asDict() for r in articles.bronze_rows(spark, data_path(folder)).collect()}
    want = B.bronze([(m, B.utc(p), v) for m, p, v in messages(folder)])
    assert set(got) == set(want)
    for i, w in want.items():
        for k, v in w.items():
            assert norm(got[i][k]) == norm(v), (i, k)


def test_decode_keeps_corrupt_rows_visible(spark):
    rows = [(1, None, "2024-01-01 00:00:00", '{"id": "a", "title": " t ", "authors": null, "extra": 1}'),
            (2, "k", "2024-01-01 00:00:00", '{"id": "b"'),
            (3, None, "2024-01-01 00:00:00", '[1, 2]')]
    df = spark.createDataFrame(rows, "msg_id long, msg_key string, published_at string, msg_value string")
    got = {r["msg_id"]: r for r in decode_messages(df.withColumn("published_at", df.published_at.cast("timestamp")))
           .collect()}
    assert got[1]["is_corrupt"] is False and got[1]["title"] == " t " and got[1]["authors"] is None
    assert got[2]["is_corrupt"] is True and got[2]["id"] is None
    assert got[3]["is_corrupt"] is True


@pytest.mark.parametrize("title,source,want", [
    (" ", "pubmed", "blank_title"), (" ", "web", "invalid_source"), ("", "pubmed", "missing_title"),
    ("x", "PubMed", "invalid_source"), ("x", "manual ", "invalid_source"), ("x", "s2orc", None),
    (" \t", "arxiv", "blank_title"),
])
def test_validator_first_failure(spark, title, source, want):
    df = spark.createDataFrame([("i", source, title, "2024-01-01T00:00:00", False)],
                               "id string, source string, title string, collected_at string, is_corrupt boolean")
    assert validate_articles(df).first()["reason"] == want


def test_schema_audit_codes(spark):
    rows = [(1, '{"id": "a", "source": "web", "title": "t", "collected_at": "2024-01-01T00:00:00"}'),
            (2, '{"id": 5, "title": null, "authors": "x", "citations_count": "3", "collected_at": "soon"}'),
            (3, 'not json'),
            (4, '{"id": "a", "source": "pubmed", "title": "t", "collected_at": "2024-01-01T00:00:00",'
                ' "processing_status": "done", "unknown": 1}')]
    df = spark.createDataFrame(rows, "msg_id long, msg_value string")
    got = {r["msg_id"]: r["warnings"] for r in schema_audit(df).collect()}
    assert got[1] == ["enum_source"]
    assert got[2] == ["missing_source", "missing_title", "type_id", "type_authors", "type_citations_count",
                      "type_collected_at"]
    assert got[3] == ["corrupt"]
    assert got[4] == ["enum_processing_status"]


def test_bronze_rerun_adds_nothing(spark):
    root = data_path("odd")
    wanted = {r["id"]: r for r in articles.bronze_rows(spark, root).select(*articles.BRONZE_COLUMNS).collect()}
    for _ in range(2):
        rows = articles.bronze_articles_load(spark, root).collect()
        assert len(rows) == len(wanted) and {r["id"]: r for r in rows} == wanted


def test_article_topic_round_trip(spark):
    import json

    root = data_path("odd")
    bronze = {r["id"]: r.asDict() for r in articles.bronze_rows(spark, root).collect()}
    got = {r["key"]: json.loads(r["value"]) for r in articles.article_topic_publish(spark, root).collect()}
    assert set(got) == set(bronze)
    for i, msg in got.items():
        assert len(msg) == 18 and msg["references"] == [] and "pmid" in msg and "arxiv_id" in msg
        b = bronze[i]
        for f in ("title", "abstract", "authors", "keywords", "mesh_terms", "journal", "pmid", "arxiv_id"):
            assert msg[f] == b[f]
        assert msg["collected_at"] == (b["collected_at"].strftime("%Y-%m-%dT%H:%M:%S.%f") if b["collected_at"] else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_article_defaults_fill_partial_records(spark, folder):
    template = articles.TEMPLATE_DEFAULTS
    want = {}
    for msg_id, _, value in messages(folder):
        obj = B.decode(value)
        if B.reason(obj) is None and obj["source"] in ("s2orc", "manual"):
            filled = [f for f in template if obj.get(f) is None]
            want[msg_id] = ({f: (template[f] if obj.get(f) is None else obj[f]) for f in template}, filled)
    got = {r["msg_id"]: r for r in articles.article_defaults(spark, data_path(folder)).collect()}
    assert set(got) == set(want)
    for m, (fields, filled) in want.items():
        assert got[m]["filled_fields"] == filled
        for f, v in fields.items():
            assert got[m][f] == v, (m, f)
