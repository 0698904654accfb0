"""Works, citations, lineage, starter lists, semantic search and learned domains."""

from __future__ import annotations

from collections import Counter

import pytest
from helpers import assert_same, data_path, duck

from quire.operators.starter import starter_recommendations
from quire.plans import articles, documents, interactions, links


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_load_and_attribution_match_sql(spark, folder):
    root = data_path(folder)
    loaded = interactions.interaction_topic_load(spark, root)
    assert_same(loaded, duck(root, interactions.INTERACTION_TOPIC_LOAD_SQL), loaded.columns[1:])
    assert loaded.select("id").distinct().count() == loaded.count()
    assert_same(interactions.served_list_attribution(spark, root), duck(root, interactions.SERVED_LIST_ATTRIBUTION_SQL))


def test_works_chain_over_identifiers(spark):
    # Made-up articles: a chain over all three identifiers, a long chain of DOIs, and one without links.
    rows = [("a", "1 ", None, ""), ("b", "1", "2101.1_v2", "x"), ("c", "", "2101.1v11", "https://doi.org/10.5/AB"),
            ("d", None, None, "10.5/ab"), ("e", "", "v3", ""), ("f", None, "v1", None)]
    rows += [(f"n{i:02}", str(100 + i // 2), None, f"10.9/{(i + 1) // 2}") for i in range(40)]
    df = spark.createDataFrame(rows, "id string, pmid string, arxiv_id string, doi string")
    found = {r["id"]: (r["work_id"], r["n_articles"]) for r in links.works(df).collect()}
    assert found == ({x: ("a", 4) for x in "abcd"} | {x: (x, 1) for x in "ef"} | {f"n{i:02}": ("n00", 40) for i in range(40)})


def test_starter_lists_equal_sorting_all_articles(spark):
    readers = [("new", ["x"]), ("old", ["x", "y"]), ("none", [])]
    arts = [(f"a{i:02}", [["x"], ["y"], ["x", "y"], []][i % 4], i % 5) for i in range(40)]
    touched = [("old", f"a{i:02}") for i in range(0, 40) if i % 3]
    want = set()
    for user, topics in readers:
        left = [(not set(t) & set(topics), -n, a) for a, t, n in arts if (user, a) not in touched]
        want |= {(user, i, a, not other, -n) for i, (other, n, a) in enumerate(sorted(left)[:10], 1)}
    got = starter_recommendations(
        spark.createDataFrame(readers, "user_id string, topics array<string>"),
        spark.createDataFrame(arts, "article_id string, topics array<string>, n_readers long"),
        spark.createDataFrame(touched, "user_id string, article_id string"), block=9)
    assert {tuple(r) for r in got.collect()} == want


def test_domain_model_beats_the_most_frequent_domain(spark):
    rows = documents.article_domain_model(spark, data_path("sf0.1")).collect()
    common = Counter(r["known_domain"] for r in rows if r["known_domain"] and not r["is_test"])
    most = min(common, key=lambda d: (-common[d], d))
    held = [r for r in rows if r["is_test"]]
    right, base = (sum(r["known_domain"] == guess(r) for r in held) for guess in (lambda r: r["predicted_domain"], lambda r: most))
    assert len(held) >= 50 and right >= 1.5 * base
    assert all(r["predicted_domain"] in common for r in rows)


def test_document_audit_warns_of_nulls(spark):
    root = data_path("odd")
    warned = {(r["collection"], r["doc_id"]): r["warnings"] for r in documents.document_schema_audit(spark, root).collect()}
    for r in articles.silver_articles(spark, root).collect():
        own = warned["articles_enriched", r["id"]]
        assert own == sorted(own) and {w for w in own if not w.startswith("type_embedding")} == {
            f"type_{name}" for name, value in r.asDict().items() if value is None}
