"""Facet counts and filters against the bronze rows themselves."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from helpers import data_path

from quire.plans import articles


def test_facets_follow_the_bronze_rows(spark):
    root = data_path("odd")
    rows = articles.bronze_rows(spark, root).collect()
    domains = {r["id"]: r["domain"] for r in articles.silver_rows(spark, root).select("id", "domain").collect()}
    counts = Counter()
    for r in rows:
        counts["source", r["source"]] += 1
        counts["journal", r["journal"]] += 1
        counts.update((f, v) for f in ("authors", "keywords", "mesh_terms", "arxiv_categories") for v in set(r[f]) if v is not None)
    assert {(r["field"], r["value"]): r["n_articles"] for r in articles.facet_counts(spark, root).collect()} == counts

    def day(text):
        try:
            return dt.date.fromisoformat(text) if len(text) == 10 else None
        except ValueError:
            return None

    found = {r["id"] for r in articles.article_facet_search(spark, root).collect()}
    assert found == {r["id"] for r in rows if r["source"] == "pubmed" and r["citations_count"] >= 0
                     and (d := day(r["publication_date"])) and dt.date(2020, 1, 1) <= d <= dt.date(2024, 12, 31)}
    domain = Counter(d for d in domains.values() if d).most_common(1)[0][0]
    everything = {"source": None, "date_from": None, "date_to": None, "min_citations": None}
    of_domain = {i for i, d in domains.items() if d == domain}
    assert {r["id"] for r in articles.article_facet_search(spark, root, **everything, domain=domain).collect()} == of_domain
    some = sorted(of_domain)[:3]
    assert {r["id"] for r in articles.article_facet_search(spark, root, **everything, domain=domain, ids=[*some, "none"]).collect()} == set(some)
    embedded = {r["article_id"] for r in articles.model_vectors(spark, root, "scibert").select("article_id").collect()}
    assert {r["id"] for r in articles.article_facet_search(spark, root, **everything, embedding_model="scibert").collect()} == embedded & set(domains)


def test_pending_articles_lack_a_vector(spark):
    root = data_path("odd")
    embedded = {r["article_id"] for r in articles.model_vectors(spark, root).select("article_id").collect()}
    wanted = {r["id"] for r in articles.bronze_rows(spark, root).select("id").collect()} - embedded
    assert {r["id"] for r in articles.pending_articles(spark, root).collect()} == wanted
