"""Each query against an SQL statement of its result, on the sf0.01 tables and on the odd-row copy."""

from __future__ import annotations

import pytest
from helpers import data_path, duck

from quire.plans import  interactions


def test_popular_articles_most_engaged_first(spark):
    rows = interactions.popular_articles(spark, data_path("sf0.01")).collect()
    counts = [r["nombre_interactions"] for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_interaction_topic_values_parse_back(spark):
    import json

    root = data_path("odd")
    got = sorted(json.dumps(json.loads(r["value"]), sort_keys=True)
                 for r in interactions.interaction_topic_publish(spark, root).collect())
    _, rows = duck(root, interactions.INTERACTION_TOPIC_SQL)
    want = sorted(json.dumps(json.loads(v), sort_keys=True) for _, v in rows)
    assert got == want
