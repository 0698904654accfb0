"""Recommenders and evaluation metrics against plain-Python computations."""

from __future__ import annotations

import datetime as dt
import math

import brute_force as B
import numpy as np
import pytest
from helpers import data_path, duck
from quire.plans.articles import model_vectors
from quire.plans.interactions import ACCEPTED_INTERACTIONS_SQL

ENGAGED = ("read", "download", "bookmark", "rating")


@pytest.fixture(scope="module")
def accepted():
    _, rows = duck(data_path("sf0.01"),
                   f"select user_id, article_id, action_type, rating, event_time from ({ACCEPTED_INTERACTIONS_SQL})")
    return rows


def collaborative(rows, k=10):
    users_of, arts_of, touched = {}, {}, {}
    for u, a, act, _, _ in rows:
        touched.setdefault(u, set()).add(a)
        if act in ENGAGED:
            users_of.setdefault(a, set()).add(u)
            arts_of.setdefault(u, set()).add(a)
    out = {}
    for u, mine in arts_of.items():
        scores = {}
        for a in mine:
            for v in users_of[a]:
                for b in arts_of[v]:
                    if b != a and b not in touched[u]:
                        scores.setdefault(b, 0.0)
        for b in scores:
            scores[b] = sum(len(users_of[a] & users_of[b]) / math.sqrt(len(users_of[a]) * len(users_of[b]))
                            for a in mine if a != b)
        out[u] = B.top(scores, k)
    return out


def test_domain_engagement_matches_python(spark, accepted):
    from quire.plans.articles import silver_rows
    from quire.plans.interactions import domain_engagement

    root = data_path("sf0.01")
    dom = {r["id"]: r["domain"] for r in silver_rows(spark, root).collect() if r["domain"] is not None}
    want = {}
    for u, a, act, rating, _ in accepted:
        if act in ENGAGED and a in dom:
            w = want.setdefault(dom[a], [0, set(), set(), []])
            w[0] += 1
            w[1].add(u)
            w[2].add(a)
            if rating is not None:
                w[3].append(rating)
    got = {r["domain"]: r for r in domain_engagement(spark, root).collect()}
    assert set(got) == set(want)
    for d, (n, users, arts, ratings) in want.items():
        g = got[d]
        assert (g["n_interactions"], g["n_users"], g["n_articles"]) == (n, len(users), len(arts))
        if ratings:
            assert math.isclose(g["mean_rating"], sum(ratings) / len(ratings))
        else:
            assert g["mean_rating"] is None
