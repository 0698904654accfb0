"""Phrases and search yields against plain restatements of their rules."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pytest
import regex

from quire.functions.text import STOP_WORDS
from quire.operators.phrases import article_phrases


def by_rule(texts: list[tuple[str, str]], n: int = 5) -> dict:
    word_count, phrase_count, holders = Counter(), Counter(), defaultdict(set)
    for name, text in texts:
        found = [(m.group().lower(), m.start(), m.end()) for m in regex.finditer(r"[\p{L}\p{Nd}]+", text)]
        word_count.update(w for w, _, _ in found)
        for i, size in itertools.product(range(len(found)), (2, 3, 4)):
            own = found[i:i + size]
            words = [w for w, _, _ in own]
            if (len(own) == size and all(not text[a[2]:b[1]].strip() for a, b in zip(own, own[1:])) and len(set(words)) == size
                    and all(len(w) > 1 and w not in STOP_WORDS for w in words)):
                phrase_count[" ".join(words)] += 1
                holders[" ".join(words)].add(name)
    total, weights = sum(word_count.values()), {}
    for phrase, count in phrase_count.items():
        words = phrase.split()
        weight = round(count * math.log(count * total ** (len(words) - 1) / math.prod(word_count[w] for w in words)), 6)
        if weight > 0 and len(holders[phrase]) > 1:
            weights[phrase] = weight
    out = {}
    for name in {name for name, _ in texts}:
        taken: list[str] = []
        for phrase in sorted((p for p in weights if name in holders[p]), key=lambda p: (-weights[p], p)):
            if len(taken) < n and not set(phrase.split()) & set(" ".join(taken).split()):
                taken.append(phrase)
                out[name, len(taken)] = (phrase, weights[phrase])
    return out


def assert_phrases(rows, expected):
    found = {(r["id"], r["rank"]): (r["phrase"], r["weight"]) for r in rows}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()}
    assert all(found[k][1] == pytest.approx(expected[k][1], abs=2e-6) for k in expected)


def test_phrases_of_made_up_articles(spark):
    texts = [("a", "Gene therapy, gene therapy. Deep neural network of X"), ("b", "The deep neural network for gene-therapy"),
             ("c", "neural network network gene therapy?"), ("c", "Deep"), ("d", "x y"), ("e", ""), ("f", "Ein tiefes Netz; ein tiefes  Netz"), ("g", "tiefes Netz")]
    assert_phrases(article_phrases(spark.createDataFrame(texts, "id string, text string")).collect(), by_rule(texts))
