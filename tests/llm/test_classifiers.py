import random

import numpy as np

from quire.llm import language, quality

SCHEMA = "doc_id long, text string, lang string, score string, pooled string"


def sentence(rng, parts, n):
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_languages_of_held_out_texts(table):
    rng = random.Random(1)
    parts = {"en": ["the", "ing", "er", "th"], "fr": ["é", "eau", "le", "oi"], "ru": ["ов", "на", "ст", "и"]}
    rows = [(i, sentence(rng, parts[x], rng.randint(5, 80)), x, "x", "x") for i, x in enumerate(rng.choices(list(parts), k=300))]
    model = language.train_language_model(table(rows[:200], SCHEMA))
    odd = [(900, None, None, "x", "x"), (901, "", "en", "x", "x"), (902, "12 !?", "en", "x", "x"), (None, rows[0][1] * 50, None, "x", "x")]
    found = {r.doc_id: r for r in language.identify_languages(table(rows[200:] + odd, SCHEMA), model).collect()}
    assert np.mean([found[i].lang_pred == x for i, _, x, _, _ in rows[200:]]) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values()) and found[None].lang_pred == rows[0][2]
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    kept = language.keep_identified(table(rows + odd, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "score", "pooled"] and kept.count() == 301
    assert language.train_language_model(table([], SCHEMA)) is None
    assert {r.lang_pred for r in language.identify_languages(table(rows[:3], SCHEMA), None).collect()} == {"und"}


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    size, batch, steps = 3, 4, 5
    table = rng.standard_normal((3 * size, 256)).astype(np.float32)
    loop = rng.standard_normal((3 * size, size)).astype(np.float32)
    seen, pull = rng.integers(0, 256, (steps, batch)), rng.standard_normal((steps, size, batch)).astype(np.float32)
    loss = lambda: float((language._run(table, loop, seen)[0].astype(np.float64) * pull).sum())
    grads = language._unroll(loop, seen, language._run(table, loop, seen, True)[1], pull)
    for weights, grad, at in ((loop, grads[1], (4, 1)), (loop, grads[1], (7, 2)), (table, grads[0], (2, int(seen[1, 2]))), (table, grads[0], (8, int(seen[0, 0])))):
        old, ends = weights[at], []
        for step in (1e-2, -1e-2):
            weights[at] = old + step
            ends.append(loss())
        weights[at] = old
        assert abs((ends[0] - ends[1]) / 2e-2 - grad[at]) < 0.02 * (1 + abs(grad[at]))


def test_quality_of_held_out_texts(table):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    good = lambda: " ".join(rng.choice(words) for _ in range(60))
    poor = lambda: " ".join(w for _ in range(8) for w in [rng.choice(words)] * 7)
    rows = [(i, good() if i % 3 else poor(), None, "x", "x") for i in range(400)] + [(900, None, None, "x", "x"), (901, "", None, "x", "x"), (None, good(), None, "x", "x")]
    docs = table(rows, SCHEMA)
    labels = table([(i, int(i % 3 > 0)) for i in range(250)] + [(260, None), (None, 1), (3, 0)], "doc_id long, quality int")
    pooled = quality.with_pooled_vectors(docs, quality.word_vectors(docs))
    found = {r.doc_id: r for r in quality.score_quality(pooled, quality.train_quality_model(pooled, labels)).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found.values())
    assert np.mean([found[i].predicted == int(i % 3 > 0) for i in range(250, 400)]) > 0.95
    assert found[900].score == found[901].score
    empty = table([], SCHEMA)
    assert quality.train_quality_model(quality.with_pooled_vectors(empty, quality.word_vectors(empty)), labels) is None
