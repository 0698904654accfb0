import hashlib
import math
import random
import re
import zlib
from collections import Counter

from quire.llm import resample

SCHEMA = "doc_id long, text string, score string, _id string"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def by_definition(docs, items, percent, min_words):
    """Every document's features, weight, score and rank, one at a time."""
    s, t = (Counter(b for text in own for b in features(text)[1]) for own in ([d[1] for d in docs], items))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    rows = {}
    for name, text, *_ in docs:
        n, own = features(text)
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        rows[name] = [n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    best = sorted((d for d in rows if rows[d][0] >= min_words), key=lambda d: (-rows[d][3], d))
    rank = {d: i for i, d in enumerate(best[:percent * len(best) // 100], 1)}
    return {d: (*r[1:], rank.get(d)) for d, r in rows.items()}


def test_ranks_follow_the_definition(table):
    rng = random.Random(1)
    words = "The of é-b2 c_d Straße İstanbul ſo x1 \x00y don't 漢字 K".split(" ")
    docs = [(i, rng.choice([" ", "\n", " ", ", "]).join(rng.choices(words, k=rng.randint(0, 80))), "mine", "x") for i in range(80)]
    docs += [(90, None, "x", "x"), (91, "", "x", "x"), (92, "-- !", "x", "x"), (93, "word " * 70_000, "x", "x"), (94, docs[0][1], "x", "x")]
    items = [" ".join(rng.choices(words[:4], k=30)) for _ in range(9)] + [None]
    target = table([(t,) for t in items], "text string")
    expected = by_definition(docs, items, 20, 15)
    found = resample.importance_ranks(table(docs, SCHEMA), target, percent=20, min_words=15).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found} == expected
    drawn = resample.resample(table(docs, SCHEMA), target, percent=20, min_words=15)
    assert drawn.columns == ["doc_id", "text", "score", "_id"]
    assert {tuple(r) for r in drawn.collect()} == {d for d in docs if expected[d[0]][3]}


def test_repeated_rows_and_rows_without_an_id(table):
    text = "one two three four five"
    docs = [(1, text, "x", "x")] * 3 + [(None, text, "x", "x"), (None, None, "x", "x")]
    found = resample.importance_ranks(table(docs, SCHEMA), table([(text,)], "text string"), percent=100, min_words=5).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4]
    assert [r.rank for r in found if r.n_features == 0] == [None]


def test_no_rows(table):
    none = table([], "text string")
    assert resample.importance_ranks(table([], SCHEMA), none).collect() == []
    assert [r.weight for r in resample.importance_ranks(table([(1, "", "x", "x")], SCHEMA), none).collect()] == [0]
