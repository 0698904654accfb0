import random

import numpy as np
import xxhash

from quire.llm import simhash
from quire.llm.components import connected_components

SCHEMA = "doc_id long, text string, fp string"


def fingerprint(text: str | None) -> int:
    """By definition, bit by bit."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes: list, linked) -> dict:
    """The smallest node that each can reach."""
    best = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and best[b] < best[a]:
                    best[a], changed = best[b], True
    return best


def test_near_duplicates_match_all_pairs(table):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    base = [[rng.choice(words) for _ in range(rng.randint(40, 200))] for _ in range(12)]
    texts: list[str | None] = []
    for own in base:
        for _ in range(6):
            copy = list(own)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "one", "One", "two words", texts[0]]
    rows = [(i + 1, t, "replaced") for i, t in enumerate(texts)]
    marks = {i: fingerprint(t) for i, t, _ in rows}
    expected = groups(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    found = simhash.near_duplicates(table(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.fp % 2**64, r.component_id) for r in found} == {i: (marks[i], expected[i]) for i in marks}
    kept = simhash.keep_one_each(table([*rows, rows[0], (None, texts[1], "x"), (None, "an unlike text without an id", "x")], SCHEMA)).collect()
    assert sorted((r.doc_id for r in kept if r.doc_id), key=int) == sorted(set(expected.values()))
    assert [r.text for r in kept if r.doc_id is None] == ["an unlike text without an id"]


def test_columns_named_like_keys_stay(table):
    kept = simhash.keep_one_each(table([(1, "some words here", "mine"), (2, "Some words  here", "other")], "doc_id long, text string, _id string"))
    assert [tuple(r) for r in kept.collect()] == [(1, "some words here", "mine")]


def test_links_join_dense_groups_in_blocks(spark):
    rng = np.random.default_rng(3)
    centre = int(rng.integers(0, 1 << 62))
    dense = {centre ^ sum(1 << int(b) for b in rng.choice(12, rng.integers(0, 6), replace=False)) for _ in range(400)}
    fps = sorted(dense | {int(x) for x in rng.integers(0, 1 << 62, 300)})
    expected = groups(fps, lambda a, b: (a ^ b).bit_count() <= 4)
    links = simhash.near_links(spark.createDataFrame([(f,) for f in fps], "fp long"), block=64)
    assert links.count() < 50 * len(fps)
    root = {r.node: r.root for r in connected_components(links).collect()}
    found = {f: root.get(f, f) for f in fps}
    assert len({(found[f], expected[f]) for f in fps}) == len(set(expected.values())) == len(set(found.values()))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len(found) == 121 and len({found[i] for i in range(61)}) == 1 and len({found[i] for i in range(100, 160)}) == 1


def test_no_rows(table):
    assert simhash.near_duplicates(table([], SCHEMA)).collect() == []
    assert simhash.keep_one_each(table([], SCHEMA)).collect() == []
