import random
import re

import numpy as np
import pytest

from quire.llm import overlap

SCHEMA = "doc_id long, text string, n_shingles string, root string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2)) if words}


def groups(sets: dict, percent: int) -> dict:
    best = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if best[a] < best[b]:
                best[b], changed = best[a], True
    return best


def edited(rng, words, most):
    own = list(words)
    for _ in range(rng.randint(0, most)):
        at = rng.randrange(len(own))
        own[at:at + 1] = rng.choice([[], [f"new{rng.randrange(99)}"], [own[at], "more"]])
    return own


@pytest.mark.parametrize("block", [1 << 20, 700])
def test_groups_match_all_pairs(table, block):
    rng = random.Random(block)
    vocabulary = [f"w{i}é" for i in range(300)]
    texts: list[str | None] = []
    for size in (5, 11, 12, 20, 30, 60, 100, 200):
        base = rng.choices(vocabulary, k=size)
        for _ in range(14):
            base = edited(rng, base, size // 40) if rng.random() < 0.3 else base  # drifts away over a chain of links
            texts.append(" ".join(edited(rng, base, 1 + size // 30)))
    texts += [None, "", " \n", "one", "One", "one two", "one two ", "a b c", "c a b c", texts[30], texts[30].upper().replace("É", "é"), "x " * 70_000, "a b " * 9]
    rows = [(i + 1, t, "mine", "x") for i, t in enumerate(texts)]
    sets = {i: shingles(t) for i, t, *_ in rows}
    expected = groups(sets, 90)
    found = overlap.overlapping_documents(table([*rows, rows[3], (None, texts[3], "x", "x"), (None, None, "x", "x")], SCHEMA), block=block).collect()
    assert len(found) == len(rows) + 3
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id} == {i: (len(s), expected[i]) for i, s in sets.items()}
    assert sorted((r.n_shingles, r.component_id or 0) for r in found if r.doc_id is None) == [(0, 0), (len(sets[4]), expected[4])]


@pytest.mark.parametrize("percent", [60, 80, 90, 97])
def test_linked_sets_share_signatures_and_are_found(percent):
    rng = np.random.default_rng(percent)
    bands = overlap.Bands(percent)
    sets = []
    for size in (1, 2, 9, 10, 11, 19, 25, 70, 300):
        base = rng.integers(0, 1 << 63, size).astype(np.uint64)
        for _ in range(12):
            gone = rng.random(size) < rng.choice([0, 0.5, 1]) * (100 - percent) / 100
            more = rng.integers(0, 1 << 63, rng.integers(0, 1 + size * (100 - percent) // 100)).astype(np.uint64)
            sets.append(np.unique(np.r_[base[~gone], more]))
    sets = [s for s in sets if len(s)]
    expected = groups({i: set(s.tolist()) for i, s in enumerate(sets)}, percent)
    root = overlap.link_sets(sets, percent)
    assert len({(expected[i], int(root[i])) for i in expected}) == len(set(expected.values())) == len(set(root.tolist()))
    signed = [[(set(names.tolist()), want) for names, want in overlap.signatures(s, bands)] for s in sets]
    for a in range(len(sets)):
        for b in range(a):
            same = len(np.intersect1d(sets[a], sets[b]))
            if same < len(sets[a]) == len(sets[b]) or len(sets[a]) != len(sets[b]):
                if same * 100 >= percent * (len(sets[a]) + len(sets[b]) - same):
                    assert any(len(x & y) >= max(m, n) >> 1 for x, m in signed[a] for y, n in signed[b])


def test_numbers_on_enough_lists():
    rng = np.random.default_rng(0)
    for _ in range(50):
        lists = [np.sort(rng.choice(60, rng.integers(1, 40), replace=False)) for _ in range(30)]
        least = int(rng.integers(1, 25))
        counts = np.bincount(np.concatenate(lists), minlength=60)
        wanted = np.arange(60) % 7 > 0
        assert dict(zip(*(x.tolist() for x in overlap.occurring(lists, least, wanted)))) == {x: n for x, n in enumerate(counts.tolist()) if n >= least and x % 7}


def test_no_rows(table):
    assert overlap.overlapping_documents(table([], SCHEMA)).collect() == []
