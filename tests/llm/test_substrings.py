import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from quire.llm import substrings

SCHEMA = "doc_id long, text string, kept string"


def removed(texts: list[bytes], length: int) -> list[list[bool]]:
    """Marks every byte of a string that starts at two places or more."""
    starts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        mark = [False] * len(t)
        for i in range(len(t) - length + 1):
            if starts[t[i:i + length]] > 1:
                mark[i:i + length] = [True] * length
        out.append(mark)
    return out


def corpus(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    draw = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [draw(rng.randint(20, 120)) for _ in range(6)]
    texts: list[str | None] = [draw(rng.randint(0, 60)) + rng.choice(shared) + draw(rng.randint(0, 60)) + rng.choice(shared)[5:] for _ in range(40)]
    near = draw(200)
    texts += [near] * 5 + [near[:i * 9] + "#" + near[i * 9:] for i in range(20)] + ["ab" * 60, "", None, "x" * 100, draw(9)]
    return texts


@pytest.mark.parametrize("length", [30, 37])
@pytest.mark.parametrize("crowd", [2048, 2])
def test_removes_exactly_the_bytes_of_repeated_strings(table, monkeypatch, length, crowd):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    texts = corpus(length)
    rows = [(i, t, "replaced") for i, t in enumerate(texts)] + [(3, texts[3], "replaced"), (None, texts[4], "replaced")]
    found = substrings.remove_repeats(table(rows, SCHEMA), length).collect()
    assert len(found) == len(rows)
    every = [(t or "").encode() for _, t, _ in rows]
    expected = Counter(
        (i, bytes(b for b, gone in zip(t, mark) if not gone), sum(mark)) for (i, _, _), t, mark in zip(rows, every, removed(every, length)))
    assert Counter((r.doc_id, bytes(r.kept), r.n_removed) for r in found) == expected
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed and r.n_bytes == len((r.text or "").encode()) for r in found)


def test_no_rows(table):
    assert substrings.remove_repeats(table([], SCHEMA)).collect() == []


def test_equal_strings_have_equal_ranks():
    data = np.frombuffer(hashlib.sha256(b"x").digest() * 3, np.uint8)
    for length in (1, 7, 32, 33):
        ranks = substrings.ranks(data, length).tolist()
        strings = [data[i:i + length].tobytes() for i in range(len(data) - length + 1)]
        assert len(ranks) == len(strings) and len(set(ranks)) == len(set(strings)) == len(set(zip(ranks, strings)))
