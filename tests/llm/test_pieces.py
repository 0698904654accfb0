import os
from collections import Counter

import numpy as np
import pytest

from quire.llm import pieces

SCHEMA = "doc_id long, text string, piece_ids string"
TEXTS = ["", None, "  two  spaces ", "a ▁ b\n\tc\x00", "日本語の文 🎉🎉", "the the the other", " " * 7, "x" * 3000, "\n\n", "the the the other"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_spell_the_text_and_are_reproducible(table, model):
    rows = [(i % 9, t, "replaced") for i, t in enumerate(TEXTS)] + [(None, "no id", "replaced")]
    found = pieces.decode_pieces(pieces.sample_pieces(table(rows, SCHEMA), model), model).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((i, t) for i, t, _ in rows)
    assert all(r.decoded == (r.text or "") for r in found)
    again = pieces.sample_pieces(table(rows[::-1], SCHEMA), model, decoded="text").collect()
    key = lambda r, text: (r.doc_id or -1, text or "", r.piece_ids)
    assert sorted(key(r, r.text) for r in again) == sorted(key(r, r.text) for r in found)
    assert pieces.sample_pieces(table([], SCHEMA), model).collect() == []


def test_draws_follow_the_weights_of_all_segmentations(model):
    sampler = pieces.PieceSampler(model)
    text = " onto"
    weights = {}

    def cut(at, ids, log):
        if at == len(text):
            weights[tuple(ids)] = np.exp(log)
        for end in range(at + 1, len(text) + 1):
            if (i := sampler.pieces.get(text[at:end])) is not None:
                cut(end, [*ids, i], log + sampler.logs[i])

    cut(0, [], 0.0)
    drawn = Counter(tuple(x.tolist()) for x in sampler.encode([text] * 20_000, list(range(20_000))))
    total = sum(weights.values())
    assert len(weights) > 5 and set(drawn) <= set(weights)
    assert all(abs(drawn[k] / 20_000 - w / total) < 0.015 for k, w in weights.items())


def test_frequent_units_stay_when_texts_have_too_many(model, monkeypatch):
    monkeypatch.setattr(pieces, "CACHED", 100)
    sampler = pieces.PieceSampler(model)
    texts = [f"the {'x' * 1000}{i} the" for i in range(500)]
    first = sampler.encode(texts, list(range(500)))
    assert " the" in sampler.units and len(sampler.units) < 500
    again = sampler.encode(texts, list(range(500)))
    assert [x.tolist() for x in again] == [x.tolist() for x in first]
    assert [sampler.decode(x.tolist()) for x in again] == texts
