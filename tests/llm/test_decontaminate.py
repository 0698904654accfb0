import random
import re

from quire.llm import decontaminate

SCHEMA = "doc_id long, text string, items string, hits string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, size):
    """Covered words and item ids, trying every window at every place."""
    own, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            window = w[k:k + size]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found |= {name} - {None}
    return hit, sorted(found)


def test_marks_every_occurrence_of_every_window(table):
    rng = random.Random(2)
    draw = lambda n: " ".join(rng.choice("the of A é b2 c".split()) for _ in range(n))
    items = [(str(i), draw(rng.randint(1, 12))) for i in range(25)] + [("x", None), ("y", "!?"), (None, "the of the"), ("1", "c c")]
    docs = [(i, draw(rng.randint(0, 60)).replace(" ", rng.choice([" ", ", ", "\n"])), "x", "x") for i in range(60)]
    docs += [(1, items[0][1], "x", "x"), (None, draw(30), "x", "x"), (70, None, "x", "x"), (71, "", "x", "x"), (72, "nothing alike", "x", "x")]
    source = table(items, "item_id string, text string")
    for block in (50_000, 20):
        found = decontaminate.mark_contamination(table(docs, SCHEMA), source, 5, block).collect()
        assert len(found) == len(docs)
        for r in found:
            hit, names = by_hand(r.text, items, 5)
            assert (r.n_words, {i for s in r.hits for i in range(s.start, s.end)}, r["items"]) == (len(words(r.text)), hit, names)
    kept = decontaminate.keep_uncontaminated(table(docs, SCHEMA), source, 5)
    assert kept.columns == ["doc_id", "text", "items", "hits"] and {70, 71, 72} <= {r.doc_id for r in kept.collect()}


def test_short_items_drop_only_documents_they_make_up(table):
    items = table([("1", "of the"), ("2", "a a"), ("3", "one two three four five six")], "item_id string, text string")
    texts = ["the end of the long story", "Of the, of the!", "a a a b b b b", "a a a b b b", "so one two three four five and then much more text", ""]
    docs = table([(i, t, "x", "x") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in decontaminate.keep_uncontaminated(docs, items, 5).collect()} == {0, 2, 5}


def test_empty_tables(table):
    none = table([], "item_id string, text string")
    assert decontaminate.mark_contamination(table([], SCHEMA), none).collect() == []
    assert [r.hits for r in decontaminate.mark_contamination(table([(1, "a b", "x", "x")], SCHEMA), none).collect()] == [[]]
