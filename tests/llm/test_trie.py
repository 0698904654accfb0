import hashlib
import random

import numpy as np
import pytest

from quire.llm import trie

SCHEMA = "conv_id long, turn int, role string, text string, path string, key string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]


def by_definition(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(name)
    out = set()
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(x) == len(node) + 1 for x in below),
            sum(not any(len(y) == len(x) + 1 and y[:-1] == x for y in below) for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("per_shard", [1, 25, 1 << 18])
def test_nodes_match_their_definition(table, per_shard):
    rng = random.Random(per_shard)
    # Made-up turns of few kinds, so that many conversations share their start.
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "é𝄞", "a longer text"]))
    conversations = {i * 7: [turn() for _ in range(rng.choice([1, 1, 2, 3, 6]))] for i in range(120)}
    conversations |= {i: list(conversations[0]) for i in range(1001, 1040)}
    conversations[5000] = [turn() for _ in range(60)]
    conversations[5001] = conversations[5000][:40]
    rows = [(c, n, *t, "x", "x") for c, turns in conversations.items() for n, t in enumerate(turns)]
    rows = [(c, n or None, r or None, t or None, *x) for c, n, r, t, *x in rows] + [(None, 1, "user", "lost", "x", "x")]
    conversations[9999] = []
    found = trie.conversation_trie(table(rows, SCHEMA), table([(9999,), (0,), (None,)], "conv_id long"), per_shard)
    assert found.columns == COLUMNS
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == by_definition(conversations)


def test_parentheses_close_where_a_stack_says():
    rng = np.random.default_rng(1)
    for size in (1, 2, 40, 3000):
        signs, depth = [1], 1
        for _ in range(size):
            signs.append(1 if depth == 1 or rng.random() < 0.5 else -1)
            depth += signs[-1]
        signs += [-1] * depth
        stack, expected = [], {}
        for at, sign in enumerate(signs):
            if sign > 0:
                stack.append(at)
            else:
                expected[stack.pop()] = at
        tree = trie.Parentheses(np.array(signs))
        assert dict(zip(tree.opens.tolist(), tree.closes().tolist())) == expected


def test_equal_turn_numbers_and_no_rows(table):
    rows = [(c, 1, "user", t, "x", "x") for c in (1, 2) for t in ("b", "a", "b")]
    assert sorted((r.depth, r.n_convs) for r in trie.conversation_trie(table(rows, SCHEMA)).collect()) == [(0, 2), (1, 2), (2, 2), (3, 2)]
    assert trie.conversation_trie(table([], SCHEMA)).collect() == []
