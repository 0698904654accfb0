import numpy as np

from quire.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_finds_the_nearest(table, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 12))
    rows = [(i, (centres[i % 20] + 0.4 * rng.standard_normal(12)).astype(np.float32).tolist(), "x") for i in range(900)]
    rows += [(1000 + i, rows[0][1], "x") for i in range(200)]  # one vector many times over
    bad = [(2000, None, "x"), (2001, [0.0] * 12, "x"), (2002, [float("nan")] + [1.0] * 11, "x"), (2003, [None] + [1.0] * 11, "x"), (None, rows[1][1], "x"), (2004, [], "x")]
    vectors = table([*rows, *bad, (3000, [1.0, 2.0], "x"), (3020, [2.0, 1.0], "x")], SCHEMA)
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10, sample=300).collect()
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    lists = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        lists.setdefault(r.query_id, []).append((r.id, r.score))
    assert [(i, s) for i, s in lists.pop(3020)] == [(3000, 4.0)] and [i for i, _ in lists.pop(3000)] == [3020]
    assert set(lists) == {i for i in ids.tolist() if i % 20 == 0}
    hits = 0
    for q, own in lists.items():
        scores = (matrix * matrix[ids == q][0]).sum(1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        hits += len({i for i, _ in own} & set(ids[order].tolist()))
        assert len(own) == 10 and own == sorted(own, key=lambda x: (-x[1], x[0]))
        assert all(s == scores[ids == i][0] for i, s in own)
    assert hits >= 0.9 * 10 * len(lists)


def test_no_vectors(table):
    empty = table([], SCHEMA)
    assert neighbours.nearest_neighbours(empty, empty).collect() == []


def test_queries_are_sent_once_to_each_piece():
    """However fine the leaves, a query makes no more rows than there are pieces of work."""
    sizes = np.array([5, 3, 0, 40, 2, 7, 1, 8])
    pieces = neighbours.Pieces.of(sizes, 16)
    found, leaves = pieces.visited(np.array([7, 3, 0, 1, 5, 4]))
    assert found.tolist() == [0, 1, 2, 3, 4, 5]
    assert [sorted(x.tolist()) for x in leaves] == [[0, 1], [3], [3], [3], [4, 5], [7]]
    fine = neighbours.Pieces.of(np.full(1000, 3), 300)
    assert len(fine.visited(np.arange(1000))[0]) == 10
