"""Approximate nearest neighbours with a hierarchical k-means tree."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.common import stored

BLOCK = 32_768  # most vectors, and about as many queries, that one piece of work holds
SPREAD = 16  # pieces of work that smaller tables are cut into, so that all cores get work
SCORED_AT_ONCE = 1 << 22  # scores that a task holds at a time


@dataclass
class Node:
    """A split of the space: children are nodes or, at the bottom, leaf numbers."""

    centres: np.ndarray
    children: list = field(default_factory=list)


def _clusters(rows: np.ndarray, k: int, rng: np.random.Generator, turns: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centres of k-means and the rows' clusters; empty clusters disappear."""
    centres = rows[rng.choice(len(rows), k, replace=False)]
    for _ in range(turns):
        own = _closest(rows, centres)
        used, own = np.unique(own, return_inverse=True)
        centres = np.stack([np.bincount(own, x, len(used)) for x in rows.T], 1) / np.bincount(own)[:, None]
    return centres, _closest(rows, centres)


def _closest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) / 2 - rows @ centres.T).argmin(1)


class Tree:
    """A k-means tree over a sample; every vector belongs to one leaf."""

    def __init__(self, sample: np.ndarray, branches: int = 16, leaf: int = 32, seed: int = 0):
        self.leaves = 0
        self.rng = np.random.default_rng(seed)
        self.root = self._split(sample, branches, leaf)

    def _split(self, rows: np.ndarray, branches: int, leaf: int):
        if len(rows) > leaf:
            centres, own = _clusters(rows, min(branches, -(-len(rows) // leaf)), self.rng)
            parts = np.unique(own)
            if len(parts) > 1:  # equal vectors can't be split
                return Node(centres[parts], [self._split(rows[own == i], branches, leaf) for i in parts])
        self.leaves += 1
        return self.leaves - 1

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the closest centre on every level."""
        out = np.zeros(len(rows), np.int64)
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if not isinstance(node, Node):
                out[at] = node
            elif len(at):
                own = _closest(rows[at], node.centres)
                todo += [(child, at[own == i]) for i, child in enumerate(node.children)]
        return out

    def visit(self, query: np.ndarray, most: int | None = None) -> list[int]:
        """Leaves in best-bin-first order: a priority queue holds all branches not yet taken,
        and the one whose centre has the largest inner product with the query is next."""
        queue, found, turn = [(0.0, 0, self.root)], [], 0
        while queue and len(found) < (most or self.leaves):
            _, _, node = heapq.heappop(queue)
            if not isinstance(node, Node):
                found.append(node)
                continue
            for score, child in zip((node.centres @ query).tolist(), node.children):
                turn += 1
                heapq.heappush(queue, (-score, turn, child))
        return found


def usable(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """``(id, vector)`` of all rows with an id and a vector of finite numbers that isn't zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.select(F.col(key).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _best(ids: np.ndarray, rows: np.ndarray, query_id: int, query: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k nearest of a block.  ``rough`` scores choose; the exact ones, summed alike for all, decide."""
    rough = np.where(ids == query_id, -np.inf, rough)
    if len(rough) > k:
        least = np.partition(rough, len(rough) - k)[len(rough) - k]
        at = np.flatnonzero(rough >= least - 1e-9 * (1 + abs(least))) if np.isfinite(least) else np.flatnonzero(rough > -np.inf)
    else:
        at = np.flatnonzero(rough > -np.inf)
    if len(at) > 4 * k:  # many equal vectors: the smallest ids of each score suffice
        at = at[np.lexsort((ids[at], -np.round(rough[at], 12)))][:4 * k]
    exact = (rows[at] * query).sum(1)
    order = np.lexsort((ids[at], -exact))[:k]
    return ids[at][order], exact[order]


FOUND = "query_id long, id long, score double"


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k best of each query among the vectors of the same piece of ``work`` that are in one of its ``leaves``."""

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("leaf").combine_chunks()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            left = left.combine_chunks()
            ids, rows, asked = right["id"].to_numpy(), _matrix(right["vector"].chunk(0)), _matrix(left["vector"].chunk(0))
            held, starts = np.unique(right["leaf"].to_numpy(), return_index=True)
            ends, names, leaves = np.append(starts[1:], len(ids)), left["id"].to_pylist(), left["leaves"].chunk(0)
            step = max(1, SCORED_AT_ONCE // len(ids))
            for at in range(0, len(asked), step):
                wanted, part = leaves.slice(at, step), asked[at:at + step]
                row, leaf = pc.list_parent_indices(wanted).to_numpy(), wanted.flatten().to_numpy()
                order = np.argsort(leaf, kind="stable")
                row, leaf = row[order], leaf[order]
                rough = np.full((len(part), len(ids)), -np.inf)
                for own, start, end in zip(held, starts, ends):
                    visitors = row[np.searchsorted(leaf, own):np.searchsorted(leaf, own, side="right")]
                    rough[visitors, start:end] = part[visitors] @ rows[start:end].T
                for name, query, scores in zip(names[at:at + step], part, rough):
                    near, score = _best(ids, rows, name, query, scores, k)
                    found.append((np.full(len(near), name), near, score))
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found)], names=["query_id", "id", "score"])

    return queries.groupBy("work").cogroup(vectors.groupBy("work")).applyInArrow(best, FOUND)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``(query_id, id, score, rank)`` by comparing a bounded set of queries with all vectors, block by block."""
    asked = [(r.id, r.vector) for r in queries.collect()]
    shared = vectors.sparkSession.sparkContext.broadcast((np.array([i for i, _ in asked]), [np.array(v) for _, v in asked]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows = shared.value
        for batch in batches:
            ids, block = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            out = [(q, *_best(ids, block, q, v, block @ v, k)) for q, v in zip(names.tolist(), rows) if len(v) == block.shape[1]]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat([q for q, _, _ in out], [len(i) for _, i, _ in out])),
                                                  pa.array(np.concatenate([i for _, i, _ in out])), pa.array(np.concatenate([s for _, _, s in out]))], names=["query_id", "id", "score"])

    return _top(vectors.mapInArrow(run, FOUND), k)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", column: str = "embedding",
    recall: float = 0.95, sample: int = 50_000, probes: int = 200,
) -> DataFrame:
    """The ``k`` nearest of each query by inner product: ``(query_id, rank, id, score)``.

    ``queries`` are rows of the same kind as ``vectors``; a query is never its
    own neighbour.  Ties go to the smaller id.  Vectors that are null, zero or
    hold null or non-finite numbers take no part, nor do rows without an id;
    vectors meet only those of their own length.

    A k-means tree is fitted on at most about ``sample`` vectors, and every
    vector is put into its leaf.  ``probes`` queries at most are compared with
    all vectors, and the number of leaves that queries visit is widened until
    these find ``recall`` of their true neighbours.  Leaves are dealt into pieces
    of work with about as many vectors each.  A query is sent once to every piece
    that holds leaves it visits, and gets ``k`` candidates back.
    """
    spark = vectors.sparkSession
    every = stored(usable(vectors, key, column).withColumn("size", F.size("vector")), "vectors")
    asked = stored(usable(queries, key, column).withColumn("size", F.size("vector")), "queries")
    out = spark.createDataFrame([], "query_id long, rank int, id long, score double")
    for row in every.groupBy("size").count().orderBy("size").collect():
        own, wanted = every.where(F.col("size") == row["size"]).drop("size"), asked.where(F.col("size") == row["size"]).drop("size")
        drawn = lambda df, most, n: df.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(np.ceil((1 << 20) * min(1.0, most / max(1, n)))))
        tree = Tree(np.array([r.vector for r in drawn(own, sample, row["count"]).select("vector").limit(2 * sample).collect()]).reshape(-1, row["size"]))
        found = _nearest_in_tree(tree, own, wanted, drawn(wanted, probes, wanted.count()), k, recall)
        out = out.unionByName(found.select("query_id", "rank", "id", "score"))
    return out


@dataclass
class Pieces:
    """How the leaves are dealt into pieces of work: small leaves share one, large ones are cut into several."""

    first: np.ndarray  # the first piece of each leaf
    count: np.ndarray  # and how many it has

    @classmethod
    def of(cls, sizes: np.ndarray, most: int) -> Pieces:
        first, count, piece, held = np.zeros(len(sizes), np.int64), np.maximum(1, -(-sizes // most)), 0, 0
        for leaf, size in enumerate(sizes.tolist()):
            if held and held + size > most:
                piece, held = piece + 1, 0
            first[leaf] = piece
            if size > most:
                piece += int(count[leaf])
            else:
                held += size
        return cls(first, count)

    def visited(self, leaves: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The pieces that hold any of the leaves, and which of the leaves each of them holds."""
        n = self.count[leaves]
        piece = np.repeat(self.first[leaves] + n - np.cumsum(n), n) + np.arange(n.sum())
        order = np.argsort(piece, kind="stable")
        found, starts = np.unique(piece[order], return_index=True)
        return found, np.split(np.repeat(leaves, n)[order], starts[1:])


def _with_leaf(vectors: DataFrame, tree) -> DataFrame:
    """Append the ``leaf`` that each vector belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(tree.value.assign(_matrix(batch.column("vector"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaf], names=[*batch.schema.names, "leaf"])

    return vectors.select("id", "vector").mapInArrow(run, "id long, vector array<double>, leaf long")


def _visits(queries: DataFrame, tree, most: int, pieces) -> DataFrame:
    """One row for each ``piece`` that a query visits, with those of its ``most`` leaves that lie there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pieces.value.visited(np.array(tree.value.visit(q, most))) for q in _matrix(batch.column("vector"))]
            if not found:
                continue
            leaves = [x for _, lists in found for x in lists]
            offsets = np.cumsum([0, *map(len, leaves)])
            own = batch.take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x, _ in found])))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(np.concatenate([x for x, _ in found])),
                 pa.LargeListArray.from_arrays(offsets, np.concatenate(leaves)).cast(pa.list_(pa.int64()))],
                names=[*batch.schema.names, "piece", "leaves"])

    return queries.select("id", "vector").mapInArrow(run, "id long, vector array<double>, piece long, leaves array<long>")


def _nearest_in_tree(tree: Tree, vectors: DataFrame, queries: DataFrame, tried: DataFrame, k: int, recall: float) -> DataFrame:
    context = vectors.sparkSession.sparkContext
    shared = context.broadcast(tree)
    placed = stored(_with_leaf(vectors, shared), "leaves")
    most = leaves_to_visit(tree, exact_neighbours(tried, vectors, k).join(placed.select("id", "leaf"), "id"), tried, recall)
    sizes = np.zeros(tree.leaves, np.int64)
    for row in placed.groupBy("leaf").count().collect():
        sizes[row["leaf"]] = row["count"]
    pieces = Pieces.of(sizes, min(BLOCK, max(1, -(-int(sizes.sum()) // SPREAD))))
    dealt = context.broadcast(pieces)
    # Queries are cut into parts too, so that no task gets all that visit a piece.  Every part meets the whole piece.
    parts = max(1, -(-queries.count() // BLOCK))
    places = F.broadcast(vectors.sparkSession.createDataFrame(
        list(zip(range(tree.leaves), pieces.first.tolist(), pieces.count.tolist())), "leaf long, first long, count long"))
    held = placed.join(places, "leaf").select(
        "id", "vector", "leaf", (F.col("first") + F.pmod(F.xxhash64("id"), "count")).alias("piece"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    visits = _visits(queries, shared, most, dealt).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    work = F.struct("piece", "part").alias("work")
    return _top(_search(visits.select("id", "vector", "leaves", work), held.select("id", "vector", "leaf", work), k), k)


def leaves_to_visit(tree: Tree, truth: DataFrame, queries: DataFrame, recall: float) -> int:
    """The fewest leaves per query that hold ``recall`` of the true neighbours ``(query_id, leaf)``."""
    order = {r.id: {leaf: i for i, leaf in enumerate(tree.visit(np.array(r.vector)), 1)} for r in queries.collect()}
    turns = np.sort([order[r.query_id][r.leaf] for r in truth.select("query_id", "leaf").collect()])
    return int(turns[min(len(turns) - 1, int(np.ceil(recall * len(turns))))]) if len(turns) else 1
