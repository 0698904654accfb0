"""The trie of all conversation openings: which turns conversations share, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.common import stored
from quire.session import prepare

WIDTH = 16  # bytes that stand for one turn
RUN = 32  # parentheses under one pair of least and greatest excess
CHUNK = 4096  # conversation ids in one text
NO_ENDS = hashlib.sha256().hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, "
        "ends_sha256 string, key binary, parent_key binary")
# Beside nodes, a shard returns the ids of conversations that end on its edges, and its first and last path.
SHARD = NODE + ", ids string, part int, shard int, first binary, last binary, chars array<long>"


class Parentheses:
    """A tree in preorder as balanced parentheses, with the range of excess in every run of them."""

    def __init__(self, signs: np.ndarray):
        self.excess = np.cumsum(signs, dtype=np.int64)
        self.opens = np.flatnonzero(signs > 0)
        runs = -(-len(signs) // RUN)
        self.leaves = 1 << max(0, runs - 1).bit_length()
        room = self.leaves * RUN - len(signs)
        self.padded = np.pad(self.excess, (0, room), constant_values=np.iinfo(np.int64).max // 2).reshape(-1, RUN)
        low, high = [self.padded.min(1)], [np.pad(self.excess, (0, room), constant_values=-1).reshape(-1, RUN).max(1)]
        while len(low[-1]) > 1:
            low.append(low[-1].reshape(-1, 2).min(1))
            high.append(high[-1].reshape(-1, 2).max(1))
        self.low, self.high = (np.concatenate([[0], *reversed(levels)]) for levels in (low, high))

    def closes(self) -> np.ndarray:
        """Where each opening parenthesis is closed: the next place with less excess than before it."""
        out = np.full(len(self.opens), -1)
        wanted = self.excess[self.opens] - 1
        open_ = np.arange(len(self.opens))
        for step in range(1, RUN):  # inside the run
            at = self.opens[open_] + step
            inside = at // RUN == self.opens[open_] // RUN
            at, own = np.where(inside, np.minimum(at, len(self.excess) - 1), 0), wanted[open_]
            hit = inside & (self.excess[at] == own)
            out[open_[hit]] = at[hit]
            open_ = open_[~hit]
        # Past the run: skip all whose excess stays above, in ever larger and then ever smaller steps.
        node = self._after(self.opens[open_] // RUN + self.leaves)
        goal = wanted[open_]
        while (past := (self.low[node] > goal) | (self.high[node] < goal)).any():
            node[past] = self._after(node[past])
        while (above := node < self.leaves).any():
            left = 2 * node[above]
            node[above] = left + ~((self.low[left] <= goal[above]) & (goal[above] <= self.high[left]))
        run = node - self.leaves
        for at in range(0, len(open_), 1 << 16):
            part = slice(at, at + (1 << 16))
            out[open_[part]] = run[part] * RUN + (self.padded[run[part]] == goal[part, None]).argmax(1)
        return out

    @staticmethod
    def _after(node: np.ndarray) -> np.ndarray:
        """The largest subtree that begins where ``node`` ends."""
        following = node + 1
        return following // (following & -following)


def _least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first:last]`` for each pair of bounds; no range is empty."""
    table = [values]
    while len(table[-1]) > 1 << (len(table) - 1):
        step = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    out = np.empty(len(first), values.dtype)
    level = np.log2(last - first).astype(np.int64)
    for i in np.unique(level):
        own = level == i
        out[own] = np.minimum(table[i][first[own]], table[i][last[own] - (1 << i)])
    return out


def _prefix_keys(path: bytes) -> list[bytes]:
    """Names of all nodes of a path, the root first."""
    digest = hashlib.blake2b(digest_size=WIDTH)
    keys = [digest.digest()]
    for at in range(0, len(path), WIDTH):
        digest.update(path[at:at + WIDTH])
        keys.append(digest.digest())
    return keys


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a[:size], np.uint8) != np.frombuffer(b[:size], np.uint8))
    return int(differ[0] if len(differ) else size) // WIDTH


def encode_shard(paths: list[bytes], chars: np.ndarray, ids: np.ndarray) -> dict[str, list]:
    """All nodes of the trie over sorted ``paths``, with what the paths say about them.

    Nodes on the first and the last path may go on in other shards, so they get
    a key and their counts are partial; ids that end there are returned as texts.
    """
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    sizes = np.array([len(p) // WIDTH for p in paths])
    starts = np.r_[0, np.cumsum(sizes)]
    shared = np.zeros(len(paths), np.int64)
    same, depth = np.arange(1, len(paths)), 0
    while len(same := same[(sizes[same] > depth) & (sizes[same - 1] > depth)]):
        same = same[(turns[starts[same] + depth] == turns[starts[same - 1] + depth]).all(1)]
        depth += 1
        shared[same] = depth
    shared[0] = -1  # opens the root, too
    opened = sizes - shared
    closed = np.r_[0, sizes[:-1] - shared[1:]]
    tree = Parentheses(np.r_[np.repeat(np.tile([-1, 1], len(paths)), np.stack([closed, opened], 1).ravel()), np.full(sizes[-1] + 1, -1)])
    depth = tree.excess[tree.opens] - 1
    n = len(depth)
    node = np.arange(n)
    end = node + (tree.closes() - tree.opens + 1) // 2  # a subtree is a stretch of nodes in preorder
    by_depth = np.sort(depth * n + node)
    parent = np.where(depth > 0, by_depth[np.searchsorted(by_depth, (depth - 1) * n + node) - 1] % n, -1)

    total = lambda values: (lambda sums: sums[end] - sums[node])(np.r_[0, np.cumsum(values)])
    last = np.cumsum(opened) - 1  # the node at which each path ends
    first_path, past_path = np.searchsorted(last, node), np.searchsorted(last, end)
    members = past_path - first_path
    opener = np.repeat(np.arange(len(paths)), opened)
    own = np.where(depth > 0, np.r_[chars, 0][np.maximum(starts[opener] + depth - 1, 0)], 0)
    least = _least(ids, first_path, past_path)

    at, right = int(last[-1]), []
    while at >= 0:
        right.append(at)
        at = int(parent[at])
    keys = dict(zip(range(sizes[0] + 1), _prefix_keys(paths[0])))
    keys |= dict(zip(reversed(right), _prefix_keys(paths[-1])))
    ends, texts = [NO_ENDS] * n, []
    finals, begin = np.unique(last, return_index=True)
    for at, a, b in zip(finals.tolist(), begin.tolist(), [*begin[1:].tolist(), len(ids)]):
        if at in keys:
            texts += [(keys[at], int(ids[i]), ",".join(map(str, ids[i:min(i + CHUNK, b)].tolist()))) for i in range(a, b, CHUNK)]
        else:
            ends[at] = hashlib.sha256(",".join(map(str, ids[a:b].tolist())).encode()).hexdigest()
    of_parent = parent.tolist()
    return {
        "conv_id": least.tolist(), "depth": depth.tolist(),
        "parent_conv_id": [None if p < 0 or p in keys else i for p, i in zip(of_parent, least[parent].tolist())],
        "n_convs": members.tolist(), "n_children": np.bincount(parent[1:], minlength=n).tolist(),
        "n_leaves": total(end - node == 1).tolist(), "saved_chars": total((members - 1) * own).tolist(),
        "ends_sha256": ends, "key": [keys.get(i) for i in range(n)], "parent_key": [keys.get(p) for p in of_parent], "texts": texts,
    }


def _paths(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """``(conv_id, path, chars)``: each conversation's turns as fixed-width digests, and their lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).cast("long").alias("chars")).alias("own"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id", F.lit(None).cast(rows.schema["own"].dataType).alias("own")))
    rows = rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("own")).alias("own"))
    path = F.unhex(F.array_join(F.transform("own", lambda t: F.hex(t["digest"])), ""))
    return rows.select("conv_id", path.alias("path"), F.col("own.chars").alias("chars"))


def _encoded(paths: DataFrame, per_shard: int) -> DataFrame:
    """Nodes, ids on edges and edges of all shards; a shard has about ``per_shard`` turns."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                        ("n_leaves", pa.int64()), ("saved_chars", pa.int64()), ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()),
                        ("ids", pa.string()), ("part", pa.int32()), ("shard", pa.int32()), ("first", pa.binary()), ("last", pa.binary()), ("chars", pa.list_(pa.int64()))])

    def rows(columns: dict[str, list]) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * size), f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, shard, held, size = TaskContext.get().partitionId(), 0, [], 0

        def finish() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            paths, chars = table["path"].to_pylist(), table["chars"].combine_chunks()
            found = encode_shard(paths, chars.flatten().to_numpy(), table["conv_id"].to_numpy())
            texts = found.pop("texts")
            whole = rows(found)
            yield from (whole.slice(at, 1 << 14) for at in range(0, whole.num_rows, 1 << 14))
            for at in range(0, len(texts), 64):
                yield rows(dict(zip(("key", "conv_id", "ids"), map(list, zip(*texts[at:at + 64])))))
            yield rows({"part": [part], "shard": [shard], "first": [paths[0]], "last": [paths[-1]], "chars": [chars[0].as_py()]})

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows + len(batch.column("chars").flatten())
            if size >= per_shard:
                yield from finish()
                shard, held, size = shard + 1, [], 0
        if held:
            yield from finish()

    order = ["path", "conv_id"]
    return paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, SHARD)


def _twice_counted(edges: DataFrame) -> DataFrame:
    """What neighbouring shards both count for the nodes that they share, as negative counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for before, first, chars in zip(*(batch.column(c).to_pylist() for c in ("before", "first", "chars"))):
                if before is None:
                    continue
                size = _shared(before, first)
                leaf = len(before) == size * WIDTH  # childless in the shard before
                below = np.cumsum([0, *chars[:size][::-1]])[::-1]
                for depth, key in enumerate(_prefix_keys(first[:size * WIDTH])):
                    out.append((key, depth, -int(depth < size), -int(leaf), int(below[max(depth - 1, 0)])))
            names = ["key", "depth", "n_children", "n_leaves", "saved_chars"]
            kinds = [pa.binary(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)], names=names)

    before = F.lag("last").over(Window.orderBy("part", "shard"))
    return edges.select("first", "chars", before.alias("before")).mapInArrow(run, "key binary, depth long, n_children long, n_leaves long, saved_chars long")


def _hashed_ends(texts: DataFrame) -> DataFrame:
    """``(key, ends)``: the SHA-256 of each key's id texts in order, read as a stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = digest = None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends"])
        for batch in batches:
            for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if own != key:
                    if digest:
                        yield row()
                    key, digest = own, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
        if digest:
            yield row()

    return texts.repartition("key").sortWithinPartitions("key", "conv_id").select("key", "ids").mapInArrow(run, "key binary, ends string")


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, per_shard: int = 1 << 18) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns(conv_id, turn, role, text)``.

    A node of depth d is a sequence of d turns, alike in role and text, with
    which at least one conversation starts; the root, of depth 0, has none.
    Returns its smallest member as ``conv_id``, that of its parent, and

    * ``n_convs``: its members, that is conversations that start with it
    * ``n_children``, ``n_leaves``: nodes one turn longer, and childless ones below it or itself
    * ``saved_chars``: characters that needn't be stored or encoded again if each node from here on is kept once
    * ``ends_sha256``: of the comma-joined ids of the conversations that it is the whole of, in ascending order

    ``ids(conv_id)`` may name conversations that have no turns; they end at the
    root.  A null turn number comes first, equal ones go by a hash of the turn.
    A null role or text counts as empty.  Rows without a ``conv_id`` belong to no
    conversation.  Without conversations there are no rows.

    Conversations are sorted and cut into shards.  A shard's trie is encoded as
    balanced parentheses and yields every node that lies inside it.  Only nodes
    on a shard's first or last path can go on elsewhere; their counts are added
    up, less what two neighbours both counted.  So a turn that very many
    conversations start with is one row for each shard.
    """
    prepare(turns.sparkSession)
    found = stored(_encoded(_paths(turns, ids), per_shard), "trie")
    nodes = found.where("depth IS NOT NULL").drop("ids", "part", "shard", "first", "last", "chars")
    shared = nodes.where("key IS NOT NULL").unionByName(_twice_counted(found.where("part IS NOT NULL")), allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    merged = shared.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.max("parent_key").alias("parent_key"), *sums)
    ends = _hashed_ends(found.where("ids IS NOT NULL"))
    spines = stored(merged.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS))).drop("ends"), "spines")
    parents = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    below = nodes.where("key IS NULL AND parent_key IS NOT NULL").unionByName(spines, allowMissingColumns=True).join(parents, "parent_key", "left")
    inside = nodes.where("key IS NULL AND parent_key IS NULL")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    return inside.select(columns).union(below.withColumn("parent_conv_id", F.col("merged_parent")).select(columns))
