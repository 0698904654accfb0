"""Groups of documents whose sets of word n-grams overlap, by an exact Jaccard join.

Sets are brought together by signatures that every linked pair must share, and
compared inside the resulting groups by a T-occurrence search over inverted lists.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from heapq import merge

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import ROW_KEY, stored, utf8, with_arrow_columns, with_row_key
from quire.llm.components import connected_components

BLOCK = 1 << 18  # shingles that one side of a piece of work holds
LOOKUP = 2_000_000  # rows of 40 bytes that each executor may hold to pick out texts
LEAST = 3  # shingles of a part whose signature says something
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # 2^64 over the golden ratio


def shingles(text: bytes, size: int = 3) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words are one run, none an empty set.

    ASCII letters are lower-cased and words are split at ASCII white space.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    whole, digest, found = b" ".join(words), xxhash.xxh64_intdigest, []
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = ends[min(size, len(words)) - 1:]
    for at in range(0, len(last), 1 << 16):
        pairs = zip(starts[at:at + (1 << 16)].tolist(), last[at:at + (1 << 16)].tolist())
        found.append(np.unique(np.fromiter((digest(whole[a:b]) for a, b in pairs), np.uint64)))
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def least_overlap(a: int, b: int, percent: int) -> int:
    """Shared members that make ``percent`` of the union of sets of ``a`` and ``b``."""
    return -(-percent * (a + b) // (100 + percent))


class Bands:
    """Ranges of set sizes such that linked sets lie in one range or in neighbouring ones."""

    def __init__(self, percent: int):
        self.percent, self.starts = percent, [1, 2]

    def of(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(100 * self.starts[-1] // self.percent + 1)
        return bisect_left(self.starts, size + 1) - 1

    def most_apart(self, band: int) -> int:
        """The most members that only one of two linked sets has, the smaller one being in ``band``."""
        small = self.starts[band + 1] - 1
        both = small + 100 * small // self.percent
        return (100 - self.percent) * both // (100 + self.percent)


def signatures(members: np.ndarray, bands: Bands) -> Iterator[tuple[np.ndarray, int]]:
    """Signatures that a set may share with linked ones, and how many it does share with each.

    Members are dealt into more parts than a linked set can differ in, so some
    parts are equal; a signature stands for a part and all its members.  Parts
    of very few members are equal by chance and stay out if enough others are
    left.  A set has signatures for its own range of sizes and for the one below.
    """
    own = bands.of(len(members)) if len(members) else 0
    for band in {own, max(0, own - 1)}:
        apart = bands.most_apart(band)
        if not apart:
            continue  # only equal sets are linked
        parts = apart + 1 + apart // 6
        part = members % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        sizes = np.bincount(part.astype(np.int64), minlength=parts)
        ends = np.cumsum(sizes)
        sums = np.r_[np.uint64(0), np.cumsum(members[order])]
        names = (sums[ends] - sums[ends - sizes]) ^ (np.uint64(band << 32) + np.arange(1, parts + 1, dtype=np.uint64)) * SPREAD
        telling = sizes >= LEAST
        shared = int(telling.sum()) - apart
        yield (names[telling], 2 * shared + band % 2) if shared > 0 else (names, 2 + band % 2)


def occurring(lists: list[np.ndarray], least: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers on at least ``least`` of the sorted lists, and on how many, by DivideSkip.

    A number can be missing on few lists only, so it is on one of the shortest;
    these are merged with a heap.  What they hold is then looked up in the
    longer lists by binary search, all numbers at once, and dropped when too few
    lists are left.  Numbers that aren't ``wanted`` are skipped.
    """
    lists = sorted(lists, key=len)
    short, long = lists[:max(0, len(lists) - least + 1)], lists[max(0, len(lists) - least + 1):]
    merged = np.fromiter(merge(*(own[wanted[own]].tolist() for own in short)), np.int64)
    numbers, found = np.unique(merged, return_counts=True)
    for left, own in zip(range(len(long), 0, -1), long):
        if not (possible := found + left >= least).all():
            numbers, found = numbers[possible], found[possible]
        if not len(numbers):
            break
        found = found + (own[np.minimum(np.searchsorted(own, numbers), len(own) - 1)] == numbers)
    return numbers[found >= least], found[found >= least]


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of one that it is linked with, directly or through others."""
    n = len(sets)
    size = np.array([len(s) for s in sets])
    names, member, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), size)
    # Leaders first: sets linked with one of them need no search among each other.
    label, far, leader = np.full(n, -1), [], 0
    while leader < n:
        marked = np.zeros(len(names), bool)
        marked[member[owner == leader]] = True
        common = np.bincount(owner, marked[member], n).astype(np.int64)
        free = label < 0
        near = free & ((100 + percent) * common >= percent * (size + size[leader]))
        label[near] = leader
        # Distances obey the triangle inequality, so these are linked with no set that the leader is.
        far.append((near, common * 100 < (2 * percent - 100) * (size + size[leader] - common)))
        rest = np.flatnonzero(label < 0)
        leader = int(rest[0]) if len(rest) and 8 * near.sum() >= free.sum() else n
    label = np.where(label < 0, np.arange(n), label)

    both = spread[member] > 1
    bounds = np.r_[0, np.cumsum(spread[spread > 1])]
    inverted = np.split(owner[both][np.argsort(member[both], kind="stable")], bounds[1:-1])
    place = np.cumsum(spread > 1) - 1
    held = np.split(place[member[both]], np.cumsum(np.bincount(owner[both], minlength=n))[:-1])
    asks = label != np.bincount(label).argmax()  # all but the biggest cluster look for links, each among those after it
    for i in np.flatnonzero(asks).tolist():
        least = least_overlap(int(size[i]), -(-percent * int(size[i]) // 100), percent)
        if len(held[i]) < least:
            continue
        wanted = (label != label[i]) & (~asks | (np.arange(n) > i))
        for near, away in far:
            if away[i]:
                wanted &= ~near
        found, common = occurring([inverted[t] for t in held[i].tolist()], least, wanted)
        for other in found[(100 + percent) * common >= percent * (size[i] + size[found])].tolist():
            if label[other] != label[i]:
                label[label == label[other]] = label[i]
    return label


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _set_name(members: np.ndarray) -> bytes:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest()


def _short_name(name: bytes) -> int:
    return int.from_bytes(name[:8], "big", signed=True)


def _signature_rows(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(signature, id, want)`` of all distinct sets; a task sends equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), set()
        names = ["signature", "id", "want"]
        for batch in batches:
            out: list[tuple[np.ndarray, int, int]] = []
            for text in utf8(batch, "text"):
                members = shingles(text, size)
                name = _short_name(_set_name(members))
                if name not in seen:
                    seen.add(name)
                    out += [(own, name, want) for own, want in signatures(members, bands)]
            if out:
                many = [len(own) for own, _, _ in out]
                yield pa.RecordBatch.from_arrays([
                    _signed(np.concatenate([own for own, _, _ in out])), pa.array(np.repeat([i for _, i, _ in out], many)),
                    pa.array(np.repeat([w for _, _, w in out], many).astype(np.int32))], names=names)

    return docs.select("text").mapInArrow(run, "signature long, id long, want int")


def _meeting(rows: DataFrame) -> DataFrame:
    """``(id, want, hub)`` for each signature that several sets have; the hub is the first of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, sent = None, False  # the first row of a signature that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            own = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("signature", "id", "want")])
            own = own if kept is None else np.concatenate([kept, own], 1)
            starts = np.flatnonzero(np.r_[True, own[0, 1:] != own[0, :-1]])
            sizes = np.diff(np.r_[starts, own.shape[1]])
            hub = np.repeat(own[1, starts], sizes)
            several = np.repeat(own[1, starts + sizes - 1] != own[1, starts], sizes)
            first = np.r_[True, (own[0, 1:] != own[0, :-1]) | (own[1, 1:] != own[1, :-1])]
            use = several & first
            head = bool(several[0])
            if sent:
                use[0] = False
            yield pa.RecordBatch.from_arrays([pa.array(own[1, use]), pa.array(own[2, use].astype(np.int32)), pa.array(hub[use])], names=["id", "want", "hub"])
            sent = bool(several[-1]) or (len(starts) == 1 and (sent or head))
            kept = own[:, starts[-1], None]

    return rows.repartition("signature").sortWithinPartitions("signature", "id").mapInArrow(run, "id long, want int, hub long")


def _candidates(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(id, root)``: sets that may have linked ones; all sets linked with each other share a root."""
    met = stored(_meeting(_signature_rows(docs, size, percent)).groupBy("id", "want").agg(F.count("*").alias("n"), F.collect_set("hub").alias("hubs"))
                 .where(F.col("n") >= F.shiftright("want", 1)).select("id", F.explode("hubs").alias("hub")), "meeting")
    roots = connected_components(met.toDF("a", "b")).toDF("id", "root")
    return roots.join(met.select("id").distinct(), "id", "left_semi")


def _links(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the ``set`` names of each ``work``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, held = None, {}

        def finish() -> pa.RecordBatch:
            names = list(held)
            root = link_sets(list(held.values()), percent).tolist() if len(held) > 1 else [0]
            pairs = [(a, names[r]) for a, r in zip(names, root) if a != names[r]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in (zip(*pairs) if pairs else [[], []])], names=["a", "b"])

        for batch in batches:
            for own, name, text in zip(batch.column("work").to_pylist(), batch.column("set").to_pylist(), utf8(batch, "text")):
                if own != work and held:
                    yield finish()
                    held = {}
                work = own
                held[name] = shingles(text, size)
        if held:
            yield finish()

    return texts.repartition("work").sortWithinPartitions("work").select("work", "set", "text").mapInArrow(run, "a binary, b binary")


def overlapping_documents(docs: DataFrame, size: int = 3, percent: int = 90, block: int = BLOCK) -> DataFrame:
    """The size of every document's set and the group it belongs to: ``(doc_id, n_shingles, component_id)``.

    A document's set holds its distinct runs of ``size`` words, or all its words
    as one run if they are fewer.  Two documents are linked if what both sets
    hold is ``percent`` or more of what either holds.  ``component_id`` is the
    smallest ``doc_id`` that can be reached over links, the document's own
    included.  Texts that are null or without words have an empty set and are
    linked with nothing.  Repeated rows stay and share a group; a group whose
    documents all lack an id has a null one.

    Equal sets are one set from the start.  Sets that may be linked come
    together by signatures, whatever their number, and no link is missed.  Groups of more
    than ``block`` shingles are cut into blocks that meet in pairs, each pair a
    task's work of its own.
    """

    def start():
        def columns(batch):
            sets = [shingles(t, size) for t in utf8(batch, "text")]
            return [[len(s) for s in sets], [_set_name(s) if len(s) else None for s in sets]]

        return columns

    keyed = with_row_key(docs.select("doc_id", "text"))
    marked = stored(with_arrow_columns(keyed, "n_shingles long, set binary", start).select("doc_id", *ROW_KEY, "n_shingles", "set"), "sets")
    distinct = stored(marked.where("set IS NOT NULL").groupBy("set").agg(
        F.min("doc_id").alias("first"), F.min(F.struct(*ROW_KEY)).alias("row"), F.min("n_shingles").alias("n")), "distinct-sets")

    short = F.conv(F.hex(F.substring("set", 1, 8)), 16, -10).cast("long")  # as _short_name
    members = distinct.withColumn("id", short).join(_candidates(docs, size, percent), "id")
    members = stored(members.select("set", "root", "n", "row.*"), "candidates")
    blocks = members.groupBy("root").agg(F.sum("n").alias("n"), F.count("*").alias("sets")).where("sets > 1").select(
        "root", F.when(F.col("n") <= 2 * block, 1).otherwise(F.ceil(F.col("n") / block)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "root").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    work = F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other"))
    placed = stored(placed.where("blocks = 1 OR own != other").select(*ROW_KEY, "set", work.alias("work")), "work")
    # A lookup of a checked size saves the shuffle of all texts, few of which are wanted.
    placed = F.broadcast(placed) if placed.count() <= LOOKUP else placed.hint("merge")
    links = _links(keyed.select(*ROW_KEY, "text").join(placed, ROW_KEY), size, percent)

    roots = connected_components(links).toDF("set", "root")
    rooted = distinct.select("set", "first").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = stored(rooted.join(groups, "root").select("set", "component_id"), "groups")
    columns = ["doc_id", "n_shingles", "component_id"]
    return marked.join(found, "set").select(columns).union(marked.where("set IS NULL").withColumn("component_id", F.col("doc_id")).select(columns))
