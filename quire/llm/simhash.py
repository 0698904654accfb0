"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import ROW_KEY, rows_of, stored, utf8, with_arrow_columns, with_row_key
from quire.llm.components import connected_components

SEED = 42


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    ASCII letters are lower-cased, words are split at ASCII white space, and
    repeated shingles count each time.  A text of fewer words than ``shingle``
    is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = slice(at, min(at + (1 << 16), n))
        hashes = np.array([digest(whole[a:b], SEED) for a, b in zip(starts[part].tolist(), last[part].tolist())], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """Append ``fp``, the fingerprint as a signed 64-bit number."""

    def start():
        return lambda batch: [np.array([fingerprint(t, shingle) for t in utf8(batch, text)], np.uint64).view(np.int64).tolist()]

    return with_arrow_columns(docs, "fp long", start)


def pivot_table(fps: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Hamming distances from every pivot (rows) to every fingerprint (columns)."""
    return np.bitwise_count(fps[None, :] ^ pivots[:, None])


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions one label, the lowest, following chains to their end."""
    while len(a):
        la, lb = labels[a], labels[b]
        low = np.minimum(la, lb)
        np.minimum.at(labels, la, low)
        np.minimum.at(labels, lb, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
        open_ = labels[a] != labels[b]
        a, b = a[open_], b[open_]


def link_groups(group: np.ndarray, fps: np.ndarray, max_bits: int, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a group within ``max_bits`` of each other.

    ``group`` is sorted.  By the triangle inequality two fingerprints whose
    distances to some pivot differ by more than ``max_bits`` are further apart
    than that; what no pivot rules out is compared exactly.  Instead of all
    near pairs, each fingerprint is linked to one representative.
    """
    n = len(fps)
    table = pivot_table(fps, pivots).astype(np.int8)
    labels = np.arange(n)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, n])
    wide = sizes > 64
    small = np.repeat(~wide, sizes)
    for shift in range(1, int(sizes[~wide].max(initial=1))):
        a = np.flatnonzero(small[:-shift] & (group[:-shift] == group[shift:]))
        for row in table:
            a = a[np.abs(row[a] - row[a + shift]) <= max_bits]
        a = a[np.bitwise_count(fps[a] ^ fps[a + shift]) <= max_bits]
        _merge(labels, a, a + shift)
    for at, size in zip(starts[wide].tolist(), sizes[wide].tolist()):
        own, dist = fps[at:at + size], table[:, at:at + size]
        for r in range(0, size, 128):
            keep = np.abs(dist[0, r:r + 128, None] - dist[0, None, r:]) <= max_bits
            for row in dist[1:]:
                keep &= np.abs(row[r:r + 128, None] - row[None, r:]) <= max_bits
            a, b = np.nonzero(keep)
            near = np.bitwise_count(own[r + a] ^ own[r + b]) <= max_bits
            a, b = at + r + a[near], at + r + b[near]
            apart = labels[a] != labels[b]
            _merge(labels, a[apart], b[apart])
    linked = np.flatnonzero(labels != np.arange(n))
    return fps[linked], fps[labels[linked]]


def near_links(fps: DataFrame, max_bits: int = 4, shared: int = 2, n_pivots: int = 8, block: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fp`` within ``max_bits`` bits.

    The 64 bits are cut into ``max_bits + shared`` fields, of which two near
    fingerprints agree on ``shared`` at least, so every near pair meets under
    some choice of fields.  A group of more than ``block`` fingerprints is cut
    into blocks whose pairs are separate pieces of work, so no task holds more
    than two blocks of it.  More ``shared`` fields mean smaller groups and more
    copies of each row.
    """
    fields = max_bits + shared
    cuts = [64 * i // fields for i in range(fields + 1)]
    masks = [sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in own) for own in combinations(range(fields), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = fps.select("fp", F.posexplode(F.array(*[F.lit(m) for m in signed]))).select(
        "fp", F.col("pos").alias("field"), F.col("fp").bitwiseAND(F.col("col")).alias("part"))
    sizes = keyed.groupBy("field", "part").count().where(F.col("count") > 1).select(
        "field", "part", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    work = (
        keyed.join(sizes, ["field", "part"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("fp", F.xxhash64("field", "part", F.least("own", "other"), F.greatest("own", "other")).alias("work"))
    )
    pivots = np.random.default_rng(SEED).integers(0, 1 << 64, n_pivots, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0

        def links(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, rows
            group, own = (np.concatenate(x) for x in zip(*held))
            cut = len(group) if last else int(np.searchsorted(group, group[-1]))
            held, rows = ([] if last else [(group[cut:], own[cut:])]), len(group) - cut
            if cut:
                a, b = link_groups(group[:cut], own[:cut], max_bits, pivots)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        grown = 1 << 16
        for batch in batches:
            held.append((batch.column("work").to_numpy(), batch.column("fp").to_numpy().view(np.uint64)))
            rows += batch.num_rows
            if rows >= grown:
                yield from links(False)
                grown = max(1 << 16, 2 * rows)
        if held:
            yield from links(True)

    return work.repartition("work").sortWithinPartitions("work").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The fingerprint and group of every document: ``(doc_id, fp, component_id)``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest ``doc_id`` that can be reached over
    links, the document's own included, or null if the whole group has none.
    Texts that are null, empty or without words have fingerprint 0 and are
    linked like any other.  Repeated rows stay and share a group.  Exact copies
    are one fingerprint from the start, and a group of near copies gets a few
    links for each fingerprint, never one for each pair.
    """
    return _grouped(docs, shingle, max_bits).select("doc_id", "fp", "component_id")


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    marked = stored(
        with_fingerprints(with_row_key(docs.select("doc_id", "text")), shingle).select("doc_id", "fp", *ROW_KEY), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    roots = connected_components(near_links(distinct.select("fp"), max_bits)).toDF("fp", "root")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = stored(rooted.join(groups, "root").select("fp", "root", "component_id"), "groups")
    return marked.join(found, "fp")


def keep_one_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Drop near duplicates: the row with the smallest ``doc_id`` of each group stays.

    Rows without an id stay only if their group has no other; of repeated rows
    one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY)).alias("first")
    kept = _grouped(docs, shingle, max_bits).groupBy("root").agg(first).select("first._id", "first._hash")
    return rows_of(docs, kept, once=True)


def hex_fingerprint(fp: str = "fp"):
    return F.lpad(F.lower(F.hex(fp)), 16, "0")
