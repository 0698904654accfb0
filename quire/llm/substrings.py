"""Remove passages that repeat anywhere in a corpus, exact to the byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import ROW_KEY, stored, utf8, with_arrow_columns, with_row_key

BITS = 27  # the set of blocks to compare is sent as a bitmap of 2 ** BITS bits, whatever its size
CROWD = 2048  # contexts of one anchor that a task compares by itself
_TABLE = np.random.default_rng(7).integers(0, 1 << 63, (2, 256), np.uint64) | np.uint64(1)
_FACTORS = np.random.default_rng(8).integers(0, 1 << 63, (2, 32, 2), np.uint64) * np.uint64(2) + np.uint64(1)


def ranks(data: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """A 64-bit rank of the string of ``length`` bytes at each start in ``data``; equal strings have equal ranks.

    Prefix doubling: the rank of a string twice as long joins the ranks at a
    position and at the offset where the first string ends.  Lengths that are
    no power of two take the parts they consist of.
    """
    part, out, done = _TABLE[which][data], None, 0
    for level, (double, join) in enumerate(_FACTORS[which]):
        size = 1 << level
        if length & size:
            out = part if out is None else out[:len(data) - done - size + 1] * join + part[done:]
            done += size
        if 2 * size > length:
            break
        part = part[:-size] * double + part[size:]
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of consecutive string starts that share an anchor: rank of the anchor, first and last start.

    The anchor of a string of ``length`` bytes is the substring of a third of
    its length with the lowest rank, the leftmost of several.  It depends on
    the string alone, so equal strings have equal anchors at equal offsets.
    """
    starts = len(data) - length + 1
    if starts <= 0:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 2
    size = max(1, length // 3)
    own = ranks(data, size)
    width = length - size + 1
    marked = (own & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(own), dtype=np.uint64)
    rows = np.concatenate([marked, np.full(-len(marked) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()[width - 1:width - 1 + starts]
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()[:starts]
    place = (np.minimum(ahead, behind) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return own[place[first]], first, np.r_[first[1:], starts] - 1


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(x, np.uint64).view(np.int64))


def _identity(ids: int, text: int, first: np.ndarray) -> np.ndarray:
    """The place of a block in the bitmap."""
    x = (np.uint64((ids * 0x9E3779B97F4A7C15 ^ text) % 2**64) + first.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) >> np.uint64(64 - BITS)


def _blocks(docs: DataFrame, length: int) -> DataFrame:
    """Every block with its anchor, a digest of all its bytes and its place in the bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows, bodies = [], []
                part = batch.slice(at, 512)
                for i, h, text in zip(part.column("_id").to_pylist(), part.column("_hash").to_pylist(), utf8(part, "text")):
                    anchor, first, last = anchors(np.frombuffer(text, np.uint8), length)
                    n = len(first)
                    if n:
                        rows.append((np.full(n, i), np.full(n, h), first, last, anchor.view(np.int64), _identity(i, h, first).astype(np.int64)))
                        bodies += [xxhash.xxh3_128_digest(text[a:b + length]) for a, b in zip(first.tolist(), last.tolist())]
                if rows:
                    digest = np.frombuffer(b"".join(bodies), np.int64).reshape(-1, 2)
                    columns = [np.concatenate(x) for x in zip(*rows)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2].astype(np.int32)), pa.array(columns[3].astype(np.int32)),
                         pa.array(columns[4]), pa.array(columns[5].astype(np.int32)), pa.array(digest[:, 0]), pa.array(digest[:, 1])],
                        names=["_id", "_hash", "first", "last", "anchor", "bit", "d1", "d2"])

    return docs.select(*ROW_KEY, "text").mapInArrow(run, "_id long, _hash long, first int, last int, anchor long, bit int, d1 long, d2 long")


def _bitmap(rows: DataFrame, bit: str) -> np.ndarray:
    """A bitmap of fixed size with the given places set; Spark joins bits into words first."""
    words = rows.groupBy(F.shiftright(bit, 5).alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, {bit} & 31))").alias("bits")).toArrow()
    out = np.zeros(1 << (BITS - 5), np.uint32)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy().astype(np.uint32)
    return out


def _set(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bits = bits.astype(np.int64)
    return (bitmap[bits >> 5] >> (bits & 31).astype(np.uint32) & 1).astype(bool)


def _contexts(docs: DataFrame, length: int, wanted: np.ndarray, crowded: np.ndarray) -> DataFrame:
    """Bytes of the wanted blocks, by anchor.  Blocks of a crowded anchor are given string by string, as ranks."""
    shared = docs.sparkSession.sparkContext.broadcast((wanted, crowded))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compare, crowd = shared.value
        names = ["_id", "_hash", "first", "anchor", "rank", "body"]
        for batch in batches:
            for i, h, text in zip(batch.column("_id").to_pylist(), batch.column("_hash").to_pylist(), utf8(batch, "text")):
                data = np.frombuffer(text, np.uint8)
                anchor, first, last = anchors(data, length)
                own = np.flatnonzero(_set(compare, _identity(i, h, first)))
                if not len(own):
                    continue
                busy = _set(crowd, anchor[own] >> np.uint64(64 - BITS))
                calm, own = own[~busy], own[busy]
                starts = np.concatenate([np.arange(first[b], last[b] + 1) for b in own]) if len(own) else own
                both = [ranks(data, length, w)[starts] for w in (0, 1)] if len(own) else [np.zeros(0, np.uint64)] * 2
                n, m = len(calm), len(starts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n + m, i)), pa.array(np.full(n + m, h)), pa.array(np.r_[first[calm], starts].astype(np.int32)),
                    _signed(np.r_[anchor[calm], both[0]]), pa.concat_arrays([pa.nulls(n, pa.int64()), _signed(both[1])]),
                    pa.array([text[first[b]:last[b] + length] for b in calm] + [None] * m, pa.binary())], names=names)

    return docs.select(*ROW_KEY, "text").mapInArrow(run, "_id long, _hash long, first int, anchor long, rank long, body binary")


def _runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Ranges that strings at the sorted starts cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.r_[0, cut + 1]].tolist(), starts[np.r_[cut, len(starts) - 1]].tolist()))


def _compare(contexts: DataFrame, length: int) -> DataFrame:
    """Ranges of starts whose strings also occur in another block of the same anchor."""

    def repeated(rows: list[tuple]) -> Iterator[tuple]:
        data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
        sizes = np.array([len(r[4]) for r in rows])
        base = np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        owner = np.repeat(np.arange(len(rows)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = base[owner] + place
        pair = np.stack([ranks(data, length, w)[at] for w in (0, 1)])
        order = np.lexsort(pair)
        same = (pair[:, order[1:]] == pair[:, order[:-1]]).all(0)
        again = np.zeros(len(owner), bool)
        again[order] = np.r_[same, False] | np.r_[False, same]
        hit = np.flatnonzero(again)
        for part in np.split(hit, np.flatnonzero(np.diff(owner[hit])) + 1):
            if len(part):
                i, h, first = rows[owner[part[0]]][:3]
                yield from ((i, h, first + a, first + b) for a, b in _runs(place[part], length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows):
            found = list(repeated(rows))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], t) for k, t in enumerate(kinds)], names=["_id", "_hash", "first", "last"])

        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("_id", "_hash", "first", "anchor", "body"))):
                if len(held) >= CROWD and row[3] != held[-1][3]:
                    yield packed(held)
                    held = []
                held.append(row)
        if held:
            yield packed(held)

    return contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "_id long, _hash long, first int, last int")


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Ranges ``(first, last)`` of positions where a string of ``length`` bytes starts that also starts elsewhere.

    ``docs`` has the row key of ``with_row_key`` and ``text``.

    Positions are ranked by strings of growing length.  Ranking all of them in
    Spark would move many times the corpus, so it starts from anchors, which
    equal strings share: one for some hundred positions.  An anchor that occurs
    once rules out all positions around it.  Where the whole surroundings
    repeat, all of its positions do.  Only for what is left, the edges of
    repeated passages, are strings of the full length ranked one by one.
    """
    blocks = stored(_blocks(docs, length), "blocks")
    kinds = stored(blocks.groupBy("anchor", "d1", "d2").agg(F.count("*").alias("n"), F.min("bit").alias("bit")), "contexts")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    whole = blocks.join(kinds.where("n > 1").select("anchor", "d1", "d2"), ["anchor", "d1", "d2"], "left_semi").select(*ROW_KEY, "first", "last")
    # One block of each kind is compared; of copies, the one that comes first in the bitmap.
    compared = kinds.join(mixed, "anchor")
    wanted = _bitmap(compared, "bit")
    crowded = _bitmap(mixed.where(F.col("kinds") > CROWD).select(F.shiftrightunsigned("anchor", 64 - BITS).cast("int").alias("bit")), "bit")
    contexts = stored(_contexts(docs, length, wanted, crowded), "compared")
    edges = _compare(contexts.where("body IS NOT NULL"), length)
    single = contexts.where("body IS NULL")
    again = single.groupBy("anchor", "rank").count().where("count > 1")
    starts = single.join(again, ["anchor", "rank"], "left_semi").select(*ROW_KEY, "first", F.col("first").alias("last"))
    return whole.unionByName(edges).unionByName(starts)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Appends ``kept`` (the remaining UTF-8 bytes, joined), ``n_bytes``,
    ``n_removed`` and ``spans``, the removed ranges with their ends excluded.
    Elsewhere is any other position, in the same document or another; strings
    never cross documents and are judged on the input, so all copies go.  Rows
    that repeat are documents of their own.  Null and empty texts keep nothing
    and lose nothing.  Columns that already have these names are replaced.
    """
    keyed = with_row_key(docs)
    ranges = repeated_ranges(keyed, length).groupBy(*ROW_KEY).agg(F.collect_set(F.struct("first", "last")).alias("_ranges"))
    joined = keyed.join(ranges, ROW_KEY, "left")

    def start():
        def columns(batch):
            out = []
            for text, ranges in zip(utf8(batch, "text"), batch.column("_ranges").to_pylist()):
                spans: list[dict] = []
                for a, b in sorted((r["first"], r["last"] + length) for r in ranges or []):
                    if spans and a <= spans[-1]["end"]:
                        spans[-1]["end"] = max(b, spans[-1]["end"])
                    else:
                        spans.append({"start": a, "end": b})
                edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((kept, len(text), len(text) - len(kept), spans))
            return [list(x) for x in zip(*out)] if out else [[]] * 4

        return columns

    schema = "kept binary, n_bytes long, n_removed long, spans array<struct<start:int,end:int>>"
    return with_arrow_columns(joined, schema, start).drop(*ROW_KEY, "_ranges")
