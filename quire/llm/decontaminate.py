"""Find passages of benchmark items inside documents by a prefix-filtered set join."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import stored, utf8, with_arrow_columns

SHINGLE = 3
# Lower-cases ASCII letters and turns every other ASCII character but digits into a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, ASCII letters in lower case."""
    return text.translate(_WORD_BYTES).split()


def item_windows(items: DataFrame, size: int = 10) -> DataFrame:
    """Distinct ``(item_id, window)``: every run of ``size`` words, or a shorter item's words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for item, text in zip(batch.column("item_id").to_pylist(), utf8(batch, "text")):
                own = words(text)
                found.update((item, b" ".join(own[i:i + size])) for i in range(max(1, len(own) - size + 1)) if own)
            rows = list(found)
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], names=["item_id", "window"])

    texts = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return texts.mapInArrow(run, "item_id string, window binary").distinct()


class WindowIndex:
    """Windows under their rarest shingle, with words and shingles as numbers."""

    def __init__(self, rows: list[tuple[str | None, bytes]]):
        named = defaultdict(list)
        for item, window in rows:
            named[window].append(item)
        split = [w.split() for w in sorted(named)]
        self.items = [sorted(x for x in named[w] if x is not None) for w in sorted(named)]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for own in split for w in own}), 1)}
        self.lengths = np.array([len(own) for own in split], np.int64)
        self.words = np.zeros((len(split), int(self.lengths.max(initial=1))), np.int64)
        for row, own in zip(self.words, split):
            row[:len(own)] = [self.vocabulary[w] for w in own]
        self.base = len(self.vocabulary) + 1
        # Shingles of one, two or SHINGLE words, after the length of the window.
        self.sizes = np.minimum(self.lengths, SHINGLE)
        keys = [(s, np.unique(np.concatenate([self.shingles(row[:n], s) for row, n in zip(self.words[own], self.lengths[own])])))
                for s in range(1, SHINGLE + 1) if (own := self.sizes == s).any()]
        self.keys = dict(keys)
        self.prefixes: dict[int, tuple] = {}

    def numbers(self, text: bytes) -> np.ndarray:
        """The text's words as numbers; 0 for words that no window has."""
        own = words(text)
        return np.fromiter(map(self.vocabulary.get, own, repeat(0)), np.int64, len(own))

    def shingles(self, numbers: np.ndarray, size: int) -> np.ndarray:
        """One number for each run of ``size`` words, or -1 if a word is unknown."""
        n = max(0, len(numbers) - size + 1)
        out, known = np.zeros(n, np.int64), np.ones(n, bool)
        for i in range(size):
            out = out * self.base + numbers[i:i + n]
            known &= numbers[i:i + n] > 0
        return np.where(known, out, -1)

    def occurrences(self, numbers: np.ndarray, size: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the text has one of the sorted ``keys``, and which."""
        own = self.shingles(numbers, size)
        at = np.flatnonzero(own >= 0)
        place = np.minimum(np.searchsorted(keys, own[at]), len(keys) - 1)
        hit = keys[place] == own[at]
        return at[hit], place[hit]

    def order(self, counts: dict[int, np.ndarray]) -> None:
        """Choose each window's prefix: its rarest shingle in all documents.

        A window that must occur whole needs only one shingle as its prefix.
        """
        chosen = defaultdict(list)
        for i, (row, n, size) in enumerate(zip(self.words, self.lengths.tolist(), self.sizes.tolist())):
            place = np.searchsorted(self.keys[size], self.shingles(row[:n], size))
            first = int(counts[size][place].argmin())
            chosen[size].append((place[first], first, i))
        for size, rows in chosen.items():
            place, offset, window = np.array(sorted(rows)).T
            prefix, start = np.unique(place, return_index=True)
            self.prefixes[size] = (self.keys[size][prefix], start, np.diff(np.r_[start, len(place)]), offset, window)

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and window numbers of all windows that occur in the text."""
        starts, found = [], []
        for size, (keys, first, count, offset, window) in self.prefixes.items():
            at, key = self.occurrences(numbers, size, keys)
            for a in range(0, len(at), 4096):
                many = count[key[a:a + 4096]]
                entry = np.repeat(first[key[a:a + 4096]] - np.cumsum(many) + many, many) + np.arange(many.sum())
                start, own = np.repeat(at[a:a + 4096], many) - offset[entry], window[entry]
                fits = (start >= 0) & (start + self.lengths[own] <= len(numbers))
                start, own = start[fits], own[fits]
                same = np.ones(len(own), bool)
                for i in range(self.words.shape[1]):
                    inside = i < self.lengths[own]
                    same &= ~inside | (numbers[np.minimum(start + i, len(numbers) - 1)] == self.words[own, i])
                starts.append(start[same])
                found.append(own[same])
        return (np.concatenate(starts), np.concatenate(found)) if starts else (np.zeros(0, np.int64),) * 2


def _count_shingles(docs: DataFrame, index: WindowIndex) -> dict[int, np.ndarray]:
    """How often each of the index's shingles occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        counts = {size: np.zeros(len(keys), np.int64) for size, keys in own.keys.items()}
        for batch in batches:
            for text in utf8(batch, "text"):
                numbers = own.numbers(text)
                for size, keys in own.keys.items():
                    np.add.at(counts[size], own.occurrences(numbers, size, keys)[1], 1)
        for size, seen in counts.items():
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), size, np.int32)), pa.array(at), pa.array(seen[at])], names=["size", "place", "n"])

    totals = {size: np.zeros(len(keys), np.int64) for size, keys in index.keys.items()}
    for r in docs.select("text").mapInArrow(run, "size int, place long, n long").groupBy("size", "place").agg(F.sum("n").alias("n")).collect():
        totals[r["size"]][r["place"]] = r["n"]
    return totals


def mark_contamination(docs: DataFrame, items: DataFrame, size: int = 10, block: int = 50_000, share: float = 0) -> DataFrame:
    """Append what each document shares with benchmark ``items(item_id, text)``.

    ``n_words``: words of the text; ``hits``: the runs of words, as starts and
    ends, that lie in an occurrence of a window, that is of ``size`` consecutive
    words of an item or of the whole of a shorter one; ``items``: the ids of
    those items, sorted.  Texts that are null or without words have no hits, and
    such items no windows; an item without an id marks words but isn't listed.
    Columns that already have these names are replaced.  An item of fewer than
    ``size`` words counts only in texts of which it makes up at least ``share``.

    Each window is looked up by its rarest shingle over all documents, and only
    where the text is long enough around it; every candidate is then compared
    word by word.  The benchmark is held in blocks of ``block`` windows at most,
    each applied in turn, so memory doesn't grow with it and documents are
    never shuffled.
    """
    windows = stored(item_windows(items, size), "windows")
    blocks = -(-windows.count() // block)
    out = with_arrow_columns(docs, "n_words int, hits array<struct<start:int,end:int>>, items array<string>",
                             lambda: lambda b: [[len(words(t)) for t in utf8(b, "text")], [[]] * b.num_rows, [[]] * b.num_rows])
    part = F.pmod(F.xxhash64("item_id", "window"), F.lit(max(1, blocks)))
    for number in range(blocks):
        index = WindowIndex([(r.item_id, bytes(r.window)) for r in windows.where(part == number).collect()])
        if not len(index.words):
            continue
        index.order(_count_shingles(docs, index))
        out = with_arrow_columns(out.withColumnsRenamed({"hits": "_hits", "items": "_items"}),
                                 "hits array<struct<start:int,end:int>>, items array<string>",
                                 _marker(docs.sparkSession.sparkContext.broadcast(index), size, share)).drop("_hits", "_items")
    return out


def _counting(starts: np.ndarray, found: np.ndarray, lengths: np.ndarray, size: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The occurrences of windows of ``size`` words, and of shorter ones that cover ``least`` words in all."""
    order = np.lexsort((starts, found))
    starts, found = starts[order], found[order]
    gaps = np.where(np.diff(found, append=-1) == 0, np.diff(starts, append=0), size)
    _, window = np.unique(found, return_inverse=True)
    covered = np.bincount(window, np.minimum(gaps, lengths[found]))[window]
    use = (lengths[found] >= size) | (covered >= least)
    return starts[use], found[use]


def _marker(shared, size: int, share: float):
    def start():
        index = shared.value

        def columns(batch):
            hits, items = [], []
            for text, spans, known in zip(utf8(batch, "text"), batch.column("_hits").to_pylist(), batch.column("_items").to_pylist()):
                numbers = index.numbers(text)
                starts, found = index.find(numbers)
                if share and len(found):
                    starts, found = _counting(starts, found, index.lengths, size, share * len(numbers))
                if len(found):
                    edge = np.zeros(len(numbers) + 1, np.int64)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + index.lengths[found], -1)
                    for s in spans:
                        edge[s["start"]] += 1
                        edge[s["end"]] -= 1
                    inside = np.r_[0, np.cumsum(edge) > 0]
                    turns = np.flatnonzero(np.diff(inside))
                    spans = [{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()]
                    known = sorted({*known, *(x for w in np.unique(found).tolist() for x in index.items[w])})
                hits.append(spans)
                items.append(known)
            return [hits, items]

        return columns

    return start


def keep_uncontaminated(docs: DataFrame, items: DataFrame, size: int = 10, share: float = 0.5) -> DataFrame:
    """Drop every document that holds a passage of a benchmark item.

    An item of fewer than ``size`` words may be a common phrase, so it counts
    only if it makes up at least ``share`` of the document's words.
    """
    return mark_contamination(docs, items, size, share=share).where(F.size("hits") == 0).select(*docs.columns)
