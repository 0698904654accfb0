"""Draw documents whose word n-grams resemble a target collection, by importance resampling."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.common import ROW_KEY, numbered, rows_of, stored, utf8, with_arrow_columns, with_row_key

WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # everything in ASCII but digits and lower-case letters
CACHED = 1_000_000  # pieces of text whose words a task remembers


class Words:
    """Splits lower-cased texts into words with the ``Split`` pre-tokenizer.

    No word crosses white space, so each distinct run between white space is
    split once and remembered.
    """

    def __init__(self):
        from tokenizers import Regex, pre_tokenizers

        self.split = pre_tokenizers.Split(Regex(WORD_GAP), "removed")
        self.known: dict[bytes, bytes] = {}

    def _words(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each piece with its words, joined by one space."""
        for at in range(0, len(pieces), 256):  # long texts take longer to split
            own = pieces[at:at + 256]
            runs = [p.decode() for p in own]
            words: list[list[str]] = [[] for _ in own]
            ends = np.cumsum([len(r) + 1 for r in runs])
            found = self.split.pre_tokenize_str(" ".join(runs))
            for (word, _), i in zip(found, np.searchsorted(ends, [start for _, (start, _) in found], "right").tolist()):
                words[i].append(word)
            yield from zip(own, (" ".join(w).encode() for w in words))

    def __call__(self, texts: list[bytes]) -> Iterator[list[bytes]]:
        pieces = [t.lower().split() for t in texts]
        new = dict(self._words([p for p in set().union(*pieces) if p not in self.known]))
        if len(self.known) < CACHED:  # frequent pieces come early
            self.known.update(new)
            new = {}
        self.known.update(new)
        for own in pieces:
            yield b" ".join(map(self.known.__getitem__, own)).split()
        for piece in new:
            del self.known[piece]


def window_buckets(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """Buckets of all runs of 1 to ``longest`` words, joined by one space.

    A run's checksum goes on from that of the run without its last word, over
    the stretch between their ends.
    """
    found = []
    for at in range(0, len(words), 1 << 16):
        own = words[at:at + (1 << 16) + longest - 1]
        sums = list(map(crc32, own[:1 << 16]))
        found.append(np.array(sums, np.uint32) % buckets)
        stretches = [b" " + w for w in own]
        for size in range(1, longest):
            sums = list(map(crc32, stretches[size:], sums))
            found.append(np.array(sums, np.uint32) % buckets)
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def with_features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Append ``n_words`` and ``features``, the buckets of all runs as 16-bit numbers."""
    if buckets > 1 << 16:
        raise ValueError("at most 65,536 buckets")

    def start():
        words = Words()

        def columns(batch):
            own = [(len(w), window_buckets(w, longest, buckets).astype("<u2").tobytes()) for w in words(utf8(batch, "text"))]
            return list(zip(*own))

        return columns

    return with_arrow_columns(texts, "n_words long, features binary", start)


def _histogram(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; each task passes on its sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column("features"):
                counts += np.bincount(np.frombuffer(own.as_buffer(), "<u2"), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in featured.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the source, add-one smoothed."""
    s_all, t_all = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * t_ / ((s + 1) * s_)))
                     for s, t, t_, s_ in zip(source.tolist(), target.tolist(), [s_all] * len(source), [t_all] * len(source))], np.int64)


def gumbel(key: str, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on ``seed`` and the key alone.

    Adding such noise to log weights and keeping the highest sums draws without
    replacement in proportion to the weights.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, longest: int = 3, buckets: int = 10_000, seed: int = 42,
) -> DataFrame:
    """Score all documents by likeness to ``target(text)`` and draw ``percent`` of them.

    Returns ``(doc_id, n_features, weight, score, rank)`` and the row key, one
    row per document.  Features are all runs of up to ``longest`` words, hashed
    into ``buckets``; ``weight`` sums what the buckets gain in the target over
    all documents.  ``score`` adds seeded noise, and the best scores among
    documents of ``min_words`` or more get ranks from 1, ties going to the
    smaller ``doc_id``.  ``rank`` is null for all others.  A text that is null or
    without words has no features and weight 0; a null ``doc_id`` comes before
    others.  Repeated rows are ranked each for itself.
    """
    featured = stored(with_features(with_row_key(docs.select("doc_id", "text")), longest, buckets).drop("text"), "features")
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(
        _histogram(featured, buckets), _histogram(with_features(target.select("text"), longest, buckets), buckets)))

    def start():
        return lambda batch: [[int(gains.value[np.frombuffer(own.as_buffer(), "<u2")].sum()) for own in batch.column("features")]]

    weighed = with_arrow_columns(featured, "weight long", start)
    scored = stored(weighed.select(
        "doc_id", *ROW_KEY, (F.length("features") / 2).cast("long").alias("n_features"), "weight",
        (F.col("weight") + gumbel("doc_id", seed)).alias("score"), (F.col("n_words") >= min_words).alias("eligible")), "scores")
    drawn = scored.where("eligible").count() * percent // 100
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return numbered(scored, "place", order).select("doc_id", *ROW_KEY, "n_features", "weight", "score", rank.alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, **options) -> DataFrame:
    """The drawn documents, with the columns of ``docs``.

    Rows that agree in id and text stay together: all of them if one is drawn.
    """
    drawn = importance_ranks(docs, target, percent, **options).where("rank IS NOT NULL").select(*ROW_KEY)
    return rows_of(docs, drawn)
