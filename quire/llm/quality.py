"""Text quality scores from random-indexing word vectors and a small network."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import labelled_sample, utf8, with_arrow_columns

BUCKETS = 1 << 15  # words share this many vectors, so the table never grows
SIZE = 32
MARKS = 4  # entries of an index vector that are not zero
REACH = 2  # words on either side that count as context
PIECES = 64


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of each bucket's sparse random index vector; the last bucket, between texts, has none."""
    rng = np.random.default_rng(1)
    places = rng.integers(0, SIZE, (BUCKETS + 1, MARKS))
    signs = rng.choice(np.array([-1.0, 1.0]), (BUCKETS + 1, MARKS))
    signs[BUCKETS] = 0
    return places, signs


def word_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, with a gap after each text, and the word count of each text."""
    hashed, counts = [], []
    for text in texts:
        words = text.split()
        counts.append(len(words))
        hashed += map(zlib.crc32, words)
        hashed += [-1] * REACH
    ids = np.array(hashed, np.int64)
    return np.where(ids < 0, BUCKETS, ids % BUCKETS), np.array(counts, np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of all word buckets, summed over every document.

    Each word adds the index vectors of its neighbours to its own vector.  Every
    task sums into one table of fixed size; tables are added up by slices.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        table = np.zeros((BUCKETS + 1) * SIZE)
        held, size = [], 0

        def add():
            ids = np.concatenate(held)
            for gap in range(1, REACH + 1):
                for own, other in ((ids[:-gap], ids[gap:]), (ids[gap:], ids[:-gap])):
                    for k in range(MARKS):
                        table[:] += np.bincount(own * SIZE + places[other, k], signs[other, k], len(table))

        for batch in batches:
            texts = utf8(batch, "text")
            for at in range(0, len(texts), 256):
                held.append(word_buckets(texts[at:at + 256])[0])
                size += len(held[-1])
                if size > 1 << 20:
                    add()
                    held, size = [], 0
        if held:
            add()
        parts = np.split(table[:-SIZE].astype(np.float32), PIECES)
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([x.tobytes() for x in parts])], names=["piece", "sums"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[piece] = found.get(piece, 0.0) + np.frombuffer(part, np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array([x.astype(np.float32).tobytes() for x in found.values()], pa.binary())], names=["piece", "sums"])

    schema = "piece int, sums binary"
    parts = docs.select("text").mapInArrow(sums, schema).repartition("piece").mapInArrow(total, schema).collect()
    table = np.zeros((PIECES, BUCKETS * SIZE // PIECES), np.float32)
    for r in parts:
        table[r.piece] = np.frombuffer(r.sums, np.float32)
    table = table.reshape(BUCKETS, SIZE)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pool(texts: list[bytes], table: np.ndarray) -> np.ndarray:
    """Per text, mean and spread of its words' vectors; zeros without words."""
    ids, counts = word_buckets(texts)
    ids = ids[ids < BUCKETS]
    out = np.zeros((len(texts), 2 * SIZE), np.float32)
    full = np.flatnonzero(counts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        n = counts[full, None]
        vectors = table[ids]
        mean = np.add.reduceat(vectors, starts, 0) / n
        vectors *= vectors
        out[full] = np.hstack([mean, np.sqrt(np.maximum(np.add.reduceat(vectors, starts, 0) / n - mean ** 2, 0))])
    return out


def with_pooled_vectors(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Append ``pooled``, the text's ``2 * SIZE`` pooled values."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def start():
        def columns(batch):
            texts = utf8(batch, "text")
            rows = [pool(texts[at:at + 64], shared.value) for at in range(0, len(texts), 64)]
            return [list(np.concatenate(rows))] if rows else [[]]

        return columns

    return with_arrow_columns(docs, "pooled array<float>", start)


@dataclass(frozen=True)
class QualityModel:
    """Two layers over scaled inputs; the temperature makes confidence match accuracy."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return np.tanh((rows - self.centre) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -500, 500)))


def fit(rows: np.ndarray, labels: np.ndarray, width: int = 32, steps: int = 1500, seed: int = 0) -> QualityModel:
    """Train on four fifths of the rows and set the temperature on the last fifth."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    tuning, own = np.split(order, [len(rows) // 5])
    centre, scale = rows[own].mean(0), rows[own].std(0) + 1e-3
    x, y = (rows[own] - centre) / scale, labels[own].astype(float)
    w = [rng.standard_normal((rows.shape[1], width)) / np.sqrt(rows.shape[1]), np.zeros(width), np.zeros(width), np.zeros(1)]
    mean, spread = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(x), 256)
        h = np.tanh(x[pick] @ w[0] + w[1])
        error = (1 / (1 + np.exp(-np.clip(h @ w[2] + w[3], -50, 50))) - y[pick]) / len(pick)
        inner = np.outer(error, w[2]) * (1 - h ** 2)
        for i, g in enumerate([x[pick].T @ inner + 1e-4 * w[0], inner.sum(0), h.T @ error, error.sum(keepdims=True)]):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            spread[i] = 0.99 * spread[i] + 0.01 * g ** 2
            w[i] -= 0.01 * (1 - step / steps) * mean[i] / (1 - 0.9 ** step) / (np.sqrt(spread[i] / (1 - 0.99 ** step)) + 1e-8)
    parts = (centre, scale, w[0], w[1], w[2], float(w[3][0]))
    if not len(tuning):
        return QualityModel(*parts)
    logits, wanted = QualityModel(*parts).logits(rows[tuning]), labels[tuning]
    loss = lambda t: np.logaddexp(0, np.where(wanted == 1, -logits, logits) / t).mean()
    return QualityModel(*parts, float(min(np.geomspace(0.25, 8, 61), key=loss)))


def train_quality_model(pooled: DataFrame, labels: DataFrame, per_label: int = 10_000) -> QualityModel | None:
    """Fit on about ``per_label`` rows of each ``quality``; None unless both 0 and 1 occur.

    ``pooled`` has ``doc_id`` and ``pooled``.  Null ids and labels don't count.
    """
    known = pooled.select("doc_id", "pooled").join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    rows = labelled_sample(known, "quality", per_label, 2, ["doc_id"]).limit(4 * per_label).collect()
    rows = sorted((r.doc_id, r.quality, r.pooled) for r in rows)
    if len({q for _, q, _ in rows}) < 2:
        return None
    return fit(np.array([p for _, _, p in rows], np.float64), np.array([q for _, q, _ in rows]))


def score_quality(pooled: DataFrame, model: QualityModel | None) -> DataFrame:
    """Replace ``pooled`` by ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    Texts without words get the score of a text whose pooled values are zero.
    Without a model every score is 0.5.
    """

    def start():
        def columns(batch):
            rows = np.array(batch.column("pooled").to_pylist(), np.float64).reshape(batch.num_rows, 2 * SIZE)
            scores = model.scores(rows) if model else np.full(len(rows), 0.5)
            return [scores.tolist(), (scores >= 0.5).astype(int).tolist()]

        return columns

    return with_arrow_columns(pooled, "score double, predicted int", start).drop("pooled")
