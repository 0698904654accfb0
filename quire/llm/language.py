"""Language identification with a bidirectional recurrent network over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import labelled_sample, utf8, with_arrow_columns

SEGMENT = 128  # bytes that the network reads at once, in both directions


def _squash(x: np.ndarray, room: np.ndarray) -> None:
    """Turn x into x / (1 + |x|), which rises like tanh at a fraction of its cost."""
    np.abs(x, out=room)
    room += 1
    x /= room


def _run(table: np.ndarray, loop: np.ndarray, seen: np.ndarray, keep: bool = False):
    """States (time, size, batch) of a gated recurrent unit over ``seen`` (time, batch).

    ``table`` holds what each byte adds to the update gate, the reset gate and
    the candidate; ``loop`` maps the last state to the same three.
    """
    size, batch = loop.shape[1], seen.shape[1]
    own, back = (np.empty((3 * size, batch), np.float32) for _ in range(2))
    room = np.empty((2 * size, batch), np.float32)
    state = np.zeros((size, batch), np.float32)
    states = np.empty((len(seen), size, batch), np.float32)
    gates, new = back[:2 * size], back[2 * size:]
    steps = []
    for t, row in enumerate(seen):
        np.take(table, row, axis=1, out=own, mode="clip")
        np.dot(loop, state, out=back)
        gates += own[:2 * size]
        _squash(gates, room)
        gates += 1
        gates *= 0.5
        recalled = new.copy() if keep else None
        new *= gates[size:]
        new += own[2 * size:]
        _squash(new, room[:size])
        if keep:
            steps.append((state, gates.copy(), recalled, new.copy()))
        new -= state
        new *= gates[:size]
        state = np.add(state, new, out=states[t])
    return states, steps


def _unroll(loop: np.ndarray, seen: np.ndarray, steps: list, grads: np.ndarray):
    """Backpropagation through time: gradients of the table and the loop weights."""
    size = loop.shape[1]
    table_grad, loop_grad = np.zeros((3 * size, 256), np.float32), np.zeros_like(loop)
    carry = np.zeros_like(grads[0])
    for t in range(len(seen) - 1, -1, -1):
        state, gates, recalled, new = steps[t]
        update, reset = gates[:size], gates[size:]
        carry = carry + grads[t]
        d_new = carry * update * (1 - np.abs(new)) ** 2
        d_gates = np.concatenate([carry * (new - state), d_new * recalled]) * 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
        d_back = np.concatenate([d_gates, d_new * reset])
        loop_grad += d_back @ state.T
        table_grad += np.concatenate([d_gates, d_new]) @ (seen[t][:, None] == np.arange(256)).astype(np.float32)
        carry = carry * (1 - update) + loop.T @ d_back
    return table_grad, loop_grad


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the second axis, in place."""
    x -= x.max(1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(1, keepdims=True)
    return x


@dataclass(frozen=True)
class LanguageModel:
    """Weights of both directions and of the layer that labels every position."""

    labels: list[str]
    weights: dict[str, np.ndarray]

    def probabilities(self, segments: np.ndarray, keep: bool = False):
        """The probability of each label at each position: (time, label, batch)."""
        w = self.weights
        seen = np.ascontiguousarray(segments.T, np.intp)
        ahead, steps = _run(w["table"], w["loop"], seen, keep)
        back, back_steps = _run(w["back_table"], w["back_loop"], seen[::-1], keep)
        states = np.concatenate([ahead, back[::-1]], 1)
        return _softmax(w["out"] @ states + w["bias"][:, None]), (seen, states, steps, back_steps)

    def pooled(self, texts: list[bytes], batch: int = 2048) -> np.ndarray:
        """Per text, the mean of its positions' probabilities; all bytes count."""
        sums = np.zeros((len(texts), len(self.labels)))
        lengths = np.array([len(t) for t in texts], np.int64)
        counts = -(-lengths // SEGMENT)
        owner = np.repeat(np.arange(len(texts)), counts)
        offset = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * SEGMENT
        size = np.minimum(lengths[owner] - offset, SEGMENT)
        for at in range(0, len(owner), batch):
            part = slice(at, at + batch)
            rows = b"".join(texts[i][a:a + SEGMENT].ljust(SEGMENT, b" ") for i, a in zip(owner[part].tolist(), offset[part].tolist()))
            probs, _ = self.probabilities(np.frombuffer(rows, np.uint8).reshape(-1, SEGMENT))
            probs *= (np.arange(SEGMENT)[:, None] < size[part])[:, None]
            np.add.at(sums, owner[part], probs.sum(0).T)
        return sums / np.maximum(lengths, 1)[:, None]


def fit(texts: list[bytes], labels: list[str], size: int = 12, steps: int = 250, batch: int = 256, seed: int = 0) -> LanguageModel:
    """Train on segments drawn at random from the texts, languages in equal shares."""
    names = sorted(set(labels))
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    weights = {
        "table": normal(3 * size, 256), "loop": normal(3 * size, size),
        "back_table": normal(3 * size, 256), "back_loop": normal(3 * size, size),
        "out": normal(len(names), 2 * size), "bias": np.zeros(len(names), np.float32),
    }
    model = LanguageModel(names, weights)
    mean, spread = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    by_label = [[t for t, x in zip(texts, labels) if x == name] for name in names]
    length = SEGMENT // 2
    for step in range(1, steps + 1):
        wanted = rng.integers(0, len(names), batch)
        drawn = [by_label[y][rng.integers(len(by_label[y]))] for y in wanted]
        rows = [t[(a := int(rng.integers(0, max(1, len(t) - length + 1)))):a + length].ljust(length, b" ") for t in drawn]
        probs, (seen, states, ahead, back) = model.probabilities(np.frombuffer(b"".join(rows), np.uint8).reshape(batch, length), True)
        error = probs
        error[:, wanted, np.arange(batch)] -= 1
        error /= batch * length
        into = weights["out"].T @ error
        grads = {"out": np.einsum("tlb,tsb->ls", error, states, optimize=True), "bias": error.sum((0, 2))}
        grads["table"], grads["loop"] = _unroll(weights["loop"], seen, ahead, into[:, :size])
        grads["back_table"], grads["back_loop"] = _unroll(weights["back_loop"], seen[::-1], back, into[::-1, size:])
        scale = min(1.0, 1.0 / (1e-9 + np.sqrt(sum(float((g ** 2).sum()) for g in grads.values()))))
        rate = 0.02 * (1 - 0.9 * step / steps)
        for k, g in grads.items():
            g = g * scale
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g ** 2
            weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def train_language_model(docs: DataFrame, per_label: int = 500, max_labels: int = 200, sample_chars: int = 2000) -> LanguageModel | None:
    """Fit a model on the documents that have a ``lang`` and a text with a letter.

    It learns from about ``per_label`` documents of each language, and of each
    takes ``sample_chars`` characters from a place that a hash picks.  Without
    labelled documents there is no model.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    sample = labelled_sample(usable, "lang", per_label, max_labels, ["doc_id", "text"])
    at = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - sample_chars)).cast("int") + 1
    rows = sample.select("lang", F.col("text").substr(at, F.lit(sample_chars)).alias("text")).limit(2 * per_label * max_labels).collect()
    rows = sorted((r.lang, r.text) for r in rows)
    return fit([t.encode() for _, t in rows], [x for x, _ in rows]) if rows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1), read off the whole text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if there is no model.  Of equal probabilities the first language in
    alphabetical order wins.  Columns that already have these names are replaced.
    """
    if model is None:
        return docs.drop("lang_pred", "score").withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        own = shared.value

        def columns(batch):
            known = batch.column("_letters").to_pylist()
            pooled = own.pooled([t if k else b"" for t, k in zip(utf8(batch, "text"), known)])
            best = pooled.argmax(1).tolist()
            return [[own.labels[i] if k else "und" for i, k in zip(best, known)],
                    [min(1.0, float(p[i])) if k else 0.0 for p, i, k in zip(pooled, best, known)]]

        return columns

    letters = docs.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return with_arrow_columns(letters, "lang_pred string, score double", start).drop("_letters")


def keep_identified(docs: DataFrame, per_label: int = 500) -> DataFrame:
    """Drop documents whose language can't be told, and set ``lang`` for the rest.

    Without any labelled document nothing can be told apart, so only texts
    without a letter go and ``lang`` stays as it is.
    """
    model = train_language_model(docs, per_label)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = identify_languages(docs, model).where("lang_pred != 'und'")
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)
