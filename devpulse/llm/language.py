"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent layers read the bytes of a text from both ends and label every position; the
probabilities of all positions with letters are pooled into those of the document.  Texts are read
in segments of fixed length, thousands at a time, so that numpy does the work of each step at once.
The network is trained by backpropagation through time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.words import text_bytes, text_slices

#: Documents the network learns from, at most, and segments taken from each.
TRAINING_ROWS, SEGMENTS = 4_000, 4
LENGTH, HIDDEN, BATCH = 32, 8, 4096
UPDATES, UPDATE_SIZE, RATE = 260, 384, 0.02

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
# Lower case; everything without letters reads as a blank.
_NORMAL = np.where(_LETTER, np.arange(256), 0x20).astype(np.uint8)
_NORMAL[0x41:0x5B] = np.arange(0x61, 0x7B)


def segments(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of all texts in rows of ``LENGTH``, padded with blanks, and the text of each row."""
    data, text = text_bytes(texts)
    counts = -(-np.diff(text) // LENGTH)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    start = text[owner] + (np.arange(len(owner)) - first[owner]) * LENGTH
    at = start[:, None] + np.arange(LENGTH)
    inside = at < text[owner + 1][:, None]
    return np.where(inside, _NORMAL[data[np.where(inside, at, 0)]] if len(data) else 0x20, 0x20).astype(np.uint8), owner


def initial(classes: int, seed: int = 1) -> dict[str, np.ndarray]:
    """Small random weights: per direction a table of bytes and a recurrent matrix, then the labels."""
    rng = np.random.default_rng(seed)
    shapes = {"x0": (256, 3 * HIDDEN), "x1": (256, 3 * HIDDEN), "u0": (HIDDEN, 3 * HIDDEN), "u1": (HIDDEN, 3 * HIDDEN),
              "v": (2 * HIDDEN, classes), "c": (classes,)}
    return {k: (rng.normal(0, 0.3, s) * (k != "c")).astype(np.float32) for k, s in shapes.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(steps: np.ndarray, table: np.ndarray, recurrent: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of one direction after each step; ``steps`` holds the bytes of each step in a row."""
    h = np.zeros((steps.shape[1], HIDDEN), np.float32)
    states = np.empty((len(steps), *h.shape), np.float32)
    for t, column in enumerate(steps):
        x, u = table[column], h @ recurrent
        gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN :] + reset * u[:, 2 * HIDDEN :])
        if trace is not None:
            trace.append((h, keep, reset, new, u[:, 2 * HIDDEN :]))
        h = new + keep * (h - new)
        states[t] = h
    return states


def _label(w: dict, steps: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
    """States of both directions and label probabilities at every position."""
    ahead = _read(steps, w["x0"], w["u0"], traces[0])
    back = _read(steps[::-1], w["x1"], w["u1"], traces[1])[::-1]
    states = np.concatenate((ahead, back), axis=2)
    scores = np.exp(np.clip(states @ w["v"] + w["c"], -30, 30))
    return states, scores / scores.sum(axis=2, keepdims=True)


def gradients(w: dict, rows: np.ndarray, labels: np.ndarray) -> tuple[dict, float]:
    """Gradient and value of the mean loss when every letter of a row should carry its label."""
    steps, traces = rows.T, ([], [])
    states, p = _label(w, steps, traces)
    weight = (steps != 0x20).astype(np.float32)
    weight /= max(1.0, weight.sum())
    loss = -float((np.log(p[:, np.arange(len(labels)), labels] + 1e-9) * weight).sum())
    error = p.copy()
    error[:, np.arange(len(labels)), labels] -= 1
    error *= weight[:, :, None]
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    grad["v"] = np.einsum("tbh,tbc->hc", states, error)
    grad["c"] = error.sum(axis=(0, 1))
    to_states = error @ w["v"].T
    for d, trace in enumerate(traces):
        seen = steps if d == 0 else steps[::-1]
        outer = to_states[:, :, :HIDDEN] if d == 0 else to_states[::-1, :, HIDDEN:]
        table, recurrent, later = grad[f"x{d}"], w[f"u{d}"], np.zeros_like(outer[0])
        for t in range(len(seen) - 1, -1, -1):
            h, keep, reset, new, u = trace[t]
            dh = outer[t] + later
            dn = dh * (1 - keep) * (1 - new * new)
            dk = dh * (h - new) * keep * (1 - keep)
            dr = dn * u * reset * (1 - reset)
            np.add.at(table, seen[t], np.concatenate((dk, dr, dn), axis=1))
            du = np.concatenate((dk, dr, dn * reset), axis=1)
            grad[f"u{d}"] += h.T @ du
            later = dh * keep + du @ recurrent.T
    return grad, loss


def fit(rows: np.ndarray, labels: np.ndarray, classes: int, seed: int = 1) -> dict[str, np.ndarray]:
    """Train on segments and their labels with Adam."""
    w = initial(classes, seed)
    rng = np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, UPDATES + 1 if len(rows) and classes > 1 else 1):
        batch = rng.integers(0, len(rows), UPDATE_SIZE)
        grad, _ = gradients(w, rows[batch], labels[batch])
        rate = RATE * min(1.0, 2 * (1 - step / (UPDATES + 1)))
        for k, g in grad.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return w


def pooled(w: dict, texts: pa.Array) -> np.ndarray:
    """Label probabilities of each whole text: the mean over its letters; zeros without letters."""
    classes = len(w["c"])
    rows, owner = segments(texts)
    total, letters = np.zeros((len(texts), classes)), np.zeros(len(texts))
    for a in range(0, len(rows), BATCH):
        steps, texts_of = rows[a : a + BATCH].T, owner[a : a + BATCH]
        weight = steps != 0x20
        sums = np.einsum("tbc,tb->bc", _label(w, steps)[1], weight.astype(np.float32))
        for c in range(classes):
            total[:, c] += np.bincount(texts_of, sums[:, c], len(texts))
        letters += np.bincount(texts_of, weight.sum(axis=0), len(texts))
    return total / np.maximum(letters, 1)[:, None]


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], dict[str, np.ndarray]]:
    """All languages of ``docs``, and weights learned from ``text`` and ``lang`` of about ``rows`` documents at most.

    Every language has an equal share of the documents, one at least, or all it has if those are
    fewer: the ones with the smallest hashes of ``doc_id``.  From each whole text a few segments are
    taken, evenly spread.  Rows without an id, text or language teach nothing.
    """

    def spread(texts: pa.Array) -> pa.Array:
        taken = []
        for text in texts:
            found, _ = segments(pa.array([text.as_py()]))
            places = np.unique(np.linspace(0, len(found) - 1, SEGMENTS + 2).astype(int)[1:-1]) if len(found) else []
            taken.append([found[i].tobytes() for i in places])
        return pa.array(taken, pa.list_(pa.binary()))

    usable = docs.where("doc_id IS NOT NULL AND lang IS NOT NULL AND length(text) > 0")
    counts = usable.groupBy("lang").agg(F.count("*").alias("size"))
    languages = sorted(r.lang for r in counts.select("lang").collect())
    share = max(1, rows // max(1, len(languages)))
    # Hashes far above those of a language's share are left out first, so that few rows are ranked.
    place = (F.xxhash64("doc_id") / F.lit(2.0**64)) + 0.5
    near = usable.select("doc_id", "lang", place.alias("place")).join(F.broadcast(counts), "lang").where(
        F.col("place") * F.col("size") <= 2 * share + 30)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id")))
    ids = ranked.where(F.col("rank") <= share).select("doc_id", "lang").distinct()
    known = usable.select("doc_id", "text", "lang").join(F.broadcast(ids), ["doc_id", "lang"]).select(
        "lang", F.arrow_udf(spread, "array<binary>")(F.col("text")).alias("segments")
    ).orderBy("doc_id", "lang").collect()
    data = [(bytes(s), languages.index(r.lang)) for r in known for s in r.segments]
    seen = np.frombuffer(b"".join(s for s, _ in data), np.uint8).reshape(-1, LENGTH)
    return languages, fit(seen, np.array([k for _, k in data], int), len(languages))


def identify(text: Column, languages: list[str], weights: dict[str, np.ndarray]) -> Column:
    """``lang_pred`` and ``score`` of each whole text; ``und`` and 0 for texts without a letter."""

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in text_slices(texts):
            for text, p in zip(part, pooled(weights, part) if languages else np.zeros((len(part), 1))):
                known = languages and p.any() and any(c.isalpha() for c in text.as_py())
                names.append(languages[int(p.argmax())] if known else "und")
                scores.append(min(1.0, float(p.max())) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double")(text)
