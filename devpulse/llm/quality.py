"""A text-quality classifier that adds up looked-up scores of a few text features.

The model is a generalised additive model with pairwise interactions.  Shallow trees, boosted one
feature after another in turn, add up to one lookup table per feature; the pairs of features that
explain most of what is left get two-way tables in the same manner.  Scoring bins each feature and
adds the tables' values, so a score can be read off feature by feature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.words import split_words, text_slices, word_hashes

#: Labelled rows the model learns from, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 3
ROUNDS, RATE, DEPTH = 150, 0.15, 2
#: Weight that pulls the value of a leaf with few rows towards 0.
SHRINK = 3.0

FEATURES = ("words", "word_bytes", "distinct", "stutter", "capitals", "bars", "symbols", "exclaims", "digits", "lines")


def _marks(characters: bytes) -> np.ndarray:
    marked = np.zeros(256, bool)
    marked[list(characters)] = True
    return marked


_CAPITALS = _marks(bytes(range(0x41, 0x5B)))
_LETTERS = _CAPITALS | _marks(bytes(range(0x61, 0x7B)))


def _features(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    data, text, first = words.data, words.text, words.first
    hashes = word_hashes(words, caseless=True)
    n_words = np.diff(first) + 1.0

    def count(marked: np.ndarray, at: np.ndarray = text) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marked)))
        return (total[at[1:]] - total[at[:-1]]).astype(float)

    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first, first[1:])], float)
    return np.column_stack([
        np.log(n_words),
        count(np.ones(len(data), bool)) / n_words,
        distinct / n_words ** 0.8,
        count(again, first) / n_words,
        count(_CAPITALS[data]) / (1 + count(_LETTERS[data])),
        count(data == ord("|")) / n_words,
        count(_marks(b"#$%&*<>@^~\\")[data]) / n_words,
        count(data == ord("!")) / n_words,
        count(_marks(b"0123456789")[data]) / n_words,
        count(data == ord("\n")) / n_words,
    ])


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each whole text; null is an empty text."""
    parts = [_features(part) for part in text_slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))


class AdditiveModel(NamedTuple):
    """Lookup tables on the scale of log odds."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, side="right") for e, c in zip(self.edges, x.T)])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of features."""
        bins = self.bins(x)
        coarse = bins * PAIR_BINS // BINS
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[bins[:, j]]
        for (j, k), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, j], coarse[:, k]]
        return 1 / (1 + np.exp(-total))


def _step(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values of a shallow regression tree over consecutive bins."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    flat = np.full(len(gradient), g[-1] / (w[-1] + SHRINK))
    if depth == 0 or len(gradient) < 2:
        return flat
    left, right = g[:-1] ** 2 / (w[:-1] + SHRINK), (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + SHRINK)
    cut = int(np.argmax(left + right)) + 1
    return np.concatenate((_step(gradient[:cut], weight[:cut], depth - 1), _step(gradient[cut:], weight[cut:], depth - 1)))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree with one cut on each of two axes, and how much it explains."""
    g, w = (np.pad(np.cumsum(np.cumsum(m, 0), 1), ((1, 0), (1, 0))) for m in (gradient, weight))
    best = np.zeros_like(gradient), 0.0
    n = len(gradient)
    for i in range(1, n):
        for j in range(1, n):
            parts = [(slice(a, b), slice(c, d)) for a, b in ((0, i), (i, n)) for c, d in ((0, j), (j, n))]
            sums = [(m[a.stop, c.stop] - m[a.start, c.stop] - m[a.stop, c.start] + m[a.start, c.start])
                    for a, c in parts for m in (g, w)]
            gain = sum(s * s / (t + SHRINK) for s, t in zip(sums[::2], sums[1::2]))
            if gain > best[1]:
                values = np.zeros_like(gradient)
                for part, s, t in zip(parts, sums[::2], sums[1::2]):
                    values[part] = s / (t + SHRINK)
                best = values, gain
    return best


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn from features and 0/1 labels; without rows of both labels the score is a constant."""
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    edges = [np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1]) if len(x) else np.zeros(BINS - 1) for c in x.T]
    model = AdditiveModel(base, edges, [np.zeros(BINS) for _ in edges], [], [])
    if not 0 < y.sum() < len(y):
        return model
    bins, total = model.bins(x), np.full(len(x), base)
    for _ in range(ROUNDS):
        for j, table in enumerate(model.tables):
            p = 1 / (1 + np.exp(-total))
            sums = (np.bincount(bins[:, j], m, BINS) for m in (y - p, p * (1 - p)))
            step = RATE * _step(*sums, DEPTH)
            table += step
            total += step[bins[:, j]]
    coarse = bins * PAIR_BINS // BINS

    def sums_of(j: int, k: int) -> list[np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        cell = coarse[:, j] * PAIR_BINS + coarse[:, k]
        return [np.bincount(cell, m, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for m in (y - p, p * (1 - p))]

    candidates = [(j, k) for k in range(len(edges)) for j in range(k)]
    model.pairs.extend(sorted(candidates, key=lambda p: -_quadrants(*sums_of(*p))[1])[:PAIRS])
    model.pair_tables.extend(np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs)
    for _ in range(ROUNDS // 10):
        for (j, k), table in zip(model.pairs, model.pair_tables):
            step = RATE * _quadrants(*sums_of(j, k))[0]
            table += step
            total += step[coarse[:, j], coarse[:, k]]
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn ``labels.quality`` from the texts of at most ``rows`` labelled documents.

    The rows are those with the smallest hashes of ``doc_id``.  Labels other than 0 and 1 are left out.
    """
    sample = labels.where("quality IN (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality")

    def features(texts: pa.Array) -> pa.Array:
        return pa.array(text_features(texts).tolist(), pa.list_(pa.float64()))

    known = docs.select("doc_id", "text").join(F.broadcast(sample.limit(rows)), "doc_id").select(
        F.arrow_udf(features, "array<double>")(F.col("text")).alias("x"), "quality"
    ).collect()
    return fit(np.array([r.x for r in known], float).reshape(-1, len(FEATURES)), np.array([r.quality for r in known], float))


def score(text: Column, model: AdditiveModel) -> Column:
    """Probability that a whole text is of good quality; null counts as an empty text."""

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(text_features(texts)), pa.float64())

    return F.arrow_udf(scores, "double")(text)
