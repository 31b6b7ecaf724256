"""Rejecting documents whose text statistics are outliers among those of their language and source.

Per group of language and source, the centre and covariance of a few transformed statistics are
those of the half of the documents that lies closest together (minimum covariance determinant), so
junk cannot stretch them.  Spark finds that half by concentration steps over all documents: measure
every document's Mahalanobis distance, keep the nearest half, estimate anew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.stored import stored
from devpulse.llm.words import mix, runs, sequence_hashes, span_hashes, split_words, text_slices, word_hashes

#: Words in a window that counts as repeated.
REPEAT_WINDOW = 8
#: Concentration steps; the estimate hardly moves after three.
STEPS = 4
#: Documents a group needs for an estimate of its own; smaller groups use that of a wider group.
LEAST_GROUP = 200
#: Squared distance beyond which a document is an outlier, far in the tail of clean documents.
CUTOFF = 70.0

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Transformed statistics and the least spread assumed of each, since most clean texts have no
# symbols and no repeats at all.
_FEATURES = {
    "log_words": ("ln(1 + n_words)", 0.5),
    "word_length": ("ln((1 + word_chars) / (1 + n_words))", 0.08),
    "symbols": ("sqrt(n_symbols / (1 + n_words))", 0.06),
    "dup_lines": ("ln(1 + n_dup_lines)", 0.35),
}
_MEDIAN_CHI2 = 3.357  # of as many degrees of freedom as there are features

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NEW_LINE = np.zeros(256, bool)
_NEW_LINE[0x0A] = True


def _repeated_words(hashes: np.ndarray) -> int:
    """Words of one text inside windows that occur twice or more."""
    windows = sequence_hashes(hashes, REPEAT_WINDOW)
    if len(windows) < 2:
        return 0
    _, kind, times = np.unique(windows, return_inverse=True, return_counts=True)
    often = (times > 1)[kind]
    if not often.any():
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[: len(windows)] += often
    edges[REPEAT_WINDOW : REPEAT_WINDOW + len(windows)] -= often
    return int(np.count_nonzero(np.cumsum(edges)))


def _statistics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    data, text, first = words.data, words.text, words.first
    hashes = word_hashes(words)

    def per_text(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marked)))
        return total[text[1:]] - total[text[:-1]]

    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.start] += 1
    in_word[words.end] -= 1
    letters = (np.cumsum(in_word[:-1]) > 0) & ((data & 0xC0) != 0x80)
    start, end = runs(~_NEW_LINE[data], text)
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[has_word], end[has_word]
    owner = np.searchsorted(text, start, side="right") - 1
    lines = span_hashes(data, start, end) ^ mix(owner.astype(np.uint64))
    _, earliest = np.unique(lines, return_index=True)
    distinct = np.bincount(owner[earliest], minlength=len(texts))
    return [
        np.diff(first), per_text(letters), per_text(_SYMBOL[data]),
        np.bincount(owner, minlength=len(texts)) - distinct,
        np.array([_repeated_words(hashes[a:b]) for a, b in zip(first, first[1:])], np.int64),
    ]


def _statistics_batch(texts: pa.Array) -> pa.Array:
    parts = [_statistics(part) for part in text_slices(texts)]
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(STATISTICS))


def text_statistics(text: Column) -> Column:
    """Statistics of each whole text; all 0 for null and empty texts.

    ``word_chars``: code points in words.  ``n_dup_lines``: lines with a word that equal an earlier
    line of the text.  ``n_repeat_words``: words in 8-word windows found twice or more in the text.
    """
    return F.arrow_udf(_statistics_batch, ", ".join(f"{name} long" for name in STATISTICS))(text)


def base_failed() -> Column:
    """Texts of under 20 words, or with over 30 % of their words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _inverses(matrices: pa.Array) -> pa.Array:
    """The inverse of each covariance matrix, given row by row."""
    size = len(_FEATURES)
    return pa.array([np.linalg.inv(np.reshape(m.as_py(), (size, size))).ravel().tolist() for m in matrices],
                    pa.list_(pa.float64()))


def _distance(precision: Column) -> Column:
    away = [F.col(f) - F.col(f"centre_{f}") for f in _FEATURES]
    size = len(away)
    return sum(precision[i * size + j] * away[i] * away[j] for i in range(size) for j in range(size))


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group, the latter no narrower than the least spreads."""
    names = list(_FEATURES)
    moments = rows.groupBy("group").agg(
        *[F.avg(a).alias(f"centre_{a}") for a in names],
        *[F.covar_pop(a, b).alias(f"cov_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names) if j >= i],
    )
    matrix = F.array(*[
        F.col(f"cov_{min(i, j)}_{max(i, j)}") + F.lit(_FEATURES[a][1] ** 2 if i == j else 0.0)
        for i, a in enumerate(names) for j in range(len(names))
    ])
    return moments.select("group", *[f"centre_{a}" for a in names], F.arrow_udf(_inverses, "array<double>")(matrix).alias("precision"))


def _group_keys(groups: list[str]) -> list[Column]:
    """Keys of the groups a row belongs to, from that of all rows to the narrowest."""
    return [F.xxhash64(F.lit(n), *[x for c in groups[:n] for x in (F.col(c).isNull(), F.col(c))]) for n in range(len(groups) + 1)]


def _memberships(stats: DataFrame, groups: list[str]) -> DataFrame:
    """For each narrowest group ``own``: ``judge``, whose estimate it uses, and each ``group`` in use that it is part of."""
    names = [f"level{n}" for n in range(len(groups) + 1)]
    parts = stored(stats.groupBy(*groups).agg(F.count("*").alias("size")).select(
        "size", *[key.alias(name) for key, name in zip(_group_keys(groups), names)]), "groups")
    judge, sized = F.col(names[0]), parts
    for name in names[1:]:
        sized = sized.join(parts.groupBy(name).agg(F.sum("size").alias(f"{name}_size")), name)
        judge = F.when(F.col(f"{name}_size") >= LEAST_GROUP, F.col(name)).otherwise(judge)
    judged = sized.select(F.col(names[-1]).alias("own"), judge.alias("judge"), F.explode(F.array(*names)).alias("group"))
    return stored(judged.join(judged.select(F.col("judge").alias("group")).distinct(), "group", "left_semi"), "memberships")


def outlier_distances(stats: DataFrame, groups: list[str]) -> DataFrame:
    """Add ``distance``, the squared robust Mahalanobis distance within the row's group.

    ``stats`` has the columns of :func:`text_statistics` and is read several times.  ``groups`` go
    from wide to narrow: a group with fewer than ``LEAST_GROUP`` rows uses the estimate over all
    values of its last column, then of the last two, and in the end that of all rows, however few.
    Nulls in ``groups`` count as a value.
    """
    names = list(_FEATURES)
    rows = stats.withColumn("own", _group_keys(groups)[-1]).join(_memberships(stats, groups), "own").withColumns(
        {name: F.expr(how) for name, (how, _) in _FEATURES.items()})
    # Start from the rows around each group's medians.
    medians = rows.groupBy("group").agg(
        *[F.percentile_approx(a, 0.5, 1000).alias(f"centre_{a}") for a in names]
    )
    spread = F.array(*[F.lit(_FEATURES[a][1] ** -2 if i == j else 0.0) for i, a in enumerate(names) for j in range(len(names))])
    estimates = medians.select("group", *[f"centre_{a}" for a in names], spread.alias("precision"))
    for _ in range(STEPS):
        measured = rows.join(estimates, "group").withColumn("distance", _distance(F.col("precision")))
        half = measured.groupBy("group").agg(F.percentile_approx("distance", 0.5, 1000).alias("nearest"))
        nearest = measured.join(half, "group").where("distance <= nearest")
        estimates = stored(_estimates(nearest.select("group", *names)), "estimates")
    measured = rows.join(estimates, "group").withColumn("distance", _distance(F.col("precision")))
    # The nearest half is narrower than the whole; the median distance says by how much.
    scale = measured.groupBy("group").agg(
        F.greatest(F.percentile_approx("distance", 0.5, 1000) / _MEDIAN_CHI2, F.lit(1.0)).alias("scale"))
    return measured.where(F.col("group") == F.col("judge")).join(scale, "group").withColumn(
        "distance", F.col("distance") / F.col("scale")).select(*stats.columns, "distance")
