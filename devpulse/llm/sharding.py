"""A uniform random shuffle of a table into shards of exact size.

Rows are dealt into cells by a hash.  A communication matrix says how many rows of each cell go to
each block of each shard; its rows are drawn from the multivariate hypergeometric distribution,
which is how a uniform permutation would split them, so sizes are exact by construction.  Each cell
permutes its rows and sends them out by the matrix, and each block permutes what it receives.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A cell or block holds about this many rows, as long as there are no more than ``MOST_CELLS``.
CELL_ROWS = 1_000_000
FEWEST_CELLS, MOST_CELLS = 64, 1024


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``good`` + ``bad`` without replacement are good.

    Inverts the distribution around its mode, for numbers of any size; what lies beyond 14 standard
    deviations is less than floating point can tell from zero.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    spread = int(14 * np.sqrt(draws * (good / total) * (bad / total))) + 40
    low, high = max(low, mode - spread), min(high, mode + spread)
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    weights = np.concatenate(([0.0], np.cumsum(steps)))
    weights = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def even_sizes(rows: int, parts: int) -> list[int]:
    """``rows`` in parts that differ by one at most."""
    return [rows // parts + (p < rows % parts) for p in range(parts)]


def communication_matrix(cells: list[int], targets: list[int], seed: int) -> np.ndarray:
    """How many rows of each cell go to each target, for given sizes of both (with equal sums)."""
    rng = np.random.default_rng(seed)
    room = list(targets)
    matrix = np.zeros((len(cells), len(targets)), np.int64)
    for c, size in enumerate(cells):
        left = sum(room)
        for t in range(len(room)):
            left -= room[t]
            taken = draw_hypergeometric(rng, room[t], left, size)
            matrix[c, t] = taken
            room[t] -= taken
            size -= taken
    return matrix


def _numbers(values: np.ndarray, kind: str) -> Column:
    """A constant of many numbers, sent as one text."""
    return F.from_json(F.lit(json.dumps(values.tolist())), kind)


def shuffle_to_shards(df: DataFrame, shards: int, key: list[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard from 0.

    ``key`` names columns that tell rows apart; rows equal in all of them are interchangeable.
    Nulls count as a value.  Columns named ``shard`` or ``slot`` are replaced.  The same rows, key
    and seed give the same result however the table is partitioned.
    """
    df = df.drop("shard", "slot")
    hashed = F.xxhash64(F.lit(seed), *key)
    fine = dict(df.groupBy(F.pmod(hashed, F.lit(MOST_CELLS)).alias("cell")).count().collect())
    rows, count = sum(fine.values()), FEWEST_CELLS
    while count < MOST_CELLS and rows > count * CELL_ROWS:
        count *= 2
    cells = [sum(fine.get(f, 0) for f in range(c, MOST_CELLS, count)) for c in range(count)]
    blocks = max(1, count // shards)
    sizes = np.array([even_sizes(size, blocks) for size in even_sizes(rows, shards)])
    matrix = communication_matrix(cells, sizes.ravel().tolist(), seed)

    upto = _numbers(np.cumsum(matrix, axis=1).reshape(count, shards, blocks), "array<array<array<bigint>>>")
    starts = _numbers(np.cumsum(sizes, axis=1) - sizes, "array<array<bigint>>")
    leaving = Window.partitionBy("_cell").orderBy(F.xxhash64(F.lit(seed + 1), *key), *key)
    arriving = Window.partitionBy("shard", "_block").orderBy(F.xxhash64(F.lit(seed + 2), *key), *key)
    of_cell = F.element_at(upto, F.col("_cell") + 1)
    of_shard = F.element_at(of_cell, F.col("shard") + 1)
    start = F.element_at(F.element_at(starts, F.col("shard") + 1), F.col("_block") + 1)
    return (
        df.withColumn("_cell", F.pmod(hashed, F.lit(count)).cast("int"))
        .withColumn("_place", F.row_number().over(leaving))
        .withColumn("shard", F.size(F.filter(of_cell, lambda ends: F.element_at(ends, -1) < F.col("_place"))))
        .withColumn("_block", F.size(F.filter(of_shard, lambda end: end < F.col("_place"))))
        .withColumn("slot", start + F.row_number().over(arriving) - 1)
        .drop("_cell", "_place", "_block")
    )
