"""Words and word hashes of Arrow string columns, computed with numpy over whole batches.

Texts are read as UTF-8 bytes straight from the Arrow buffers, so no Python string is made per
text or word.  A word is a maximal run of bytes other than ASCII white space (0x20, 0x09-0x0D);
it never spans two texts.  Hashes are the same on every machine and 64 bits wide, so sets of hashes stand for sets of words or word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; numpy needs about 40 times as much for a moment.
SLICE_BYTES = 500_000

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.default_rng(20240601)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, np.uint64)
_CASELESS_VALUES = _BYTE_VALUES.copy()
_CASELESS_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_PLACE_VALUES = _rng.integers(1, 2**63, 64, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """Words of several texts. ``first[i]:first[i + 1]`` are those of text ``i``."""

    first: np.ndarray
    start: np.ndarray  #: byte offset of each word in ``data``
    end: np.ndarray
    data: np.ndarray  #: bytes of all texts, one after the other
    text: np.ndarray  #: byte offset of each text in ``data``, and the end of the last


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut texts into runs of about ``limit`` bytes (one text at least)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    cut = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    edges = [0, *cut.tolist(), len(texts)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield texts.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array and the offset of each; a null is an empty text."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def runs(inside: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, cut where a text begins."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[text] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Find the words of every text; ``separators`` says of each byte whether it parts words."""
    data, text = text_bytes(texts)
    start, end = runs(~separators[data], text)
    return Words(np.searchsorted(start, text), start, end, data, text)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly over all 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_series(base: int, count: int) -> np.ndarray:
    series = np.full(count, base, np.uint64)
    series[0] = 1
    return np.multiply.accumulate(series)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, caseless: bool = False) -> np.ndarray:
    """A hash of the bytes of each span, by differences of one running polynomial.

    ``caseless`` takes A-Z as a-z.
    """
    global _powers
    if len(_powers[0]) <= len(data):
        n = max(len(data) + 1, SLICE_BYTES)
        _powers = tuple(_power_series(base, n) for base in (_BASE, pow(_BASE, -1, 2**64)))
    up, down = _powers
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CASELESS_VALUES if caseless else _BYTE_VALUES)[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def word_hashes(words: Words, caseless: bool = False) -> np.ndarray:
    """A hash of each word."""
    return span_hashes(words.data, words.start, words.end, caseless)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive hashes, in order."""
    count = len(hashes) - length + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total += hashes[k : k + count] * _PLACE_VALUES[k]
    return mix(total)


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """The distinct ``length``-word sequences of one text, ascending.

    A text with fewer words has its whole sequence as the only one; one without words has none.
    """
    if not len(hashes):
        return hashes
    return np.unique(sequence_hashes(hashes, min(length, len(hashes))))
