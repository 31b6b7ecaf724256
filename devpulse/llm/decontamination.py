"""Finding passages of evaluation items in documents.

Texts are normalised to lower-case words of digits, letters and non-ASCII characters.  Every run of
``window`` consecutive words of an item (the whole item where it is shorter) is a pattern; one
Aho-Corasick automaton over all patterns, with words as its letters, reads each document once.
Words found are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.stored import stored
from devpulse.llm.words import split_words

#: Item text, in bytes, that one automaton takes; more items are scanned for in several passes.
AUTOMATON_BYTES = 1_000_000

HITS = "struct<n_words: bigint, spans: array<struct<first_word: int, end_word: int, start: int, end: int>>, items: array<string>>"

_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_NORMAL = bytes(0x20 if _SEPARATORS[b] else b | 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))


def normal_words(text: str) -> list[bytes]:
    """The lower-case words of a text."""
    return text.encode().translate(_NORMAL).split()


class PassageFinder:
    """An automaton over the word windows of items, given as (id, text) pairs; a null id is never listed."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        patterns: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in normal_words(text or ""))
            for i in range(max(1, len(words) - window + 1) if words else 0):
                patterns.setdefault(words[i : i + window], set()).update([] if item is None else [item])
        self.patterns = len(patterns)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, found in patterns.items():
            self._automaton.add_word(words, (len(words), found))
        if patterns:
            self._automaton.make_automaton()

    def find(self, text: str) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, disjoint ranges of hit words, and the items found."""
        words = normal_words(text)
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if self.patterns:
            number = self.numbers.get
            for end, (length, found) in self._automaton.iter(tuple([number(w, 0) for w in words])):
                start = end + 1 - length
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end + 1))
                items |= found
        return len(words), spans, items


def _offsets(text: str, spans: list[tuple[int, int]]) -> list[dict]:
    """Each range of words with its character offsets in the original text."""
    words = split_words(pa.array([text]), _SEPARATORS)
    characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    return [
        {"first_word": a, "end_word": b, "start": int(characters[words.start[a]]), "end": int(characters[words.end[b - 1]])}
        for a, b in spans
    ]


def _scan(text: Column, items: list[tuple[str, str]], window: int) -> Column:
    built: list[PassageFinder] = []  # one for each Python process and automaton

    @F.arrow_udf(HITS)
    def hits(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(PassageFinder(items, window))
        rows = []
        for text in texts:
            text = text.as_py() or ""
            n_words, spans, found = built[0].find(text)
            rows.append({"n_words": n_words, "spans": _offsets(text, spans) if spans else [], "items": sorted(found)})
        item = pa.struct([(name, pa.int32()) for name in ("first_word", "end_word", "start", "end")])
        kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(item)), ("items", pa.list_(pa.string()))])
        return pa.array(rows, kind)

    return hits(text)


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = 10, into: str = "passages",
) -> DataFrame:
    """Add a column ``into`` with each document's words, hit passages and the items they come from.

    Null and empty texts have no words and no passages, and items without words are never found.
    An item without an id marks passages but is not listed.  A column named ``into`` is replaced.
    Items go to the executors in blocks of at most ``AUTOMATON_BYTES`` of text (a single longer item
    is a block of its own); with several blocks the documents are read once for each.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / AUTOMATON_BYTES)
    found = docs
    for block in range(max(1, blocks)):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(max(1, blocks))) == block)
        hits = _scan(F.col(text), [tuple(row) for row in part.collect()], window)
        if not block:
            found = found.withColumn(into, hits)
            continue
        both = stored(found, "passages").withColumn("_more", hits)
        found = both.withColumn(into, F.struct(
            F.col(f"{into}.n_words").alias("n_words"),
            F.concat(f"{into}.spans", "_more.spans").alias("spans"),
            F.array_union(f"{into}.items", "_more.items").alias("items"),
        )).drop("_more")
    return found


def hit_words(passages: str = "passages") -> Column:
    """Number of distinct words inside the passages, which may overlap after several passes."""
    spans = F.array_sort(f"{passages}.spans")
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        spans, start,
        lambda seen, s: F.struct(
            (seen.n + F.greatest(s.end_word - F.greatest(s.first_word, seen.end), F.lit(0))).alias("n"),
            F.greatest(seen.end, s.end_word).alias("end"),
        ),
        lambda seen: seen.n.cast("long"),
    )
