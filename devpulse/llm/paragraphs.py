"""Removing passages that repeat, word for word or nearly so, across a corpus.

Copied passages rarely respect line breaks, so paragraphs are cut by content: of every ``WINDOW``
places where a paragraph of ``WORDS`` words could start, the one whose first words have the smallest
hash is taken.  Two texts that share ``WINDOW + WORDS - 1`` words in a row (50) therefore always have
an equal paragraph there, wherever the passage stands.  A shorter text is one paragraph.

MinHash signatures of the paragraphs are cut into bands, tuned so that of two paragraphs with a
Jaccard similarity of 0.75 on five-word shingles fewer than one pair in 100 shares no band.  Most
paragraphs share no band with another document; only the others are looked at again.  Colliding
paragraphs are verified exactly, components of verified links form groups, and all paragraphs of a
group outside its first document are to be removed.

A passage reaches beyond its paragraphs.  Each run of paragraphs is therefore extended on both sides
for as long as its words equal those around the paragraph that stays, single changed words included.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.components import connected_components
from devpulse.llm.near_duplicates import SHINGLE, similar_links
from devpulse.llm.stored import stored
from devpulse.llm.words import Words, mix, sequence_hashes, split_words, text_slices, word_hashes

#: Words of a paragraph, and the places of which one starts a paragraph.
WORDS, WINDOW = 24, 27
#: A pair of similarity s shares a band with a probability of 1 - (1 - s**ROWS) ** BANDS.
BANDS, ROWS = 6, 2
#: Equal words that must follow a changed one for a passage to go on behind it.
RESUME = 10
#: Words by which paragraphs of one group may be shifted in a passage: two for each link, as beyond that fewer than
#: 75 % of the shingles are shared, and two links in most cases.
SHIFT = 4
#: Words compared beside a paragraph: a passage ends less than ``WINDOW`` words after its last
#: paragraph, or after one changed word and fewer words than surely hold another paragraph.
AROUND = WINDOW + WINDOW + WORDS - 2

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**63, (BANDS, ROWS), np.uint64) | np.uint64(1)
_BAND_NAMES = [f"band{i}" for i in range(BANDS)]
_PIECE = "place: int, end: int, print: bigint, " + ", ".join(f"{name}: bigint" for name in _BAND_NAMES)


def paragraph_starts(first: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The words that start paragraphs; ``order`` ranks all words and text ``i`` begins at ``first[i]``."""
    size = np.diff(first)
    fits = np.where(size < WORDS, size >= SHINGLE, size - WORDS + 1)  # places where a paragraph can start
    chosen = [a + np.argmin(order[a : a + n]) for a, n in zip(first, fits) if 0 < n < WINDOW]
    if fits.max(initial=0) >= WINDOW:
        inside = np.zeros(len(order) + 1, np.int64)
        full = fits >= WINDOW
        inside[first[:-1][full]] += 1
        inside[(first[:-1] + fits - WINDOW + 1)[full]] -= 1
        windows = np.flatnonzero(np.cumsum(inside))
        # The low bits hold the place; minima of longer and longer windows are built from shorter ones.
        places = np.uint64((1 << len(order).bit_length()) - 1)
        least, width = (order & ~places) | np.arange(len(order), dtype=np.uint64), 1
        while width < WINDOW:
            step = min(width, WINDOW - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        taken = np.zeros(len(order), bool)
        taken[(least[windows] & places).astype(np.int64)] = True
        taken[chosen] = True
        return np.flatnonzero(taken)
    return np.array(chosen, np.int64)


def _paragraphs(texts: pa.Array):
    """Runs of texts with their paragraphs: (owning texts, first words, ends in words, shingles, prints)."""
    for part in text_slices(texts):
        words = split_words(part)
        hashes = word_hashes(words, caseless=True)
        shingles = sequence_hashes(hashes, SHINGLE)
        at = paragraph_starts(words.first, np.concatenate((shingles, hashes[len(shingles) :])))
        owner = np.searchsorted(words.first, at, "right") - 1
        size = np.minimum(np.diff(words.first)[owner], WORDS)
        # Short paragraphs repeat their shingles to fill the row.
        rows = np.sort(shingles[at[:, None] + np.arange(WORDS - SHINGLE + 1) % (size - SHINGLE + 1)[:, None]], axis=1)
        parts = mix(rows)
        parts[:, 1:][rows[:, 1:] == rows[:, :-1]] = 0  # a set counts each shingle once
        prints = mix(parts.sum(axis=1)).view(np.int64)

        # In a text that repeats a few words over and over, equal paragraphs overlap: the first stands for
        # the whole run and reaches to the end of the last.
        by_print = np.lexsort((at, prints, owner))
        same = (np.diff(prints[by_print]) == 0) & (np.diff(owner[by_print]) == 0) & (np.diff(at[by_print]) < WORDS)
        keep = np.ones(len(at), bool)
        keep[by_print[1:][same]] = False
        last = at.copy()
        last[by_print[np.concatenate(([True], ~same))[: len(at)]]] = at[by_print[np.concatenate((~same, [True]))[: len(at)]]]
        before = words.first[owner]
        place, end, owner = (at - before)[keep], (last + size - before)[keep], owner[keep]
        yield np.searchsorted(owner, np.arange(len(part) + 1)), place, end, rows[keep], prints[keep]


def _lists(offsets: np.ndarray, **columns) -> pa.Array:
    items = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def _band_values(shingles: np.ndarray) -> list[np.ndarray]:
    """The bands of each paragraph, one array for each band."""
    values = []
    for number, factors in enumerate(_FACTORS):
        least = [mix(shingles * factor).min(axis=1) * np.uint64(2 * k + 1) for k, factor in enumerate(factors)]
        values.append(mix(sum(least) + np.uint64(number)).view(np.int64))
    return values


def _bands(texts: pa.Array) -> pa.Array:
    """Of each text, all bands with the places of their paragraphs."""
    return pa.concat_arrays([
        _lists(offsets * BANDS, value=np.stack(_band_values(shingles), axis=1).ravel(),
               place=np.repeat(place, BANDS).astype(np.int32))
        for offsets, place, _, shingles, _ in _paragraphs(texts)])


def _chosen(offsets: np.ndarray, values: np.ndarray, wanted: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which values are wanted from their text, and the offsets of what is left."""
    keep = np.zeros(len(values), bool)
    for a, b, own in zip(offsets, offsets[1:], wanted):
        keep[a:b] = np.isin(values[a:b], own.values.to_numpy())
    return keep, np.concatenate(([0], np.cumsum(keep)))[offsets]


def _pieces(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """Of each text, the paragraphs at the wanted places."""
    found, done = [], 0
    for offsets, place, end, shingles, prints in _paragraphs(texts):
        keep, edges = _chosen(offsets, place, wanted[done : done + len(offsets) - 1])
        done += len(offsets) - 1
        found.append(_lists(edges, place=place[keep].astype(np.int32), end=end[keep].astype(np.int32), print=prints[keep],
                            **dict(zip(_BAND_NAMES, _band_values(shingles[keep])))))
    return pa.concat_arrays(found)


def _sets(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """Of each text, the shingles of the paragraphs whose prints are wanted from it."""
    found, done = [], 0
    for offsets, _, _, shingles, prints in _paragraphs(texts):
        keep, edges = _chosen(offsets, prints, wanted[done : done + len(offsets) - 1])
        done += len(offsets) - 1
        rows = shingles[keep]
        ends = np.arange(len(rows) + 1, dtype=np.int32) * shingles.shape[1]
        found.append(_lists(edges, id=prints[keep], sketch=pa.ListArray.from_arrays(ends, rows.view(np.int64).ravel())))
    return pa.concat_arrays(found)


def _short_hashes(words: Words) -> np.ndarray:
    """Two bytes for each word: enough to tell where two texts that agree so far part."""
    return word_hashes(words, caseless=True).astype(np.uint16)


def _beside(hashes: np.ndarray, at: int, ahead: bool) -> np.ndarray:
    """The words after a place, or those before it, nearest first."""
    return hashes[at : at + AROUND] if ahead else hashes[max(at - AROUND, 0) : at][::-1]


def _surroundings(texts: pa.Array, asked: pa.Array) -> pa.Array:
    """Of each text, the hashed words before or after the places asked for."""
    found, done = [], 0
    for part in text_slices(texts):
        words = split_words(part)
        hashes = _short_hashes(words)
        for a, b, own in zip(words.first, words.first[1:], asked[done : done + len(part)]):
            sides = zip(own.values.field("word").to_numpy(), own.values.field("ahead").to_numpy(zero_copy_only=False))
            found.append([_beside(hashes[a:b], word, ahead).tobytes() for word, ahead in sides])
        done += len(part)
    return pa.array(found, pa.list_(pa.binary()))


def _equal_words(own: np.ndarray, other: np.ndarray) -> int:
    """How many words go on as in the other text; changed ones are passed if ``RESUME`` equal ones follow."""
    size = min(len(own), len(other))
    changed = np.flatnonzero(own[:size] != other[:size])
    for place, following in zip(changed, [*changed[1:], size]):
        if following - place <= RESUME:
            return int(place)
    return size


def agreeing_words(own: np.ndarray, other: np.ndarray) -> int:
    """How many words beside a paragraph are those beside the one that stays.

    Paragraphs that are only nearly equal may lie up to ``SHIFT`` words apart in the passage.
    """
    most = _equal_words(own, other)
    if most < RESUME:
        for shift in range(1, SHIFT + 1):
            for equal, skipped in ((_equal_words(own, other[shift:]), 0), (_equal_words(own[shift:], other), shift)):
                if equal > 2:  # fewer may be equal by chance
                    most = max(most, equal + skipped)
    return most


def _extended(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Start and end, in characters, of the spans of each text after extending them to both sides."""
    starts, ends, sizes, done = [], [], [0], 0
    for part in text_slices(texts):
        words = split_words(part)
        hashes = _short_hashes(words)
        characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
            own, held = hashes[a:b], spans[done + i].values
            first, last = (np.minimum(held.field(name).to_numpy(), limit) for name, limit in (("first", b - a - 1), ("last", b - a)))
            before, after = (held.field(name) for name in ("before", "after"))
            for k in range(len(held)):
                start = first[k] - agreeing_words(_beside(own, first[k], False), np.frombuffer(before[k].as_py() or b"", np.uint16))
                end = last[k] + agreeing_words(_beside(own, last[k], True), np.frombuffer(after[k].as_py() or b"", np.uint16))
                starts.append(characters[words.start[a + start]] - characters[words.text[i]])
                ends.append(characters[words.end[a + end - 1]] - characters[words.text[i]])
            sizes.append(len(starts))
        done += len(part)
    return _lists(np.array(sizes), start=np.array(starts, np.int64), end=np.array(ends, np.int64))


def _shared_places(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``wanted``: the places of paragraphs that share a band with another document."""
    bands = docs.select("doc_id", F.explode(F.arrow_udf(_bands, "array<struct<value: bigint, place: int>>")(F.col("text"))).alias("b"))
    same = Window.partitionBy("value")  # one shuffle of all bands, where a join would take two
    shared = bands.select("b.value", "doc_id", "b.place").withColumns(
        {"low": F.min("doc_id").over(same), "high": F.max("doc_id").over(same)}).where("low < high")
    return shared.select("doc_id", "place").distinct().groupBy("doc_id").agg(F.collect_list("place").alias("wanted"))


def _shared_bands(kinds: DataFrame) -> DataFrame:
    """``value`` and ``id``: the bands that paragraphs of different first documents have in common.

    Overlapping paragraphs of one text are alike too, but only those that another text shares matter.
    """
    bands = kinds.select(F.col("print").alias("id"), F.col("home.doc_id").alias("home"), F.explode(F.array(*_BAND_NAMES)).alias("value"))
    same = Window.partitionBy("value")
    shared = bands.withColumns({"low": F.min("home").over(same), "high": F.max("home").over(same)}).where("low < high")
    return shared.select("value", "id", "home")


def _known_sets(docs: DataFrame, lists: DataFrame) -> DataFrame:
    """The shingles of every listed paragraph, read from the first document that has it."""
    wanted = lists.groupBy(F.col("home").alias("doc_id")).agg(F.collect_set("id").alias("wanted"))
    sets = F.arrow_udf(_sets, "array<struct<id: bigint, sketch: array<bigint>>>")
    found = docs.join(wanted, "doc_id").select(F.explode(sets(F.col("text"), F.col("wanted"))).alias("s"))
    return found.select("s.id", F.array_distinct("s.sketch").alias("sketch")).dropDuplicates(["id"]).withColumn(
        "n_shingles", F.size("sketch").cast("long"))


def _with_runs(spans: DataFrame, start: str, end: str, gap: int = 0) -> DataFrame:
    """Number the runs of spans of a document that overlap or are at most ``gap`` apart, as ``run``."""
    own = Window.partitionBy("doc_id").orderBy(start, end)
    reach = F.max(end).over(own.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("begins", F.when(F.col(start) <= reach + gap, 0).otherwise(1))
    return begins.withColumn("run", F.sum("begins").over(own)).drop("begins")


def _passages(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Join the removed paragraphs of a document to passages and extend these to their ends."""
    # Paragraphs of one passage are at most WINDOW - WORDS words apart.
    spans = stored(_with_runs(removed, "place", "end", WINDOW - WORDS).groupBy("doc_id", "run").agg(
        F.min("place").alias("first"), F.max("end").alias("last"),
        F.min(F.struct("place", "kept")).alias("head"), F.max(F.struct("end", "kept")).alias("tail"),
        F.collect_set("kept.doc_id").alias("kept_doc_ids"),
    ).select(
        "doc_id", "first", "last", "kept_doc_ids",
        F.struct(F.col("head.kept.doc_id").alias("doc_id"), F.col("head.kept.place").alias("word"), F.lit(False).alias("ahead")).alias("head"),
        F.struct(F.col("tail.kept.doc_id").alias("doc_id"), F.col("tail.kept.end").alias("word"), F.lit(True).alias("ahead")).alias("tail"),
    ), "passages")

    asked = spans.select(F.explode(F.array("head", "tail")).alias("side")).distinct().groupBy("side.doc_id").agg(
        F.collect_list(F.struct("side.word", "side.ahead")).alias("asked"))
    found = F.arrow_udf(_surroundings, "array<binary>")(F.col("text"), F.col("asked"))
    sides = docs.join(asked, "doc_id").select("doc_id", F.explode(F.arrays_zip("asked", found.alias("words"))).alias("s"))
    sides = stored(sides.select(F.struct("doc_id", "s.asked.word", "s.asked.ahead").alias("side"), "s.words").dropDuplicates(["side"]), "sides")

    for name, column in (("head", "before"), ("tail", "after")):
        spans = spans.join(sides.select(F.col("side").alias(name), F.col("words").alias(column)), name, "left").drop(name)
    held = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "before", "after", "kept_doc_ids")).alias("spans"))
    ends = F.arrow_udf(_extended, "array<struct<start: bigint, end: bigint>>")(F.col("text"), F.col("spans"))
    return docs.join(held, "doc_id").select(
        "doc_id", F.explode(F.arrays_zip(F.col("spans.kept_doc_ids").alias("kept"), ends.alias("at"))).alias("s")
    ).select("doc_id", "s.at.start", "s.at.end", F.col("s.kept").alias("kept_doc_ids"))


def repeated_paragraphs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each span to remove, with the documents in which its paragraphs stay.

    Columns: ``doc_id``, ``start``, ``end`` (character offsets) and ``kept_doc_ids``.  Spans of a document
    do not overlap; up to four words beside a passage may go with it.  Repeats inside one document alone do not count.  Texts of fewer than five words, null
    texts and rows without an id have no paragraphs; other columns are not looked at.
    Of rows that share an id, equal ones count once.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    found = F.arrow_udf(_pieces, f"array<struct<{_PIECE}>>")(F.col("text"), F.col("wanted"))
    shared = stored(_shared_places(docs), "shared_places")  # so the bands are off the disk before texts are shuffled
    pieces = stored(docs.join(shared, "doc_id").select("doc_id", F.explode(found).alias("p")).select("doc_id", "p.*"), "paragraphs")

    kinds = stored(pieces.groupBy("print").agg(
        F.min(F.struct("doc_id", "place", "end")).alias("home"), F.max("doc_id").alias("last"),
        *[F.min(name).alias(name) for name in _BAND_NAMES]), "paragraph_kinds")
    lists = stored(_shared_bands(kinds), "lists")
    listed = lists.groupBy("id").agg(F.array_sort(F.collect_set("value")).alias("lists"))
    known = stored(_known_sets(docs, lists), "known")
    nothing = known.select("id", F.array().cast("array<bigint>").alias("shingles")).limit(0)  # every sketch is a whole set
    groups = connected_components(similar_links(lists, known, listed, nothing))

    # The first paragraph of each kind that stands in several documents, or is like one of another document.
    homes = kinds.select("print", "home", "last").join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "group", F.coalesce("component", "print"))
    kept = homes.groupBy("group").agg(F.min("home").alias("kept"), F.max("last").alias("last")).where("kept.doc_id < last")
    # Words are compared beside an equal paragraph if the document that stays has one.
    repeated = homes.select("print", "group", "home").join(kept, "group").select(
        "print", F.when(F.col("home.doc_id") == F.col("kept.doc_id"), F.col("home")).otherwise(F.col("kept")).alias("kept"))
    removed = pieces.select("doc_id", "place", "end", "print").join(repeated, "print").where("doc_id <> kept.doc_id")
    passages = _passages(docs, removed.select("doc_id", "place", "end", "kept").distinct())
    return _with_runs(passages, "start", "end").groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("kept_doc_ids")))).alias("kept_doc_ids"),
    ).drop("run")
