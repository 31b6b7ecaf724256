"""Dropping boilerplate lines: those whose template recurs across many documents.

Templates form a tree of fixed depth, as log parsers use: a line goes by its number of tokens, then
by its leading tokens, where tokens with a digit count as a variable field.  In a leaf, long lines
with one half of their remaining tokens in common share a template whose other half is variable.

Single variable words are found by counting how often each token stands at each place of a leaf:
tokens that are rarer than the rest of their line are variable.  How rare is tried in steps, as a
common name is still rarer than the words around it.

Long lines that two documents share word for word are no boilerplate yet, but one copy is enough:
they stay in one document and go from the others.

Near-copies of a text count as one document, so copies alone never make a line recur; dropping the
copies is left to near-duplicate removal.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.near_duplicates import near_duplicate_groups
from devpulse.llm.stored import stored
from devpulse.llm.words import mix, runs, split_words, text_slices, word_hashes

#: Leading tokens that lead to a leaf, and the tokens a line needs to have variable halves.
DEPTH, LEAST_TOKENS = 3, 11
#: Different documents in which a template must occur to be boilerplate.
LEAST_DOCUMENTS = 10
#: Tokens of a line of which one word-for-word copy is enough.
LONG_LINE = 10
#: The share of a line's tokens that must be fixed if single ones are variable; it takes one more than
#: the leading ones in any case.
LEAST_FIXED = 2 / 3

# ``leaf`` is set where the key is that of all tokens.
_KEYS = "array<struct<line: int, key: bigint, exact: boolean, leaf: bigint>>"
_FIELD = np.uint64(0x2545F4914F6CDD1D)  # stands for a variable field
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True


def _running(tokens: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Running totals whose differences are hashes of the tokens between, by their places in the line."""
    place = np.arange(len(tokens)) - np.repeat(first, size) + 1
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens ^ mix(place.astype(np.uint64))))))


def template_keys(tokens: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the templates that lines may belong to, and the number of the line of each hash.

    ``tokens`` are the hashed tokens of all lines, one line after the other, and ``size`` is the
    number of tokens of each line.
    """
    last = np.cumsum(size)
    first = last - size
    total = _running(tokens, first, size)
    long = np.flatnonzero(size >= LEAST_TOKENS)
    middle = last.copy()
    middle[long] = first[long] + DEPTH + (size[long] - DEPTH) // 2
    # Short lines have one key of all tokens; long ones a key without each half of what follows the leading tokens.
    one = total[middle] - total[first] + (size >= LEAST_TOKENS).astype(np.uint64)
    other = total[first[long] + DEPTH] - total[first[long]] + total[last[long]] - total[middle[long]] + np.uint64(2)
    line = np.concatenate((np.arange(len(size)), long))
    return mix(np.concatenate((one, other)) ^ mix(size[line].astype(np.uint64))), line


class _Lines(NamedTuple):
    """The lines with tokens of several texts."""

    owner: np.ndarray  #: the text of each line
    number: np.ndarray  #: its place among all lines of the text
    first: np.ndarray  #: its first token
    size: np.ndarray
    words: np.ndarray  #: hashes of all tokens
    tokens: np.ndarray  #: the same with variable fields for those with a digit


def _lines(texts: pa.Array) -> _Lines:
    words = split_words(texts)
    data, text, tokens = words.data, words.text, word_hashes(words)
    digits = np.concatenate(([0], np.cumsum(_DIGIT[data])))
    variable = digits[words.end] > digits[words.start]
    start, end = runs(data != 0x0A, text)
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    start, first, size = start[first < last], first[first < last], (last - first)[first < last]

    # A row of mere numbers stands for itself.
    fields = np.concatenate(([0], np.cumsum(variable)))
    numbers = fields[first + size] - fields[first] == size
    breaks = np.concatenate(([0], np.cumsum(data == 0x0A)))
    owner = np.searchsorted(text, start, "right") - 1
    return _Lines(owner, breaks[start] - breaks[text[owner]], first, size, tokens,
                  np.where(variable & ~np.repeat(numbers, size), _FIELD, tokens))


def _whole_keys(lines: _Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines longer than the way to their leaf, their leaves and the keys of all their tokens."""
    total, wide = _running(lines.tokens, lines.first, lines.size), np.flatnonzero(lines.size > DEPTH)
    first, size = lines.first[wide], lines.size[wide]
    leaf = mix((total[first + DEPTH] - total[first]) ^ mix(size.astype(np.uint64)))
    return wide, leaf, mix(total[first + size] - total[first] + np.uint64(4))


def _keyed_lines(texts: pa.Array) -> pa.Array:
    """Of each text, the keys of its lines that have tokens."""
    found = []
    for part in text_slices(texts):
        lines = _lines(part)
        owner, number, first, size, words, tokens = lines
        total, long = _running(words, first, size), np.flatnonzero(size >= LONG_LINE)
        whole = mix(total[first[long] + size[long]] - total[first[long]] + np.uint64(3))
        wide, leaf, same = _whole_keys(lines)
        keys, line = template_keys(tokens, size)

        kind = np.repeat([0, 1, 2], [len(line), len(long), len(wide)])
        leaf = np.concatenate((np.zeros(len(line) + len(long), np.uint64), leaf))
        keys, line = np.concatenate((keys, whole, same)), np.concatenate((line, long, wide))
        order = np.argsort(line, kind="stable")
        keys, line, kind, leaf = keys[order], line[order], kind[order], leaf[order]
        items = pa.StructArray.from_arrays(
            [pa.array(number[line], pa.int32()), pa.array(keys.view(np.int64)), pa.array(kind == 1),
             pa.array(leaf.view(np.int64), mask=kind != 2)], ["line", "key", "exact", "leaf"])
        edges = np.searchsorted(owner[line], np.arange(len(part) + 1))
        found.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), items))
    return pa.concat_arrays(found) if found else pa.nulls(0, pa.list_(pa.struct(
        [("line", pa.int32()), ("key", pa.int64()), ("exact", pa.bool_()), ("leaf", pa.int64())])))


def _line_tokens(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """Of each text, the tokens of a line with each of the wanted keys of all tokens."""
    found, done = [], 0
    for part in text_slices(texts):
        lines = _lines(part)
        wide, _, keys = _whole_keys(lines)
        keys = keys.view(np.int64)
        edges = np.searchsorted(lines.owner[wide], np.arange(len(part) + 1))
        for i, (a, b) in enumerate(zip(edges, edges[1:]), done):
            order = a + np.argsort(keys[a:b])
            at = wide[order[np.searchsorted(keys[order], wanted[i].values.to_numpy())]]
            found.append([lines.tokens[f : f + n].view(np.int64) for f, n in zip(lines.first[at], lines.size[at])])
        done += len(part)
    return pa.array(found, pa.list_(pa.list_(pa.int64())))


def _variable_keys(leaves: pa.Array, sizes: pa.Array, fields: pa.Array) -> pa.Array:
    """Keys of the templates of each line whose rarer tokens are variable, from few such tokens to many."""
    found = []
    for leaf, size, held in zip(leaves.to_numpy(), sizes.to_numpy(), fields):
        place, token, often = (held.values.field(name).to_numpy() for name in ("place", "token", "often"))
        hashes = mix(token.view(np.uint64) ^ mix(place.astype(np.uint64) + np.uint64(1)))
        keys, least = {}, 1
        while np.count_nonzero(often >= least) >= max(DEPTH + 1, LEAST_FIXED * size):
            keys[int(mix(hashes[often >= least].sum(keepdims=True) ^ np.uint64(leaf.view(np.uint64))).view(np.int64)[0])] = None
            least *= 2
        found.append(list(keys))
    return pa.array(found, pa.list_(pa.int64()))


def _lines_with_fields(docs: DataFrame, text: str, keys: DataFrame, least: int) -> DataFrame:
    """``_row``, ``line`` and ``key`` of the templates with single variable words that lines belong to."""
    # One line of each kind is enough, and only leaves with different lines have variable words.
    placed = keys.where("leaf IS NOT NULL")
    kinds = stored(placed.groupBy("leaf", "key").agg(
        F.count("*").alias("times"), F.min("_row").alias("_row")), "line_kinds")
    leaves = kinds.groupBy("leaf").agg(F.sum("times").alias("all"), F.count("*").alias("kinds")).where(
        (F.col("all") >= least) & (F.col("kinds") > 1)).select("leaf")
    wanted = kinds.join(leaves, "leaf").groupBy("_row").agg(F.collect_list(F.struct("leaf", "key", "times")).alias("wanted"))
    tokens = F.arrow_udf(_line_tokens, "array<array<bigint>>")(F.col(text), F.col("wanted.key"))
    read = docs.join(wanted.hint("shuffle_hash"), "_row").select(F.explode(F.arrays_zip("wanted", tokens.alias("tokens"))).alias("w"))
    # Equal rows of the table give the same tokens again.
    places = stored(read.select(
        "w.wanted.*", F.size("w.tokens").alias("size"), F.posexplode("w.tokens").alias("place", "token")).distinct(), "tokens")

    place = ["leaf", "place", "token"]
    common = places.groupBy(*place).agg(F.sum("times").alias("often")).where(F.col("often") >= least)
    fields = places.join(common, place).groupBy("leaf", "key", "size").agg(
        F.collect_list(F.struct("place", "token", "often")).alias("fields")
    ).where(F.size("fields") >= F.greatest(F.lit(DEPTH + 1), F.col("size") * F.lit(LEAST_FIXED)))
    found = fields.select("leaf", "key", F.explode(
        F.arrow_udf(_variable_keys, "array<bigint>")("leaf", "size", "fields")).alias("template"))
    return placed.join(found.hint("shuffle_hash"), ["leaf", "key"]).select("_row", "line", F.col("template").alias("key"))


def _frequent(keys: DataFrame, least: int) -> DataFrame:
    """The rows whose key may be in enough documents; most lines are found once and go here.

    Lines that a document repeats count each time, so no row has to be compared with others of its document.
    """
    enough = keys.groupBy("key", "exact").agg(
        F.count("*").alias("times"), F.min("_row").alias("low"), F.max("_row").alias("high")
    ).where(F.when(F.col("exact"), F.col("low") < F.col("high")).otherwise(F.col("times") >= least)).select("key", "exact")
    return keys.join(enough.hint("shuffle_hash"), ["key", "exact"])


def _often(keys: DataFrame, holder: str, least: int) -> DataFrame:
    """The keys that enough different holders have, two if ``exact``, and the first holder of each."""
    return keys.select("key", "exact", holder).distinct().groupBy("key", "exact").agg(
        F.count("*").alias("often"), F.min(holder).alias("first")
    ).where(F.col("often") >= F.when(F.col("exact"), 2).otherwise(least)).select("key", "exact", "first")


def drop_recurring_lines(docs: DataFrame, text: str = "text", least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The documents without their boilerplate lines, and ``n_dropped``, how many those were.

    Lines of ``LONG_LINE`` tokens or more that fewer documents share word for word stay in one of them.
    A line goes whatever its share of the document, so a page of nothing but boilerplate ends up
    without text.  Every row and column of ``docs`` stays; a column named ``n_dropped`` is replaced.
    Null and empty texts stay as they are, as do blank lines.  Equal rows and near-copies of a text
    count as one document.
    """
    docs = docs.drop("n_dropped")
    row = F.xxhash64(*[c for c in docs.columns if docs.schema[c].dataType.typeName() != "map"])
    lines = docs.select(row.alias("_row"), F.explode(F.arrow_udf(_keyed_lines, _KEYS)(F.col(text))).alias("k"))
    keys = stored(lines.select("_row", "k.*"), "line_keys")
    texts = docs.select(row.alias("_row"), text)
    fielded = _lines_with_fields(texts, text, keys, least_documents).withColumn("exact", F.lit(False))
    # Lines with all tokens in common also share the keys of some of them, so the keys of leaves add nothing here.
    keys = keys.where("leaf IS NULL").select("_row", "line", "key", "exact").union(
        stored(fielded.select("_row", "line", "key", "exact"), "fielded_lines"))
    keys = stored(_frequent(keys, least_documents), "frequent_lines").select("_row", "line", "key", "exact")
    shared = stored(keys.join(_often(keys, "_row", least_documents).drop("first"), ["key", "exact"]), "shared_lines")
    holders = texts.join(shared.select("_row").distinct().hint("shuffle_hash"), "_row", "left_semi")
    groups = near_duplicate_groups(holders, "_row", text).select(F.col("id").alias("_row"), "component").distinct()
    shared = stored(shared.join(groups, "_row"), "shared_lines")
    recurring = shared.join(_often(shared, "component", least_documents), ["key", "exact"])
    dropped = recurring.where("NOT exact OR component <> first").groupBy("_row").agg(F.collect_set("line").alias("_lines"))
    rest = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_lines", i))
    return docs.withColumn("_row", row).join(dropped.hint("shuffle_hash"), "_row", "left").withColumn(
        "n_dropped", F.when(F.col("_lines").isNotNull(), F.size("_lines")).otherwise(0)
    ).withColumn(text, F.when(F.col("_lines").isNotNull(), F.array_join(rest, "\n")).otherwise(F.col(text))).select(
        *docs.columns, "n_dropped")
