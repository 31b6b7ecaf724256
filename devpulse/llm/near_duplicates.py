"""Groups of documents with nearly the same word sequences.

Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at least
0.75; groups are the connected components of these links.  One hash function orders all shingles,
and a document's sketch is its smallest hashes.

1. Documents with equal sets are represented by the one with the smallest id.
2. Inverted lists of retained hashes bring similar documents together.  Similar documents share
   many retained hashes, so each document is listed only under its rarest ones: a passage found in
   a great many documents makes no list as long as the rest of the document differs.
3. Every document is compared with the first of each of its lists.  That joins large groups of
   copies with as many comparisons as copies.
4. Pairs of a list that are still in different components are compared by their sketches inside
   the join, which lets through only pairs that may be similar.
5. Pairs that the sketches cannot decide are verified on the full sets.

A pair at the threshold is missed with a probability of about one in 100,000, less above it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.components import connected_components
from devpulse.llm.stored import stored
from devpulse.llm.words import shingle_set, split_words, text_slices, word_hashes

SHINGLE = 5
#: Smallest hashes kept of each document; smaller sets are kept whole and compared exactly.
SKETCH = 256
#: Those of them that make inverted lists, and the share of them that similar documents surely have
#: in common.  At a similarity of 0.75 the share is 0.75 on average or more.
LISTED, SURELY_LISTED = 32, 0.375
#: The share of a whole sketch that similar documents surely have in common.
SURELY_SHARED = 0.62


def _shingle_sets(texts: pa.Array):
    for part in text_slices(texts):
        words = split_words(part)
        hashes = word_hashes(words, caseless=True)
        for a, b in zip(words.first, words.first[1:]):
            yield shingle_set(hashes[a:b], SHINGLE)


def _sketches(texts: pa.Array) -> pa.Array:
    sizes, prints, heads, sketches = [], [], [], []
    for shingles in _shingle_sets(texts):
        values = shingles.view(np.int64)
        sizes.append(len(values))
        prints.append(int(np.bitwise_xor.reduce(shingles * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)))
        heads.append(values[:LISTED])
        sketches.append(values[:SKETCH])
    longs = pa.list_(pa.int64())
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(heads, longs), pa.array(sketches, longs)],
        ["n_shingles", "fingerprint", "head", "sketch"],
    )


def _whole_sets(texts: pa.Array) -> pa.Array:
    sets = [s.view(np.int64) for s in _shingle_sets(texts)]
    edges = np.cumsum([0, *map(len, sets)])
    return pa.LargeListArray.from_arrays(edges, np.concatenate([np.zeros(0, np.int64), *sets])).cast(pa.list_(pa.int64()))


def _hold_all(left: str, right: str) -> Column:
    """Whether both sketches are the whole set."""
    return (F.size(f"{left}.sketch") == F.col(f"{left}.n_shingles")) & (
        F.size(f"{right}.sketch") == F.col(f"{right}.n_shingles"))


def _may_be_similar(left: str, right: str) -> Column:
    """Whether two sketches allow a similarity of 0.75; exact where both hold their whole set."""
    a, b = (lambda c: F.col(f"{left}.{c}")), (lambda c: F.col(f"{right}.{c}"))
    shared = F.size(F.array_intersect(a("sketch"), b("sketch")))
    whole = _hold_all(left, right)
    exact = 175 * shared >= 75 * (a("n_shingles") + b("n_shingles"))
    sizes = 4 * F.least(a("n_shingles"), b("n_shingles")) >= 3 * F.greatest(a("n_shingles"), b("n_shingles"))
    fewest = F.least(F.size(a("sketch")), F.size(b("sketch")))
    return sizes & F.when(whole, exact).otherwise(shared >= SURELY_SHARED * fewest)


def _verified(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the similar pairs; those not ``decided`` by sketches are compared as full sets."""
    pairs = stored(pairs.distinct(), "pairs")
    open_pairs = (
        pairs.where(~F.col("decided"))
        .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    ).withColumn("shared", F.size(F.array_intersect("left", "right")))
    similar = 175 * F.col("shared") >= 75 * (F.size("left") + F.size("right"))
    return pairs.where("decided").select(*columns).union(open_pairs.where(similar).select(*columns))


def _lists(firsts: DataFrame) -> DataFrame:
    """``value`` and ``id``: the inverted lists, each document under its rarest shared hashes."""
    hashes = firsts.select("id", F.size("head").alias("size"), F.explode("head").alias("value"))
    common = hashes.groupBy("value").agg(F.count("*").alias("often")).where("often > 1")
    own = Window.partitionBy("id")
    shared = hashes.join(common, "value").withColumns({
        "place": F.row_number().over(own.orderBy("often", "value")) + F.col("size") - F.count("*").over(own),
        "needed": F.ceil(F.col("size") * F.lit(SURELY_LISTED)),
    })
    return shared.where("place <= size - needed + 1").select("value", "id", "often")


def similar_links(lists: DataFrame, known: DataFrame, listed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all similar sets which share a list, though not every such pair.

    ``lists`` has ``value`` and ``id``; ``known`` has ``id``, ``n_shingles`` and ``sketch``; ``listed`` has
    ``id`` and ``lists``, the values of the id's lists in one order common to all ids; ``sets`` has ``id``
    and ``shingles`` of every set that is larger than its sketch or similar to such a set.
    """
    leaders = lists.groupBy("value").agg(F.min("id").alias("a"))
    led = lists.join(leaders, "value").where("a <> id").select("a", F.col("id").alias("b")).distinct()
    pairs = (
        led.join(known.alias("x"), F.col("a") == F.col("x.id")).join(known.alias("y"), F.col("b") == F.col("y.id"))
        .where(_may_be_similar("x", "y")).select("a", "b", _hold_all("x", "y").alias("decided"))
    )
    # A set has few lists, so few firsts; linking those to the smallest leaves one link for each set.
    firsts = _verified(pairs, sets, "a", "b").groupBy("b").agg(F.collect_set("a").alias("firsts"))
    links = stored(firsts.select(
        F.array_min("firsts").alias("a"), F.explode(F.array_append("firsts", F.col("b"))).alias("b")
    ).where("a <> b").distinct(), "links")

    # What is left: pairs of a list whose documents are not in one component yet.
    parts = connected_components(links)
    placed = lists.join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        "value", "id", F.coalesce("component", "id").alias("part"))
    mixed = placed.groupBy("value").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    members = stored(placed.join(mixed.select("value"), "value").join(listed, "id").join(known, "id"), "members")
    x, y = members.alias("x"), members.alias("y")
    apart = (
        (F.col("x.value") == F.col("y.value")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.part") != F.col("y.part"))
        # A pair is looked at in the first list that it shares.
        & (F.element_at(F.array_intersect("x.lists", "y.lists"), 1) == F.col("x.value"))
        & _may_be_similar("x", "y")
    )
    pairs = x.join(y, apart).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.least("x.part", "y.part").alias("low"),
        F.greatest("x.part", "y.part").alias("high"), _hold_all("x", "y").alias("decided"))
    # However many pairs join two components, one link between these is enough.
    return stored(links.union(_verified(pairs, sets, "low", "high").distinct()), "links")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component``, the smallest id of the row's group, for every row.

    Words are parted by ASCII white space and A-Z count as a-z.  A text of fewer than five words is
    one shingle; null and empty texts have none and are groups of their own, as are rows without an
    id.  Rows that share an id share a group.  Other columns are not looked at.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sketched = stored(docs.select("id", F.arrow_udf(
        _sketches, "n_shingles long, fingerprint long, head array<bigint>, sketch array<bigint>"
    )(F.col("text")).alias("s")).select("id", "s.*"), "sketches")

    # The first row of each set of shingles.
    same = ["n_shingles", "fingerprint"]
    texts = sketched.where("id IS NOT NULL AND n_shingles > 0")
    first_ids = texts.groupBy(*same).agg(F.min("id").alias("first"))
    copies = stored(texts.select("id", *same).join(first_ids, same).select("id", "first"), "copies")
    firsts = texts.select("id", *same, "head").join(
        first_ids.withColumnRenamed("first", "id"), ["id", *same]).dropDuplicates(["id", *same])
    lists = stored(_lists(firsts), "lists")

    listed = lists.groupBy("id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("often", "value"))), lambda x: x.value).alias("lists"))
    listed = stored(listed, "listed")
    known = texts.select("id", "n_shingles", "sketch")
    # Those that sketches may leave undecided: a larger set, or one that may be similar to it.
    long_ids = texts.where(F.col("n_shingles") >= 0.75 * SKETCH).join(listed, "id", "left_semi").select("id").distinct()
    sets = stored(docs.join(long_ids, "id", "left_semi").select(
        "id", F.arrow_udf(_whole_sets, "array<bigint>")(F.col("text")).alias("shingles")), "sets")

    links = similar_links(lists, known, listed, sets)
    groups = connected_components(links.union(copies.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    return sketched.select("id", "n_shingles").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))
