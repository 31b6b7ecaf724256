"""The best documents for each of a set of items, by the terms they share.

Term weights and contributions are whole numbers, so ranks never depend on the order of additions.
The work is pipelined by term.  Terms belong to one of a few owners, rare ones to the first.  Items
travel in bundles from owner to owner; there they meet, in a cogroup, the owner's postings and add
them to the accumulators they carry: a sparse list of documents with their scores so far.

Documents are dealt into blocks of bounded size, and each bundle exists once for each block, so no
task ever holds more than the terms and accumulators of one block.  After each owner, a bundle drops
the documents that can't reach the block's ten best any more, whatever the later owners add.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.llm.stored import stored
from devpulse.llm.words import split_words, text_slices, word_hashes

#: Weights (1000 times a logarithm) from which a term belongs to the first owner, and to the second;
#: the last one has all others.  They stand for terms in about 1 % and 10 % of the documents.
OWNERS = (4600, 2300)
BLOCK_DOCUMENTS, BUNDLE_ITEMS = 16_384, 256
#: Places of the filter that spares most of the terms that no item has. Its size never grows.
FILTER_PLACES = 1 << 17

_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_TERMS = "struct<n: bigint, found: array<struct<term: bigint, times: bigint>>>"


def _term_counts(texts: pa.Array, wanted: np.ndarray | None) -> pa.Array:
    """The number of terms of each text, and how often each wanted term occurs."""
    numbers, ends, terms, times = [], [0], [], []
    for part in text_slices(texts):
        words = split_words(part, _SEPARATORS)
        hashes = word_hashes(words, caseless=True)
        chosen = np.ones(len(hashes), bool) if wanted is None else wanted[hashes % np.uint64(FILTER_PLACES)]
        first = np.concatenate(([0], np.cumsum(chosen)))[words.first]
        hashes = hashes[chosen]
        numbers.append(np.diff(words.first))
        for a, b in zip(first, first[1:]):
            values, counts = np.unique(hashes[a:b], return_counts=True)
            terms.append(values.view(np.int64))
            times.append(counts)
            ends.append(ends[-1] + len(values))
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    found = pa.StructArray.from_arrays([pa.array(join(terms)), pa.array(join(times))], ["term", "times"])
    return pa.StructArray.from_arrays(
        [pa.array(join(numbers)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)], ["n", "found"])


def terms_of(text: Column, wanted: np.ndarray | None = None) -> Column:
    """``n``, the number of terms of a text, and ``found``, how often each different one occurs.

    Terms are the longest runs of digits, letters and non-ASCII characters, with A-Z lower-cased; each
    stands as a 64-bit hash.  ``wanted`` limits ``found`` to terms at these places of a filter.
    """
    return F.arrow_udf(lambda texts: _term_counts(texts, wanted), _TERMS)(text)


def _lists(table: pa.Table, name: str) -> tuple[np.ndarray, pa.Array]:
    """Offsets and values of a column of lists."""
    column = table[name].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    offsets = column.offsets.to_numpy()
    return offsets - offsets[0], column.flatten()


def _add_owner(owner: int, top: int):
    """The work of one owner on one bundle and block: add its postings to the accumulators."""

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        if not bundle.num_rows:
            return bundle
        docs, place = np.unique(postings["doc_id"].to_numpy(), return_inverse=True)
        terms, points = postings["term"].to_numpy(), postings["points"].to_numpy()
        order = np.argsort(terms, kind="stable")
        terms, points, place = terms[order], points[order], place[order]
        own, items = _lists(bundle, "terms")
        term, times, owners, most = (items.field(i).to_numpy() for i in range(4))
        low, high = np.searchsorted(terms, term), np.searchsorted(terms, term, "right")
        held, known = _lists(bundle, "docs")
        known, scores = known.to_numpy(), _lists(bundle, "scores")[1].to_numpy()

        kept_docs, kept_scores, ends = [], [], [0]
        for a, b, c, d in zip(own, own[1:], held, held[1:]):
            gains = np.zeros(len(docs), np.int64)
            for t in np.flatnonzero(owners[a:b] == owner) + a:
                np.add.at(gains, place[low[t] : high[t]], points[low[t] : high[t]] * times[t])
            gained = np.flatnonzero(gains)
            found, where = np.unique(np.concatenate((known[c:d], docs[gained])), return_inverse=True)
            total = np.zeros(len(found), np.int64)
            np.add.at(total, where, np.concatenate((scores[c:d], gains[gained])))
            rest = int((times[a:b] * most[a:b])[owners[a:b] > owner].sum())
            if len(total) > top:
                alive = total + rest >= np.partition(total, -top)[-top]
                found, total = found[alive], total[alive]
            if not rest:  # nothing can change any more: equal scores go by document
                best = np.lexsort((found, -total))[:top]
                found, total = found[best], total[best]
            kept_docs.append(found)
            kept_scores.append(total)
            ends.append(ends[-1] + len(found))
        ends = pa.array(ends, pa.int32())
        for name, parts in (("docs", kept_docs), ("scores", kept_scores)):
            column = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts)))
            bundle = bundle.set_column(bundle.schema.get_field_index(name), name, column)
        return bundle

    return add


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``top`` best documents of each item.

    With N documents that have terms, L terms in them, and df documents with a term, the term weighs
    ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``.  A document of n terms has ``m = 25 + 75nN div L`` and
    scores ``w * (10^9 tf div (1000 tf + 8m))`` for each term of the item, repeats included, that occurs
    tf times in it.  Only scores above 0 count; equal ones go by ascending id.

    Document ids are whole numbers; rows without one count in N, L and df but are never returned, and
    the scores of rows that share one are added up.  Items that share an id are one item with the terms
    of all their different texts.  Null and empty texts have no terms; items without any have no rows.
    """
    of_items = items.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text")).distinct()
    item_terms = stored(
        of_items.select("item_id", F.inline(terms_of(F.col("text")).found)).groupBy("item_id", "term").agg(
            F.sum("times").alias("times")), "item_terms")
    wanted = np.zeros(FILTER_PLACES, bool)
    places = item_terms.select(F.col("term").bitwiseAND(FILTER_PLACES - 1).cast("int").alias("place")).distinct()
    wanted[[p for p, in places.collect()]] = True

    texts = stored(docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), terms_of(
        F.col(f"`{text}`"), wanted).alias("t")).where("t.n > 0").select("doc_id", "t.*"), "document_terms")
    n_docs, n_terms, n_items = texts.select(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first() + item_terms.select(
        F.count_distinct(F.struct("item_id"))).first()
    blocks, bundles = -(-n_docs // BLOCK_DOCUMENTS) or 1, -(-n_items // BUNDLE_ITEMS) or 1

    # Postings of item terms, with the points that one unit of weight brings.
    size = F.lit(25) + F.expr(f"(75 * n * {n_docs}L) div {n_terms or 1}L")
    postings = texts.select("doc_id", size.alias("m"), F.inline("found")).select(
        "doc_id", "term", F.expr("(1000000000 * times) div (1000 * times + 8 * m)").alias("part"))
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int").alias("bundle")
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    used = item_terms.select("term").distinct()
    weights = stored(postings.join(used, "term").groupBy("term").agg(
        F.count("*").alias("df"), F.max("part").alias("part")
    ).withColumn("w", weight).where("w > 0").select(
        "term", "w", (F.col("w") * F.col("part")).alias("most"),
        sum((F.col("w") < F.lit(least)).cast("int") for least in OWNERS).alias("owner")), "term_weights")
    asked = weights.select("term", "w", "owner").join(item_terms.select("term", bundle).distinct(), "term")

    carried = item_terms.join(weights, "term").groupBy("item_id").agg(
        F.collect_list(F.struct("term", "times", "owner", "most")).alias("terms")
    ).select(bundle, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "item_id", "terms",
             *[F.array().cast("array<bigint>").alias(c) for c in ("docs", "scores")])
    schema = T.StructType(carried.schema.fields[:4])
    for name in ("docs", "scores"):
        schema.add(name, T.ArrayType(T.LongType()))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")
    for owner in range(len(OWNERS) + 1):
        owned = postings.where("doc_id IS NOT NULL").join(asked.where(F.col("owner") == owner), "term").select(
            "bundle", block, "doc_id", "term", (F.col("w") * F.col("part")).alias("points"))
        carried = carried.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInArrow(
            _add_owner(owner, top), schema)

    found = carried.select("item_id", F.inline(F.arrays_zip("docs", "scores"))).toDF("item_id", "doc_id", "score")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")
