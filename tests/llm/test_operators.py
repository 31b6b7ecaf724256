"""Each text operator against a plain version of the same rule, on small made-up documents."""

import itertools
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from devpulse.llm import (
    bpe, components, decontamination, jobs, language, line_templates, near_duplicates, outlier_rules, paragraphs,
    quality, sharding, token_counts,
)
from devpulse.llm.stored import FREE_SHUFFLES, stored

# Made-up texts: null, empty, blank, short, repeated, non-ASCII, one very long word, special tokens.
ODD = [None, "", " \n\t", "one", "A b c d e f g", "A b c d e f g", "é漢字 🙂́ ΑΣ İ\x1c x", "z" * 3000,
       "<|endoftext|>Hi <|startoftext|> it's 12", "a | b # c\na | b # c\n\n" * 9]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, size long, value int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None, None, 1, 2, 3) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[5], (None, "one two", None, "s", 7, 1, 2, 3)], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_text(rng, words=("the", "a", "é", "x1", "'s", "\n", "  ", "<|endoftext|>", "thing.", "漢")):
    return "".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randrange(80)))


def test_codec_equals_the_tokenizer_library():
    path = tokenizer("word_bpe_49k.json")
    ours, theirs, rng = bpe.PrefixEncoder(path), Tokenizer.from_file(path), random.Random(1)
    texts = [t or "" for t in ODD] + [random_text(rng) for _ in range(500)]
    texts += ["".join(rng.choices("abehnt", k=20)) for _ in range(500)]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        packed = ours.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert ours.decode(packed) == theirs.decode(ids, skip_special_tokens=False)


def test_token_counts_do_not_depend_on_chunks(docs):
    path = tokenizer("byte_bpe_50k.json")
    library, coder, rng = Tokenizer.from_file(path), token_counts.encoding(path), random.Random(2)
    for text in [t or "" for t in ODD] + [random_text(rng) for _ in range(300)]:
        want = len(library.encode(text, add_special_tokens=False).ids)
        for chunk, overlap in ((7, 3), (40, 8), (10_000, 100)):
            assert token_counts.count_tokens(text, coder, chunk, overlap) == want
    counted = docs.select("doc_id", token_counts.token_count(F.col("text"), path).alias("n")).collect()
    assert len(counted) == 12 and {r.n for r in counted if r.doc_id in (0, 1)} == {0}


def test_endless_white_space_is_counted():
    path = tokenizer("byte_bpe_50k.json")
    library, coder = Tokenizer.from_file(path), token_counts.encoding(path)
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 1_200_000 + "<|endoftext|>", "é" + "\u3000 " * 700_000, "x" + " " * 300_000 + ". " * 9):
        assert token_counts.count_tokens(text, coder) == len(library.encode(text, add_special_tokens=False).ids)
    rng = random.Random(7)
    for _ in range(300):
        text = "".join(rng.choice(["a", "1", ".", "'s", "<|endoftext|>", "\x1c"]) + rng.choice([" ", "\n", "\t ", "\xa0"]) * rng.randrange(12) for _ in range(8))
        assert token_counts.count_tokens(text, coder, 5, 2) == len(library.encode(text, add_special_tokens=False).ids)


def test_shards_are_exact_and_do_not_depend_on_partitions(docs, spark):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"))
    place = lambda df: sorted(map(tuple, sharding.shuffle_to_shards(df, 8, ["doc_id"]).collect()))
    placed = place(rows)
    assert placed == place(rows.repartition(5))
    slots = {s: sorted(x[2] for x in placed if x[1] == s) for s in range(8)}
    assert all(slots[s] == list(range(126 if s < 3 else 125)) for s in range(8))
    assert sharding.shuffle_to_shards(docs, 3, ["doc_id", "text"]).count() == 12
    assert sharding.shuffle_to_shards(docs.limit(0), 3, ["doc_id"]).count() == 0


def test_hypergeometric_draws():
    rng = np.random.default_rng(0)
    draws = [sharding.draw_hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 3.39) < 0.4


def test_passages(docs, spark):
    # Made-up items: a long one, a short one, one without words, one without text.
    item = " ".join(f"w{i}" for i in range(14))
    items = spark.createDataFrame([(1, item), (2, "B, c!"), (3, "..."), (4, None)], "item_id long, text string")
    text = "Intro: é " + item.upper().replace(" ", " - ") + " end"
    found = decontamination.find_passages(docs.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(99), "text": F.lit(text)})), items)
    rows = {r.doc_id: r.passages for r in found.collect()}
    assert rows[99].n_words == 17 and rows[99]["items"] == ["1"]
    assert [text[s.start : s.end].lower() for s in rows[99].spans] == [item.replace(" ", " - ")]
    assert rows[4]["items"] == ["2"] and rows[0].n_words == 0 and not rows[3].spans
    assert not found.join(items.limit(0), "text", "left_semi").count()
    # An item without an id that matches the same text as one with an id.
    both = decontamination.find_passages(docs, spark.createDataFrame([(None, "B, c"), (7, "b c"), (None, "one")], items.schema))
    assert {r.doc_id: r.passages["items"] for r in both.where(F.size("passages.spans") > 0).collect()} == {
        3: [], 4: ["7"], 5: ["7"], 9: ["7"], None: []}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, spark):
    # Made-up copies of texts with ever more words changed, and texts that share only a passage.
    rng = random.Random(3)
    texts = [r.text for r in docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()]
    shared = " ".join(f"s{i}" for i in range(60))
    for size in (8, 60, 400):
        base = [f"b{size}x{i}" for i in range(size)]
        for k in range(25):
            texts.append(" ".join(w if rng.random() > k / 300 else f"c{rng.random()}" for w in base))
        texts += [shared + " " + " ".join(f"d{rng.random()}" for _ in range(size)) for _ in range(6)]
    sets = [shingles(t) for t in texts]
    want = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((want[a], want[b]))
            want = [low if x == high else x for x in want]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: (r.n_shingles, r.component) for r in near_duplicates.near_duplicate_groups(df).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in range(len(texts))}


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 70), (50, 50), (60, 50)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50, 70: 50}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before, setting = files(), spark.conf.get(FREE_SHUFFLES)
    assert len(stored(counts, "counts").collect()) == 7
    assert spark.conf.get(FREE_SHUFFLES) == setting
    until = time.monotonic() + 20  # files are removed in the background
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before


def test_repeated_paragraphs(docs, spark):
    # Made-up texts of words that occur once, and a passage of 50 words in the middle of some of their lines.
    passage = " ".join(f"ép{i}" for i in range(50))
    own = {i: [f"w{i}x{k}" for k in range(40 * (i % 4))] for i in range(100, 120)}
    holders = {i: " ".join([*own[i], ""]) for i in range(100, 116)}
    rows = [(i, before + (passage.replace("p", "P") if i == 105 else passage) + "\n" + " ".join(f"v{i}x{k}" for k in range(70))) for i, before in holders.items()]
    rows += [(i, " ".join(own[i])) for i in range(116, 120)]
    # A long passage, with one word of it changed, and a text made of parts of two others, one of them twice.
    long = [f"l{i}" for i in range(200)]
    rows += [(130, " ".join(long)), (131, " ".join([*long[:100], "other", *long[101:]])), (132, " ".join(own[119] + own[118] + own[119]))]
    df = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {}
    for r in paragraphs.repeated_paragraphs(df).collect():
        got.setdefault(r.doc_id, []).append(r)
    assert set(got) == {5, *range(101, 116), 131, 132}
    assert [tuple(r) for r in got[5]] == [(5, 0, len(ODD[5]), [4])]  # a short text that is repeated as a whole
    texts = dict(rows)
    for i in range(101, 116):
        # The whole passage in one span, and at most two words beside it, as those may belong to a nearly equal paragraph.
        [span] = got[i]
        found = texts[i][span.start : span.end].lower().split()
        assert set(passage.split()) <= set(found) and len(found) <= 54
        assert 100 in span.kept_doc_ids and set(span.kept_doc_ids) <= set(range(100, i))
    assert [tuple(r) for r in got[131]] == [(131, 0, len(texts[131]), [130])]
    assert {i for r in got[132] for i in r.kept_doc_ids} == {118, 119}
    assert sum(r.end - r.start for r in got[132]) >= 0.99 * len(texts[132])


def test_passages_are_marked_to_their_ends(spark):
    # Made-up texts with passages of 51 to 90 random words, some with one word changed near an end.
    rng = random.Random(11)
    words = lambda n: [f"{rng.randrange(10**8, 10**9)}" for _ in range(n)]  # each takes ten characters with its blank
    rows, wanted, changed = [], {}, set()
    for i in range(0, 300, 2):
        passage = words(rng.randrange(51, 91))
        copy, before = list(passage), words(rng.randrange(80))
        if i % 3 == 0 and len(copy) > 62:
            copy[rng.choice([11, -12])] = "*changed*"
            changed.add(i + 1)
        rows += [(i, " ".join([*words(rng.randrange(80)), *passage, *words(30)])), (i + 1, " ".join([*before, *copy, *words(30)]))]
        wanted[i + 1] = len(before), len(before) + len(copy)
    got = {}
    for r in paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.kept_doc_ids == [r.doc_id - 1]
        got.setdefault(r.doc_id, []).append((r.start // 10, -(-r.end // 10)))
    # At most two words are left, and nearly equal paragraphs at an end may hold two words beside the passage for each link.
    close = {i for i, (a, b) in wanted.items()
             if len(got.get(i, [])) == 1 and -4 <= got[i][0][0] - a <= 2 and -2 <= got[i][0][1] - b <= 4}
    assert {i: (got.get(i), wanted[i]) for i in wanted.keys() - changed - close} == {}
    assert len(changed) > 20 and len(changed & close) >= 0.9 * len(changed)


def test_no_passages_in_an_empty_table(docs):
    assert paragraphs.repeated_paragraphs(docs.limit(0)).collect() == []


def test_texts_that_share_fifty_words_share_a_paragraph():
    rng = random.Random(5)
    shared = [str(rng.random()) for _ in range(50)]
    texts = [" ".join([*(str(rng.random()) for _ in range(rng.randrange(90))), *shared, *(str(rng.random()) for _ in range(n))])
             for n in range(90)]
    prints = [set() for _ in texts]
    done = 0
    for offsets, _, _, _, found in paragraphs._paragraphs(pa.array(texts)):
        for a, b in zip(offsets, offsets[1:]):
            prints[done] = set(found[a:b].tolist())
            done += 1
    assert done == len(texts) and set.intersection(*prints)


def test_repeated_phrases_are_marked_to_their_end():
    # A made-up chant between other words.
    words = [*(f"a{i}" for i in range(40)), *"row row row your boat gently down the stream".split() * 30, *(f"b{i}" for i in range(40))]
    [(offsets, place, end, _, _)] = paragraphs._paragraphs(pa.array([None, " ".join(words), "short"]))
    assert offsets.tolist() == [0, 0, len(place), len(place)]
    marked = {k for a, b in zip(place, end) for k in range(a, b)}
    assert len(marked & set(range(40, 310))) > 0.97 * 270


def test_recurring_lines(docs, spark):
    # Made-up licence lines with a variable year and name, in texts of their own.
    line = "Copyright (c) {} by {} and others, all rights reserved under the licence terms"
    rows = [(100 + i, "\n".join([f"text{i} " * 30, line.format(2000 + i, f"name{'abcdefghijkl'[i]}"), f"more{'abcdefghijkl'[i]} words"]))
            for i in range(12)]
    df = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(df).collect()}
    assert all(got[i].n_dropped == 1 and "Copyright" not in got[i].text and "more" in got[i].text for i in range(100, 112))
    assert got[0].text is None and got[2].text == ODD[2] and not any(got[i].n_dropped for i in range(10))


def test_lines_recur_in_different_documents_only(spark):
    # Made-up pages: short ones that are mostly boilerplate, and near-copies of one long text.
    notice = "All rights reserved by the owners of this page"
    rows = [(i, f"{notice}\n" + " ".join(f"w{'abcdefghijkl'[i]}{'abcdefgh'[k]}" for k in range(8))) for i in range(12)]
    long = [" ".join(f"{a}{b}{c}" for c in "abcdefghijklmno") for a in "pqrst" for b in "uvwx"]
    rows += [(100 + i, "\n".join([*long[:i], f"edited {'abcdefghijkl'[i]}", *long[i + 1 :]])) for i in range(12)]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].text == text.removeprefix(f"{notice}\n") for i, text in rows)


def test_single_variable_words_of_recurring_lines(spark):
    # Made-up notices with an ever different name, or one in each half; a frequent name is variable too.
    names = [f"name{c}" for c in "abcdefghijklmnopqrst"]
    short = "This article was written by {} for our readers"
    long = "You are reading the {} edition of our weekly letter to all friends of the {} garden club"
    other = "This article was {} {} {} {} {} {}"
    rows = [(i, "\n".join([" ".join(f"own{n}{c}" for c in "abcdefghijklmnopqrstuvwxyz"), short.format("Ann" if i < 6 else n),
                           long.format(n, n[::-1]), other.format(*(f"{n}{c}" for c in "uvwxyz"))])) for i, n in enumerate(names)]
    for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        lines = dict(rows)[r.doc_id].split("\n")
        assert r.text.split("\n") == [lines[0], lines[3]]


def test_lines_are_found_again_by_their_key():
    texts = pa.array(["one two three four\n\nfive six seven eight nine", "short", "one two three four"])
    keys = [[k["key"] for k in text if k["leaf"] is not None] for text in line_templates._keyed_lines(texts).to_pylist()]
    assert keys[0][0] == keys[2][0] and not keys[1]
    tokens = line_templates._line_tokens(texts, pa.array([keys[0][::-1], [], keys[2]], pa.list_(pa.int64()))).to_pylist()
    assert [[len(line) for line in text] for text in tokens] == [[5, 4], [], [4]] and tokens[0][1] == tokens[2][0]


def test_keys_of_single_documents_are_left_out_early(spark):
    rows = [(1, 0, 7, True), (1, 1, 7, True), (1, 2, 8, True), (2, 0, 8, True), (1, 3, 9, False), (2, 1, 9, False), (3, 0, 9, False), (3, 1, 5, False)]
    keys = spark.createDataFrame(rows, "_row long, line int, key long, exact boolean")
    assert sorted(r.key for r in line_templates._frequent(keys, 3).collect()) == [8, 8, 9, 9, 9]


def test_long_lines_stay_in_one_document(spark):
    line = " ".join(f"word{i}" for i in range(12))
    rows = [(i, "\n".join([" ".join(f"own{i}x{k}" for k in range(20)), line, "a short line"])) for i in range(3)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.n_dropped for r in got) == [0, 1, 1]
    assert all((line in r.text) == (r.n_dropped == 0) and "own" in r.text and "short" in r.text for r in got)


def test_statistics_and_outliers(docs, spark):
    stats = {r.doc_id: r for r in docs.select("doc_id", outlier_rules.text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*").collect()}
    for i, text in enumerate(ODD):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        hit = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(stats[i])[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                       len(lines) - len(set(lines)), len(hit))
    usual = spark.range(1000).selectExpr("id AS doc_id", "'en' AS lang", "100 + id % 50 AS n_words", "500 + id % 91 AS word_chars",
                                         "if(id = 7, 90, 0) AS n_symbols", "0 AS n_dup_lines", "0 AS n_repeat_words")
    far = outlier_rules.outlier_distances(usual, ["lang"]).where(F.col("distance") > outlier_rules.CUTOFF).collect()
    assert [r.doc_id for r in far] == [7]


def test_small_groups_are_judged_by_wider_ones(spark):
    # Texts of many small sources: long ones are usual in one language, short ones in the other.
    stats = spark.range(900).selectExpr(
        "id AS doc_id", "if(id < 600, if(id % 2 = 0, 'en', 'de'), 'x' || id % 3) AS lang", "'s' || id % 40 AS source",
        "if(id = 6 OR id % 2 = 1 OR id >= 600, 60, 9000) + id % 7 AS n_words", "5 * n_words AS word_chars",
        "if(id = 9, n_words, 0) AS n_symbols", "0 AS n_dup_lines", "0 AS n_repeat_words")
    far = lambda rows: {r.doc_id for r in outlier_rules.outlier_distances(rows, ["lang", "source"]).where(
        F.col("distance") > outlier_rules.CUTOFF).collect()}
    assert far(stats) == {6, 9}
    assert far(stats.where("id % 2 = 1 AND id < 99")) == {9}


def test_quality_model_on_held_out_texts():
    # Made-up texts: good ones are plain words, bad ones are full of bars or repeat a word.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("aeiourstnl", k=6))
    good = [" ".join(word() for _ in range(60)) for _ in range(200)]
    bad = [" | ".join(word() for _ in range(60)) if i % 4 < 2 else " ".join([word()] * 60) for i in range(200)]
    x, y = quality.text_features(pa.array(good + bad)), np.repeat([1.0, 0.0], 200)
    model = quality.fit(x[::2], y[::2])
    assert ((model.predict(x[1::2]) > 0.7) == y[1::2]).mean() > 0.97
    assert np.isfinite(model.predict(quality.text_features(pa.array([None, "", "z" * 9999])))).all()


def test_language_gradients_and_odd_texts():
    rows, _ = language.segments(pa.array(["the quick brown fox jumps over", "der schnelle braune fuchs springt"]))
    labels = np.arange(len(rows)) % 2
    w = {k: v.astype(float) for k, v in language.initial(2).items()}
    grad, _ = language.gradients(w, rows, labels)
    for name, at in (("u0", (1, 2)), ("u1", (3, 20)), ("x0", (ord("e"), 4)), ("v", (5, 1)), ("c", (0,))):
        losses = []
        for step in (0.01, -0.01):
            w[name][at] += step
            losses.append(language.gradients(w, rows, labels)[1])
            w[name][at] -= step
        assert abs((losses[0] - losses[1]) / 0.02 - grad[name][at]) < 1e-3
    assert not language.pooled(w, pa.array([None, "", "12 !"])).any()


def test_rare_languages_are_learned(spark):
    df = spark.range(3000).selectExpr("id AS doc_id", "if(id = 1234, 'ζζζζ ηηηη θθθθ ζηθ ', 'some plain words ') AS text",
                                      "if(id = 1234, 'el', 'en') AS lang")
    languages, weights = language.train(df, 20)
    assert languages == ["el", "en"]
    found = df.where("doc_id IN (7, 1234)").select("lang", language.identify(F.col("text"), languages, weights).alias("f"))
    assert all(r.lang == r.f.lang_pred for r in found.collect())


def test_languages_on_held_out_documents(spark, sf_dir):
    truth = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "lang")
    found = jobs.identify_languages(spark, sf_dir).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_pipeline(spark, small_dir):
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert 0.5 * docs.count() < result.count() < docs.count() and ids(result) < ids(docs)
