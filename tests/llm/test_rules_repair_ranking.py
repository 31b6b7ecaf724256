"""URL rules, conversation repair and ranked search against plain versions, on small made-up tables."""

import functools
import hashlib
import math
import os
import random
import re
from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from devpulse.llm import conversations, jobs, ranking, url_rules
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_root

# -- URL rules -----------------------------------------------------------------

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.EXAMPLE.com", "/en/", "allow"),
         ("example.com", "/en/a", "allow"), ("example.com", "", "block"), ("org", "/x/y/z.html", "block"),
         ("example.com", "/en/", "allow"), ("a.b.c", "/", "block"), (None, None, "block")]
# Made-up addresses: no scheme, no path, ports, dots and slashes in odd places, very long ones.
URLS = [None, "", "no scheme/en/", "http://example.com", "http://example.com?x=/en/", "HTTP://WWW.Example.COM/en/1#a",
        "http://notexample.com/en/", "http://m.example.com/en/about", "http://example.com/EN/", "://com/", "a://com//b",
        "http://x.org/x/y/z.html5", "http://x.org/x/y/", "http://q://com/", "http://example.com:80/en/", "http:///en/",
        "http://a.b.c/", "http://" + "a." * 3000 + "com/" + "en/" * 3000, "http://é.com/é/", "http://com\n/en/\nx"]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if c.isascii() else c for c in host)
    best = (-1, -1, None, "allow")
    for rule_host, rule_path, verdict in RULES:
        rule_host, rule_path = (rule_host or "").lower(), rule_path or ""
        if (host == rule_host or rule_host and host.endswith("." + rule_host)) and path.startswith(rule_path):
            best = max(best, (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict))
    return host, path, *best[2:]


def test_url_rules(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    # Columns that bear the names used inside, and a repeated row.
    rows = [(i, u, "h", "p", 1, "r") for i, u in enumerate(URLS)] + [(3, URLS[3], "h", "p", 1, "r")]
    pages = spark.createDataFrame(rows, "id int, url string, host string, path string, short int, verdict string")
    judged = url_rules.judge_urls(pages, rules)
    assert judged.columns == [*pages.columns, "judged"]
    assert_same(spark_rows(judged.select("url", "judged.*")), [(r[1], *plain_verdict(r[1])) for r in rows])
    none = url_rules.judge_urls(pages, rules.limit(0), otherwise="block").select("judged.rule", "judged.verdict")
    assert set(spark_rows(none)) == {(None, "block")}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_verdicts_match_sql(spark, folder):
    source = os.path.join(data_root(), folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT DISTINCT * FROM read_parquet('{source}/pages.parquet')")
    got = jobs.judge_page_urls(spark, source).distinct()
    plan = got._jdf.queryExecution().toString()
    assert "Python" not in plan and "InPandas" not in plan
    assert_same(spark_rows(got), duck_rows(con, url_rules.URL_VERDICTS_SQL))


# -- conversation repair ---------------------------------------------------------

ROLES = ["user", "assistant", "system", "tool", "", None, "user", "assistant"]
TEXTS = ["Hi.", "What?", "Yes", " \n", "", None, "No!\t", "é", "Well. "]


def plain_repair(turns):
    """Faults, cost and edits by trying everything, and the repaired lines."""
    turns = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in turns),
                   key=lambda v: (v[0] is not None, v[0] or 0, v[1], v[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @functools.cache
    def best(i, state, inserted=0):
        found = []
        if i == len(turns) and state in ("", "a"):
            found.append((0, ""))
        if inserted < 3:
            for to in set(after[state]) - {"s"}:
                cost, rest = best(i, to, inserted + 1)
                found.append((cost + 2, "I" + rest))
        if i < len(turns):
            cost, rest = best(i + 1, state)
            found.append((cost + 3, "D" + rest))
            if faults[i] not in ("blank", "duplicate"):
                for to in after[state]:
                    cost, rest = best(i + 1, to)
                    cost += faults[i] == "truncated"
                    if turns[i][1][:1] == to:
                        found.append((cost, "K" + rest))
                    if to != "s":
                        found.append((cost + 2, "R" + rest))
        return min(found, default=(math.inf, ""))

    cost, audit = best(0, "")
    lines, left, odd = [], iter(turns), (len(audit) - audit.count("D")) % 2
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit in "RI":
            role = ("assistant", "user")[(len(lines) + odd + 1) % 2]
        if edit != "D":
            lines.append(f"{role}:{text}")
    numbers = {t for t, *_ in turns if t is not None}
    count = Counter(faults)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, count["blank"], count["duplicate"],
            count["truncated"], illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_conversations(seed, count, longest):
    rng = random.Random(seed)
    return {i: [(rng.choice([None, *range(9)]), rng.choice(ROLES), rng.choice(TEXTS))
                for _ in range(rng.randrange(longest))] for i in [None, *range(1, count)]}


def test_repairs_are_the_cheapest(spark):
    talks = made_up_conversations(5, 300, 9)
    rows = [(i, *turn, "x", 1) for i, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, nth int")
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    want = [(i, *plain_repair(turns)) for i, turns in talks.items()]
    assert_same(spark_rows(conversations.repair_report(turns.repartition(5), ids)), want)
    assert conversations.repair_report(turns.limit(0), ids.limit(0)).count() == 0
    kept = conversations.repair_conversations(turns).where("edit <> 'D'").groupBy("conversation").count()
    assert {r[0]: r[1] for r in kept.collect()} == {
        i: n for i, *_, audit, _ in want if (n := len(audit) - audit.count("D"))}


def test_giant_conversations_spill(monkeypatch):
    # Frames cut within conversations, and limits so small that turns and pointers go to a file.
    monkeypatch.setattr(conversations, "MEMORY_BYTES", 64)
    monkeypatch.setattr(conversations, "BATCH_ROWS", 3)
    rng = random.Random(8)
    turns = [("7", str(i), rng.choice("usat"), rng.choice(["Hi.", "Yes", ""]), False) for i in range(200)]
    frames = [pd.DataFrame(turns[i : i + 7]) for i in range(0, 200, 7)]
    got = pd.concat(conversations.edited_turns(iter(frames)))
    monkeypatch.undo()
    want = pd.concat(conversations.edited_turns(iter([pd.DataFrame(turns)])))
    assert got.reset_index(drop=True).equals(want.reset_index(drop=True)) and len(got) >= 200


# -- ranked search ---------------------------------------------------------------

def plain_terms(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in words]


def plain_ranks(docs, items, top=10):
    counts = [(i, Counter(terms), len(terms)) for i, text in docs if (terms := plain_terms(text))]
    n_docs, n_terms = len(counts), sum(n for *_, n in counts)
    often = Counter(t for _, c, _ in counts for t in c)
    for item, text in items:
        scores = Counter()
        for i, found, n in counts:
            m = 25 + 75 * n * n_docs // n_terms
            for term, times in Counter(plain_terms(text)).items():
                if tf := found[term]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * often[term] + 1)))
                    scores[i] += times * w * (10**9 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0 and i is not None)[:top]
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(best, 1))


def test_ranks_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_DOCUMENTS", 60)  # several blocks and bundles
    monkeypatch.setattr(ranking, "BUNDLE_ITEMS", 4)
    monkeypatch.setattr(ranking, "OWNERS", (3000, 1200))
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "x-y", "漢字", "THE", "the"] * 3
    text = lambda n: " ".join(rng.choice(words[: rng.randrange(1, len(words))]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40]))) for i in range(400)]
    docs += [(i, "same words here THE") for i in range(400, 440)]  # ties
    docs += [(440, None), (441, ""), (442, "…\n"), (443, "w1 " * 5000), (None, "w2 w3")]
    items = [(i, text(rng.choice([1, 3, 15]))) for i in range(12)] + [
        (12, "same the"), (13, None), (14, ""), (15, "unheard"), (None, "w4 w4"), (12, "same the")]
    docs_table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, n int, term int")
    items_table = spark.createDataFrame(items, "item_id long, text string")
    got = ranking.rank_documents(docs_table.repartition(4), items_table)
    assert_same(spark_rows(got), list(plain_ranks(docs, items[:-1])))
    assert ranking.rank_documents(docs_table.limit(0), items_table).count() == 0
    assert ranking.rank_documents(docs_table, items_table.limit(0)).count() == 0


def test_benchmark_search_equals_a_plain_search(spark, small_dir):
    rows = lambda name: [tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(
        F.col("*")).select("doc_id" if name == "documents" else "item_id", "text").collect()]
    assert_same(spark_rows(jobs.search_benchmark_items(spark, small_dir)),
                list(plain_ranks(rows("documents"), rows("benchmark"))))
