"""Allow and block rules for URLs, by host suffix and path prefix.

Every URL is expanded into the expressions that a rule for it could have: each suffix of its host
that starts at a label, with each part of its path that ends at a slash.  Expressions and rules meet
in an equi-join on the first bytes of their SHA-256 digests; full digests and the rest of the rule's
path confirm a match, and the longest rule wins.

All work is done by Spark's own functions.  Equal URLs are looked up once, and a URL is expanded only
as deep as the deepest rule goes, so very long URLs stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a digest on which rules and expressions are joined.
SHORT_DIGEST = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> Column:
    """``host`` and ``path`` of a URL; both are empty if it is null or has no ``://``.

    The host is what follows the first ``://``, with A-Z lower-cased; the path ends before ``?`` or ``#``.
    """
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER)
    return F.struct(host.alias("host"), F.regexp_extract(url, _URL, 2).alias("path"))


def _count(text: str, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(F.col(text), F.lit(mark), F.lit("")))


def _cut(text: Column, mark: str, count: Column) -> Column:
    """What stands before the ``count``-th mark, or after it from the right if ``count`` is negative."""
    return F.call_function("substring_index", text, F.lit(mark), count)


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _with_short(df: DataFrame) -> DataFrame:
    return df.withColumn("short", F.substring("digest", 1, SHORT_DIGEST))


def _prepared(rules: DataFrame) -> DataFrame:
    """One row per rule, keyed by its host and the part of its path up to the last slash."""
    rules = rules.select(
        F.translate(F.coalesce("host", F.lit("")), _UPPER, _LOWER).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"), "verdict",
    ).groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
    folder = F.regexp_extract("rule_path", r"(?s)\A(.*/)?", 1)
    return _with_short(rules.withColumn("digest", _digest(F.concat("rule_host", folder))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow",
               into: str = "judged") -> DataFrame:
    """Add a column ``into`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A rule fits its host and
    all subdomains where the URL's path starts with the rule's path.  Of several the one with the most
    characters wins, then the one with the longer host; of two equal rules ``block`` wins.  URLs that
    no rule fits, null URLs among them, have a null ``rule`` and the verdict ``otherwise``.  Every row
    and column of ``pages`` stays; a column named ``into`` is replaced.
    """
    pages = pages.drop(into).withColumn(into, url_parts(F.col(f"`{url}`")))
    rules = _prepared(rules)
    deepest = rules.agg(
        F.max(_count("rule_host", ".") + 1).alias("labels"), F.max(_count("rule_path", "/")).alias("slashes"))
    labels, slashes = (F.coalesce(deepest.select(c).scalar(), F.lit(1)) for c in ("labels", "slashes"))

    urls = pages.select(F.col(f"`{into}`.host").alias("host"), F.col(f"`{into}`.path").alias("path")).distinct()
    expanded = urls.withColumn(
        "labels", F.explode(F.sequence(F.lit(1), F.least(_count("host", ".") + 1, labels)))
    ).withColumn("slashes", F.explode(F.sequence(F.lit(0), F.least(_count("path", "/"), slashes))))
    suffix = _cut(F.col("host"), ".", -F.col("labels"))
    folder = F.when(F.col("slashes") == 0, "").otherwise(F.concat(_cut(F.col("path"), "/", F.col("slashes")), F.lit("/")))
    expanded = _with_short(expanded.select("host", "path", _digest(F.concat(suffix, folder)).alias("digest")))

    fits = (expanded["digest"] == rules["digest"]) & F.startswith(F.col("path"), F.col("rule_path"))
    found = expanded.join(rules, (expanded["short"] == rules["short"]) & fits).groupBy("host", "path").agg(F.max(F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
        F.concat("rule_host", "rule_path").alias("rule"), "verdict")).alias("best"))
    own = pages[f"`{into}`"]
    return pages.join(found, (own["host"] == found["host"]) & (own["path"] == found["path"]), "left").select(
        *[pages[f"`{c}`"] for c in pages.columns if c != into],
        F.struct(own["host"].alias("host"), own["path"].alias("path"), found["best.rule"].alias("rule"),
                 F.coalesce(found["best.verdict"], F.lit(otherwise)).alias("verdict")).alias(into),
    )


#: The same rule stated as a join of all pages and rules (DuckDB dialect), over the view ``pages``.
URL_VERDICTS_SQL = """
WITH parts AS (
  SELECT page_id, coalesce(lower(regexp_extract(url, '://([^/?#]*)', 1)), '') AS host,
         coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages
), rules AS (
  SELECT host AS rule_host, path AS rule_path, verdict FROM (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')) AS r(host, path, verdict)
)
SELECT page_id, any_value(host) AS host, any_value(path) AS path,
       arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       coalesce(arg_max(verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id
"""
