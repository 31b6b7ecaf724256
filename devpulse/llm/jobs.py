"""Jobs over a folder with the ``documents`` table, one for each operator.

Each takes ``(spark, source_dir)`` and returns one row per document.  Tokenizer files are looked up
in ``tokenizer_dir``, by default the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import (
    bpe,
    conversations,
    decontamination,
    language,
    line_templates,
    near_duplicates,
    outlier_rules,
    paragraphs,
    quality,
    ranking,
    sharding,
    token_counts,
    url_rules,
)
from devpulse.llm.stored import stored


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(source_dir, f"{name}.parquet"))


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document and SHA-256 digests of its ids and of the text they decode to."""
    return bpe_digests(_table(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir))


def bpe_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of each document."""
    coded = bpe.encode_and_decode(F.col("text"), tokenizer_path)
    return docs.select("doc_id", coded.alias("coded")).select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, source_dir: str, shards: int = 8) -> DataFrame:
    """A uniform shuffle of the documents into shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shuffle_to_shards(docs, shards, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document inside passages of ten words or more of benchmark items, and the items."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, source_dir, "benchmark"))
    hit = decontamination.hit_words("passages")
    return found.select("doc_id", "passages").select(
        "doc_id", "passages.n_words", hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("passages.items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def count_document_tokens(
    spark: SparkSession, source_dir: str, limit: int = 1024, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bytes and tokens of each document, and whether the tokens exceed ``limit``."""
    n_tokens = token_counts.token_count(F.col("text"), _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    docs = _table(spark, source_dir, "documents")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def reject_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of each document and whether they are usual for its language and source."""
    docs = _table(spark, source_dir, "documents")
    stats = docs.select("doc_id", "lang", "source", outlier_rules.text_statistics(F.col("text")).alias("s"))
    stats = stored(stats.select("doc_id", "lang", "source", "s.*"), "statistics")
    measured = outlier_rules.outlier_distances(stats, ["lang", "source"])
    failed = outlier_rules.base_failed()
    return measured.select(
        "doc_id", *outlier_rules.STATISTICS, failed.alias("base_failed"),
        (~failed & (F.col("distance") <= outlier_rules.CUTOFF)).alias("kept"), "distance",
    )


def _fold(folds: int):
    """The part of the data that a document falls into, by its id alone."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def score_quality(spark: SparkSession, source_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of each document by a model that never saw the labels of one fold in four."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = quality.train(docs, labels.where(_fold(4) != 2))
    return docs.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), quality.score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document by a network that never saw one fold in three."""
    docs = _table(spark, source_dir, "documents")
    languages, weights = language.train(docs.where(_fold(3) != 1))
    found = language.identify(F.col("text"), languages, weights)
    return docs.select("doc_id", (_fold(3) == 1).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*")


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near-duplicates of each document; the one with the smallest id is kept."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, source_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def find_repeated_paragraphs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of text to remove because an equal or nearly equal passage stands earlier in the corpus."""
    return paragraphs.repeated_paragraphs(_table(spark, source_dir, "documents"))


def remove_boilerplate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's text without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(_table(spark, source_dir, "documents")).select("doc_id", "text", "n_dropped")


#: Which parts of a crawl to take: host, path and verdict.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judge_page_urls(spark: SparkSession, source_dir: str, rules: list[tuple[str, str, str]] = CRAWL_RULES) -> DataFrame:
    """Host, path, winning rule and verdict of each page's URL."""
    listed = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    table = spark.range(1).select(F.inline(listed)).toDF("host", "path", "verdict")
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, table).select("page_id", "judged.*")


def search_benchmark_items(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The documents that share most with each benchmark item, best first."""
    return ranking.rank_documents(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), top)
