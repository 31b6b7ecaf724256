"""From raw documents to tokenized training text, in five stages.

``run`` applies ``STAGES`` to the ``documents`` table of a folder.  Each stage gets all that the one
before it kept, stored as Parquet, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import decontamination, jobs, line_templates, near_duplicates, quality
from devpulse.llm.stored import stored

#: Documents scored below this are rejected.
LEAST_QUALITY = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality classifier, trained on ``labels``, scores too low."""
    labels = spark.read.parquet(posixpath.join(sf_dir, "labels.parquet"))
    model = quality.train(docs, labels)
    return docs.where(quality.score(F.col("text"), model) >= LEAST_QUALITY)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(docs).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    removed = groups.where("id <> component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(removed, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(posixpath.join(sf_dir, "benchmark.parquet"))
    found = decontamination.find_passages(docs, items, into="_passages")
    return found.where(F.size("_passages.spans") == 0).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and prove the ids by decoding them: counts and digests of each document."""
    return jobs.bpe_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(posixpath.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
