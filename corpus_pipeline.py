"""From raw documents to sharded training data: quality rules, near duplicates, benchmark leaks,
source mix and shards.

Each stage takes (spark, docs, source_dir), works on all documents that the stage before it kept,
and returns a DataFrame with the columns of ``docs``; the last adds ``shard`` and ``slot``.  ``run``
writes every stage's result as Parquet under the session's storage folder and goes on from there,
so a failed stage costs only its own work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lotlens.llm import decontamination, mixing, neardup, quality, sharding
from lotlens.sources.storage import job_dir

SHARDS = 40


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or read unlike the trusted ones."""
    trusted = spark.read.parquet(f"{source_dir}/labels.parquet").where("quality = 1")
    return quality.keep_good(docs, quality.likelihood_ratios(docs, trusted))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each document.

    Rows without an id all stay.
    """
    kept = neardup.near_duplicates(docs, words=5, similarity=0.8).where("kept").select("doc_id")
    known = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.select(*docs.columns).union(docs.where("doc_id is null"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, edited copies included."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source's documents up to its target, some of them twice."""
    return mixing.mixed_documents(docs)


def sharding_by_metadata(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Order documents so that shards have narrow ranges of language, source and length."""
    return sharding.shard_by_metadata(docs, ["lang", "source", "n_chars"], SHARDS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mix", source_mix),
    ("sharding", sharding_by_metadata),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``source_dir``; returns the last stage's rows."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{job_dir(spark, 'corpus_pipeline', source_dir)}/{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
