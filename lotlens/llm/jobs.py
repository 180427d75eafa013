"""Runnable corpus jobs: each reads the tables stored under ``source_dir`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm import decontamination, extraction, language, linededup, mixing, neardup, quality, search, sharding, spelling, tokencount, tokenfile, toxicity

SHARDS = 40
TOKEN_LIMIT = 1024
END_OF_DOCUMENT = 2


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def _trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/labels.parquet").where("quality = 1").select("doc_id")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place and alignment score."""
    return decontamination.benchmark_leaks(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words to take from each document for a mix of 1.5 times the corpus by source weights."""
    return mixing.mix_sources(_documents(spark, source_dir))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = _documents(spark, source_dir)
    return quality.quality_report(docs, quality.likelihood_ratios(docs, _trusted(spark, source_dir)))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a network trained on four fifths of the labels.

    ``held_out`` marks documents that it never learns from, by a checksum of their id.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    scores = toxicity.score_toxicity(docs, toxicity.train_on_sample(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the multi-line passages that earlier documents have."""
    return linededup.drop_repeated_chunks(_documents(spark, source_dir))


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Exact token count of every document, and how much of it fits into 1,024 tokens.

    ``tokenizer_dir`` holds the vocabulary files; by default it is the environment's ``TOKENIZER_DIR``.
    """
    return tokencount.token_counts(_documents(spark, source_dir), _tokenizer("byte_bpe_50k.json", tokenizer_dir), TOKEN_LIMIT)


def token_files(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files and list each document as read back.

    ``tokenizer_dir`` holds the vocabulary files; by default it is the environment's ``TOKENIZER_DIR``.
    """
    path = tokenfile.token_file_path(spark)
    tokenfile.write_tokens(_documents(spark, source_dir), path, _tokenizer("word_bpe_49k.json", tokenizer_dir), END_OF_DOCUMENT)
    return tokenfile.read_documents(spark, path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and place, for files that can be skipped by language, source and size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = _documents(spark, source_dir).select("doc_id", "lang", "source", size.alias("size"), checksum.alias("text_crc32"))
    sharded = sharding.shard_by_metadata(docs, ["lang", "source", "size"], SHARDS)
    unchanged = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", unchanged, "lang", "source")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return neardup.near_duplicates(_documents(spark, source_dir), words=3, similarity=0.85)


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The usual form of every word of the documents with at least five letters and three occurrences."""
    return spelling.group_variants(spelling.words_of_documents(_documents(spark, source_dir), min_length=5))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, by a network trained on two thirds of the documents whose language is known.

    ``held_out`` marks documents that it never learns from, by a checksum of their id.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _documents(spark, source_dir)
    predicted = language.predict_languages(docs, language.train_on_sample(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.best_documents(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"), k=20)
