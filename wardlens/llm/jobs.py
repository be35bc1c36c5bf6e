"""Corpus jobs bound to a data folder: each takes a session and the folder of the tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm import archive, bpe, exact_search, jaccard_join, language, mixing, neighbours, passages, pii
from wardlens.llm import toxicity as tox
from wardlens.llm import urls
from wardlens.session import work_root


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    work_root(spark)  # the operators keep intermediate tables in the checkpoint folder
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.span_report(_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixing.mix_report(_table(spark, base_dir, "documents"))


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return tox.toxicity_report(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.language_report(_table(spark, base_dir, "documents"))


def exact_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest integer inner products of every 50th embedding."""
    return exact_search.scaled_top_scores(_table(spark, base_dir, "embeddings"))


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty near neighbours of every 20th embedding, by learned partitions."""
    return neighbours.nearest_report(_table(spark, base_dir, "embeddings"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of rules and path templates on every page's URL."""
    return urls.judge_urls(_table(spark, base_dir, "pages"))


def tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded by the multilingual byte-level vocabulary.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment
    variable TOKENIZER_DIR.
    """
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.token_report(_table(spark, base_dir, "documents"), ranks)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share most of their five-word shingles."""
    return jaccard_join.near_duplicates(_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that occur more than once in the corpus."""
    return passages.passage_report(_table(spark, base_dir, "documents"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to a WARC archive in the work folder and read back; a rerun replaces the archive."""
    folder = f"{work_root(spark)}/page-archive-{hashlib.sha1(base_dir.rstrip('/').encode()).hexdigest()[:12]}"
    archive.write_archive(_table(spark, base_dir, "pages"), folder)
    return archive.archive_report(spark, folder)
