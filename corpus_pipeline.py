"""Training-corpus pipeline: from the raw documents to token ids in five stages.

Each stage takes (spark, docs, base_dir) and returns a table, which is written
and read back as the next stage's documents. All but the last keep the
columns of the documents table. ``work_root`` makes sure that there is a folder
for the operators' checkpoints.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm import bpe, jaccard_join, mixing, pii, toxicity
from wardlens.session import work_root


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return toxicity.without_toxic(docs, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    work_root(spark)
    return jaccard_join.without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with placeholders for personal data."""
    return pii.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    work_root(spark)
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """doc_id and token ids of every document of the mix."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.encode(docs, ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to a new folder of the work folder."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
