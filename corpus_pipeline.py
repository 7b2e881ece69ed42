"""From raw web documents to packed training sequences.

Each stage takes what the one before it kept and is written to the shared folder,
so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import credentials, exact_dedup, packing, quality, simhash
from tidemark.llm.common import stored
from tidemark.llm.tokens import tokenizer_file


def drop_bad_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    return quality.keep_good(docs, labels)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their text."""
    return credentials.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents and their places in sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0)


STAGES = [
    ("quality classifier", drop_bad_text),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
