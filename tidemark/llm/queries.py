"""Corpus jobs: each applies one operator, with its production settings, to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (bpe, byte_bpe, clustering, credentials, exact_dedup, neighbours, packing, quality, resampling,
                          simhash, substring_dedup, token_counts, unit_dedup)
from tidemark.llm.tokens import tokenizer_file


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = bpe.encode(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), decoded=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of equal texts stays, for every document."""
    return exact_dedup.mark_copies(table(spark, base_dir, "documents"))


def repeated_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    found = substring_dedup.remove_repeats(table(spark, base_dir, "documents"), window=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + (r["stop"] - r["start"]).cast("long"))
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document from a model that never saw the held-out labels."""
    rated = quality.rate(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
    return rated.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of lines and sentences that an earlier document already has."""
    return unit_dedup.repeated_passages(table(spark, base_dir, "documents")).drop("text_key")


def token_counts_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    counted = token_counts.count(table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    found = simhash.near_duplicates(table(spark, base_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2,048."""
    return packing.pack(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern and all spans as text."""
    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "format")
    return credentials.find_secrets(table(spark, base_dir, "documents")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding after three rounds of k-means with 16 centroids."""
    found = clustering.cluster(table(spark, base_dir, "embeddings"), clusters=16, rounds=3, scale=64, components=64)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarter of the documents drawn for their likeness to the benchmark texts."""
    return resampling.resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), percent=25,
                               min_words=20)


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the byte-level ids and of the decoded bytes of every document."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(table(spark, base_dir, "documents"), path)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode_column(F.col("ids"), path), 256).alias("decoded_sha256"))
