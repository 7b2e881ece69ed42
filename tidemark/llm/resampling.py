"""Importance resampling: draw the documents that look most like a target collection.

Runs of words are hashed into buckets.  The buckets' shares in the target and in
the corpus give each bucket a gain, a document's weight is the mean gain of its
features, and documents are drawn by weight plus Gumbel noise, which samples without
replacement.

The lowest score that is still drawn is found exactly without sorting all
documents.  Blocks of keys report their median; the median of those, weighted by the
blocks' sizes, has at least a quarter of all keys on either side, so counting the
keys before it discards at least a quarter each time.  Only the winners are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored, texts
from tidemark.operators.scan import positions

# Bytes of words: digits, letters in lower case and everything outside ASCII.  All others separate words.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b > 0x7F else 0x20
                   for b in range(256))


def feature_buckets(text: str, max_words: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``max_words`` words, joined by one space."""
    words = text.encode().translate(WORD_BYTES).split()
    spaced = [b" " + word for word in words]
    runs = list(map(crc32, words))
    hashes = list(runs)
    for length in range(2, max_words + 1):
        runs = list(map(crc32, spaced[length - 1:], runs))  # each run goes on from the checksum of the shorter one
        hashes += runs
    return len(words), np.array(hashes, np.int64) % buckets


def bucket_counts(docs: DataFrame, max_words: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text.as_py(), max_words, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = np.zeros(buckets, np.int64)
    for bucket, n in rows.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to counts."""
    whole = float(target.sum() + len(target)), float(corpus.sum() + len(corpus))
    return np.array([math.floor(1000 * math.log((t + 1.0) * whole[1] / ((s + 1.0) * whole[0])))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def key_before(row: tuple[int, int]) -> F.Column:
    """Whether a row's key (``low``, then ``id``) comes before another."""
    return (F.col("low") < row[0]) | ((F.col("low") == row[0]) & (F.col("id") < row[1]))


def key_is(row: tuple[int, int]) -> F.Column:
    return (F.col("low") == row[0]) & (F.col("id") == row[1])


def block_medians(keys: DataFrame, block_rows: int) -> list[tuple[int, int, int]]:
    """Median key and size of every block of up to ``block_rows`` neighbouring keys."""
    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def middle() -> pa.RecordBatch:
            low, ids = (np.concatenate(c) for c in zip(*held))
            at = np.lexsort((ids, low))[(len(low) - 1) // 2]
            return pa.RecordBatch.from_pylist([{"low": low[at], "id": ids[at], "n": len(low)}])

        held: list[tuple] = []
        size = 0
        for batch in batches:
            if batch.num_rows:
                held.append((batch["low"].to_numpy(), batch["id"].to_numpy()))
                size += batch.num_rows
            if size >= block_rows:
                yield middle()
                held, size = [], 0
        if held:
            yield middle()

    return [tuple(row) for row in keys.mapInArrow(medians, "low long, id long, n long").collect()]


def nth_key(keys: DataFrame, n: int, block_rows: int = 1_000_000, few: int = 10_000) -> tuple[int, int]:
    """The ``n``-th (from 1) of the rows ``low``, ``id`` (longs without nulls) in ascending order.

    The rest is written anew whenever it has shrunk to a quarter, so all passes together
    read a small multiple of the keys.  The last ``few`` keys are sorted.
    """
    left = written = keys.count()
    while left > few:
        medians = sorted(block_medians(keys, block_rows))
        middle = np.searchsorted(np.cumsum([m[2] for m in medians]), left / 2)
        pivot = medians[middle][:2]
        before, equal = keys.agg(F.count_if(key_before(pivot)), F.count_if(key_is(pivot))).first()
        if before < n <= before + equal:
            return pivot
        if n <= before:
            keys, left = keys.where(key_before(pivot)), before
        else:
            keys, left, n = keys.where(~key_before(pivot) & ~key_is(pivot)), left - before - equal, n - before - equal
        if left * 4 <= written:
            keys, written = stored(keys, "keys"), left
    return tuple(keys.orderBy("low", "id").offset(n - 1).limit(1).first())


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, max_run: int = 2,
             buckets: int = 10_000, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
             few: int = 10_000) -> DataFrame:
    """Rows ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` for every document.

    Of the documents with at least ``min_words`` words, ``percent`` of a hundred are
    drawn, those with the highest scores; ``rank`` numbers them from 1, ties by the
    smaller id, and is null for all others.  ``target`` needs a column ``text_col`` only.
    Null and empty texts have no features and weight 0.  Rows that repeat an id get the
    same noise and are drawn one by one; null ids count as the smallest.
    """
    gain = gains(bucket_counts(docs, max_run, buckets, text_col), bucket_counts(target, max_run, buckets, text_col))

    @F.arrow_udf("struct<words: long, n_features: long, weight: long>")
    def weighed(column: pa.Array) -> pa.Array:
        rows = []
        for text in column:
            words, found = feature_buckets(text.as_py(), max_run, buckets)
            rows.append((words, len(found), int(gain[found].sum()) // max(1, len(found))))
        kinds = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))]
        return pa.StructArray.from_arrays(kinds, ["words", "n_features", "weight"])

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = stored(
        texts(docs, id_col, text_col).select("doc_id", weighed("text").alias("w")).select(
            "doc_id", "w.*", (F.col("w.weight") + F.floor(-1000 * F.log(-F.log(share)))).alias("score")), "scores")
    # Ascending order of ``low`` and ``id`` is the order in which documents are drawn.
    keys = scored.where(F.col("words") >= min_words).withColumns(
        {"low": -F.col("score"), "id": F.coalesce("doc_id", F.lit(-1 << 63))})
    drawn = keys.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not drawn:
        return scored.select(*columns, unranked)
    last = nth_key(keys.select("low", "id"), drawn, few=few)
    wins = (F.col("words") >= min_words) & (key_before(last) | key_is(last))
    marked = scored.withColumns({"low": -F.col("score"), "id": F.coalesce("doc_id", F.lit(-1 << 63))})
    ranked = positions(marked.where(wins), [], ["low", "id"], name="rank")
    return (ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
            .unionByName(marked.where(~wins).select(*columns, unranked)))
