"""Token counts of whole texts with a SentencePiece model, huge ones by overlap resynchronisation.

A huge text is cut into chunks that overlap.  Every chunk is encoded with the
places of its tokens.  Where two neighbours hold the same token at the same place
in their overlap, the tokens before it from the left chunk and those from it on
from the right chunk are the encoding of the joined text: each token stands beside
a neighbour that the model itself put there.  If an overlap has no such token, the
text is done again with overlaps twice as wide until all chunks align.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import texts

SPAN = "struct<id int, start int, stop int>"


@lru_cache(maxsize=4)
def load(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def spans(text: str, path: str, at: int = 0) -> list[tuple[int, int, int]]:
    """Id, start and stop of every token; ``at`` is where the text begins in its document."""
    found = load(path).encode(text, return_type="proto").pieces
    if text.isascii():
        return [(p.id, p.begin + at, p.end + at) for p in found]
    # The library gives places in UTF-8 bytes: count the characters that begin before each byte.
    data = np.frombuffer(text.encode(), np.uint8)
    place = np.r_[0, np.cumsum((data & 0xC0) != 0x80)] + at
    place[:-1] -= (data & 0xC0) == 0x80
    return [(p.id, int(place[p.begin]), int(place[p.end])) for p in found]


def common_token(left: list, right: list) -> tuple[int, int] | None:
    """Places in both lists of the first token that both have at the same characters."""
    where = {tuple(token): i for i, token in enumerate(left) if token[2] > token[1]}
    return next(((where[tuple(token)], j) for j, token in enumerate(right) if tuple(token) in where), None)


def count_spliced(text: str, path: str, chunk: int, overlap: int) -> int:
    """Token count of one text, with overlaps widened until every two chunks align."""
    while overlap < len(text):
        total, before = 0, None
        for at in range(0, len(text), chunk):
            now = spans(text[at:at + chunk + overlap], path, at)
            if before is not None:
                found = common_token(before[1], now)
                if found is None:
                    break
                total += before[0] + found[0]
                now = now[found[1]:]
            later = next((i for i, t in enumerate(now) if t[1] >= at + chunk), len(now))
            before = later, now[later:]
            if at + chunk + overlap >= len(text):
                return total + len(now)
        overlap *= 2
    return len(load(path).encode(text))


def count(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
          chunk_chars: int = 32_768, overlap_chars: int = 1_024) -> DataFrame:
    """Rows ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    Counts are those of the sentencepiece library without begin or end tokens.
    Null text counts as empty and has no tokens; repeated rows give repeated
    results.  Texts above ``chunk_chars`` characters are encoded chunk by chunk in
    several tasks, once for all copies of a text.
    """
    @F.pandas_udf("long")
    def whole(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in column:
            yield pd.Series([len(ids) for ids in load(model_path).encode(text.tolist(), num_threads=1)], dtype="int64")

    @F.pandas_udf(f"struct<head array<{SPAN}>, middle int, tail array<{SPAN}>>")
    def chunk_spans(at: pd.Series, body: pd.Series) -> pd.DataFrame:
        """Tokens that start in the overlap with the chunk before, their number between, those in the next overlap."""
        rows = []
        for start, text in zip(at.tolist(), body):
            found = spans(text, model_path, start)
            head = next((i for i, t in enumerate(found) if t[1] >= start + overlap_chars), len(found))
            tail = next((i for i, t in enumerate(found) if t[1] >= start + chunk_chars), len(found))
            rows.append((found[:head], tail - head, found[tail:]))
        return pd.DataFrame(rows, columns=["head", "middle", "tail"])

    @F.pandas_udf("long")
    def spliced(column: pd.Series) -> pd.Series:
        """Token count from a text's chunks in order; null where two chunks do not align."""
        def one(chunks) -> int | None:
            total, before = 0, None
            for c in chunks:
                head = [(t["id"], t["start"], t["stop"]) for t in c["s"]["head"]]
                tail = [(t["id"], t["start"], t["stop"]) for t in c["s"]["tail"]]
                if before is not None:
                    found = common_token(before, head)
                    if found is None:
                        return None
                    total += found[0] - found[1]
                total += len(head) + c["s"]["middle"]
                before = tail
            return total + len(before)
        return pd.Series([one(chunks) for chunks in column], dtype="Int64")

    @F.pandas_udf("long")
    def widened(column: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else count_spliced(text, model_path, chunk_chars, 2 * overlap_chars)
                          for text in column], dtype="Int64")

    rows = texts(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("long"))
    short = rows.where(F.length("text") <= chunk_chars).select("doc_id", "n_bytes", whole("text").alias("n_tokens"))
    long = rows.where(F.length("text") > chunk_chars).withColumn("text_key", F.sha2("text", 256))
    # The last chunk is longer than an overlap, or the chunk before it already reaches the end.
    last = F.greatest(F.lit(0), F.length("text") - overlap_chars - 1)
    chunks = (long.select("text_key", "text", F.explode(F.sequence(F.lit(0), last, F.lit(chunk_chars))).alias("at"))
              .select("text_key", "at", F.expr(f"substring(text, at + 1, {chunk_chars + overlap_chars})").alias("body"))
              .dropDuplicates(["text_key", "at"])
              .select("text_key", "at", chunk_spans("at", "body").alias("s")))
    counts = (chunks.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("at", "s"))).alias("c"))
              .select("text_key", spliced("c").alias("spliced")))
    joined = long.join(counts, "text_key")
    return short.unionByName(joined.select("doc_id", "n_bytes", F.coalesce(
        "spliced", widened(F.when(F.col("spliced").isNull(), F.col("text")))).alias("n_tokens")))
