"""Best-fit packing of token sequences with exact-complement hashing.

Only the number of pieces of each length decides a packing, and there are at most
as many lengths as a sequence has tokens, so the plan is made from that small
table whatever the corpus size.  The longest piece opens a sequence; its gap is
looked up among the lengths of single pieces and the sums of pairs and triples, and
the combination is used as often as its pieces last.  Gaps that nothing fills
exactly take the longest piece that fits.  Spark then deals the pieces of each
length out to the planned places.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.llm.common import packed, stored

PIECE = "doc_id long, text_key long, piece int, start long, length long, ids_crc32 long"
ROWS_A_BUCKET = 100_000


class Complements:
    """Lengths in stock and the single pieces, pairs and triples that fill a gap exactly.

    Stock only shrinks, so a combination that has run out never comes back: each sum
    keeps a place in its list of combinations and moves on from spent ones.
    """

    def __init__(self, stock: dict[int, int], capacity: int):
        self.stock = [stock.get(i, 0) for i in range(capacity + 1)]
        self.pair_at = list(range(capacity + 1))  # largest first piece still to be tried for each sum
        self.triple_at = list(range(capacity + 1))

    def _in_stock(self, pieces: tuple[int, ...]) -> bool:
        return all(self.stock[p] >= pieces.count(p) for p in pieces)

    def pair(self, total: int) -> tuple[int, ...] | None:
        while (a := self.pair_at[total]) * 2 >= total and a > 0:
            if a < total and self._in_stock((a, total - a)):
                return a, total - a
            self.pair_at[total] -= 1
        return None

    def triple(self, total: int) -> tuple[int, ...] | None:
        while (a := self.triple_at[total]) * 3 >= total and a > 0:
            if a < total and self.stock[a] and (two := self.pair(total - a)) and self._in_stock((a, *two)):
                return a, *two
            self.triple_at[total] -= 1
        return None

    def filling(self, gap: int) -> tuple[int, ...] | None:
        if self.stock[gap]:
            return (gap,)
        return self.pair(gap) or self.triple(gap)


def plan(stock: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many sequences alike) that use up ``stock``."""
    index, out = Complements(stock, capacity), []
    longest = capacity
    while True:
        while longest and not index.stock[longest]:
            longest -= 1
        if not longest:
            return out
        pieces, gap = [longest], capacity - longest
        index.stock[longest] -= 1
        while gap:
            if exact := index.filling(gap):
                pieces += exact
                for p in exact:
                    index.stock[p] -= 1
                break
            fit = next((p for p in range(gap, 0, -1) if index.stock[p]), 0)
            if not fit:
                break
            pieces.append(fit)
            index.stock[fit] -= 1
            gap -= fit
        # As often again as every piece lasts.
        more = min(index.stock[p] // n for p, n in Counter(pieces).items())
        for p in pieces:
            index.stock[p] -= more
        out.append((tuple(pieces), 1 + more))


def places(plans: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, sequence, offset), sorted: pieces of one length from that rank on go to
    successive sequences from ``sequence`` on, at ``offset``."""
    rows, rank, sequence = [], Counter(), 0
    for pieces, times in plans:
        offset = 0
        for p in pieces:
            rows.append((p, rank[p], sequence, offset))
            rank[p] += times
            offset += p
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int | None) -> DataFrame:
    """Pieces of at most ``capacity`` tokens; a longer text's first piece takes what the full ones leave."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(tokenizer_path).encode
        end = b"" if end_id is None else int(end_id).to_bytes(4, "little")
        names = [c.split()[0] for c in PIECE.split(", ")]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text"))):
                ids = encode(text) + end
                n = len(ids) // 4
                starts = [0, *range((n - 1) % capacity + 1, n, capacity)] if n else []
                for i, (start, stop) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, key, i, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, PIECE)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int | None = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row a piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    Every text is encoded whole and followed by ``end_id``; null text counts as
    empty and gives that one token.  Only texts longer than ``capacity`` are cut.
    Repeated rows are packed each for itself.
    """
    pieces = stored(token_pieces(packed(docs, id_col, text_col), tokenizer_path, capacity, end_id), "pieces")
    # Ranks within a length: number the rows of small buckets, then add what earlier buckets hold.
    buckets = max(1, pieces.count() // ROWS_A_BUCKET)
    bucket = F.pmod(F.xxhash64("doc_id", "text_key", "piece"), F.lit(buckets))
    pieces = pieces.withColumn("bucket", bucket)
    counts = stored(pieces.groupBy("length", "bucket").agg(F.count("*").alias("n")), "piece-counts")
    stock = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(plan(stock, capacity))
    before = counts.select("length", "bucket", (F.sum("n").over(
        Window.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before"))

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        shift = 1 << 48
        row = table[np.searchsorted(table[:, 0] * shift + table[:, 1], length * shift + rank, side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + rank.to_numpy() - row[:, 1], "offset": row[:, 3]})

    number = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "text_key", "piece"))
    ranked = pieces.withColumn("number", number).join(before, ["length", "bucket"])
    return (ranked.withColumn("p", place("length", F.col("before") + F.col("number") - 1))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "p.sequence_id", "p.offset"))
