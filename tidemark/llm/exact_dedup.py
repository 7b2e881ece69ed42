"""Exact deduplication of texts by a Grace hash join with itself.

Records are partitioned by a hash of their content, first within the task that
reads them (copies collapse before anything is shuffled), then across the cluster.
Each bucket goes through an open-addressing table that compares complete content
and holds a bounded number of bytes.  Records whose content found no room are
written to the shared folder and partitioned again with another hash, until none
is left.  A third of all rows may be copies of one text: that text takes one table
entry and reaches the shuffle once for each reading task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import join_weighted, packed, stored, texts

RECORD = "text_sha256 string, keep_id long, keep_rows long, group_size long, text binary"


class ContentTable:
    """Open addressing with linear probing; equal means equal in every byte."""

    def __init__(self, max_bytes: int):
        self.max_bytes, self.bytes = max_bytes, 0
        self.slots, self.hashes = [-1] * 1024, []
        self.entries: list[list] = []  # text, largest id, rows with that id, rows

    def _slot(self, text: bytes, digest: int) -> int:
        mask = len(self.slots) - 1
        i = digest & mask
        while (e := self.slots[i]) >= 0 and not (self.hashes[e] == digest and self.entries[e][0] == text):
            i = (i + 1) & mask
        return i

    def add(self, text: bytes, keep_id: int | None, keep_rows: int, rows: int) -> bool:
        """Merge a record into its entry; False if the text is new and the table full."""
        digest = xxhash.xxh3_64_intdigest(text)
        slot = self._slot(text, digest)
        if (e := self.slots[slot]) >= 0:
            entry = self.entries[e]
            if entry[1] == keep_id:
                entry[2] += keep_rows
            elif entry[1] is None or keep_id is not None and keep_id > entry[1]:
                entry[1:3] = keep_id, keep_rows
            entry[3] += rows
            return True
        if self.entries and self.bytes + len(text) > self.max_bytes:
            return False
        self.slots[slot] = len(self.entries)
        self.hashes.append(digest)
        self.entries.append([text, keep_id, keep_rows, rows])
        self.bytes += len(text) + 200
        if 3 * len(self.entries) > 2 * len(self.slots):
            self.slots = [-1] * (4 * len(self.slots))
            mask = len(self.slots) - 1
            for e, h in enumerate(self.hashes):
                i = h & mask
                while self.slots[i] >= 0:
                    i = (i + 1) & mask
                self.slots[i] = e
        return True


def _batches(rows: Iterator[tuple], size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of (digest, id, rows with it, rows, text) records, at most 16 MB of text each."""
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in RECORD.split(", ")]
    held, held_bytes = [], 0
    for row in rows:
        held.append(row)
        held_bytes += len(row[4] or b"")
        if len(held) == size or held_bytes > 16_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, held_bytes = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in ("text", "keep_id", "keep_rows", "group_size")))


def text_groups(docs: DataFrame, table_bytes: int = 96_000_000) -> DataFrame:
    """One row for each distinct text: ``text_sha256``, ``keep_id`` (largest id), ``keep_rows`` (rows with
    that id) and ``group_size``.  ``docs`` has ``doc_id`` and ``text``; ``table_bytes`` bounds each table."""
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge copies met by one task; a full table is passed on and started anew."""
        def rows():
            table = ContentTable(table_bytes // 4)
            for record in _records(batches):
                if not table.add(*record):
                    yield from ((None, i, k, n, t) for t, i, k, n in table.entries)
                    table = ContentTable(table_bytes // 4)
                    table.add(*record)
            yield from ((None, i, k, n, t) for t, i, k, n in table.entries)
        return _batches(rows())

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups of one bucket; records that found no room keep their text and have no digest yet."""
        def rows():
            table = ContentTable(table_bytes)
            for record in _records(batches):
                if not table.add(*record):
                    yield None, *record[1:], record[0]
            for text, keep_id, keep_rows, n in table.entries:
                yield hashlib.sha256(text).hexdigest(), keep_id, keep_rows, n, None
        return _batches(rows())

    open_records = docs.select(
        F.encode("text", "UTF-8").alias("text"), F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("keep_rows"), F.lit(1).cast("long").alias("group_size"),
    ).mapInArrow(collapse, RECORD)
    done, level = [], 0
    while True:
        bucketed = open_records.repartition(F.xxhash64("text", F.lit(level)))
        result = stored(bucketed.mapInArrow(resolve, RECORD), f"text-groups-{level}")
        done.append(result.where(F.col("text_sha256").isNotNull()).drop("text"))
        open_records = result.where(F.col("text_sha256").isNull())
        if open_records.isEmpty():
            break
        level += 1
    groups = done[0]
    for more in done[1:]:
        groups = groups.unionByName(more)
    return groups


def _first_of_repeats(rows: DataFrame, order: F.Column) -> F.Column:
    return F.row_number().over(Window.partitionBy("text_sha256").orderBy(order)) == 1


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical; null counts as empty.  Of equal texts the row
    with the largest id stays, and exactly one row where that id is repeated.  Null
    ids rank lowest.
    """
    rows = texts(docs, id_col, text_col)
    groups = text_groups(rows)
    members = rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    marked = join_weighted(members, groups, "text_sha256", "group_size")
    top = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    out = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    single = marked.where(~top | (F.col("keep_rows") == 1)).withColumn("kept", top).select(out)
    repeated = marked.where(top & (F.col("keep_rows") > 1))
    return single.unionByName(repeated.withColumn("kept", _first_of_repeats(repeated, F.col("doc_id"))).select(out))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns and one row of each distinct text, chosen as in ``mark_copies``."""
    rows = packed(docs, id_col, text_col)
    groups = text_groups(rows.select("doc_id", "text"))
    members = rows.select("row", "doc_id", F.sha2("text", 256).alias("text_sha256"))
    top = join_weighted(members, groups, "text_sha256", "group_size").where(
        F.col("doc_id").eqNullSafe(F.col("keep_id")))
    repeated = top.where(F.col("keep_rows") > 1)
    one = repeated.withColumn("first", _first_of_repeats(repeated, F.xxhash64(F.to_json("row")))).where("first")
    return top.where(F.col("keep_rows") == 1).select("row.*").unionByName(one.select("row.*"))
