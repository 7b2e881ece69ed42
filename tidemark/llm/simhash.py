"""SimHash near-duplicates: fingerprints within a few bits, found with BK-trees.

Two fingerprints that differ in at most r bits agree on two of r + 2 blocks of
bits.  So every fingerprint goes to one shard for each pair of blocks and its
values there, and each shard's Burkhard-Keller tree needs to hold only those that
agree.  Tree and queries travel by shuffle: trees grow with the corpus, so they
have no size that a broadcast could rely on.  A tree's children are keyed by their
integer Hamming distance to the parent; a query follows only the edges within its
radius.  Equal fingerprints count once throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import join_weighted, packed, stored, texts
from tidemark.llm.graph import components

LEAF = 128
SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, as a signed 64-bit number."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, n = b" ".join(words), min(shingle_words, len(words))
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[n - 1:])], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance to the parent; leaves are short lists."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._build(np.arange(len(points)))

    def _build(self, members: np.ndarray):
        if len(members) <= LEAF:
            return members
        distance = np.bitwise_count(self.points[members] ^ self.points[members[0]])
        return members[0], {int(d): self._build(members[distance == d]) if d else members[distance == 0]
                            for d in np.unique(distance)}

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (place in ``queries``, place in ``points``) at most ``radius`` bits apart, part by part."""
        stack = [(self.root, np.arange(len(queries)))]
        while stack:
            node, asked = stack.pop()
            if isinstance(node, tuple):
                pivot, children = node
                distance = np.bitwise_count(queries[asked] ^ self.points[pivot]).astype(np.int16)
                for d, child in children.items():
                    follow = asked[np.abs(distance - d) <= radius]
                    if len(follow):
                        stack.append((child, follow))
                continue
            for i in range(0, len(asked), 8192):
                some = asked[i:i + 8192]
                q, p = np.nonzero(np.bitwise_count(queries[some, None] ^ self.points[None, node]) <= radius)
                if len(q):
                    yield some[q], node[p]


def linked(points: np.ndarray, radius: int) -> np.ndarray:
    """For each point the place of the first point of its component, links being distances up to ``radius``."""
    parent = np.arange(len(points))
    for i, j in BKTree(points).within(points, radius):
        while True:
            a, b = parent[i], parent[j]
            if (a == b).all():
                break
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
    return parent


def _shard_links(radius: int):
    """Links of each shard's fingerprints to the first of their component; rows come sorted by shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)  # unsigned: bits of negative numbers count too

        def links(keys: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]) if len(keys) else np.zeros(1, int)
            sizes = np.diff(cuts)
            a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            two = cuts[:-1][sizes == 2]  # most shards hold two: compare them all at once
            near = two[np.bitwise_count(points[two] ^ points[two + 1]) <= radius]
            a.append(points[near])
            b.append(points[near + 1])
            for start, size in zip(cuts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                shard = points[start:start + size]
                first = linked(shard, radius)
                other = np.flatnonzero(first != np.arange(size))
                a.append(shard[other])
                b.append(shard[first[other]])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in (a, b)], ["a", "b"])

        for batch in batches:
            keys = np.r_[held_key, batch.column(0).to_numpy(zero_copy_only=False)]
            points = np.r_[held, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)]
            last = np.searchsorted(-(keys != keys[-1]).astype(int), 0) if len(keys) else 0
            yield links(keys[:last], points[:last])
            held_key, held = keys[last:], points[last:]
        yield links(held_key, held)
    return run


def near_links(points: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` values at most ``max_bits`` apart (not every pair)."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]

    def block(i: int) -> F.Column:
        return F.shiftrightunsigned("fp", edges[i]).bitwiseAND((1 << (edges[i + 1] - edges[i])) - 1)

    keys = F.array(*(F.xxhash64(F.lit(n), block(i), block(j)) for n, (i, j) in enumerate(combinations(range(blocks), 2))))
    return (points.select(F.explode(keys).alias("shard"), "fp").repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(_shard_links(max_bits), "a long, b long"))


def fingerprints(rows: DataFrame, shingle_words: int) -> DataFrame:
    """``rows`` with the signed 64-bit fingerprint ``fp`` of their ``text`` in its place."""
    @F.pandas_udf("long")
    def of(column: pd.Series) -> pd.Series:
        return column.map(lambda text: fingerprint(text, shingle_words)).astype("int64")

    return rows.withColumn("fp", of("text")).drop("text")


def classes(marked: DataFrame, max_bits: int) -> DataFrame:
    """One row for each distinct ``fp`` of ``marked`` (``doc_id``, ``fp``): ``root``, ``component_id`` and ``n`` rows."""
    points = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")), "fingerprints")
    roots = components(near_links(points.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = stored(points.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")), "rooted")
    by_root = rooted.groupBy("root").agg(F.min("low").alias("component_id"), F.count("*").alias("points"))
    return stored(join_weighted(rooted, stored(by_root, "components"), "root", "points")
                  .select("fp", "root", "component_id", "n"), "classes")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``fp`` and ``component_id``, the least id that it reaches over links.

    Texts link when their fingerprints differ in at most ``max_bits`` bits.  Texts
    with fewer words than a shingle hash whole; those without words (null and empty
    ones too) have fingerprint zero and link like any other.
    """
    marked = stored(fingerprints(texts(docs, id_col, text_col), shingle_words), "marked")
    return join_weighted(marked, classes(marked, max_bits), "fp", "n").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns and one row of each component: the one with the least id."""
    marked = stored(fingerprints(packed(docs, id_col, text_col), shingle_words), "marked")
    found = join_weighted(marked, classes(marked.select("doc_id", "fp"), max_bits), "fp", "n")
    # Several rows may carry the least id: one of them stays.
    place = F.row_number().over(Window.partitionBy("root").orderBy("fp", F.xxhash64(F.to_json("row"))))
    top = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return top.withColumn("place", place).where("place = 1").select("row.*")
