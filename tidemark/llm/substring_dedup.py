"""Removal of repeated byte strings with suffix arrays over shards.

A corpus has no room for one suffix array, so equal strings are first brought to
the same shard: every window of the wanted length holds one anchor, the 32 bytes
with the least hash in it, and equal windows have equal anchors.  The stretch of
windows around an anchor travels with it.  Stretches whose anchor occurs once
cannot repeat and stay at home.  Each shard of the others is sorted by induced
sorting; runs of suffixes whose common prefixes reach the window length are equal
strings, and all but the earliest are removed.

Equal stretches within one batch of texts, and within one shard, collapse to the
earliest before anything is sorted.  Stretches across the edge of a shared passage
hold each document's own text too and all differ, so a common passage or phrase can
give one anchor more text than a shard should hold.  The windows of such anchors are
compared one by one instead, by 128-bit digests, which spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import join_weighted, stored, texts
from tidemark.llm.suffix_array import permuted_common_prefixes, suffix_array

ANCHOR = 32  # bytes of an anchor; five of them cover any stretch of windows
SLAB = 1 << 20
NO_ID = -(1 << 63)  # rows without an id count as one document before all others
STRETCHES = "shard int, kind int, hash binary, doc binary, text_key binary, start binary, size binary"
PLACES = "doc_id long, text_key long, start int, size int, hash long"
WINDOWS = "doc_id long, text_key long, start int, digest binary"
WINDOW_ROWS = 1 << 16  # windows in one batch
COMMON = -1  # shard number of stretches whose windows are compared one by one
TEXT_SHARDS = "shard int, doc binary, text_key binary, start binary, size binary, body binary"


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each place on, built by doubling."""
    h, size = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9), 1
    while size < ANCHOR:
        left = h[:-size] * np.uint64(0x94D049BB133111EB)
        left ^= left >> np.uint64(31)
        left += h[size:]
        h, size = left, 2 * size
    return mix(h)


def least_in_windows(h: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` successive values."""
    least, size = h, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def stretches(data: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window and number of windows of all stretches in joined documents."""
    width, found = window - ANCHOR + 1, []
    for x in range(0, len(data) - window + 1, SLAB):
        part = data[x:x + SLAB + window - 1]
        h = anchor_hashes(part)
        least = least_in_windows(h, width)
        whole = np.ones(len(least) + window, dtype=bool)  # windows within one document
        for end in ends[np.searchsorted(ends, x, side="right"):np.searchsorted(ends, x + len(part), side="right")] - x:
            whole[max(0, end - window + 1):end] = False
        whole = whole[:len(least)]
        # A new stretch begins where the least hash changes or its first place drops out.
        begins = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (h[:len(least) - 1] == least[:-1]) |
                                      (whole[1:] != whole[:-1])])
        sizes = np.diff(np.r_[begins, len(least)])
        begins, sizes = begins[whole[begins]], sizes[whole[begins]]
        last = begins + sizes - 1 + window - ANCHOR
        content = h[last] + sizes.astype(np.uint64)
        for i in range(5):
            content = mix(content * np.uint64(31) + h[np.minimum(begins + ANCHOR * i, last)])
        found.append((least[begins], content, begins + x, sizes))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(c) for c in zip(*found))


def joined_runs(doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and joint sizes of runs that follow each other in one document."""
    if not len(doc):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + size[:-1])])
    return first, np.add.reduceat(size, first)


def _read_task(window: int, shards: int):
    """Stretches of the texts that one task reads, and windows it already knows to repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in STRETCHES.split(", ")]
        for batch in batches:
            batch = batch.take(pa.array(np.argsort(batch.column("doc_id").to_numpy(), kind="stable")))
            ids, keys = (batch.column(c).to_numpy() for c in ("doc_id", "text_key"))
            bodies = batch.column("text").to_pylist()
            ends = np.cumsum([len(b) for b in bodies])
            anchor, content, at, size = stretches(np.frombuffer(b"".join(bodies), np.uint8), ends, window)
            del bodies
            doc = np.searchsorted(ends, at, side="right")
            start = at - np.r_[0, ends[:-1]][doc] if len(ends) else at
            _, first, group = np.unique(mix(anchor) ^ content, return_index=True, return_inverse=True)
            first = first[group]
            tie = (ids[doc] == ids[doc[first]]) & (start == start[first])  # not later than the first
            send = (first == np.arange(len(at))) | tie & (keys[doc] != keys[doc[first]])
            gone = np.flatnonzero(~tie)
            # Two stretches tell an anchor's shard that it is shared; the others of this batch need not go there.
            sent = np.flatnonzero(send)
            sent = sent[np.argsort(anchor[sent], kind="stable")]
            more = np.r_[np.zeros(min(2, len(sent)), bool), anchor[sent[2:]] == anchor[sent[:-2]]]
            rows = []
            head, total = joined_runs(doc[gone], start[gone], size[gone])
            head = gone[head]
            for kind, where, sizes, hashes in ((0, sent[~more], size[sent[~more]], anchor[sent[~more]]),
                                               (2, sent[more], size[sent[more]], anchor[sent[more]]),
                                               (1, head, total, np.zeros(len(head), np.uint64))):
                shard = ((hashes >> np.uint64(20)) % np.uint64(shards)).astype(np.int64) if kind == 0 else doc[where] % shards
                order = np.argsort(shard, kind="stable")
                cuts = np.searchsorted(shard[order], np.arange(shards + 1))
                columns = (hashes, ids[doc[where]], keys[doc[where]], start[where].astype(np.int32), sizes.astype(np.int32))
                columns = [c[order] for c in columns]
                rows += [(s, kind, *(c[a:b].tobytes() for c in columns))
                         for s, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a]
            types = [pa.int32(), pa.int32()] + [pa.binary()] * 5
            for i in range(0, len(rows), 256):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i:i + 256]), types)], names)
    return run


def _arrays(table: pa.Table | pa.RecordBatch, columns: dict[str, type]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in columns.items()]


def _shared(table: pa.Table) -> pa.Table:
    """Stretches whose anchor occurs more than once in the corpus; those known to be shared or to repeat pass through."""
    layout = {"hash": np.uint64, "doc": np.int64, "text_key": np.int64, "start": np.int32, "size": np.int32}
    anchor, *rest = _arrays(table.filter(pa.compute.equal(table["kind"], 0)), layout)
    order = np.argsort(anchor)
    ranked = anchor[order]
    twice = ranked[1:] == ranked[:-1]
    keep = order[np.r_[False, twice] | np.r_[twice, False]] if len(order) else order
    _, *gone = _arrays(table.filter(pa.compute.equal(table["kind"], 1)), layout)
    known, *others = _arrays(table.filter(pa.compute.equal(table["kind"], 2)), layout)
    names = [c.split()[0] for c in PLACES.split(", ")]
    columns = [pa.array(np.r_[c[keep], o, g]) for c, o, g in zip(rest, others, gone)]
    hashes = pa.concat_arrays([pa.array(np.r_[anchor[keep], known].view(np.int64)), pa.nulls(len(gone[0]), pa.int64())])
    return pa.Table.from_arrays([*columns, hashes], names)


def _cut_stretches(window: int, shards: int, common: frozenset[int]):
    """Text of the shared stretches, by shard; those with ``common`` anchors apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in TEXT_SHARDS.split(", ")]
        for batch in batches:
            by_shard: dict[int, list] = {}
            for doc_id, key, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text", "places"))):
                for place in places:
                    start, size = place["start"], place["size"]
                    shard = COMMON if place["hash"] in common else (place["hash"] >> 8) % shards
                    by_shard.setdefault(shard, []).append(
                        (doc_id, key, start, size, text[start:start + size + window - 1]))
            columns: list[list] = [[] for _ in names]
            for shard, rows in by_shard.items():
                doc, key, start, size, body = zip(*rows)
                for column, value in zip(columns, (shard, np.array(doc, np.int64).tobytes(), np.array(key, np.int64).tobytes(),
                                                   np.array(start, np.int32).tobytes(), np.array(size, np.int32).tobytes(),
                                                   b"".join(body))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int32()] + [pa.binary()] * 5)], names)
    return run


def _window_digests(window: int):
    """A row for each window of the stretches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = [c.split()[0] for c in WINDOWS.split(", ")], [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        columns: list[list] = [[] for _ in names]
        for batch in batches:
            for row in range(len(batch)):
                doc, key, start, size = _arrays(batch.slice(row, 1), {
                    "doc": np.int64, "text_key": np.int64, "start": np.int32, "size": np.int32})
                body, at = batch.column("body")[row].as_py(), 0
                for d, k, first, n in zip(doc.tolist(), key.tolist(), start.tolist(), size.tolist()):
                    for column, values in zip(columns, ([d] * n, [k] * n, range(first, first + n), [
                            xxhash.xxh3_128_digest(body[i:i + window]) for i in range(at, at + n)])):
                        column.extend(values)
                    at += n + window - 1
                    if len(columns[0]) >= WINDOW_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
                        columns = [[] for _ in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
    return run


def _repeated_windows(cut: DataFrame, window: int) -> DataFrame:
    """Windows of the stretches that an earlier place has too."""
    found = stored(cut.mapInArrow(_window_digests(window), WINDOWS), "common-windows")
    here = F.struct("doc_id", "start")
    groups = stored(found.groupBy("digest").agg(F.min(here).alias("first"), F.count("*").alias("n")).where("n > 1"),
                    "repeated-windows")
    later = join_weighted(found, groups, "digest", "n", "inner").where(here > F.col("first"))
    return later.select("doc_id", "text_key", "start", F.lit(1).alias("size"))


def later_repeats(doc: np.ndarray, start: np.ndarray, size: np.ndarray, bodies: list[bytes],
                  window: int) -> np.ndarray:
    """Which windows of the stretches, one after the other, repeat an earlier place; the work of one shard.

    The stretches come in order of (document, start).
    """
    first_of: dict[bytes, int] = {}
    first = np.array([first_of.setdefault(body, i) for i, body in enumerate(bodies)], dtype=np.int64)
    distinct = np.flatnonzero(first == np.arange(len(first)))
    # Bytes move up by two: zero ends the shard and one ends a stretch (UTF-8 has no bytes above F4).
    text = np.frombuffer(b"\xff".join([bodies[i] for i in distinct] + [b""]), np.uint8) + np.uint8(2)
    s = np.r_[text, np.uint8(0)]
    sa = suffix_array(s)
    prefix = permuted_common_prefixes(s, sa)[sa]
    lengths = size[distinct] + window - 1
    begin = np.cumsum(lengths + 1) - lengths - 1  # of each distinct stretch in the shard's text
    owner = np.full(len(s), -1, dtype=np.int64)
    place = np.repeat(begin, size[distinct]) + np.arange(size[distinct].sum()) - np.repeat(
        np.cumsum(size[distinct]) - size[distinct], size[distinct])
    owner[place] = np.repeat(distinct, size[distinct])
    offset = np.zeros(len(s), dtype=np.int64)
    offset[place] = place - np.repeat(begin, size[distinct])
    # Windows in suffix order; equal ones stand together.
    group = np.cumsum(prefix < window)
    real = owner[sa] >= 0
    at, group = sa[real], group[real]
    order = np.lexsort((start[owner[at]] + offset[at], doc[owner[at]], group))
    at, group = at[order], group[order]
    heads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    leader = np.repeat(at[heads], np.diff(np.r_[heads, len(at)]))
    # The earliest place of each distinct stretch's windows, for all stretches with that content.
    earliest = np.zeros(len(s), dtype=np.int64)
    earliest[at] = leader
    base = begin[np.searchsorted(distinct, first)]
    windows = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    here = np.repeat(np.arange(len(size)), size)
    best = earliest[base[here] + windows]
    return (doc[here] != doc[owner[best]]) | (start[here] + windows != start[owner[best]] + offset[best])


def _sort_shard(window: int):
    def run(table: pa.Table) -> pa.Table:
        doc, key, start, size = _arrays(table, {"doc": np.int64, "text_key": np.int64, "start": np.int32, "size": np.int32})
        size, start = size.astype(np.int64), start.astype(np.int64)
        text, ends = b"".join(table.column("body").to_pylist()), np.cumsum(size + window - 1)
        order = np.lexsort((start, doc))
        bodies = [text[ends[i] - size[i] - window + 1:ends[i]] for i in order.tolist()]
        doc, key, start, size = doc[order], key[order], start[order], size[order]
        gone = np.flatnonzero(later_repeats(doc, start, size, bodies, window))
        row = np.repeat(np.arange(len(size)), size)[gone]
        at = start[row] + gone - (np.cumsum(size) - size)[row]
        head, total = joined_runs(row, at, np.ones(len(at), np.int64))
        return pa.Table.from_arrays([pa.array(doc[row[head]]), pa.array(key[row[head]]), pa.array(at[head].astype(np.int32)),
                                     pa.array(total.astype(np.int32))], ["doc_id", "text_key", "start", "size"])
    return run


def remove_repeats(docs: DataFrame, window: int = 100, id_col: str = "doc_id", text_col: str = "text",
                   read_shard_bytes: int = 64_000_000, sort_shard_bytes: int = 2_000_000) -> DataFrame:
    """Every row's ``doc_id``, ``n_bytes``, ``removed`` (byte ranges start, stop) and ``kept`` bytes.

    A byte goes if a ``window``-byte string that covers it also starts earlier: in a
    document with a smaller id, or earlier in the same one.  Strings are judged on
    the input; matches never cross documents.  Null and empty texts have nothing to
    remove.  Rows that repeat id and text are one document and keep the same bytes;
    rows without an id count as one document before all others.  ``window`` is from
    64 to 128 bytes.
    """
    if not 2 * ANCHOR <= window <= 4 * ANCHOR:
        raise ValueError(f"window must be from {2 * ANCHOR} to {4 * ANCHOR} bytes")
    rows = texts(docs, id_col, text_col).select(
        "doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("text_key"),
        F.encode("text", "UTF-8").alias("text"))
    keyed = rows.select(F.col("doc").alias("doc_id"), "text_key", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // read_shard_bytes
    places = stored(keyed.mapInArrow(_read_task(window, shards), STRETCHES)
                    .groupBy("shard").applyInArrow(_shared, PLACES), "shared-stretches")
    shared = places.where("hash is not null")
    size = shared.agg(F.sum(F.col("size") + window)).first()[0] or 0
    # At most one common anchor for each ``sort_shard_bytes`` of shared text.
    by_anchor = shared.groupBy("hash").agg(F.sum(F.col("size") + window).alias("bytes"))
    common = frozenset(r["hash"] for r in by_anchor.where(F.col("bytes") > sort_shard_bytes).select("hash").collect())
    by_doc = shared.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "size", "hash")).alias("places"))
    cut = keyed.join(by_doc, ["doc_id", "text_key"]).mapInArrow(
        _cut_stretches(window, 1 + size // sort_shard_bytes, common), TEXT_SHARDS)
    if common:
        cut = stored(cut, "stretch-texts")
    repeats = cut.where(F.col("shard") != COMMON).groupBy("shard").applyInArrow(_sort_shard(window), PLACES.rsplit(", ", 1)[0])
    if common:
        repeats = repeats.unionByName(_repeated_windows(cut.where(F.col("shard") == COMMON), window))
    gone = (places.where("hash is null").drop("hash").unionByName(repeats)
            .groupBy(F.col("doc_id").alias("doc"), "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("gone")))

    @F.pandas_udf("struct<removed array<struct<start int, stop int>>, kept binary>")
    def result(text: pd.Series, gone: pd.Series) -> pd.DataFrame:
        def one(body: bytes, places) -> tuple[list, bytes]:
            removed: list[list[int]] = []
            for place in places if places is not None else ():
                start, stop = int(place["start"]), int(place["start"] + place["size"]) + window - 1
                if removed and start <= removed[-1][1]:
                    removed[-1][1] = max(stop, removed[-1][1])
                else:
                    removed.append([start, stop])
            ends = [0, *(stop for _, stop in removed)]
            starts = [*(start for start, _ in removed), len(body)]
            return [tuple(r) for r in removed], b"".join(body[a:b] for a, b in zip(ends, starts))
        return pd.DataFrame([one(t, g) for t, g in zip(text, gone)], columns=["removed", "kept"])

    return (rows.join(gone, ["doc", "text_key"], "left").withColumn("r", result("text", "gone"))
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "r.removed", "r.kept"))
