"""Byte-level BPE encoding and decoding that encodes each distinct word of the corpus once.

Texts are split into words by the vocabulary's pattern.  Neighbouring texts form
chunks: a chunk keeps its distinct words and, for every position, which of them
stands there.  The words of all chunks are shuffled by word, encoded once each,
and their ids sent back; a chunk then puts the ids in place by position.

A chunk sends each of its words once, so a word that every text repeats makes a tiny
share of what is shuffled.  Words that go to the same task travel packed together: a
row for each would take several times the space.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored, texts

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for ASCII texts.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
# Longer words are merged with a heap: the library's time grows with the square of a word's length.
LONG_WORD_BYTES = 2_000
# Texts up to this length are split in one call, longer ones word by word to save memory.
LONG_TEXT_CHARS = 1_000_000

# Encoded words that a task remembers; beyond that it starts afresh.
CACHED_WORDS = 2_000_000

CHUNK = ("chunk long, words array<binary>, groups binary, places binary, "
         "texts array<struct<doc_id: long, words: int>>")


@lru_cache(maxsize=4)
def ranks(path: str) -> dict[bytes, int]:
    """Rank, which is also the id, of every token in a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=4)
def word_encoder(path: str) -> tiktoken.Encoding:
    """Encodes whole words: its pattern never splits."""
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks(path), special_tokens={})


@lru_cache(maxsize=1)
def newer_letters() -> frozenset[str]:
    """Letters and numbers that are neither for the encoding library, whose Unicode tables are older."""
    letters = regex.sub(r"[^\p{L}\p{N}]+", "", "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000)))))
    single_bytes = {bytes([i]): i for i in range(256)}
    other = tiktoken.Encoding("other", pat_str=r"[^\p{L}\p{N}]+", mergeable_ranks=single_bytes, special_tokens={})
    return frozenset(bytes(other.encode_ordinary(letters)).decode())


def words(text: str) -> Iterable[str]:
    """The matches of the split pattern, as the encoding library finds them."""
    short = len(text) <= LONG_TEXT_CHARS
    if text.isascii():
        return ASCII_WORDS.findall(text) if short else (m[0] for m in ASCII_WORDS.finditer(text))
    newer = newer_letters()
    if not newer.isdisjoint(text):
        alike = "".join("�" if c in newer else c for c in text)  # a sign, which is what the library takes them for
        return (text[m.start():m.end()] for m in WORDS.finditer(alike))
    return WORDS.findall(text) if short else (m[0] for m in WORDS.finditer(text))


def merge_long(word: bytes, rank: dict[bytes, int]) -> list[int]:
    """Ids of one word: of all neighbours the pair with the lowest rank is merged first, then the leftmost."""
    parts: list[bytes | None] = [word[i:i + 1] for i in range(len(word))]
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))

    def pair(i: int) -> tuple[int, int, bytes] | None:
        joined = parts[i] + parts[after[i]] if i >= 0 and after[i] < len(parts) else None
        return (rank[joined], i, joined) if joined in rank else None

    heap = list(filter(None, map(pair, range(len(word)))))
    heapify(heap)
    while heap:
        found = heappop(heap)
        i, joined = found[1:]
        if parts[i] is None or pair(i) != found:
            continue  # one of the two has been merged since
        gone = after[i]
        parts[i], parts[gone], after[i] = joined, None, after[gone]
        if after[i] < len(parts):
            before[after[i]] = i
        for new in filter(None, (pair(before[i]), pair(i))):
            heappush(heap, new)
    return [rank[p] for p in parts if p is not None]


def encode_word(word: bytes, path: str) -> bytes:
    """Little-endian unsigned 32-bit ids of one word."""
    ids = (merge_long(word, ranks(path)) if len(word) > LONG_WORD_BYTES
           else word_encoder(path).encode_ordinary(word.decode()))
    return np.array(ids, dtype="<u4").tobytes()


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers; first the low bytes of all, then the next ones, as high bytes are mostly zero."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 9)


def unpack_numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def pack_places(numbers: np.ndarray) -> bytes:
    """Compressed word numbers, given in the order in which words first appear: 0 where the next new word stands."""
    highest = np.maximum.accumulate(numbers.astype(np.int64))
    return pack_numbers(np.where(numbers > np.r_[-1, highest[:-1]], 0, numbers + np.uint32(1)))


def unpack_places(packed: bytes) -> np.ndarray:
    numbers = unpack_numbers(packed)
    new = numbers == 0
    return np.where(new, np.cumsum(new, dtype=np.uint32), numbers) - np.uint32(1)


def pack_words(words_of_group: list[bytes]) -> bytes:
    """Compressed words; the byte between them never occurs in UTF-8."""
    return zstandard.compress(b"\xff".join(words_of_group), 12)


def unpack_words(packed: bytes) -> list[bytes]:
    data = zstandard.decompress(packed)
    return data.split(b"\xff") if data else []


def pack(values: list[bytes]) -> bytes:
    """Compressed byte strings: how many, their lengths, their contents."""
    head = np.array([len(values), *map(len, values)], "<u4")
    return zstandard.compress(head.tobytes() + b"".join(values), 12)


def unpack(packed: bytes) -> pa.Array:
    data = zstandard.decompress(packed)
    count = int.from_bytes(data[:4], "little")
    ends = np.cumsum(np.frombuffer(data, "<u4", count, 4), dtype=np.int32)
    offsets = np.r_[np.int32(0), ends].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(offsets), pa.py_buffer(data[4 + 4 * count:])])


def joined(array: pa.Array, ends: np.ndarray) -> pa.Array:
    """Neighbouring values of a byte string array joined, up to each of ``ends``."""
    offsets = np.frombuffer(array.buffers()[1], np.int32)[array.offset:array.offset + len(array) + 1]
    return pa.Array.from_buffers(pa.binary(), len(ends), [
        None, pa.py_buffer(offsets[np.r_[0, ends]].astype(np.int32)), array.buffers()[2]])


def _chunks(batches: Iterator[pa.RecordBatch], chunk_chars: int, groups: int) -> Iterator[pa.RecordBatch]:
    """Texts to chunks; the text that brings a chunk to ``chunk_chars`` characters ends it."""
    schema = pa.schema([("chunk", pa.int64()), ("words", pa.list_(pa.binary())), ("groups", pa.binary()),
                        ("places", pa.binary()), ("texts", pa.list_(pa.struct([("doc_id", pa.int64()), ("words", pa.int32())])))])
    first = TaskContext.get().partitionId() << 32
    number, places, held = defaultdict(), [], []
    number.default_factory = number.__len__
    made = size = 0

    def chunk() -> pa.RecordBatch:
        distinct = [word.encode() for word in number]
        group = np.fromiter(map(crc32, distinct), np.int64) % groups
        together: list[list[bytes]] = [[] for _ in range(groups)]
        for word, g in zip(distinct, group.tolist()):
            together[g].append(word)
        return pa.RecordBatch.from_pylist([{
            "chunk": first + made, "words": list(map(pack_words, together)), "groups": pack_numbers(group),
            "places": pack_places(np.concatenate(places)), "texts": held}], schema)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            value = text.as_py()
            places.append(np.fromiter(map(number.__getitem__, words(value)), "<u4"))
            held.append({"doc_id": doc_id, "words": len(places[-1])})
            size += len(value) + 1
            if size >= chunk_chars:
                yield chunk()
                number.clear()
                places, held, size, made = [], [], 0, made + 1
    if held:
        yield chunk()


def _in_place(chunk: pa.Table, ids: pa.Table) -> pa.Table:
    """The ids of each text of one chunk, from those of its distinct words group by group."""
    row = chunk.to_pylist()[0]
    grouped = pa.concat_arrays([unpack(words) for words in ids.sort_by("group")["ids"].to_pylist()])
    order = np.argsort(unpack_numbers(row["groups"]), kind="stable")
    where = np.empty(len(order), np.int32)
    where[order] = np.arange(len(order), dtype=np.int32)
    places, at, ids_of = unpack_places(row["places"]), 0, []
    for text in row["texts"]:
        stop = at + text["words"]
        ids_of.append(joined(grouped.take(pa.array(where[places[at:stop]])), np.array([stop - at]))[0].as_py())
        at = stop
    found = pa.table({"doc_id": pa.array([text["doc_id"] for text in row["texts"]], pa.int64()),
                      "ids": pa.array(ids_of, pa.binary())})
    pa.default_memory_pool().release_unused()
    return found


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = 16_000_000) -> DataFrame:
    """Rows ``doc_id``, ``ids`` (little-endian unsigned 32-bit) of every whole text.

    Ids are those of the tiktoken library for the rank file, with special strings
    taken as ordinary text.  Null text counts as empty and gives no ids; repeated rows
    give repeated results; null document ids stay null.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        for batch in batches:
            found = []
            for packed in batch["words"]:
                distinct = unpack_words(packed.as_py())
                if len(known) > CACHED_WORDS:
                    known.clear()
                known.update((word, encode_word(word, ranks_path)) for word in distinct if word not in known)
                found.append(pack([known[word] for word in distinct]))
            yield pa.RecordBatch.from_arrays([batch["of_chunk"], batch["group"], pa.array(found, pa.binary())],
                                             ["of_chunk", "group", "ids"])

    # As many groups of words as tasks that encode them.
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = stored(texts(docs, id_col, text_col).mapInArrow(lambda rows: _chunks(rows, chunk_chars, groups), CHUNK),
                    "word-chunks")
    ids = (chunks.select(F.col("chunk").alias("of_chunk"), F.posexplode("words").alias("group", "words"))
           .repartition("group").mapInArrow(encoded, "of_chunk long, group int, ids binary"))
    return (chunks.drop("words").groupBy("chunk").cogroup(ids.groupBy("of_chunk"))
            .applyInArrow(_in_place, "doc_id long, ids binary"))


@lru_cache(maxsize=4)
def token_bytes(path: str) -> pa.Array:
    """Bytes of every token, in the order of the ids."""
    found = {i: token for token, i in ranks(path).items()}
    return pa.array([found.get(i) for i in range(max(found) + 1)], pa.binary())


def decode_column(ids: F.Column, ranks_path: str) -> F.Column:
    """The bytes of an ``ids`` column: every id is joined with the token table, which is as small as the vocabulary.

    Null ids give null; ids that the vocabulary lacks give nothing.
    """
    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        rows = column.fill_null(b"").to_pylist()
        tokens = token_bytes(ranks_path).take(pa.array(np.frombuffer(b"".join(rows), "<u4")))
        found = joined(tokens, np.cumsum([len(row) // 4 for row in rows], dtype=np.int64))
        return pa.compute.if_else(column.is_null(), None, found)

    return decoded(ids)
