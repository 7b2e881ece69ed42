"""Byte-level encoding, importance resampling and clustering against plain implementations."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, clustering, queries, resampling, tokens

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The last columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, score string, chunk int, words string, id int, low int"


def made_up_documents() -> list[tuple]:
    """Invented texts with copies, nulls, long words, rare letters, repeated ids and repeated rows."""
    rng = random.Random(3)
    some = ["the", "The", " of", "and,", "it's", "Straße", "中文", "12", "\n\n", "x=1", "end.", "\U00011f00", "࢏b", "\x1c"]
    texts = [" ".join(rng.choices(some, k=rng.randint(1, 120))) for _ in range(60)]
    texts += [None, "", " ", "\n", "a" * 5000, "é!" * 900, "".join(rng.choices("abé", k=3000)), "the " * 3000, texts[4]]
    rows = list(enumerate(texts))
    rows += [rows[5], rows[5], (None, texts[7]), (None, None), (9, texts[8])]
    return [(i, t, "s", 1, "w", 2, 3) for i, t in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def library(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("whole", pat_str=SPLIT, mergeable_ranks=byte_bpe.ranks(path), special_tokens={})


@pytest.mark.parametrize("chunk_chars", [300, 20_000_000])
def test_byte_level_ids_equal_the_library_and_decode_to_the_text(docs, rows, chunk_chars):
    path = tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = byte_bpe.encode(docs, path, chunk_chars=chunk_chars).withColumn(
        "back", byte_bpe.decode_column(F.col("ids"), path)).collect()
    whole = library(path)
    expected = Counter((i, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode())
                       for i, t, *_ in rows)
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.back)) for r in found) == expected


@pytest.mark.parametrize("alphabet", ["ab", "thean", "é中a", " \n'sl9"])
def test_words_and_long_merges_equal_the_library(alphabet):
    path, rng = tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken"), random.Random(alphabet)
    whole = library(path)
    for size in (1, 2, 9, 60, 300):
        text = "".join(rng.choices(alphabet, k=size))
        merged = [i for word in byte_bpe.words(text) for i in byte_bpe.merge_long(word.encode(), byte_bpe.ranks(path))]
        assert merged == whole.encode_ordinary(text)


def test_decoding_null_ids(spark):
    path = tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = spark.createDataFrame([(None,), (bytearray(),)], "ids binary")
    assert [r[0] for r in ids.select(byte_bpe.decode_column(F.col("ids"), path)).collect()] == [None, b""]


def features(text: str | None) -> tuple[list[str], list[str]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def resampled(rows: list[tuple], target: list[str | None], percent: int, buckets: int) -> list[tuple]:
    """Every row's id, features, weight, score and rank, from the definition."""
    hashed = lambda text: [zlib.crc32(f.encode()) % buckets for f in features(text)[1]]
    s, t = (Counter(b for text in side for b in hashed(text)) for side in ([r[1] for r in rows], target))
    all_s, all_t = s.total() + buckets, t.total() + buckets
    out = []
    for i, text, *_ in rows:
        found = hashed(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(found), weight, weight + noise, None, len(features(text)[0])])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], -math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in out]


@pytest.mark.parametrize("percent, few", [(25, 10_000), (25, 1), (100, 3), (0, 1)])
def test_resampling_equals_its_definition(spark, docs, rows, percent, few):
    target = ["the end of it", "and 12 Straße", None, ""]
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent,
                                buckets=97, few=few).collect()
    assert Counter(map(tuple, found)) == Counter(resampled(rows, target, percent, 97))


def test_nth_key_discards_until_it_is_found(spark):
    rng = random.Random(1)
    keys = [(rng.choice([1, 1, 1, 2, rng.randint(-50, 50)]), rng.randint(0, 30)) for _ in range(900)]
    table = spark.createDataFrame(keys, "low long, id long").repartition(5)
    for n in (1, 2, 450, 899, 900):
        assert resampling.nth_key(table, n, block_rows=40, few=2) == sorted(keys)[n - 1]


def clustered(rows: list[tuple], k: int, rounds: int, scale: int) -> dict:
    """Lloyd's method in plain Python on whole numbers."""
    grid = [(i, tuple(math.floor(scale * x) for x in v)) for i, v in rows]
    start = sorted(grid, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in start[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda j: (far(v, centroids[j]), j))
    for _ in range(rounds):
        where = [nearest(v) for _, v in grid]
        for j in range(len(centroids)):
            if members := [v for (_, v), w in zip(grid, where) if w == j]:
                centroids[j] = [sum(c) // len(members) for c in zip(*members)]
    found = [(i, nearest(v), v) for i, v in grid]
    own = Counter()
    for _, j, v in found:
        own[j] += far(v, centroids[j])
    return Counter((i, j, far(v, centroids[j]), own[j], own.total(), tuple(centroids[j])) for i, j, v in found)


def vectors(count: int) -> list[tuple]:
    """Invented vectors around a few centres, with ties, a repeated row and a null id."""
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(5)]
    made = [(i, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)]) for i in range(count)]
    return made + made[:1] + [(None, [0.5] * 4), (count + 1, [0.0] * 4), (count + 2, [0.0] * 4)]


@pytest.mark.parametrize("count, k, rounds", [(400, 7, 6), (2, 16, 3), (50, 1, 2), (60, 5, 0)])
def test_clusters_equal_a_plain_loop(spark, count, k, rounds):
    good = vectors(count)
    bad = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, [math.nan] * 4), (904, [math.inf] * 4), (905, [1e9] * 4)]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("mine"))
    found = clustering.cluster(table.repartition(3), clusters=k, rounds=rounds, scale=8, components=4).collect()
    assert Counter((*r[:5], tuple(r[5])) for r in found) == clustered(good, k, rounds, 8)


def test_bounds_spare_most_vectors_and_never_change_the_result():
    rng = np.random.default_rng(4)
    centres = rng.integers(-400, 400, (8, 16))
    points = centres[rng.integers(0, 8, 3000)] + rng.integers(-30, 30, (3000, 16))
    history = points[:8][None]
    cluster, seen, at = np.full(3000, -1), np.zeros((3000, 8)), np.zeros((3000, 8), int)
    compared = []
    for _ in range(12):
        compared.append(int(clustering.assign(points, cluster, seen, at, history).sum()))
        plain = clustering.squared_distances(points, history[-1]).argmin(axis=1)
        assert (cluster == plain).all()
        means = [points[cluster == j].sum(axis=0) // max(1, (cluster == j).sum()) if (cluster == j).any() else history[-1][j]
                 for j in range(8)]
        history = np.concatenate([history, np.array(means)[None]])
    assert compared[0] == 3000 and compared[-1] < 300


def test_empty_tables(spark):
    path = tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    none = spark.createDataFrame([], SCHEMA)
    assert byte_bpe.encode(none, path).count() == 0
    assert resampling.resample(none, none).count() == 0
    assert clustering.cluster(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_corpus_queries_return_what_the_definitions_say(spark, smoke_dir):
    """Every column of the three jobs over whole tables."""
    documents = queries.table(spark, smoke_dir, "documents").select("doc_id", "text").collect()
    benchmark = [r.text for r in queries.table(spark, smoke_dir, "benchmark").collect()]
    assert Counter(map(tuple, queries.resampled_documents(spark, smoke_dir).collect())) == Counter(
        resampled(documents, benchmark, 25, 10_000))

    whole = library(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    digest = lambda data: hashlib.sha256(data).hexdigest()
    ids = {i: whole.encode_ordinary(t or "") for i, t in documents}
    assert Counter(map(tuple, queries.byte_bpe_round_trip(spark, smoke_dir).collect())) == Counter(
        (i, len(ids[i]), digest(np.array(ids[i], "<u4").tobytes()), digest((t or "").encode())) for i, t in documents)

    rows = [(r.vec_id, r.embedding) for r in queries.table(spark, smoke_dir, "embeddings").collect()
            if r.embedding is not None and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)]
    expected = Counter((*r[:5], digest(",".join(map(str, r[5])).encode())) for r in clustered(rows, 16, 3, 64).elements())
    assert Counter(map(tuple, queries.clustered_embeddings(spark, smoke_dir).collect())) == expected
