"""Corpus operators against plain implementations, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import (bpe, credentials, exact_dedup, neighbours, packing, quality, simhash, substring_dedup,
                          token_counts, tokens, unit_dedup)

SCHEMA = "doc_id long, text string, kept boolean, row string, fp int, digest string"


def made_up_documents() -> list[tuple]:
    """Invented texts: copies, overlaps, long unsplit words, nulls, repeated ids and rows, and columns whose
    names the operators use themselves."""
    rng = random.Random(5)
    words = ["the", "of", "and", "ing", "Straße", "été", "it's", "12", "x=1", "中文", "end.", "ab"]
    line = lambda n: " ".join(rng.choices(words, k=n))
    shared, periodic = line(70), "abcab" * 90
    texts = [line(rng.randint(1, 150)) for _ in range(30)]
    texts += [shared, line(9) + " " + shared + " " + line(5), shared[40:] + line(40), shared, periodic, "z" + periodic,
              "a" * 700, None, "", None, " \n\t ", "x", "é" * 300, "a b" * 400, "<|endoftext|> and <s>",
              "".join(rng.choices("abcdefgh", k=900)), "one\x1ctwo\x85three  four\r\n'll"]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [rows[3], rows[30], (7, line(50)), (None, line(30)), (None, shared), (99, texts[5]), (100, texts[5])]
    return [(i, t, None, "r", 1, "d") for i, t in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def as_bag(found) -> Counter:
    return Counter(tuple(map(str, row)) for row in found)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("part_chars", [40, 32_768])
def test_encoding_and_decoding_equal_the_library(docs, rows, name, part_chars):
    path = tokens.tokenizer_file(name)
    library = Tokenizer.from_file(path)
    found = bpe.encode(docs, path, part_chars=part_chars, decoded=True).withColumn(
        "again", bpe.decode_column(F.col("ids"), path))
    expected = []
    for row in rows:
        ids = library.encode(row[1] or "", add_special_tokens=False).ids
        expected.append((row[0], ids, library.decode(ids, skip_special_tokens=False)))
    found = found.collect()
    assert all(r.text == r.again for r in found)
    assert as_bag((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in found) == as_bag(expected)


@pytest.mark.parametrize("alphabet", ["a", "ab", "thean", "é中a", "!?x"])
def test_joined_halves_equal_the_whole_encoding(alphabet):
    rng = random.Random(alphabet)
    path = tokens.tokenizer_file("word_bpe_49k.json")
    library = tokens.load(path)
    for size in (3, 7, 16):
        text = "".join(rng.choices(alphabet, k=200))
        parts = [(kind, bpe.encode_part(kind, body, path)) for kind, body in bpe.cut(text, size, path)]
        assert np.frombuffer(bpe.join_parts(parts, path), "<u4").tolist() == library.encode(
            text, add_special_tokens=False).ids


@pytest.mark.parametrize("chunk, overlap", [(60, 12), (32_768, 1_024)])
def test_token_counts_equal_the_library(docs, rows, chunk, overlap):
    path = tokens.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = token_counts.count(docs, path, chunk_chars=chunk, overlap_chars=overlap).collect()
    assert as_bag(found) == as_bag((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, *_ in rows)


@pytest.mark.parametrize("table_bytes", [400, 96_000_000])
def test_exact_copies(spark, docs, rows, table_bytes, monkeypatch):
    monkeypatch.setattr(exact_dedup.text_groups, "__defaults__", (table_bytes,))
    found = exact_dedup.mark_copies(docs).collect()
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    assert len(found) == len(rows)
    digests = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in found:
        ids = digests[row.text_sha256]
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
        assert row.group_size == len(ids) and (not row.kept or row.doc_id == row.keep_id)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(digests.keys())
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(groups)


def brute_force_removal(rows, window):
    """Kept bytes of each row, by comparing every window with all earlier ones."""
    bodies = {(i if i is not None else -1, t or ""): (t or "").encode() for i, t, *_ in rows}
    first = {}
    for (i, _), body in bodies.items():
        for at in range(len(body) - window + 1):
            piece = body[at:at + window]
            first[piece] = min(first.get(piece, (i, at)), (i, at))
    out = {}
    for (i, text), body in bodies.items():
        gone = np.zeros(len(body), dtype=bool)
        for at in range(len(body) - window + 1):
            if first[body[at:at + window]] < (i, at):
                gone[at:at + window] = True
        spans = int(np.count_nonzero(np.diff(np.r_[0, gone]) == 1))
        out[i, text] = (len(body), int(gone.sum()), spans, bytes(np.frombuffer(body, np.uint8)[~gone]))
    return [(i, *out[i if i is not None else -1, t or ""]) for i, t, *_ in rows]


@pytest.mark.parametrize("window, shard_bytes", [(100, 2_000_000), (100, 700), (64, 5_000)])
def test_repeated_substrings_equal_brute_force(docs, rows, window, shard_bytes):
    found = substring_dedup.remove_repeats(docs, window, read_shard_bytes=3_000, sort_shard_bytes=shard_bytes).collect()
    got = [(r.doc_id, r.n_bytes, sum(s.stop - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in found]
    assert as_bag(got) == as_bag(brute_force_removal(rows, window))


def test_a_common_phrase_does_not_fill_one_shard(spark, monkeypatch):
    rng = random.Random(8)
    own = lambda: "".join(rng.choices("abcdefgh ", k=150))
    phrase, passage = own()[:60], own()
    rows = [(i, own() + (phrase if i % 2 else passage) + own()) for i in range(400)]
    sort_shard = substring_dedup._sort_shard

    def bounded(window):
        def run(table):
            assert sum(map(len, table.column("body").to_pylist())) < 20_000
            return sort_shard(window)(table)
        return run

    monkeypatch.setattr(substring_dedup, "_sort_shard", bounded)
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4),
                                           sort_shard_bytes=5_000).collect()
    got = [(r.doc_id, r.n_bytes, sum(s.stop - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in found]
    assert as_bag(got) == as_bag(brute_force_removal(rows, 100))


def test_repeated_passages_keep_the_first_and_cut_the_rest(spark):
    passage = "Many words stand here, so that they make a long passage. They are all the same in both texts! And they go on. "
    rows = [(1, "Own start. " + passage + "Own end."), (2, "Other words before it. " + passage + "Something else."),
            (3, "They are all the same in both texts!"), (4, None), (5, ""), (6, "So short. They are all the same in both texts!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = unit_dedup.repeated_passages(docs)
    spans = {(r.doc_id, rows[r.doc_id - 1][1][r.start:r.stop].strip(), *r.first_doc_ids) for r in found.collect()}
    assert spans == {(2, passage.strip(), 1), (3, rows[2][1], 1)}
    left = {r.doc_id: r.text for r in unit_dedup.without_passages(docs, found).collect()}
    assert left[1] == rows[0][1] and passage.strip() not in left[2] and left[2].startswith("Other words before it.")
    assert left[3] == "" and left[6] == rows[5][1]


def test_repeated_lines_go_and_single_sentences_stay(spark):
    rows = [(1, "All rights reserved.\nA first text of its own."), (2, "Another text.\nAll rights reserved.\nIt goes on."),
            (3, "All rights reserved."), (4, "Yes. New words here. Yes."), (None, "Null one.\nShared."), (None, "Null two.\nShared.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = unit_dedup.without_passages(docs, unit_dedup.repeated_passages(docs)).collect()
    assert {r.doc_id: r.text.strip() for r in left if r.doc_id} == {
        1: rows[0][1], 2: "Another text.\n\nIt goes on.", 3: "", 4: rows[3][1]}
    assert sum("Shared." in r.text for r in left) == 1


def plain_kept_words(rows: list[tuple], run_words: int) -> Counter:
    """Words left in every document when each sentence is marked one by one."""
    docs = []
    for i, text in dict.fromkeys((i, t or "") for i, t in rows):
        lines = [[s.split() for s in re.split(r"(?<=[.!?]) ", line) if s.split()] for line in text.lower().split("\n")]
        docs.append((i, [line for line in lines if line]))
    seen, out = {}, Counter()
    for i, lines in sorted(docs):
        for n, line in enumerate(lines):
            for m, sentence in enumerate(line):
                seen.setdefault(tuple(sentence), (i, n, m))
            seen.setdefault(tuple(w for s in line for w in s), (i, n, 0))
    for i, lines in docs:
        flat, gone = [(n, m, s) for n, line in enumerate(lines) for m, s in enumerate(line)], set()
        for n, line in enumerate(lines):
            if seen[tuple(w for s in line for w in s)] < (i, n, 0):
                gone |= {(n, m) for m in range(len(line))}
        run = []
        for n, m, sentence in [*flat, (-1, 0, None)]:
            if sentence and seen[tuple(sentence)] < (i, n, m):
                run.append((n, m, len(sentence)))
                continue
            if sum(r[2] for r in run) >= run_words:
                gone |= {r[:2] for r in run}
            run = []
        out[i, " ".join(w for n, m, s in flat if (n, m) not in gone for w in s)] += 1
    return out


def test_passages_equal_a_plain_marking(spark):
    rng = random.Random(9)
    sentences = [" ".join(rng.choices("red blue green one two".split(), k=rng.randint(1, 6))) + "." for _ in range(40)]
    # Invented texts of few different sentences; the column names are those that the operator uses itself.
    rows = [(i, "\n".join(" ".join(rng.choices(sentences, k=rng.randint(0, 5))) for _ in range(rng.randint(0, 4))))
            for i in range(120)] + [(500, None)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows + rows[:2]], "doc_id long, text string, unit int, digest int")
    left = unit_dedup.without_passages(docs, unit_dedup.repeated_passages(docs, run_words=8)).distinct().collect()
    assert Counter((r.doc_id, " ".join(r.text.lower().split())) for r in left) == plain_kept_words(rows, 8)


def plain_fingerprint(text: str, n: int) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, rows):
    prints = {(i, t or ""): plain_fingerprint(t or "", 4) for i, t, *_ in rows}
    found = simhash.near_duplicates(docs, 4, 14).collect()
    assert as_bag((r.doc_id, r.fp % 2 ** 64) for r in found) == as_bag((i, prints[i, t or ""]) for i, t, *_ in rows)
    values = sorted(set(prints.values()))
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 14 and group[a] != group[b]:
                old, new = group[b], group[a]
                group = {k: new if g == old else g for k, g in group.items()}
    least = defaultdict(list)
    for (i, _), v in prints.items():
        if i is not None:
            least[group[v]].append(i)
    assert all(r.component_id == min(least[group[r.fp % 2 ** 64]], default=None) for r in found)
    left = simhash.drop_near_duplicates(docs, 4, 14)
    assert left.columns == docs.columns and left.count() == len(set(group.values()))


def test_tree_search_finds_every_link():
    rng = np.random.default_rng(1)
    centres = rng.integers(-2 ** 62, 2 ** 62, 40)
    points = np.unique([c ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 62, (20, 2))]).view(np.uint64)
    found = {(i, j) for a, b in simhash.BKTree(points).within(points, 4) for i, j in zip(a.tolist(), b.tolist())}
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 4
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_packing_places_every_token_once(docs, rows):
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    library, capacity = Tokenizer.from_file(path), 64
    found = packing.pack(docs, path, capacity=capacity, end_id=0).collect()
    ids = [library.encode(t or "", add_special_tokens=False).ids + [0] for _, t, *_ in rows]
    expected = []
    for (i, *_), tokens_of in zip(rows, ids):
        first = (len(tokens_of) - 1) % capacity + 1
        for n, start in enumerate([0, *range(first, len(tokens_of), capacity)]):
            part = tokens_of[start:first if n == 0 else start + capacity]
            expected.append((i, n, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert as_bag((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == as_bag(expected)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= capacity
    assert len(sequences) <= 1.05 * sum(map(len, ids)) / capacity + 1


# Credentials below are made up for these tests.
def test_secrets_by_pattern_and_by_inferred_format(spark):
    rng = random.Random(3)
    key = lambda: "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
    value = lambda: "".join(rng.choices("0123456789abcdef", k=20))
    rows = [(i, f'Use {key()} and password = "{value()}" here.') for i in range(60)]
    bare = value()
    rows += [(100, f"é the value {bare} stands alone"), (101, "token: short passwd=12345678"), (102, None), (103, ""),
             (104, "A plain sentence about a secret: nothing, really."), (105, "f" * 40 + " API_KEY=" + "A" * 9)]
    found = {r.doc_id: [tuple(s) for s in r.spans]
             for r in credentials.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [k for k, *_ in found[0]] == ["access", "assign"]
    assert found[100] == [("format", 12, 32)]
    assert found[101] == [("assign", 13, 28)] and found[102] == found[103] == found[104] == []
    assert found[105] == [("hex", 0, 40), ("assign", 41, 58)]
    masked = {r.doc_id: r.text for r in
              credentials.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked[100] == "é the value [secret] stands alone" and masked[102] is None and masked[0] == "Use [secret] and [secret]\" here."


def test_secrets_under_any_name_and_of_any_form(spark):
    rng = random.Random(4)
    value = lambda n: "".join(rng.choices("0123456789ABCDEF", k=n))
    mixed = lambda: "".join(rng.choices("abcxyzABCXYZ", k=12))
    rows = [(i, f"password={value(10 + i % 20)} and token={mixed()}") for i in range(200)]
    odd = ["client_key:9F3A7C01B2D4", "client_key=9F3A7C01B2D4", "see 9F3A7C01B2D4.", "see xAbYcZaXyBzC here"]
    plain = "Somewhere ordinary sentences, well-known since 2024-01-15, mention 4952935900253052, JavaScript and example.com."
    rows += [(1000 + i, t) for i, t in enumerate([*odd, plain])]
    found = {r.doc_id: [rows[r.doc_id - 800][1][s.start:s.stop] for s in r.spans] for r in
             credentials.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 1000").collect()}
    assert [found[1000 + i] for i in range(5)] == [["9F3A7C01B2D4"]] * 3 + [["xAbYcZaXyBzC"], []]


def test_few_credentials_are_enough_for_an_automaton(spark):
    rows = [(1, "password=9f3a7c01b2d4"), (2, "see 8e2b6d10c3a5 there, JavaScript and 12:30:45 too")]
    found = credentials.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 2").first()
    assert [tuple(s) for s in found.spans] == [("format", 4, 16)]


def test_automaton_prefers_the_format_it_has_seen():
    rng = random.Random(1)
    model = credentials.Automaton(["id-" + "".join(rng.choices("0123456789", k=8)) for _ in range(200)])
    assert model.score("id-12345678") >= model.least > model.score("password")


def test_quality_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", f"{t}.parquet"))
                    for t in ("documents", "labels"))
    rated = quality.rate(docs, labels).join(labels, "doc_id").where(quality.held_out(F.col("doc_id"))).collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in rated]) > 0.97


def test_quality_of_odd_rows(spark, docs, empty):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None)], "doc_id long, quality int")
    rated = quality.rate(docs, labels).collect()
    assert len(rated) == docs.count() and all(0 <= r.score <= 1 for r in rated)
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()
    assert quality.keep_good(empty, labels).columns == docs.columns


@pytest.mark.parametrize("spread", [0, 1.5])
def test_nearest_vectors(spark, spread):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(1500, 12)) * rng.uniform(0.5, 0.5 + spread, (1500, 1))).round(2)
    points[40:60] = points[40]
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    odd = [(2000, None), (2020, [0.0] * 12), (2040, [float("nan")] * 12), (2060, [None] * 12), (2080, [1.0]), rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=20, part_rows=30).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    exact = points.astype(np.float32).astype(float)
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for q, got in found.items():
        scores = exact @ exact[q]
        best = sorted((i for i in range(1500) if i != q), key=lambda i: (-scores[i], i))[:20]
        got.sort()
        assert [g[0] for g in got] == list(range(1, 21)) and all(abs(scores[i] - s) < 1e-12 for _, i, s in got)
        assert [g[1:] for g in got] == sorted((g[1:] for g in got), key=lambda g: (-g[1], g[0]))
        hits += len({i for _, i, _ in got} & set(best))
    assert hits >= 0.9 * 20 * len(found)


def test_hashing_spares_most_comparisons():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(20_000, 64)) * rng.uniform(0.7, 1.3, (20_000, 1))
    asked = points[:200]
    usual = np.median(np.linalg.norm(points, axis=1))
    own = neighbours.own_buckets(neighbours.lifted(points, usual, 128), 8)
    probed = neighbours.probed_buckets(neighbours.unit(asked, 128), 8, 112)
    shared = np.zeros((len(asked), len(points)), np.int64)
    for query, buckets in zip(shared, probed):
        query += np.isin(own, buckets).sum(axis=1)
    best = np.argsort(-asked @ points.T, axis=1)[:, :20]
    assert shared.sum() < 0.55 * shared.size  # inner products, those in several tables counted each time
    assert (np.take_along_axis(shared, best, axis=1) > 0).mean() >= 0.9


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(i, [float(i % 7), 1.0, -float(i % 3)]) for i in range(15)],
                                  "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 5 == 0, k=20).groupBy("query_id").count().collect()
    assert sorted(map(tuple, found)) == [(0, 14), (5, 14), (10, 14)]


def test_empty_tables(spark, empty):
    word, byte = tokens.tokenizer_file("word_bpe_49k.json"), tokens.tokenizer_file("byte_bpe_50k.json")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (bpe.encode(empty, word), token_counts.count(empty, tokens.tokenizer_file("piece_bpe_32k.model")),
                  exact_dedup.mark_copies(empty), exact_dedup.drop_copies(empty), substring_dedup.remove_repeats(empty),
                  unit_dedup.repeated_passages(empty), simhash.near_duplicates(empty), packing.pack(empty, byte),
                  simhash.drop_near_duplicates(empty), credentials.find_secrets(empty), credentials.mask_secrets(empty),
                  neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)):
        assert found.count() == 0
