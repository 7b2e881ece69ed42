"""Byte-pair encoding and decoding of whole texts, long unsplit ones by tree concatenation.

Long texts are cut, the parts encoded by different tasks and joined again.  A cut
at white space needs no repair.  Inside a long run without any split (a word of a
million letters), halves are joined pair by pair: a window of tokens around the
join is encoded anew and grows until its first token is the left half's and its
last token the right half's.  A sequence in which every two neighbours are the
encoding of their own text is the encoding of the whole text, so the first such
window proves the join.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import tokens
from tidemark.llm.common import texts

# Kinds of parts: text to encode as it is; whole split pieces, one a word; a slice of a long split piece.
TEXT, PIECES, SLICE, LAST_SLICE = range(4)


class PieceModel:
    """The merge model alone, for text that is already normalised and split."""

    def __init__(self, path: str):
        spec = dict(tokens.specification(path), normalizer=None, pre_tokenizer=None, post_processor=None,
                    added_tokens=[], truncation=None, padding=None)
        self.suffix = spec["model"].get("end_of_word_suffix") or ""
        self.whole = Tokenizer.from_str(json.dumps(spec))
        inner = dict(spec, model=dict(spec["model"], end_of_word_suffix=None))
        self.inner = Tokenizer.from_str(json.dumps(inner)) if self.suffix else self.whole

    def encode(self, piece: str, last: bool = True) -> list[int]:
        """Ids of a split piece, or of a slice of one that does not hold its end."""
        return (self.whole if last else self.inner).encode(piece, add_special_tokens=False).ids if piece else []

    def text(self, ids: list[int], last: bool = True) -> str:
        joined = "".join(map(self.whole.id_to_token, ids))
        return joined.removesuffix(self.suffix) if last and self.suffix else joined


@lru_cache(maxsize=4)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def join_halves(left: list[int], right: list[int], model: PieceModel, last: bool, window: int = 4) -> list[int]:
    """Ids of the joined text of two halves; ``last``: the right half ends the split piece."""
    if not left or not right:
        return left + right
    while True:
        a, b = left[-window:], right[:window]
        all_left, all_right = len(a) == len(left), len(b) == len(right)
        end = last and all_right
        ids = model.encode(model.text(a, False) + model.text(b, end), end)
        if (all_left or ids[0] == a[0]) and (all_right or ids[-1] == b[-1]):
            return left[:len(left) - len(a)] + ids + right[len(b):]
        window *= 2


def concatenate(parts: list[list[int]], model: PieceModel, last: bool = True) -> list[int]:
    """Join encoded slices of one split piece as a binary tree."""
    while len(parts) > 1:
        pairs = [join_halves(parts[i], parts[i + 1], model, last and i + 2 == len(parts))
                 for i in range(0, len(parts) - 1, 2)]
        parts = pairs + parts[2 * len(pairs):]
    return parts[0] if parts else []


def cut(text: str, size: int, path: str) -> Iterator[tuple[int, str]]:
    """Parts of about ``size`` characters whose encodings can be joined exactly."""
    tokenizer, added = tokens.load(path), tokens.encoder(path).added
    if tokens.UNSURE.search(text) or any(t in text for t in added):
        yield TEXT, text  # rare characters may split in their own way
        return
    at = 0
    while at < len(text):
        end = at + size
        while at < end < len(text) and not (text[end].isspace() and not text[end - 1].isspace()):
            end -= 1
        if end > at:
            yield TEXT, text[at:end]
            at = end
            continue
        end = at + size  # no place to cut: take the whole run up to the next white space
        while end < len(text) and not (text[end].isspace() and not text[end - 1].isspace()):
            end += 1
        run = text[at:end]
        at = end
        if tokenizer.normalizer:
            run = tokenizer.normalizer.normalize_str(run)
        few: list[str] = []
        for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(run):
            if len(piece) <= size:
                few.append(piece)
                if len(few) < size:
                    continue
            if few:
                yield PIECES, " ".join(few)
                few = []
            if len(piece) > size:
                for i in range(0, len(piece), size):
                    yield (SLICE if i + size < len(piece) else LAST_SLICE), piece[i:i + size]
        if few:
            yield PIECES, " ".join(few)


def encode_part(kind: int, body: str, path: str) -> bytes:
    if kind == TEXT:
        return tokens.encoder(path).encode(body)
    model = piece_model(path)
    if kind == PIECES:
        ids = [i for piece in body.split(" ") for i in model.encode(piece)]
    else:
        ids = model.encode(body, kind == LAST_SLICE)
    return np.array(ids, dtype="<u4").tobytes()


def join_parts(parts: list[tuple[int, bytes]], path: str) -> bytes:
    """Ids of a text from its encoded parts in order."""
    out: list[bytes] = []
    slices: list[list[int]] = []
    for kind, ids in parts:
        if kind in (SLICE, LAST_SLICE):
            slices.append(np.frombuffer(ids, "<u4").tolist())
            if kind == LAST_SLICE:
                out.append(np.array(concatenate(slices, piece_model(path)), dtype="<u4").tobytes())
                slices = []
        else:
            out.append(ids)
    return b"".join(out)


@lru_cache(maxsize=4)
def token_names(path: str) -> np.ndarray:
    tokenizer = tokens.load(path)
    return np.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], dtype=object)


def decode_text(ids: bytes, path: str) -> str:
    """Text of little-endian unsigned 32-bit ids, special tokens included."""
    row = np.frombuffer(ids, "<u4")
    if tokens.load(path).decoder is None:  # the library then puts a space between the tokens
        return " ".join(token_names(path)[row])
    return tokens.load(path).decode(row.tolist(), skip_special_tokens=False)


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           part_chars: int = 32_768, decoded: bool = False) -> DataFrame:
    """Rows ``doc_id``, ``ids`` (little-endian unsigned 32-bit) of every whole text.

    ``decoded`` adds ``text``, decoded from the ids in the same pass.

    Ids are those of the tokenizers library without added special tokens.  Null
    text counts as empty and gives no ids; repeated rows give repeated results.
    Texts above ``part_chars`` characters are encoded in parts by several tasks,
    once for all copies of a text.
    """
    def with_text(ids: list[bytes]) -> pd.DataFrame:
        found = pd.DataFrame({"ids": pd.Series(ids, dtype=object)})
        if decoded:
            found["text"] = pd.Series([decode_text(i, tokenizer_path) for i in ids], dtype=object)
        return found

    result = "struct<ids binary, text string>" if decoded else "struct<ids binary>"

    @F.pandas_udf(result)
    def whole(text: pd.Series) -> pd.DataFrame:
        return with_text([tokens.encoder(tokenizer_path).encode(t) for t in text])

    @F.pandas_udf("array<struct<part int, kind int, body string>>")
    def parts(column: pd.Series) -> pd.Series:
        return column.map(lambda text: [(i, kind, body) for i, (kind, body) in
                                        enumerate(cut(text, part_chars, tokenizer_path))])

    @F.pandas_udf("binary")
    def one_part(kind: pd.Series, body: pd.Series) -> pd.Series:
        return pd.Series([encode_part(k, b, tokenizer_path) for k, b in zip(kind, body)], dtype=object)

    @F.pandas_udf(result)
    def joined(column: pd.Series) -> pd.DataFrame:
        return with_text([join_parts([(p["kind"], p["ids"]) for p in row], tokenizer_path) for row in column])

    rows = texts(docs, id_col, text_col)
    short = rows.where(F.length("text") <= part_chars).select("doc_id", whole("text").alias("r"))
    long = rows.where(F.length("text") > part_chars).withColumn("text_key", F.sha2("text", 256))
    cut_up = (long.select("text_key", F.explode(parts("text")).alias("p")).select("text_key", "p.*")
              .dropDuplicates(["text_key", "part"])
              .select("text_key", "part", "kind", one_part("kind", "body").alias("ids")))
    by_text = (cut_up.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("part", "kind", "ids"))).alias("p"))
               .select("text_key", joined("p").alias("r")))
    both = short.unionByName(long.select("doc_id", "text_key").join(by_text, "text_key").select("doc_id", "r"))
    return both.select("doc_id", "r.*")


def decode_column(ids: F.Column, tokenizer_path: str) -> F.Column:
    """Text of an ``ids`` column as the tokenizers library decodes it, special tokens included."""
    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        return pd.Series([decode_text(i, tokenizer_path) for i in column], dtype=object)

    return decoded(ids)
