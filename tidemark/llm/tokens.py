"""Exact token ids of whole texts, faster than one library call a text.

Byte-level vocabularies run on a ranked merge core (tiktoken) built from the same
file.  Tokenizers that drop white space get a cache by word: their split pieces
never reach across white space, so a text's ids are those of its words in order.
Texts with characters on whose kind the libraries may disagree, or with special
strings, go to the tokenizers library whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# White space for one of the two libraries only, and invisible marks.
UNSURE = re.compile("[\x1c-\x1f\x85᠎​-‏⁠﻿]")
CACHED_WORDS = 300_000
CACHED_WORD_CHARS = 48
# The split pattern behind the ByteLevel pre-tokenizer.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    """The tokenizer without truncation or padding, one per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def specification(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order,
    for the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def encoder(path: str) -> "WordEncoder":
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.cache: dict[str, bytes] = {}
        spec = specification(path)
        parts = spec["pre_tokenizer"] or {}
        parts = parts.get("pretokenizers", [parts])
        self.added = [t["content"] for t in spec["added_tokens"]]
        #: White space is dropped, so a word's ids don't depend on what stands around it.
        self.by_word = any(p.get("type") == "Split" and p["invert"] and p["behavior"] == "Removed" and
                           r"[^\s" in p["pattern"].get("Regex", "") for p in parts)
        self.ranked = None
        byte_level = parts[0].get("type") == "ByteLevel" and parts[0]["use_regex"] and not parts[0]["add_prefix_space"]
        if byte_level and len(parts) == 1 and not spec["normalizer"] and not spec["model"].get("end_of_word_suffix"):
            value = byte_values()
            ranks = {bytes(value[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                     if token not in self.added}
            self.ranked = tiktoken.Encoding("ranked", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def encode(self, text: str) -> bytes:
        if UNSURE.search(text) or any(t in text for t in self.added):
            return self._library([text])[0]
        if self.ranked is not None:
            return np.array(self.ranked.encode_ordinary(text), dtype="<u4").tobytes()
        if not self.by_word:
            return self._library([text])[0]
        words = (text.lower() if text.isascii() else text).split()
        cache = self.cache
        try:
            return b"".join(map(cache.__getitem__, words))
        except KeyError:
            pass
        new = list({w for w in words if w not in cache})
        ids = dict(zip(new, self._library(new)))
        if len(cache) < CACHED_WORDS:
            cache.update((w, i) for w, i in ids.items() if len(w) <= CACHED_WORD_CHARS)
        return b"".join([ids[w] if w in ids else cache[w] for w in words])
