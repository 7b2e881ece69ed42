"""Secret scans: fixed patterns, and automata inferred from the credentials that they find.

The patterns label credentials.  A bounded sample of each kind becomes a prefix tree
over character classes whose states are merged while their statistics agree
(Hoeffding bound), which gives a probabilistic automaton of that kind's format.
Every other token of the corpus that may be one, also after a colon or equals sign, is then scored by each automaton, and those as
likely as the labelled credentials are added to the spans that the patterns found.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import packed, stored, texts

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Runs of the signs that credentials consist of, from eight on.
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
NUMBER = re.compile(r"[0-9+/_.=-]+")
# Words and numbers joined by signs; their character classes cannot tell them from a password of plain letters.
WORDS = re.compile(r"(?:(?:[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*|[A-Z]+|[0-9]+)(?:[+/_.=-]+|$)|^[+/_.=-]+)+")
FOUND = ("struct<base array<struct<kind string, start int, stop int, value string>>,"
         "others array<struct<start int, stop int, value string>>>")


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, stop and secret value of what the fixed patterns match, in order."""
    found = []
    if (":" in text or "=" in text) and any(hint in (low := text.lower()) for hint in ASSIGN_HINTS):
        found += [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> list[tuple[int, int, str]]:
    """Start, stop and value of all runs that may be credentials, and of what follows each equals sign in them.

    Numbers are none.  Plain words are only directly after a colon or equals sign, and
    the parts of an e-mail address only there too.
    """
    found = []
    for run in RUN.finditer(text):
        start, value = run.start(), run[0].rstrip(".")
        if value.isalpha() and value[1:].islower() and text[start - 1:start] != ":":
            continue  # most runs are such words
        stop = start + len(value)
        address = "@" in (text[start - 1:start], text[run.end():run.end() + 1])
        for at in [start, *(start + i + 1 for i, sign in enumerate(value) if sign == "=")]:
            part = text[at:stop]
            if len(part) >= 8 and not NUMBER.fullmatch(part) and (
                    text[at - 1:at] in (":", "=") or not address and not WORDS.fullmatch(part)):
                found.append((at, stop, part))
    return found


def scan_text(text: str) -> tuple[list, list]:
    """Pattern spans, and candidate tokens that overlap none of them."""
    if max(map(len, text.split()), default=0) < 8 and ":" not in text and "=" not in text:
        return [], []  # every secret holds 8 characters without white space, or a sign before its value
    base = pattern_spans(text)
    return base, [o for o in candidates(text) if not any(o[0] < s[2] and s[1] < o[1] for s in base)]


def symbols(value: str) -> str:
    """Character classes: digits, a-f, other lower case, upper case; signs stand for themselves."""
    return "".join("0" if c.isdigit() else "a" if c in "abcdef" else "z" if c.islower() else "A" if c.isupper() else c
                   for c in value)


class Automaton:
    """A probabilistic automaton merged from the prefix tree of sample strings."""

    def __init__(self, samples: list[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.passed: list[Counter] = [Counter()]  # strings that took each symbol; "" for those that ended
        for string in samples:
            state = 0
            for symbol in symbols(string):
                self.passed[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.passed.append(Counter())
                state = self.next[state][symbol]
            self.passed[state][""] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()
        scores = sorted(self.score(s) for s in samples)
        #: All but the oddest hundredth of the samples score at least this.
        self.least = scores[len(scores) // 100]

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states and all that follows them differ no more than chance allows."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            n, m = self.passed[a].total(), self.passed[b].total()
            limit = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.passed[a][s] / n - self.passed[b][s] / m) > limit for s in self.passed[a] | self.passed[b]):
                return False
            stack += [(self.next[a][s], self.next[b][s]) for s in self.next[b] if s in self.next[a]]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the subtree ``b`` to state ``a``."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            self.passed[a] = self.passed[a] + self.passed[b]
            for symbol, child in self.next[b].items():
                if symbol in self.next[a]:
                    stack.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child

    def _merge_states(self) -> None:
        settled, seen = [0], {0}
        while True:
            edge = next(((s, x, t) for s in settled for x, t in sorted(self.next[s].items()) if t not in seen), None)
            if edge is None:
                return
            source, symbol, state = edge
            same = next((s for s in settled if self._alike(s, state)), None)
            if same is None:
                settled.append(state)
                seen.add(state)
            else:
                self.next[source][symbol] = same
                self._fold(same, state)

    def score(self, value: str) -> float:
        """Mean log-likelihood of a symbol; minus infinity for a format never seen."""
        state, total, string = 0, 0.0, symbols(value)
        for symbol in [*string, ""]:
            if not self.passed[state][symbol]:
                return -math.inf
            total += math.log(self.passed[state][symbol] / self.passed[state].total())
            state = self.next[state].get(symbol, state)
        return total / (len(string) + 1)


def scanned(rows: DataFrame) -> DataFrame:
    """``rows`` with ``found``: the pattern spans and candidate tokens of their ``text``."""
    @F.pandas_udf(FOUND)
    def scan(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan_text(text) for text in column], columns=["base", "others"])

    return rows.withColumn("found", scan("text"))


def infer(found: DataFrame, sample_size: int = 1000) -> dict[str, Automaton]:
    """An automaton for each kind with labelled credentials, from at most ``sample_size`` distinct ones.

    The sample is the credentials with the smallest hashes, so it does not depend on
    how the corpus is laid out.
    """
    labelled = stored(found.select(F.explode("found.base").alias("s")).select("s.kind", "s.value").distinct(), "credentials")
    models = {}
    for kind in KINDS[:3]:
        some = labelled.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(sample_size).collect()
        if some:
            models[kind] = Automaton([r["value"] for r in some])
    return models


def all_spans(found: F.Column, models: dict[str, Automaton]) -> F.Column:
    """Spans (kind, start, stop) of a ``found`` column: those of the patterns and the likely candidates."""
    @F.pandas_udf("array<struct<kind string, start int, stop int>>")
    def spans(column: pd.DataFrame) -> pd.Series:
        def one(base, others) -> list:
            likely: list = []
            for o in others:  # in order; of candidates that overlap, the longest likely one counts
                if (not likely or o["start"] >= likely[-1][2]) and any(m.score(o["value"]) >= m.least for m in models.values()):
                    likely.append(("format", o["start"], o["stop"]))
            every = [(s["kind"], s["start"], s["stop"]) for s in base] + likely
            return sorted(every, key=lambda s: (s[1], KINDS.index(s[0])))
        return pd.Series([one(b, o) for b, o in zip(column["base"], column["others"])], dtype=object)

    return spans(found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 sample_size: int = 1000) -> DataFrame:
    """Every row's ``doc_id`` and ``spans`` (kind, start, stop in characters), in order of start and kind.

    Null and empty texts have no spans; repeated rows give repeated results.  Kinds
    ``assign``, ``access`` and ``hex`` come from the patterns, ``format`` from the
    inferred automata, one for each kind with labelled credentials, however few.
    """
    found = stored(scanned(texts(docs, id_col, text_col)).drop("text"), "scanned")
    return found.select("doc_id", all_spans(F.col("found"), infer(found, sample_size)).alias("spans"))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[secret]",
                 sample_size: int = 1000) -> DataFrame:
    """``docs`` with all rows and columns and ``mask`` in place of every secret in the text."""
    @F.pandas_udf("string")
    def masked(text: pd.Series, spans: pd.Series) -> pd.Series:
        def one(value: str, cuts) -> str:
            out, at = [], 0
            for span in cuts:
                if span["start"] >= at:
                    out += [value[at:span["start"]], mask]
                at = max(at, span["stop"])
            return "".join(out) + value[at:]
        return pd.Series([one(t, s) for t, s in zip(text, spans)], dtype=object)

    found = stored(scanned(packed(docs, id_col, text_col)), "scanned")
    spans = all_spans(F.col("found"), infer(found, sample_size))
    changed = found.withColumn("spans", spans).withColumn("masked", F.when(F.size("spans") > 0, masked("text", "spans")))
    return changed.select(F.when(F.col("masked").isNull(), F.col("row")).otherwise(
        F.col("row").withField(f"`{text_col}`", F.col("masked"))).alias("row")).select("row.*")
