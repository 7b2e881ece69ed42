"""Removal of repeated passages by hashing lines and the sentences in them.

Lines, and sentences within longer lines, are compared by a 128-bit digest of their
lower-case words.  Of equal units the earliest (smallest document id, then place) stays.
A later line goes, however short.  A later sentence goes only as part of an unbroken
run of repeated sentences with ``run_words`` words or more: short ones such as
greetings turn up in texts that have nothing else in common, which would lose them in
mid-line.  What goes without a gap forms one passage.  Offsets refer to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import join_weighted, stored, texts

SENTENCE = re.compile(r"[^.!?]*(?:[.!?]+(?!\s)[^.!?]*)*[.!?]*")
# ``unit`` to ``last`` are the numbers of the sentences that a unit covers, ``before`` and
# ``after`` how many words of the document come before its start and before its end.
UNIT_ROW = ("doc_id long, text_key long, unit int, last int, start int, stop int, before int, after int, "
            "is_line boolean, digest binary")


def units(text: str) -> Iterator[tuple]:
    """Every line that has words, and the sentences of lines with several: ``unit`` to ``is_line``, then the words."""
    number, seen, at = 0, 0, 0
    for line in text.split("\n"):
        found = []
        for match in SENTENCE.finditer(line):
            if words := match[0].lower().split():
                found.append((number, number, at + match.start(), at + match.end(), seen, seen + len(words), False, words))
                number, seen = number + 1, seen + len(words)
        if found:
            yield (found[0][0], number - 1, found[0][2], found[-1][3], found[0][4], seen, True,
                   [word for sentence in found for word in sentence[-1]])
        if len(found) > 1:
            yield from found
        at += len(line) + 1


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in UNIT_ROW.split(", ")]
    types = [pa.int64(), pa.int64(), *[pa.int32()] * 6, pa.bool_(), pa.binary()]
    for batch in batches:
        columns: list[list] = [[] for _ in names]
        once = {row[:2]: row for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text")))}
        for doc_id, key, text in once.values():
            for *place, words in units(text):
                digest = xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))
                for column, value in zip(columns, (doc_id, key, *place, digest)):
                    column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def repeated_passages(docs: DataFrame, run_words: int = 20, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row for each passage to remove: ``doc_id``, ``text_key``, ``start``, ``stop`` (characters,
    stop exclusive), ``units`` (sentences), ``words`` and ``first_doc_ids``, the documents that keep them.

    Texts without repeated passages, null and empty ones among them, give no row.
    Rows that repeat both id and text are one document and give their rows once.
    Null ids rank first; rows that share an id but not the text rank by place, then text.
    """
    keyed = texts(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    found = stored(keyed.mapInArrow(_unit_rows, UNIT_ROW), "units")
    here = F.struct("doc_id", "start", "text_key")
    groups = stored(found.groupBy("digest").agg(F.min(here).alias("first"), F.count("*").alias("n")).where("n > 1"),
                    "repeated-units")
    # One shuffle by document serves all steps below.
    later = (join_weighted(found, groups, "digest", "n", "inner").where(here > F.col("first"))
             .select("doc_id", "text_key", "unit", "last", "start", "stop", "before", "after", "is_line",
                     F.col("first.doc_id").alias("first_doc_id"))
             .repartition("doc_id", "text_key").dropDuplicates(["doc_id", "text_key", "unit", "last"]))

    # Neighbouring sentences share the difference between their number and their rank among
    # the document's repeated ones; a line of one sentence counts as a sentence too.
    single = F.col("unit") == F.col("last")
    document = Window.partitionBy("doc_id", "text_key", single)
    numbered = later.withColumn("run", F.col("unit") - F.row_number().over(document.orderBy("unit")))
    run = Window.partitionBy("doc_id", "text_key", single, "run")
    going = numbered.withColumn("run_words", F.sum(F.col("after") - F.col("before")).over(run)).where(
        F.col("is_line") | (F.col("run_words") >= run_words))

    # Units that overlap or follow each other become one passage.
    in_order = Window.partitionBy("doc_id", "text_key").orderBy("unit", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = (F.coalesce(reached, F.lit(-2)) + 1 < F.col("unit")).cast("int")
    return (going.withColumn("starts", starts).withColumn("passage", F.sum("starts").over(in_order))
            .groupBy("doc_id", "text_key", "passage")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"),
                 (F.max("last") - F.min("unit") + 1).cast("long").alias("units"),
                 (F.max("after") - F.min("before")).cast("long").alias("words"),
                 F.array_sort(F.collect_set("first_doc_id")).alias("first_doc_ids"))
            .drop("passage"))


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` with the passages of ``repeated_passages`` cut out."""
    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        def one(value: str, cuts) -> str:
            kept, at = [], 0
            for span in cuts if cuts is not None else ():
                kept.append(value[at:span["start"]])
                at = span["stop"]
            return "".join(kept) + value[at:]
        return pd.Series([one(t, s) for t, s in zip(text, spans)], dtype=object)

    keyed = texts(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    spans = passages.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("s"))
    same = keyed.doc_id.eqNullSafe(spans.doc_id) & (keyed.text_key == spans.text_key)
    return keyed.join(spans, same, "left").select(keyed.doc_id, cut("text", "s").alias("text"))
