"""Helpers shared by the corpus operators.

``packed`` keeps a caller's columns out of the way: the whole row travels as one
struct, so working columns can never clash with the caller's names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_path

# A key is hot when it holds more than one in this many rows, so there are at most this many hot keys.
HOT_SHARE = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps survive a lost executor."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``row`` (everything the caller has), ``doc_id`` and ``text`` (null text is empty)."""
    return docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text`` (null text is empty)."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def join_weighted(rows: DataFrame, table: DataFrame, key: str, weight: str, how: str = "left") -> DataFrame:
    """Join ``rows`` with ``table`` (one row a key) when a key may hold a third of ``rows``.

    ``weight`` says how many of ``rows`` have the key.  Keys above one thousandth
    of all rows are at most ``HOT_SHARE``, so they are broadcast; the others are
    small enough for an ordinary shuffle join.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    is_hot = F.col(weight) * HOT_SHARE > F.lit(total)
    hot = table.where(is_hot)
    with_hot = rows.join(F.broadcast(hot), key, "inner")
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return with_hot.unionByName(rest.join(table.where(~is_hot), key, how))
