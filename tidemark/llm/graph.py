"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def _neighbours(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(pairs: DataFrame, keep: F.Column) -> DataFrame:
    """Link every neighbour ``b`` of ``a`` that ``keep`` selects, and for the small star ``a``, to a's least neighbour."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return pairs.where(keep).join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """Rows ``node``, ``root`` (least node of its component) for every node of ``links`` (longs ``a``, ``b``).

    Large stars tie each node's larger neighbours to its least neighbour, small
    stars tie its smaller ones; both shrink every component towards one star
    around its least node.  Each pass is written to the shared folder.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        large = _star(_neighbours(links), F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        starred = _star(large, F.lit(True))  # here b < a
        small = starred.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            starred.select("a", F.col("m").alias("b")))
        links = stored(small.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
