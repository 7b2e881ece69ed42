"""Skew-safe running aggregates over an ordered sequence.

A window ``partitionBy(key).orderBy(order)`` sends every row of one key to one
task, so a key holding a third of all rows would stall the job.  The operators
here cut the sequence of each such hot key into ordered buckets (ranges of the
order column) and compute a running aggregate in three steps:

1. aggregate every (hot key, bucket) once (partial aggregation before the shuffle);
2. take the exclusive prefix of those partials over the key's earlier buckets,
   a table with one row per (hot key, bucket) that is tiny next to the input;
3. finish inside each (key, bucket) with an ordinary running window and
   combine it with the carried prefix.

The largest task then holds one bucket of one key, whatever the skew.  Only
associative aggregates (sum, count, max, min, and max/min of structs, which
give max_by/min_by with explicit tie-breaks) qualify.

Buckets follow the quantiles of the order column, so a few stray values far
from the rest do not push all rows into one bucket.  Several scans along the
same order share one :class:`Ranges`, found once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import rows_per_bucket, stored

BUCKET = "_bucket"

# Equal shares of a sequence between two quantiles; each is cut further by width.
SEGMENTS = 16

# Largest table of carried prefixes (one row per bucket) that is broadcast.
MAX_BROADCAST_BUCKETS = 100_000


@dataclass(frozen=True)
class Running:
    """One running aggregate: output ``name`` of ``kind`` over ``expr``."""

    name: str
    expr: Column
    kind: str  # "sum", "count", "max" or "min"

    def partial(self, over=None) -> Column:
        fn = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[self.kind]
        col = fn(self.expr)
        return col.over(over) if over is not None else col

    def merge(self, col: Column, over) -> Column:
        fn = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}[self.kind]
        return fn(col).over(over)

    def combine(self, carried: Column, current: Column) -> Column:
        if self.kind == "sum":
            return (F.when(carried.isNull(), current)
                    .when(current.isNull(), carried)
                    .otherwise(carried + current))
        if self.kind == "count":
            return F.coalesce(carried, F.lit(0)) + current
        if self.kind == "max":
            return F.greatest(carried, current)
        return F.least(carried, current)


def _with_bucket(df: DataFrame, order: Column, cuts: Column, pieces: Column) -> DataFrame:
    """``df`` with ``BUCKET``, non-decreasing in ``order`` from 1: its segment, then ``pieces`` equal widths.

    It is 0 where ``pieces`` is null.  The segment is found by halving, in a column of its own:
    with the widths in every branch, the expression is too long for the JVM to compile.
    """
    def search(first: int, stop: int) -> Column:
        if stop - first == 1:
            return F.lit(first)
        middle = (first + stop) // 2
        return F.when(order < F.get(cuts, F.lit(middle)), search(first, middle)).otherwise(search(middle, stop))

    segment = F.col("_segment")
    low, high = F.get(cuts, segment), F.get(cuts, segment + 1)
    share = (order - low).cast("double") / (high - low + 1).cast("double")
    piece = F.greatest(F.lit(0), F.least(pieces - 1, F.floor(share * pieces)))
    bucket = F.when(order.isNotNull(), segment * pieces + piece).otherwise(0).cast("long") + 1
    return (df.withColumn("_segment", F.when(pieces.isNotNull() & order.isNotNull(), search(0, SEGMENTS)))
            .withColumn(BUCKET, F.when(pieces.isNotNull(), bucket).otherwise(0).cast("long")).drop("_segment"))


@dataclass(frozen=True)
class Ranges:
    """Where the sequences of ``keys`` are cut along one order.

    ``buckets`` bounds the number of buckets and is 0 if nothing is cut.  With
    keys, ``hot`` has one row per key that is cut; without, ``cuts`` and
    ``pieces`` hold for the whole sequence.
    """

    keys: list[str]
    buckets: int
    hot_keys: int = 0
    hot: DataFrame | None = None
    cuts: tuple[int, ...] = ()
    pieces: int = 1

    def bucketed(self, df: DataFrame, on: str) -> DataFrame:
        """``df`` with ``BUCKET``: 0 for keys that are not cut, else ranges of ``on`` from 1."""
        if not self.buckets:
            return df.withColumn(BUCKET, F.lit(0).cast("long"))
        if self.hot is None:
            cuts = F.array(*[F.lit(c).cast("long") for c in self.cuts])
            return _with_bucket(df, F.col(on), cuts, F.lit(self.pieces))
        hot = F.broadcast(self.hot) if self.hot_keys <= MAX_BROADCAST_BUCKETS else self.hot
        cond = F.lit(True)
        for k in self.keys:
            cond = cond & df[k].eqNullSafe(hot[f"_h_{k}"])
        joined = df.join(hot, cond, "left").select(*[df[c] for c in df.columns], "_cuts", "_pieces")
        return _with_bucket(joined, F.col(on), F.col("_cuts"), F.col("_pieces")).drop("_cuts", "_pieces")


def sequence_ranges(df: DataFrame, keys: list[str], on: str, target_rows: int | None = None) -> Ranges:
    """Find the keys with more than ``target_rows`` rows and where to cut them along ``on``.

    One grouped count (combined before the shuffle) finds the hot keys: at most
    rows / ``target_rows`` of them.  Only if there are any, a second pass takes
    the quantiles of their order values; that small table is stored, so later
    scans never search for hot keys again.  A sequence without keys is always cut.
    """
    spark = df.sparkSession
    target = max(1, target_rows or rows_per_bucket(spark))
    quantiles = F.percentile_approx(on, [i / SEGMENTS for i in range(SEGMENTS + 1)], 10_000)
    if not keys:
        n, cuts = df.agg(F.count(on), quantiles).first()
        if not n:
            return Ranges(keys, 0)
        pieces = math.ceil(max(n / target, spark.sparkContext.defaultParallelism) / SEGMENTS)
        return Ranges(keys, SEGMENTS * pieces, cuts=tuple(cuts), pieces=pieces)
    hot = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target)
           .select(*[F.col(k).alias(f"_h_{k}") for k in keys],
                   F.ceil(F.col("_n") / F.lit(target * SEGMENTS)).cast("int").alias("_pieces")))
    hot_keys = hot.count()
    if not hot_keys:
        return Ranges(keys, 0)
    cond = F.lit(True)
    for k in keys:
        cond = cond & df[k].eqNullSafe(hot[f"_h_{k}"])
    names = [f"_h_{k}" for k in keys]
    small = F.broadcast(hot) if hot_keys <= MAX_BROADCAST_BUCKETS else hot
    hot = stored(df.select(*keys, on).join(small, cond).groupBy(*names, "_pieces").agg(quantiles.alias("_cuts")),
                 "hot-keys")
    return Ranges(keys, SEGMENTS * hot.agg(F.sum("_pieces")).first()[0], hot_keys, hot)


def keyed_buckets(df: DataFrame, keys: list[str], order_col: str,
                  target_rows: int | None = None) -> tuple[DataFrame, int]:
    """``df`` with ``BUCKET`` (see :class:`Ranges`), and how many keys are cut."""
    ranges = sequence_ranges(df, keys, order_col, target_rows)
    return ranges.bucketed(df, order_col), ranges.hot_keys


def settled(df: DataFrame, ranges: Ranges) -> DataFrame:
    """``df`` for the next scan along the same keys: stored if keys are cut, so it is computed once."""
    return stored(df, "scan") if ranges.hot_keys else df


def keyed_running(df: DataFrame, keys: list[str], order: list[str],
                  aggs: list[Running], frame: str = "range",
                  bucket_on: str | None = None, ranges: Ranges | None = None) -> DataFrame:
    """Add running aggregates per key along ``order``.

    ``frame="range"`` gives every row the aggregate over all rows of its key
    whose order values are less than or equal to its own (peers included);
    ``frame="rows"`` counts rows one by one, ties in arbitrary order;
    ``frame="before"`` covers only the rows strictly before it, one by one.
    ``bucket_on`` is the order column used to cut buckets (default: the first).
    ``ranges`` are those of an earlier scan of the same keys along that column;
    they also hold for any part of its rows.
    """
    bucket_on = bucket_on or order[0]
    ranges = ranges or sequence_ranges(df, keys, bucket_on)
    w_kind = (Window.unboundedPreceding,
              -1 if frame == "before" else Window.currentRow)
    if not ranges.buckets:
        w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
        w = w.rangeBetween(*w_kind) if frame == "range" else w.rowsBetween(*w_kind)
        return df.select("*", *[a.partial(w).alias(a.name) for a in aggs])

    data = ranges.bucketed(df, bucket_on)
    parts = data.where(F.col(BUCKET) > 0).groupBy(*keys, BUCKET).agg(
        *[a.partial().alias(f"_p_{a.name}") for a in aggs])
    before = Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    carry = parts.select(
        *[F.col(k).alias(f"_c_{k}") for k in keys], F.col(BUCKET).alias("_c_bucket"),
        *[a.merge(F.col(f"_p_{a.name}"), before).alias(f"_c_{a.name}") for a in aggs])
    if ranges.buckets <= MAX_BROADCAST_BUCKETS:
        carry = F.broadcast(carry)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    w = w.rangeBetween(*w_kind) if frame == "range" else w.rowsBetween(*w_kind)
    # The carried values join after the window, so they are neither shuffled nor sorted with the rows.
    rows = data.select("*", *[a.partial(w).alias(f"_w_{a.name}") for a in aggs])
    cond = rows[BUCKET] == carry["_c_bucket"]
    for k in keys:
        cond = cond & rows[k].eqNullSafe(carry[f"_c_{k}"])
    return rows.join(carry, cond, "left").select(
        *[rows[c] for c in df.columns],
        *[a.combine(F.col(f"_c_{a.name}"), F.col(f"_w_{a.name}")).alias(a.name) for a in aggs])


def positions(df: DataFrame, keys: list[str], order: list[str], name: str = "rn",
              bucket_on: str | None = None, ranges: Ranges | None = None) -> DataFrame:
    """Number each key's rows 1, 2, ... along ``order`` (ties in arbitrary order), skew-safe."""
    return keyed_running(df, keys, order, [Running(name, F.lit(1), "count")],
                         frame="rows", bucket_on=bucket_on, ranges=ranges)
