"""Event-time and processing-time group windows.

Time windows are ``[start, end)`` and aligned to the epoch; empty windows give
no row.  Tumbling and sliding windows are plain hash aggregations on Spark's
``window`` struct, so partial aggregation before the shuffle absorbs hot keys.

Session windows need each key's rows in time order.  Rows are first reduced to
one row per (key, time value) -- a key can hold at most one row per distinct
time, however many readings it sends -- and only that reduced table is
sessionised with ``session_window``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import BUCKET, MAX_BROADCAST_BUCKETS, Ranges, sequence_ranges
from tidemark.session import stored


def seconds_to_time(col: str | Column) -> Column:
    """Epoch seconds (bigint) to a UTC timestamp."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def millis_to_second_time(col: str | Column) -> Column:
    """Epoch milliseconds to a timestamp cut to whole seconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.floor(c / 1000).cast("long"))


def window_aggregate(df: DataFrame, keys: list[str], time: Column, size: str,
                     aggs: dict[str, Column], slide: str | None = None) -> DataFrame:
    """Aggregate per key and tumbling (or sliding, if ``slide``) window.

    Returns ``keys``, ``window_start``, ``window_end`` and one column per entry
    of ``aggs`` (output name to aggregate expression).
    """
    w = F.window(time, size, slide) if slide else F.window(time, size)
    return (df.groupBy(*keys, w.alias("w"))
            .agg(*[expr.alias(name) for name, expr in aggs.items()])
            .select(*keys, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), *aggs.keys()))


def session_starts(df: DataFrame, keys: list[str], start: str, end: str,
                   name: str = "session_start", last: str | None = None) -> DataFrame:
    """Tag each row with the start of its session and, if ``last`` names a column, its end; skew-safe.

    Every row covers ``[start, end)`` (numeric columns).  Covers of one key that
    overlap or touch merge: along ``start``, a row opens a new session when its
    start lies after the largest end seen so far.  Rows are shuffled once.  The
    sequence of a key with very many rows is cut into ranges (see
    :mod:`tidemark.operators.scan`), which find their own sessions first.
    """
    ranges = sequence_ranges(df, keys, start)
    group = [*keys, BUCKET] if ranges.buckets else keys
    along = Window.partitionBy(*group).orderBy(start, end)
    before = F.max(end).over(along.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.when(F.col("_before").isNull() | (F.col(start) > F.col("_before")), F.col(start))
    rows = (ranges.bucketed(df, start) if ranges.buckets else df).withColumn("_before", before).withColumn(
        name, F.max(opened).over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_before")
    if last:
        rows = rows.withColumn(last, F.max(end).over(Window.partitionBy(*group, name)))
    return _across_ranges(stored(rows, "sessions"), keys, ranges, end, name, last) if ranges.buckets else rows


def _across_ranges(rows: DataFrame, keys: list[str], ranges: Ranges, end: str, name: str,
                   last: str | None) -> DataFrame:
    """Join the sessions that were found within ``ranges`` where they reach into later ranges.

    All that it takes is a table with one row per range: how far earlier ranges reach
    into it, the session that they leave open, and where the range's part of it ends.
    """
    def matched(left: DataFrame, small: DataFrame, on: list[str]) -> DataFrame:
        small = small.select(*[F.col(c).alias(f"_m_{c}") if c in on else F.col(c) for c in small.columns])
        cond = F.lit(True)
        for c in on:
            cond = cond & left[c].eqNullSafe(small[f"_m_{c}"])
        small = F.broadcast(small) if ranges.buckets <= MAX_BROADCAST_BUCKETS else small
        return left.join(small, cond, "left").drop(*[f"_m_{c}" for c in on])

    group = [*keys, BUCKET]
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    cut = rows.where(F.col(BUCKET) > 0)
    reach = cut.groupBy(*group).agg(F.max(end).alias("_range_end")).withColumn("_range_reach", F.max("_range_end").over(earlier))
    continued = F.coalesce(F.col(name) <= F.col("_range_reach"), F.lit(False))
    parts = matched(cut, reach, group).groupBy(*group, "_range_reach", "_range_end").agg(
        F.max(F.when(continued, F.col(end))).alias("_range_part"), F.max(F.when(~continued, F.col(name))).alias("_range_opened"))
    edges = stored(parts.withColumn("_range_open", F.max("_range_opened").over(earlier)), "session-ranges")
    found = matched(rows, edges.select(*group, "_range_reach", "_range_open"), group).withColumn(
        name, F.when(continued, F.col("_range_open")).otherwise(F.col(name))).drop("_range_reach", "_range_open", BUCKET)
    if not last:
        return found
    # A range may end the session left open before it, and leaves its own last one open.
    ends = edges.select(*keys, F.inline(F.array(
        F.struct(F.col("_range_open").alias(name), F.col("_range_part").alias("_range_far")),
        F.struct(F.coalesce("_range_opened", "_range_open").alias(name), F.col("_range_end").alias("_range_far")))))
    ends = ends.groupBy(*keys, name).agg(F.max("_range_far").alias("_range_far"))
    return matched(found, ends, [*keys, name]).withColumn(last, F.greatest(last, "_range_far")).drop("_range_far")


def gap_sessions(df: DataFrame, keys: list[str], time_col: str, gap: int,
                 sums: dict[str, str] | None = None) -> DataFrame:
    """Sessions per key ended by more than ``gap`` (time units) without a row.

    Rows exactly ``gap`` apart stay together; bounds are ``[first, last + gap)``
    in the units of ``time_col``.  Rows are reduced to one per (key, time)
    first.  Returns ``keys``, ``session_first``, ``session_last``, ``n`` and
    one sum per entry of ``sums`` (output name to input column).
    """
    sums = sums or {}
    per_time = df.groupBy(*keys, time_col).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(src).alias(f"_s_{out}") for out, src in sums.items()])
    per_time = per_time.withColumn("_end", F.col(time_col) + F.lit(gap))
    tagged = session_starts(per_time, keys, time_col, "_end", "_sess")
    return (tagged.groupBy(*keys, "_sess")
            .agg(F.max(time_col).alias("session_last"), F.sum("_n").alias("n"),
                 *[F.sum(f"_s_{out}").alias(out) for out in sums])
            .withColumnRenamed("_sess", "session_first"))
