"""Bounded OVER frames and count windows without a per-key sort in one task.

A bounded frame is a sum over a few neighbouring rows.

* Row frames look back from each row
  (:func:`tidemark.operators.neighbors.with_neighbours`).
* Count windows number each key's rows first, then send every row to the rows whose
  window contains it ("targets"): a hash aggregation on ``(key, target)`` with partial
  sums before the shuffle and groups as small as the window, whatever the key skew.
* Range frames over an integer time reduce rows to one per ``(key, time)``
  first, then target times.
* Unbounded frames use the bucketed prefix scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.neighbors import NEXT, SELF, number_rows, with_neighbours
from tidemark.operators.scan import Running, keyed_running


def _spread(df: DataFrame, keys: list[str], pos: str, offsets: list[int]) -> DataFrame:
    """Each row once per target ``pos + offset``; ``_target`` and ``_self`` (offset 0) added."""
    return df.select("*", F.explode(F.array(*[F.lit(o) for o in offsets])).alias("_off")) \
        .select("*", (F.col(pos) + F.col("_off")).alias("_target"),
                (F.col("_off") == 0).alias("_is_self"))


def rows_frame_sum(df: DataFrame, keys: list[str], order: list[str], value: str,
                   preceding: int, carry: list[str]) -> DataFrame:
    """Sum of ``value`` over each row and the ``preceding`` rows before it along ``order``.

    Returns ``keys``, the ``carry`` columns of the row itself and ``vc_sum``
    (null when every value in the frame is null).
    """
    rows = df.withColumn("_v", F.col(value).cast("long"))
    near = with_neighbours(rows, keys, order, preceding, ["_v", *carry], back=True)
    frame = F.filter(F.concat(F.array(f"{SELF}._v"), F.transform(NEXT, lambda r: r["_v"])), lambda v: v.isNotNull())
    total = F.aggregate(frame, F.lit(0).cast("long"), lambda a, v: a + v)
    return near.select(*keys, *[F.col(f"{SELF}.{c}").alias(c) for c in carry],
                       F.when(F.size(frame) > 0, total).alias("vc_sum"))


def range_frame_sum(df: DataFrame, keys: list[str], time: str, value: str, width: int,
                    carry: list[str]) -> DataFrame:
    """Sum of ``value`` over rows of the key with integer time in ``[t - width, t]``.

    Rows with equal time share the value.  Returns ``keys``, ``carry`` and
    ``vc_sum``.
    """
    per_time = df.groupBy(*keys, time).agg(F.sum(F.col(value).cast("long")).alias("_s"))
    spread = per_time.select(*keys, "_s", F.explode(F.sequence(
        F.col(time), F.col(time) + F.lit(width))).alias("_target"))
    sums = spread.groupBy(*keys, "_target").agg(F.sum("_s").alias("vc_sum"))
    return df.select(*keys, time, *[c for c in carry if c not in keys and c != time]).join(
        sums.withColumnRenamed("_target", time), [*keys, time], "inner") \
        .select(*keys, *[c for c in carry if c not in keys], "vc_sum")


def cumulative_by_time(df: DataFrame, keys: list[str], time: str, aggs: list[Running]) -> DataFrame:
    """Running aggregates over all rows of the key with time at or before each row's time."""
    return keyed_running(df, keys, [time], aggs, frame="range")


def count_tumbling(df: DataFrame, keys: list[str], order: str, size: int,
                   collect: str) -> DataFrame:
    """Rows of each key cut in consecutive groups of ``size``; incomplete groups are dropped.

    Returns ``keys``, ``group_no`` (1-based) and ``seqs``: ``collect`` of the
    group's rows in row order.
    """
    numbered = number_rows(df, keys, [order], "_rn")
    g = (F.floor((F.col("_rn") - 1) / F.lit(size)) + 1).cast("long")
    grouped = numbered.groupBy(*keys, g.alias("group_no")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.struct("_rn", collect))).alias("_m"))
    return grouped.where(F.col("_n") == size).select(
        *keys, "group_no", F.transform("_m", lambda e: e[collect]).alias("seqs"))


def count_sliding(df: DataFrame, keys: list[str], order: str, value: str, size: int,
                  slide: int, full_only: bool) -> DataFrame:
    """Sums over the last ``size`` rows, fired on every ``slide``-th row of each key.

    With ``full_only`` only windows holding ``size`` rows fire.  Returns
    ``keys``, ``order`` (of the firing row), ``n`` (rows in the window) and
    ``vc_sum`` (null when all values are null).
    """
    numbered = number_rows(df, keys, [order], "_rn")
    spread = _spread(numbered.select(*keys, "_rn", order, value), keys, "_rn", list(range(size)))
    fires = (F.col("_target") % F.lit(slide)) == 0
    if full_only:
        fires = fires & (F.col("_target") >= size)
    agg = spread.where(fires).groupBy(*keys, "_target").agg(
        F.sum(F.col(value).cast("long")).alias("vc_sum"),
        F.max(F.when(F.col("_is_self"), F.col(order))).alias(order))
    n = F.least(F.col("_target"), F.lit(size)).cast("int")
    return agg.where(F.col(order).isNotNull()).select(*keys, order, n.alias("n"), "vc_sum")
