"""Neighbouring rows of one key without a per-key sort in one task.

Sequence operators often need "the next row", "the next three rows" or "every
row less than d seconds later".  A ``lead`` over ``Window.partitionBy(key)``
would send all rows of a hot key to one task.  Instead:

* :func:`number_rows` numbers each key's rows 1, 2, ... along an order with the
  bucketed scan of :mod:`tidemark.operators.scan`;
* :func:`with_neighbours` looks ahead or back inside the ranges of that scan and takes
  what lies beyond a range from a small table of each range's first rows, so every row
  is shuffled once;
* :func:`band_pairs` joins rows to later rows of the same key less than
  ``span`` apart through time buckets of width ``span``, so a task holds one
  key's rows of two buckets at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import BUCKET, MAX_BROADCAST_BUCKETS, Ranges, positions, sequence_ranges

SELF = "_self"
NEXT = "_next"


def number_rows(df: DataFrame, keys: list[str], order: list[str], name: str = "rn",
                bucket_on: str | None = None, ranges: Ranges | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... per key along ``order`` (exact ties in arbitrary order)."""
    return positions(df, keys, order, name=name, bucket_on=bucket_on, ranges=ranges)


def with_neighbours(df: DataFrame, keys: list[str], order: list[str], depth: int, cols: list[str],
                    ranges: Ranges | None = None, back: bool = False) -> DataFrame:
    """One row per input row: ``keys``, ``_self`` and ``_next``.

    ``_self`` is a struct of ``cols`` of the row itself and ``_next`` the array of
    the same structs for the ``depth`` rows right after it along ``order`` (before it with
    ``back``), nearest first and shorter near the end of the key.  Exact ties are taken in
    arbitrary order.  ``ranges`` are those of an earlier scan along the first column of ``order``.
    """
    ranges = ranges or sequence_ranges(df, keys, order[0])
    row = F.struct(*[F.col(c) for c in cols])
    way = F.desc if back else F.asc
    data = df.select(*dict.fromkeys([*keys, *order, *cols]))
    group = keys
    if ranges.buckets:
        data, group = ranges.bucketed(data, order[0]), [*keys, BUCKET]
    w = Window.partitionBy(*group).orderBy(*[way(c) for c in order])
    near = F.filter(F.array(*[F.lead(row, k).over(w) for k in range(1, depth + 1)]), lambda r: r.isNotNull())
    rows = data.select(*group, row.alias(SELF), near.alias(NEXT))
    if not ranges.buckets:
        return rows
    # The last rows of a range go on with the first ones of the ranges after it, each of which holds a row.
    heads = (data.where(F.col(BUCKET) > 0).select(*group, row.alias("_r"), F.row_number().over(w).alias("_n"))
             .where(F.col("_n") <= depth).groupBy(*group)
             .agg(F.array_sort(F.collect_list(F.struct("_n", "_r"))).alias("_heads")))
    after = Window.partitionBy(*keys).orderBy(way(BUCKET)).rowsBetween(1, depth)
    carry = heads.select(*[F.col(c).alias(f"_c{c}") for c in group], F.slice(F.flatten(F.collect_list(
        F.transform("_heads", lambda h: h["_r"])).over(after)), 1, depth).alias("_carried"))
    if ranges.buckets <= MAX_BROADCAST_BUCKETS:
        carry = F.broadcast(carry)
    cond = F.lit(True)
    for c in group:
        cond = cond & rows[c].eqNullSafe(carry[f"_c{c}"])
    short = (F.size(NEXT) < depth) & F.col("_carried").isNotNull()
    return rows.join(carry, cond, "left").select(
        *[rows[k] for k in keys], SELF,
        F.when(short, F.slice(F.concat(NEXT, "_carried"), 1, depth)).otherwise(F.col(NEXT)).alias(NEXT))


def time_bucket(t: Column, span: int) -> Column:
    """Bucket number of an integer time for band joins of width ``span``."""
    return F.floor(t / F.lit(span)).cast("long")


def band_pairs(left: DataFrame, right: DataFrame, keys: list[str], t_left: str,
               t_right: str, span: int, cond=None) -> DataFrame:
    """Pairs of a left row and a right row of the same key with ``0 <= t_right - t_left < span``.

    Column names of the two sides must differ apart from ``keys``.  ``cond``
    is an optional function of the two DataFrames giving an extra join
    condition.  Each right row is offered to the left buckets it can reach (its
    own and the one before), so every pair is found exactly once.
    """
    lb = left.withColumn("_band", time_bucket(F.col(t_left), span))
    rb = right.withColumn("_band", F.explode(F.array(
        time_bucket(F.col(t_right), span), time_bucket(F.col(t_right), span) - 1)))
    on = lb["_band"] == rb["_band"]
    for k in keys:
        on = on & (lb[k] == rb[k])
    dt = rb[t_right] - lb[t_left]
    on = on & (dt >= 0) & (dt < span)
    if cond is not None:
        on = on & cond(lb, rb)
    joined = lb.join(rb, on, "inner")
    return joined.select(*[lb[k] for k in keys],
                         *[lb[c] for c in left.columns if c not in keys],
                         *[rb[c] for c in right.columns if c not in keys])
