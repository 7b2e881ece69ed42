"""Per-key rolling aggregates along the arrival order.

A rolling aggregate emits one updated row per input row.  All of them run on
the bucketed scan of :mod:`tidemark.operators.scan`, so a key that sends a
third of all rows is still split over many tasks.

Exact copies share their arrival position (``seq``).  Aggregates "so far" use
a range frame on ``seq``, so every copy sees all copies; changelogs and alerts,
which react to each delivered row, use a row frame in which copies follow each
other in arbitrary order (the output multiset does not depend on it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import BUCKET, MAX_BROADCAST_BUCKETS, Ranges, Running, keyed_running, sequence_ranges


def rolling_sum(df: DataFrame, key: str, order: str, value: str, time: str) -> DataFrame:
    """``key``, ``order``, ``first_ts`` (time of the key's first row) and running ``vc_sum``."""
    out = keyed_running(df, [key], [order], [
        Running("_first", F.struct(F.col(order).alias("o"), F.col(time).alias("t")), "min"),
        Running("vc_sum", F.col(value).cast("long"), "sum"),
    ], frame="range")
    return out.select(key, order, F.col("_first.t").alias("first_ts"), "vc_sum")


def rolling_max(df: DataFrame, key: str, order: str, value: str, time: str) -> DataFrame:
    """``key``, ``order``, ``first_ts`` and the running maximum ``vc_max``."""
    out = keyed_running(df, [key], [order], [
        Running("_first", F.struct(F.col(order).alias("o"), F.col(time).alias("t")), "min"),
        Running("vc_max", F.col(value), "max"),
    ], frame="range")
    return out.select(key, order, F.col("_first.t").alias("first_ts"), "vc_max")


def rolling_max_by(df: DataFrame, key: str, order: str, value: str, time: str) -> DataFrame:
    """The earliest row holding the running maximum: ``max_seq``, ``max_ts``, ``max_vc``.

    The maximum is taken over ``(value, -order)``, so ties go to the smaller
    arrival position; rows with a null value never hold it.
    """
    best = F.when(F.col(value).isNotNull(), F.struct(
        F.col(value).alias("v"), (-F.col(order)).alias("neg_o"), F.col(time).alias("t")))
    out = keyed_running(df, [key], [order], [Running("_best", best, "max")], frame="range")
    return out.select(key, order, (-F.col("_best.neg_o")).alias("max_seq"),
                      F.col("_best.t").alias("max_ts"), F.col("_best.v").alias("max_vc"))


def rolling_reduce(df: DataFrame, key: str, order: str, value: str, time: str) -> DataFrame:
    """Left fold keeping the latest time and the largest value so far."""
    out = keyed_running(df, [key], [order], [Running("vc_max", F.col(value), "max")],
                        frame="range")
    return out.select(key, order, time, "vc_max")


def rolling_avg(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Running mean of the non-null values as a double (null while none seen)."""
    out = keyed_running(df, [key], [order], [
        Running("_s", F.col(value).cast("long"), "sum"),
        Running("_c", F.col(value), "count"),
    ], frame="range")
    avg = F.when(F.col("_c") > 0, F.col("_s").cast("double") / F.col("_c"))
    return out.select(key, order, avg.alias("vc_avg"))


def sum_changelog(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Running sum as retract/add pairs: ``key``, ``order``, ``is_add``, ``vc_sum``.

    The key's first row adds its sum; each later row that changes the sum
    retracts the old value and adds the new one; rows that leave it unchanged
    emit nothing.
    """
    v = F.coalesce(F.col(value).cast("long"), F.lit(0))
    out = keyed_running(df.withColumn("_v", v), [key], [order], [
        Running("_s", F.col("_v"), "sum"), Running("_n", F.lit(1), "count")], frame="rows")
    change = F.when(F.col("_n") == 1, F.array(F.struct(F.lit(True).alias("a"), F.col("_s").alias("s"))))
    change = change.when(F.col("_v") != 0, F.array(
        F.struct(F.lit(False).alias("a"), (F.col("_s") - F.col("_v")).alias("s")),
        F.struct(F.lit(True).alias("a"), F.col("_s").alias("s"))))
    return (out.select(key, order, F.explode(change).alias("_c"))
            .select(key, order, F.col("_c.a").alias("is_add"), F.col("_c.s").alias("vc_sum")))


def jump_alerts(df: DataFrame, key: str, order: str, value: str, time: str,
                threshold: int) -> DataFrame:
    """Rows whose value differs from the key's previous non-null value by more than ``threshold``.

    The first value of a key is compared with 0.  Rows with a null value are
    skipped.  Output: ``key``, ``order``, ``time``, ``value``, ``prev_vc``.
    """
    rows = df.where(F.col(value).isNotNull())
    prev = F.struct(F.col(order).alias("o"), F.col(value).alias("v"))
    out = keyed_running(rows, [key], [order], [Running("_prev", prev, "max")], frame="before")
    prev_vc = F.coalesce(F.col("_prev.v"), F.lit(0)).cast("int")
    return (out.select(key, order, time, value, prev_vc.alias("prev_vc"))
            .where(F.abs(F.col(value) - F.col("prev_vc")) > threshold))


def dedup_first(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """The earliest row (by ``order``) of every distinct ``keys`` combination; nulls form a group."""
    first = F.min(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols])).alias("_f")
    return df.groupBy(*keys).agg(first).select(
        *keys, *[F.col(f"_f.{c}").alias(c) for c in cols], F.col("_f._o").alias(order))


def _largest_so_far(rows: DataFrame, group: list[str], orders: list[str], n: int, last: int) -> DataFrame:
    """``rows`` with ``_top``: the ``n`` largest ``_v`` of the group from its first row to ``last``, largest first.

    The largest value is a running maximum.  Each row then hands on the smaller of
    its value and the maximum before it, and the running maximum of what is handed
    on is the next largest value.  All of it takes one sort.
    """
    w = Window.partitionBy(*group).orderBy(*orders)
    so_far, earlier = w.rangeBetween(Window.unboundedPreceding, last), w.rowsBetween(Window.unboundedPreceding, -1)
    slots = [f"_t{i}" for i in range(n)]
    for slot in slots:
        rows = rows.select("*", F.max("_v").over(so_far).alias(slot), F.max("_v").over(earlier).alias("_before"))
        handed_on = F.when(F.col("_v").isNotNull() & F.col("_before").isNotNull(), F.least("_v", "_before"))
        rows = rows.withColumn("_v", handed_on).drop("_before")
    return rows.withColumn("_top", F.filter(F.array(*slots), lambda x: x.isNotNull())).drop("_v", *slots)


def rolling_top_n(df: DataFrame, key: str, order: str, value: str, n: int,
                  name: str = "top", then: list[str] | None = None, keep: list[str] | None = None,
                  ranges: Ranges | None = None) -> DataFrame:
    """After each row, the key's ``n`` largest non-null values so far, largest first.

    Rows of equal ``order`` see each other, unless the columns ``then`` order them.
    The columns ``keep`` are passed through.  ``ranges`` are those of an earlier scan along ``order``.

    A range of a long key is completed with the largest values of the ranges before it.
    """
    ranges = ranges or sequence_ranges(df, [key], order)
    orders, keep = [order, *(then or [])], keep or []
    rows = df.select(key, *dict.fromkeys([*orders, *keep]), F.col(value).alias("_v"))
    if not ranges.buckets:
        rows = _largest_so_far(rows, [key], orders, n, Window.currentRow)
        return rows.select(key, order, *keep, F.col("_top").alias(name))
    data = ranges.bucketed(rows, order)
    place = F.row_number().over(Window.partitionBy(key, BUCKET).orderBy(F.desc_nulls_last("_v")))
    best = (data.where(F.col(BUCKET) > 0).select(key, BUCKET, "_v", place.alias("_place"))
            .where(F.col("_place") <= n).drop("_place"))
    carry = _largest_so_far(best, [key], [BUCKET], n, -1).groupBy(
        F.col(key).alias("_c_key"), F.col(BUCKET).alias("_c_bucket")).agg(F.first("_top").alias("_carried"))
    if ranges.buckets <= MAX_BROADCAST_BUCKETS:
        carry = F.broadcast(carry)
    rows = _largest_so_far(data, [key, BUCKET], orders, n, Window.currentRow)
    both = F.slice(F.sort_array(F.concat("_top", "_carried"), asc=False), 1, n)
    return rows.join(carry, F.col(key).eqNullSafe(F.col("_c_key")) & (F.col(BUCKET) == F.col("_c_bucket")), "left") \
        .select(key, order, *keep, F.coalesce(both, F.col("_top")).alias(name))
