"""Joins between event streams: as-of control lookups and first-come reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Running, keyed_running, sequence_ranges, settled

# Largest control table that is broadcast to every task; beyond it the lookup
# runs as a distributed prefix scan over the merged streams.
MAX_BROADCAST_CONTROLS = 200_000


def latest_control(rows: DataFrame, controls: DataFrame, order: str, value: str,
                   name: str = "control", max_broadcast: int = MAX_BROADCAST_CONTROLS) -> DataFrame:
    """Add ``name``: the ``value`` of the control row with the largest ``order`` below each row's.

    Rows before any control row get null.  A control table of checked size is
    turned into half-open intervals ``(order, next order]``, cut into
    order-range buckets and broadcast, so the lookup is a hash join on the
    bucket plus a range check.  A larger control table falls back to a
    distributed prefix scan over both streams merged in order.
    """
    n_controls = controls.count()
    if n_controls == 0:
        return rows.withColumn(name, F.lit(None).cast(controls.schema[value].dataType))
    if n_controls <= max_broadcast:
        return _broadcast_lookup(rows, controls, order, value, name, n_controls)
    return _scan_lookup(rows, controls, order, value, name)


def _broadcast_lookup(rows, controls, order, value, name, n_controls):
    from pyspark.sql import Window

    lo, hi = rows.agg(F.min(order), F.max(order)).first()
    if lo is None:
        return rows.withColumn(name, F.lit(None).cast(controls.schema[value].dataType))
    width = max(1, (hi - lo) // (4 * n_controls) + 1)
    last_bucket = (hi - lo) // width
    # The control table has a checked size, so one ordered pass over it is cheap.
    w = Window.orderBy(order)
    spans = controls.select(F.col(order).alias("_from"), F.col(value).alias("_v"),
                            F.lead(order).over(w).alias("_to"))

    def bucket_of(c):
        return F.floor((c - F.lit(lo)) / F.lit(width)).cast("long")

    first = F.greatest(bucket_of(F.col("_from") + 1), F.lit(0))
    last = F.least(F.coalesce(bucket_of(F.col("_to")), F.lit(last_bucket)), F.lit(last_bucket))
    pieces = spans.where(first <= last).select(
        "_from", "_to", "_v", F.explode(F.sequence(first, last)).alias("_b"))
    keyed = rows.withColumn("_b", bucket_of(F.col(order)))
    on = ((keyed["_b"] == pieces["_b"]) & (keyed[order] > pieces["_from"])
          & (pieces["_to"].isNull() | (keyed[order] <= pieces["_to"])))
    joined = keyed.join(F.broadcast(pieces), on, "left")
    return joined.select(*[keyed[c] for c in rows.columns], pieces["_v"].alias(name))


def _scan_lookup(rows, controls, order, value, name):
    kind = controls.schema[value].dataType.simpleString()
    tagged_rows = rows.select("*", F.lit(0).alias("_tag"), F.lit(None).cast(f"struct<o:bigint,v:{kind}>").alias("_c"))
    ctl = controls.select(F.col(order), F.struct(F.col(order).cast("long").alias("o"),
                                                 F.col(value).alias("v")).alias("_c"))
    for c in rows.columns:
        if c != order:
            ctl = ctl.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    ctl = ctl.withColumn("_tag", F.lit(1)).select(*tagged_rows.columns)
    merged = tagged_rows.unionByName(ctl)
    scanned = keyed_running(merged, [], [order, "_tag"], [Running("_last", F.col("_c"), "max")],
                            frame="range", bucket_on=order)
    return scanned.where(F.col("_tag") == 0).select(*rows.columns, F.col("_last.v").alias(name))


def bag_union(frames: list[DataFrame]) -> DataFrame:
    """Bag union of any number of inputs by column name; duplicates are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_sides(orders: DataFrame, receipts: DataFrame, key: str, order: str) -> DataFrame:
    """Both streams as one: ``key, order, _side`` (0 first stream, 1 second) and one row struct per side."""
    cols_a = orders.schema["_row"].dataType
    cols_b = receipts.schema["_row"].dataType
    a = orders.select(key, order, F.lit(0).alias("_side"), F.col("_row").alias("_ra"),
                      F.lit(None).cast(cols_b).alias("_rb"))
    b = receipts.select(key, order, F.lit(1).alias("_side"), F.lit(None).cast(cols_a).alias("_ra"),
                        F.col("_row").alias("_rb"))
    return a.unionByName(b)


def reconcile_merged(merged: DataFrame, key: str, order: str) -> tuple[DataFrame, DataFrame]:
    """Matches and the rows still waiting at the end, from merged arrivals.

    See :func:`reconcile`.  The waiting rows keep the merged layout, so they
    can be merged again with later arrivals: a stream carries them from one
    micro-batch to the next.
    """
    pos = F.struct(F.col(order).alias("o"), F.col("_side").alias("s"))
    ranges = sequence_ranges(merged, [key], order)
    with_prev = settled(keyed_running(merged, [key], [order, "_side"], [Running("_prev", pos, "max")],
                                      frame="before", bucket_on=order, ranges=ranges), ranges)
    change = (F.col("_prev").isNull() | (F.col("_prev.s") != F.col("_side"))).cast("int")
    runs = keyed_running(with_prev.withColumn("_chg", change), [key], [order, "_side"],
                         [Running("_run", F.col("_chg"), "sum")], frame="rows", bucket_on=order,
                         ranges=ranges)
    item = F.struct(F.col(order).alias("o"), F.col("_ra").alias("ra"), F.col("_rb").alias("rb"))
    per_run = runs.groupBy(key, "_run").agg(
        F.count(F.lit(1)).alias("_len"), F.min(item).alias("_first"), F.max(item).alias("_last"),
        F.first("_side").alias("_side"))
    big = F.when(F.col("_len") >= 2, F.col("_run"))
    prev_last = F.struct(F.col("_run").alias("r"), F.col("_last").alias("x"))
    # A run's first arrival position rises with the run number and cuts the buckets.
    per_run = settled(per_run.withColumn("_o1", F.col("_first.o")), ranges)
    scanned = keyed_running(per_run, [key], ["_run"], [
        Running("_big", big, "max"), Running("_pl", prev_last, "max")], frame="before",
        bucket_on="_o1", ranges=ranges)
    q = F.col("_run") - 1 - F.coalesce(F.col("_big"), F.lit(0))
    waiting = F.when(F.col("_run") == 1, F.lit(False)).when(
        F.col("_big").isNull(), (q % 2) == 1).otherwise((q % 2) == 0)
    scanned = settled(scanned.withColumn("_waiting", waiting), ranges)
    mine, theirs = F.col("_first"), F.col("_pl.x")
    order_row = F.when(F.col("_side") == 0, mine["ra"]).otherwise(theirs["ra"])
    receipt_row = F.when(F.col("_side") == 1, mine["rb"]).otherwise(theirs["rb"])
    matches = scanned.where(F.col("_waiting")).select(
        key, order_row.alias("_order_row"), receipt_row.alias("_receipt_row"))
    last_run = scanned.groupBy(key).agg(F.max(F.struct(
        F.col("_run").alias("r"), F.col("_waiting").alias("w"), F.col("_len").alias("n"),
        F.col("_side").alias("s"), F.col("_last").alias("x"))).alias("_end"))
    left = last_run.where(~(F.col("_end.w") & (F.col("_end.n") == 1))).select(
        key, F.col("_end.x.o").alias(order), F.col("_end.s").alias("_side"),
        F.col("_end.x.ra").alias("_ra"), F.col("_end.x.rb").alias("_rb"))
    return matches, left


def reconcile(orders: DataFrame, receipts: DataFrame, key: str, order: str) -> DataFrame:
    """Pair rows of two streams on ``key``, first come first served, with no time bound.

    Both inputs carry ``key``, ``order`` (arrival position) and a ``_row``
    struct.  Streams are merged by ``(order, side)`` with the first stream
    before the second on equal positions.  Per key at most one row of each side
    waits; an arriving row matches the waiting row of the other side and clears
    it, or else replaces its own side's waiting row.

    In a run of same-side rows only the last can still be waiting when the
    other side arrives.  Whether the run's first row finds a waiting partner
    depends on the runs before it: it does after any run of two or more rows,
    and alternates along a stretch of single-row runs.  So matches follow from
    prefix scans over rows and over runs, with no per-key loop.  Returns
    ``key``, ``_order_row`` and ``_receipt_row``.
    """
    return reconcile_merged(merge_sides(orders, receipts, key, order), key, order)[0]
