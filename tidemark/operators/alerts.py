"""Stateful alerts and timers replayed over stored logs.

The rising-level alert keeps, per key, the last level and at most one armed
timer.  A reading above the last level (or a key's first reading) arms a timer
``delay`` after its arrival if none is armed; a reading at or below the last
level cancels it; a timer fires if no cancelling reading arrives before its
deadline, and firing disarms it.

Cancelling readings cut each key's readings into *rising runs*.  Inside a run
the timers form a chain (arm, fire at the deadline, the next rise at or after
it arms again), which is a left fold over the run's arrival times; the
cancelling reading that ends the run decides whether the last timer fires.  A
run of strictly rising levels is short, so the fold runs on one array per run
with Spark's ``aggregate``, and runs are found with prefix scans that split
hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Running, keyed_running, sequence_ranges, settled


def rising_alerts(df: DataFrame, key: str, order: str, value: str, time: str,
                  delay_seconds: int) -> DataFrame:
    """Timer firings of the rising-level alert: ``key``, ``arm_seq``, ``fire_time``.

    ``time`` is a timestamp column (the arrival time); rows with a null value
    are skipped.  A reading exactly at a deadline comes after the firing.
    Timers still armed at the end of input fire.
    """
    return rising_timers(df, key, order, value, time, delay_seconds).drop("armed")


def rising_timers(df: DataFrame, key: str, order: str, value: str, time: str,
                  delay_seconds: int) -> DataFrame:
    """:func:`rising_alerts` with ``armed``: no later reading has fired or cancelled the timer yet."""
    delay = delay_seconds * 1_000_000
    rows = df.where(F.col(value).isNotNull()).select(
        key, order, value, F.unix_micros(F.col(time)).alias("_us"))
    prev = F.struct(F.col(order).alias("o"), F.col(value).alias("v"))
    ranges = sequence_ranges(rows, [key], order)
    rows = keyed_running(rows, [key], [order], [Running("_prev", prev, "max")], frame="before", ranges=ranges)
    rise = F.col("_prev").isNull() | (F.col(value) > F.col("_prev.v"))
    rows = settled(rows.withColumn("_rise", rise), ranges)
    rows = keyed_running(rows, [key], [order], [Running("_run", (~F.col("_rise")).cast("int"), "sum")],
                         frame="rows", ranges=ranges)

    # A run's rises share ``_run``; the flat or falling reading that ends run r
    # carries r + 1, so it is grouped with r.  One aggregate gathers each run
    # and its stop in a single pass over the scanned rows.
    rise_now = F.col("_rise")
    group = F.when(rise_now, F.col("_run")).otherwise(F.col("_run") - 1)
    runs = (rows.groupBy(key, group.alias("_run"))
            .agg(F.array_sort(F.collect_list(F.when(rise_now, F.struct(
                     F.col(order).alias("o"), F.col("_us").alias("us"))))).alias("_times"),
                 F.min(F.when(~rise_now, F.col("_us"))).alias("_stop"))
            .where(F.size("_times") > 0))

    zero = F.struct(F.lit(None).cast("long").alias("deadline"), F.lit(None).cast("long").alias("arm"),
                    F.array().cast("array<struct<arm:bigint,fire:bigint,armed:boolean>>").alias("out"))

    def step(acc, x):
        fired = F.when(acc["deadline"].isNull(), acc["out"]).otherwise(F.array_append(
            acc["out"], F.struct(acc["arm"].alias("arm"), acc["deadline"].alias("fire"), F.lit(False).alias("armed"))))
        armed = F.struct((x["us"] + F.lit(delay)).alias("deadline"), x["o"].alias("arm"),
                         fired.alias("out"))
        return F.when(acc["deadline"].isNull() | (x["us"] >= acc["deadline"]), armed).otherwise(acc)

    def finish(acc):
        last = F.struct(acc["arm"].alias("arm"), acc["deadline"].alias("fire"), F.col("_stop").isNull().alias("armed"))
        fires = F.col("_stop").isNull() | (F.col("_stop") >= acc["deadline"])
        return F.when(fires, F.array_append(acc["out"], last)).otherwise(acc["out"])

    fired = runs.select(key, F.explode(F.aggregate("_times", zero, step, finish)).alias("_f"))
    return fired.select(key, F.col("_f.arm").alias("arm_seq"),
                        F.timestamp_micros(F.col("_f.fire")).alias("fire_time"), F.col("_f.armed").alias("armed"))


def event_timers(df: DataFrame, key: str, time_seconds: str, delay_seconds: int) -> DataFrame:
    """One firing per distinct ``(key, time + delay)``: ``key``, ``fire_time``.

    Every timer fires once the watermark passes it or the input ends, so the
    firings are the distinct registered times.
    """
    fire = F.timestamp_seconds(F.col(time_seconds) + F.lit(delay_seconds))
    return df.select(key, fire.alias("fire_time")).distinct()


def processing_timers(df: DataFrame, key: str, arrival: str, delay_seconds: int) -> DataFrame:
    """One firing per distinct ``(key, arrival + delay)`` at millisecond resolution."""
    at = F.date_trunc("millisecond", F.col(arrival)) + F.make_interval(secs=F.lit(delay_seconds))
    return df.select(key, at.alias("fire_time")).distinct()
