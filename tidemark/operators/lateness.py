"""Watermarks replayed row by row, and the lateness class of every row.

The watermark before a row is the largest event time among the rows that
arrived earlier, minus a fixed delay; it is shared by all keys.  A row is

* **on time** if there is no watermark yet or it is below the end of the row's
  window,
* **late** if it is below the window end plus the allowed lateness,
* **too late** otherwise.

The largest earlier time is a global prefix maximum along the arrival order.
It is computed with the bucketed scan of :mod:`tidemark.operators.scan`, so no
task ever orders all rows.  Of exact copies, which share their arrival position,
the second and later ones see their twin as an earlier row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import Running, keyed_running

ON_TIME = "on_time"
LATE = "late"
TOO_LATE = "too_late"


def with_watermark_before(df: DataFrame, time_col: str, order_col: str, delay: int,
                          name: str = "watermark") -> DataFrame:
    """Add ``name``: largest ``time_col`` of earlier rows by ``order_col``, minus ``delay``."""
    scanned = keyed_running(df, [], [order_col], [Running("_m", F.col(time_col), "max")], frame="before")
    return scanned.select(*df.columns, (F.col("_m") - F.lit(delay)).alias(name))


def classify(df: DataFrame, time_col: str, size: int, lateness: int,
             watermark: str = "watermark", status: str = "status") -> DataFrame:
    """Add ``window_start``/``window_end`` (epoch-aligned, in seconds) and the lateness ``status``."""
    start = F.floor(F.col(time_col) / F.lit(size)).cast("long") * F.lit(size)
    end = start + F.lit(size)
    wm = F.col(watermark)
    cls = (F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
           .when(wm < end + F.lit(lateness), F.lit(LATE))
           .otherwise(F.lit(TOO_LATE)))
    return df.select("*", start.alias("_wstart"), end.alias("_wend"), cls.alias(status))


def lateness_audit(df: DataFrame, time_col: str, order_col: str, size: int, delay: int,
                   lateness: int) -> DataFrame:
    """Every row with ``watermark``, ``_wstart``, ``_wend`` (seconds) and ``status``."""
    return classify(with_watermark_before(df, time_col, order_col, delay),
                    time_col, size, lateness)


def late_outputs(audited: DataFrame, keys: list[str], order_col: str) -> tuple[DataFrame, DataFrame]:
    """Main and side output of one audit: window firings, and the rows too late for their window."""
    return firings(audited, keys, order_col), audited.where(F.col("status") == TOO_LATE)


def on_time_counts(audited: DataFrame, keys: list[str]) -> DataFrame:
    """Rows counted when each window fires at the watermark: ``keys``, window bounds, ``n``."""
    return (audited.where(F.col("status") == ON_TIME)
            .groupBy(*keys, "_wstart", "_wend").agg(F.count(F.lit(1)).alias("n")))


def firings(audited: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Window firings with allowed lateness.

    A window with on-time rows fires once with their count (``late`` false).
    Every late row then fires its window again, in arrival order, with the
    on-time count plus the late rows so far (``late`` true).  Too-late rows
    never count.  The k-th late firing of a window carries ``on-time + k``
    whatever the arrival order, so one hash aggregate per window (on-time and
    late counts, partially aggregated before the shuffle) yields every firing;
    ``order_col`` is not needed for the counts.
    """
    status = F.col("status")
    per_window = (audited.where(status.isin(ON_TIME, LATE))
                  .groupBy(*keys, "_wstart", "_wend")
                  .agg(F.count_if(status == ON_TIME).alias("_on"),
                       F.count_if(status == LATE).alias("_late")))
    fire_type = "array<struct<n:bigint,late:boolean>>"
    none = F.array().cast(fire_type)
    on_time = F.when(F.col("_on") > 0, F.array(F.struct(
        F.col("_on").alias("n"), F.lit(False).alias("late")))).otherwise(none)
    late = F.when(F.col("_late") > 0, F.transform(
        F.sequence(F.lit(1).cast("long"), F.col("_late")),
        lambda k: F.struct((F.col("_on") + k).alias("n"), F.lit(True).alias("late")))
    ).otherwise(none)
    return (per_window.select(*keys, "_wstart", "_wend",
                              F.explode(F.concat(on_time, late)).alias("_f"))
            .select(*keys, "_wstart", "_wend", "_f.n", "_f.late"))
