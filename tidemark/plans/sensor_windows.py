"""Window jobs over sensor readings: time, session and count windows, OVER
frames, SQL group windows, and event-time lateness.

Event time is ``ts`` seconds since the epoch, UTC; windows are ``[start, end)``
and aligned to the epoch.  Tumbling and sliding windows are hash aggregations
with partial aggregation before the shuffle.  Sessions, OVER frames and count
windows use the skew-safe operators of :mod:`tidemark.operators`.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.udfs import MEAN
from tidemark.operators import frames, lateness
from tidemark.operators.scan import Running
from tidemark.operators.windows import gap_sessions, session_starts, window_aggregate
from tidemark.plans.sensors import readings


def level() -> F.Column:
    """Water level widened for sums."""
    return F.col("vc").cast("long")


def _event_time() -> F.Column:
    return F.timestamp_seconds(F.col("ts"))


def tumbling_counts_sums(df: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Rows and level sum per sensor and tumbling window."""
    return window_aggregate(df, ["id"], _event_time(), size,
                            {"n": F.count(F.lit(1)), "vc_sum": F.sum(level())})


def sensor_window_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and level sum per sensor in 5-second windows."""
    return tumbling_counts_sums(readings(spark, base_dir)) \
        .select("id", "window_start", "window_end", "n", "vc_sum")


def sensor_window_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and level sum per sensor over 6-second windows every 2 seconds."""
    out = window_aggregate(readings(spark, base_dir), ["id"], _event_time(), "6 seconds",
                           {"n": F.count(F.lit(1)), "vc_sum": F.sum(level())}, slide="2 seconds")
    return out.select("id", "window_start", "window_end", "n", "vc_sum")


def sessions(df: DataFrame, gap: int) -> DataFrame:
    """Sessions per sensor ended by more than ``gap`` seconds without a reading."""
    out = gap_sessions(df, ["id"], "ts", gap, sums={"vc_sum": "vc"})
    return out.select("id", F.timestamp_seconds("session_first").alias("window_start"),
                      F.timestamp_seconds(F.col("session_last") + gap).alias("window_end"),
                      "n", F.col("vc_sum").cast("long").alias("vc_sum"))


def sensor_window_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor sessions ended by 5 seconds without a reading, with level sums."""
    return sessions(readings(spark, base_dir), 5)


def dynamic_sessions(df: DataFrame, time: str, gap_seconds: str) -> DataFrame:
    """Sessions where each row covers ``[time, time + gap)``; covers that overlap or touch merge.

    Returns every member row as ``id, seq, session_start, session_end``.
    Rows without an id, a time or a positive gap are skipped.
    """
    start = F.unix_micros(F.col(time))
    rows = df.where(F.col(gap_seconds) > 0).dropna(subset=["id", time]).select(
        "id", "seq", start.alias("_s"),
        (start + F.col(gap_seconds).cast("long") * 1_000_000).alias("_e"))
    return session_starts(rows, ["id"], "_s", "_e", "_sess", last="_end").select(
        "id", "seq", F.timestamp_micros("_sess").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"))


def sensor_window_session_dynamic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processing-time sessions where each reading's level is its gap in seconds."""
    return dynamic_sessions(readings(spark, base_dir), "arrival_time", "vc")


def sensor_window_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest level per sensor and 5-second window (a same-type fold)."""
    out = window_aggregate(readings(spark, base_dir), ["id"], _event_time(), "5 seconds",
                           {"vc_max": F.max("vc")})
    return out.select("id", "window_start", "window_end", "vc_max")


def sensor_window_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean level per sensor and 5-second window through a (sum, count) accumulator."""
    aggs, result = MEAN.over(F.col("vc"), "vc_avg")
    w = F.window(_event_time(), "5 seconds")
    return (readings(spark, base_dir).groupBy("id", w.alias("w")).agg(*aggs)
            .select("id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), result))


def window_members(windows: pd.DataFrame) -> pd.DataFrame:
    """User window function, vectorised over whole windows.

    Each input row is one (sensor, window) with all its readings (see
    :func:`process_windows`).  Returns the key, bounds, reading count and the
    readings' positions in ascending order.
    """
    return pd.DataFrame({"id": windows["id"], "window_start": windows["window_start"],
                         "window_end": windows["window_end"],
                         "n": windows["seq"].map(len), "seqs": windows["seq"]})


def process_windows(df: DataFrame, size: str, fn, schema: str,
                    columns: tuple[str, ...] = ("seq", "ts", "vc")) -> DataFrame:
    """Hand all rows of each (sensor, window), with key and bounds, to ``fn``.

    Members are gathered per window on the JVM side (a partial aggregate before
    the shuffle), so ``fn`` is called once per Arrow batch of whole windows
    rather than once per window.  ``fn`` maps a pandas frame of ``id,
    window_start, window_end`` and one array for each of ``columns`` to rows of
    ``schema``.  The arrays hold the readings' values in the order of the first.
    """
    w = F.window(_event_time(), size)
    gathered = (df.groupBy("id", w.alias("w"))
                .agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("m"))
                .select("id", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"),
                        *[F.col(f"m.{c}").alias(c) for c in columns]))
    return gathered.mapInPandas(lambda batches: (fn(b) for b in batches), schema)


def sensor_window_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """All readings of each sensor and 5-second window, handed whole to a user function."""
    return process_windows(readings(spark, base_dir), "5 seconds", window_members,
                           "id string, window_start timestamp, window_end timestamp, "
                           "n bigint, seqs array<bigint>")


# ---------------------------------------------------------------- count windows

def sensor_count_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's readings in consecutive threes; incomplete groups are dropped."""
    return frames.count_tumbling(readings(spark, base_dir), ["id"], "seq", 3, "seq")


def sensor_count_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """On every second reading, the level sum of the last five or fewer."""
    return frames.count_sliding(readings(spark, base_dir), ["id"], "seq", "vc", 5, 2,
                                full_only=False)


def sensor_count_sliding_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level sums over full windows of four readings, every two readings."""
    return frames.count_sliding(readings(spark, base_dir), ["id"], "seq", "vc", 4, 2,
                                full_only=True).select("id", "seq", "vc_sum")


# ---------------------------------------------------------------- OVER frames

def sensor_over_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of each reading's level and the two readings before it in event-time order."""
    return frames.rows_frame_sum(readings(spark, base_dir), ["id"], ["ts", "seq"], "vc", 2,
                                 carry=["seq"])


def sensor_over_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of levels in the 2 seconds up to each reading's time, both ends included."""
    return frames.range_frame_sum(readings(spark, base_dir), ["id"], "ts", "vc", 2, ["seq"])


def sensor_over_unbounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative level sum by event time; readings with equal time share it."""
    out = frames.cumulative_by_time(readings(spark, base_dir), ["id"], "ts",
                                    [Running("vc_cum", level(), "sum")])
    return out.select("id", "seq", "vc_cum")


# One named window shared by a cumulative sum and count.  Readings are first
# reduced to one row per (sensor, second), so the ordered window works on at
# most one row per distinct second of a sensor, however many readings it sends.
OVER_NAMED_SQL = """
WITH per_second AS (
  SELECT id, ts, SUM(CAST(vc AS BIGINT)) AS s, COUNT(vc) AS c
  FROM {readings} GROUP BY id, ts
), cumulative AS (
  SELECT id, ts, SUM(s) OVER w AS vc_sum, SUM(c) OVER w AS vc_count
  FROM per_second
  WINDOW w AS (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT r.id, r.seq, c.vc_sum, c.vc_count
FROM {readings} r JOIN cumulative c ON r.id = c.id AND r.ts = c.ts
"""


def sensor_over_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL with one named window shared by a cumulative sum and count per sensor."""
    return _sql(spark, base_dir, OVER_NAMED_SQL)


# ---------------------------------------------------------------- SQL group windows

SQL_TUMBLE = """
SELECT id, window.start AS window_start, window.end AS window_end,
       SUM(CAST(vc AS BIGINT)) AS vc_sum
FROM {readings}
GROUP BY id, window(timestamp_seconds(ts), '3 seconds')
"""

# Spark puts the window size first and the slide second.
SQL_HOP = """
SELECT id, window.start AS window_start, window.end AS window_end,
       SUM(CAST(vc AS BIGINT)) AS vc_sum
FROM {readings}
GROUP BY id, window(timestamp_seconds(ts), '4 seconds', '2 seconds')
"""

# Readings are reduced to one row per (sensor, second) before sessions are cut.
SQL_SESSION = """
WITH per_second AS (
  SELECT id, ts, SUM(CAST(vc AS BIGINT)) AS s FROM {readings} GROUP BY id, ts
)
SELECT id, session_window.start AS window_start, session_window.end AS window_end,
       SUM(s) AS vc_sum
FROM per_second
GROUP BY id, session_window(timestamp_seconds(ts), '3 seconds')
"""


def _sql(spark: SparkSession, base_dir: str, text: str) -> DataFrame:
    """``text`` over the readings, passed as an object so that no view of the caller is replaced."""
    return spark.sql(text, readings=readings(spark, base_dir))


def sensor_sql_tumble(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL level sum per sensor and 3-second window."""
    return _sql(spark, base_dir, SQL_TUMBLE)


def sensor_sql_hop(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL level sum per sensor over 4-second windows every 2 seconds."""
    return _sql(spark, base_dir, SQL_HOP)


def sensor_sql_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL level sum per sensor session with a 3-second gap."""
    return _sql(spark, base_dir, SQL_SESSION)


# ---------------------------------------------------------------- lateness

WINDOW = 5
DELAY = 2
LATENESS = 2


def audited(spark: SparkSession, base_dir: str, delay: int, allowed: int) -> DataFrame:
    rows = readings(spark, base_dir).select("id", "seq", "ts", "vc")
    return lateness.lateness_audit(rows, "ts", "seq", WINDOW, delay, allowed)


def sensor_lateness_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with the watermark at its arrival and its lateness class."""
    out = audited(spark, base_dir, DELAY, LATENESS)
    return out.select("id", "seq", "ts", F.timestamp_seconds("_wend").alias("window_end"),
                      "watermark", "status")


def _on_time_windows(spark, base_dir, delay):
    counts = lateness.on_time_counts(audited(spark, base_dir, delay, 0), ["id"])
    return counts.select("id", F.timestamp_seconds("_wstart").alias("window_start"),
                         F.timestamp_seconds("_wend").alias("window_end"), "n")


def sensor_window_monotonic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor and 5-second window with no tolerance for disorder."""
    return _on_time_windows(spark, base_dir, 0)


def sensor_window_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor and 5-second window, tolerating 2 seconds of disorder."""
    return _on_time_windows(spark, base_dir, DELAY)


def late_outputs(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Window firings and the readings too late for them, both from one :func:`audited` table.

    Store the table first (:func:`tidemark.session.stored`) to read it twice.
    """
    fired, missed = lateness.late_outputs(checked, ["id"], "seq")
    start = F.timestamp_seconds("_wstart").alias("window_start")
    return (fired.select("id", start, F.timestamp_seconds("_wend").alias("window_end"), "n", "late"),
            missed.select("id", "seq", "ts", "vc", start))


def sensor_late_firings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window firings at the watermark and again for every accepted late reading."""
    return late_outputs(audited(spark, base_dir, DELAY, LATENESS))[0]


def sensor_late_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings too late for their window, sent to a side output."""
    return late_outputs(audited(spark, base_dir, DELAY, LATENESS))[1]


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over views named like the
# tables; the tests compare each job with its statement.

WINDOW_TUMBLING_SQL = """
SELECT id, make_timestamp(ts // 5 * 5 * 1000000) AS window_start,
       make_timestamp((ts // 5 * 5 + 5) * 1000000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sensor_readings GROUP BY id, ts // 5"""

WINDOW_SLIDING_SQL = """
WITH w AS (SELECT id, vc, ts // 2 * 2 - k * 2 AS start
           FROM sensor_readings, (SELECT unnest([0, 1, 2]) AS k) ks)
SELECT id, make_timestamp(start * 1000000) AS window_start,
       make_timestamp((start + 6) * 1000000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM w GROUP BY id, start"""

WINDOW_SESSION_SQL = """
WITH t AS (SELECT id, ts, count(*) AS c, sum(vc) AS s FROM sensor_readings GROUP BY id, ts),
f AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) <= 5 THEN 0 ELSE 1 END AS brk
      FROM t),
g AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts) AS sid FROM f)
SELECT id, make_timestamp(min(ts) * 1000000) AS window_start,
       make_timestamp((max(ts) + 5) * 1000000) AS window_end,
       CAST(sum(c) AS BIGINT) AS n, CAST(sum(s) AS BIGINT) AS vc_sum
FROM g GROUP BY id, sid"""

WINDOW_SESSION_DYNAMIC_SQL = """
WITH r AS (
  SELECT id, seq, epoch_us(arrival_time) AS s, epoch_us(arrival_time) + CAST(vc AS BIGINT) * 1000000 AS e
  FROM sensor_readings WHERE vc > 0),
c AS (SELECT DISTINCT id, s, e FROM r),
f AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY id ORDER BY s, e
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS brk
  FROM c),
g AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY s, e) AS sid FROM f),
b AS (SELECT id, s, e, min(s) OVER (PARTITION BY id, sid) AS ss, max(e) OVER (PARTITION BY id, sid) AS se FROM g)
SELECT r.id, r.seq, make_timestamp(b.ss) AS session_start, make_timestamp(b.se) AS session_end
FROM r JOIN b ON r.id = b.id AND r.s = b.s AND r.e = b.e"""

WINDOW_REDUCE_SQL = """
SELECT id, make_timestamp(ts // 5 * 5 * 1000000) AS window_start,
       make_timestamp((ts // 5 * 5 + 5) * 1000000) AS window_end, max(vc) AS vc_max
FROM sensor_readings GROUP BY id, ts // 5"""

WINDOW_AGGREGATE_SQL = """
SELECT id, make_timestamp(ts // 5 * 5 * 1000000) AS window_start,
       make_timestamp((ts // 5 * 5 + 5) * 1000000) AS window_end, avg(vc) AS vc_avg
FROM sensor_readings GROUP BY id, ts // 5"""

WINDOW_PROCESS_SQL = """
SELECT id, make_timestamp(ts // 5 * 5 * 1000000) AS window_start,
       make_timestamp((ts // 5 * 5 + 5) * 1000000) AS window_end, count(*) AS n,
       list(seq ORDER BY seq) AS seqs
FROM sensor_readings GROUP BY id, ts // 5"""

_NUMBERED = """
WITH r AS (SELECT id, seq, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
           FROM sensor_readings)"""

COUNT_TUMBLING_SQL = _NUMBERED + """
SELECT id, CAST((rn - 1) // 3 + 1 AS BIGINT) AS group_no, list(seq ORDER BY rn) AS seqs
FROM r GROUP BY id, (rn - 1) // 3 HAVING count(*) = 3"""

COUNT_SLIDING_SQL = """
WITH r AS (
  SELECT id, seq, row_number() OVER w AS rn,
         sum(vc) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
  FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, seq, CAST(least(rn, 5) AS INTEGER) AS n, CAST(s AS BIGINT) AS vc_sum
FROM r WHERE rn % 2 = 0"""

COUNT_SLIDING_FULL_SQL = """
WITH r AS (
  SELECT id, seq, row_number() OVER w AS rn,
         sum(vc) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS s
  FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, seq, CAST(s AS BIGINT) AS vc_sum FROM r WHERE rn % 2 = 0 AND rn >= 4"""

OVER_ROWS_SQL = """
SELECT id, seq, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts, seq
                    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM sensor_readings"""

OVER_RANGE_SQL = """
SELECT id, seq, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts
                    RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM sensor_readings"""

OVER_UNBOUNDED_SQL = """
SELECT id, seq, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts) AS BIGINT) AS vc_cum
FROM sensor_readings"""

OVER_NAMED_REFERENCE_SQL = """
SELECT id, seq, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum, count(vc) OVER w AS vc_count
FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY ts)"""

SQL_TUMBLE_REFERENCE_SQL = """
SELECT id, make_timestamp(ts // 3 * 3 * 1000000) AS window_start,
       make_timestamp((ts // 3 * 3 + 3) * 1000000) AS window_end, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sensor_readings GROUP BY id, ts // 3"""

SQL_HOP_REFERENCE_SQL = """
WITH w AS (SELECT id, vc, ts // 2 * 2 - k * 2 AS start
           FROM sensor_readings, (SELECT unnest([0, 1]) AS k) ks)
SELECT id, make_timestamp(start * 1000000) AS window_start,
       make_timestamp((start + 4) * 1000000) AS window_end, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM w GROUP BY id, start"""

SQL_SESSION_REFERENCE_SQL = """
WITH t AS (SELECT id, ts, count(*) AS c, sum(vc) AS s FROM sensor_readings GROUP BY id, ts),
f AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) <= 3 THEN 0 ELSE 1 END AS brk
      FROM t),
g AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts) AS sid FROM f)
SELECT id, make_timestamp(min(ts) * 1000000) AS window_start,
       make_timestamp((max(ts) + 3) * 1000000) AS window_end,
       CAST(sum(s) AS BIGINT) AS vc_sum
FROM g GROUP BY id, sid"""


def lateness_audit_sql(delay: int, lateness_s: int) -> str:
    """Watermark before each reading and its class; copies in arbitrary order see their twin."""
    return f"""
WITH a AS (
  SELECT id, seq, ts, vc, ts // 5 * 5 AS ws, ts // 5 * 5 + 5 AS we,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm
  FROM sensor_readings)
SELECT *, CASE WHEN wm IS NULL OR wm < we THEN 'on_time'
               WHEN wm < we + {lateness_s} THEN 'late' ELSE 'too_late' END AS status
FROM a"""


LATENESS_AUDIT_SQL = f"""
SELECT id, seq, ts, make_timestamp(we * 1000000) AS window_end, wm AS watermark, status
FROM ({lateness_audit_sql(2, 2)})"""

WINDOW_MONOTONIC_SQL = f"""
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp(we * 1000000) AS window_end,
       count(*) AS n
FROM ({lateness_audit_sql(0, 0)}) WHERE status = 'on_time' GROUP BY id, ws, we"""

WINDOW_BOUNDED_SQL = f"""
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp(we * 1000000) AS window_end,
       count(*) AS n
FROM ({lateness_audit_sql(2, 0)}) WHERE status = 'on_time' GROUP BY id, ws, we"""

LATE_FIRINGS_SQL = f"""
WITH a AS ({lateness_audit_sql(2, 2)}),
o AS (SELECT id, ws, we, count(*) AS n FROM a WHERE status = 'on_time' GROUP BY id, ws, we),
l AS (SELECT id, ws, we, row_number() OVER (PARTITION BY id, ws ORDER BY seq) AS k
      FROM a WHERE status = 'late')
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp(we * 1000000) AS window_end,
       n, false AS late FROM o
UNION ALL
SELECT l.id, make_timestamp(l.ws * 1000000), make_timestamp(l.we * 1000000),
       coalesce(o.n, 0) + l.k, true
FROM l LEFT JOIN o ON l.id = o.id AND l.ws = o.ws"""

LATE_SIDE_OUTPUT_SQL = f"""
SELECT id, seq, ts, vc, make_timestamp(ws * 1000000) AS window_start
FROM ({lateness_audit_sql(2, 2)}) WHERE status = 'too_late'"""
