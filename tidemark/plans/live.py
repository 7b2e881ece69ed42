"""Sensor jobs on live streams: results per reading, with state carried between micro-batches.

Each job is a ``step``: it takes the readings of one micro-batch and the small
state left by the batch before, and returns the batch's results and the state
after it.  The state is kept as rows that stand for all earlier ones, so a step
runs the same skew-safe operators as the job over the whole log.  Batches must
arrive in order of ``seq``; where they are cut does not change any result.

The jobs below replay a stored log, stop halfway and resume from the checkpoint.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import lateness
from tidemark.operators.alerts import rising_timers
from tidemark.operators.frames import count_sliding, range_frame_sum
from tidemark.operators.joins import latest_control
from tidemark.operators.neighbors import number_rows
from tidemark.operators.rolling import jump_alerts, rolling_top_n
from tidemark.operators.scan import Ranges, Running, keyed_running, sequence_ranges, settled
from tidemark.operators.windows import gap_sessions, session_starts
from tidemark.session import scratch_path, stored
from tidemark.streaming.carried import BatchState, continued
from tidemark.streaming.runner import each_batch, replayed, two_runs

ALERT_SECONDS = 5
WINDOW, DELAY, LATENESS = 5, 2, 2
RANGE = 2
SESSION_GAP = 5


def _first_seq(batch: DataFrame) -> F.Column:
    """The batch's first position: rows from here on are new, earlier ones stand for the state."""
    return F.lit(batch.agg(F.min("seq")).first()[0])


def run_sensor_job(spark: SparkSession, base_dir: str, name: str, step: Callable, schema: str,
                   source: Callable[[int | None], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Results and last state of ``step`` over the readings, stopped halfway and resumed."""
    state, out = BatchState(scratch_path(spark, f"{name}-state")), scratch_path(spark, f"{name}-out")
    body = continued(step, state, schema, out)

    def build(end_seq: int | None):
        stream = source(end_seq) if source else replayed(spark, base_dir, "sensor_readings", "seq", end_seq)
        return each_batch(stream, body, "append")

    build.log = ("sensor_readings", "seq")
    two_runs(spark, base_dir, build, name)
    return spark.read.parquet(out).drop("_batch"), state.latest(spark, schema)


# ---------------------------------------------------------------- alerts

def jump_step(batch: DataFrame, last: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Jump alerts of a batch; the state is each sensor's last reading with a level."""
    rows = last.unionByName(batch.where(F.col("vc").isNotNull()).select(*last.columns))
    found = jump_alerts(rows, "id", "seq", "vc", "ts", 10).where(F.col("seq") >= _first_seq(batch))
    latest = rows.groupBy("id").agg(F.max(F.struct("seq", "ts", "vc")).alias("_l"))
    return found, latest.select("id", "_l.seq", "_l.ts", "_l.vc")


def sensor_jump_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts when a sensor's level differs by more than 10 from its previous reading."""
    return run_sensor_job(spark, base_dir, "jump-alert", jump_step, "id string, seq bigint, ts bigint, vc int")[0]


RISING_STATE = ("id string, seq bigint, vc bigint, arrival_time timestamp, "
                "arm_seq bigint, fire_time timestamp")


def _replayable(state: DataFrame) -> DataFrame:
    """Two readings per sensor that bring the alert into its carried state.

    The first arms a timer, being the first reading.  The second has the last
    level: above the first if the timer is still armed, else below it, which
    cancels the timer.
    """
    armed = F.col("arm_seq").isNotNull()
    armed_at = F.col("fire_time") - F.make_interval(secs=F.lit(ALERT_SECONDS))
    first = F.struct(F.when(armed, F.col("arm_seq")).otherwise(F.col("seq") - 1).alias("seq"),
                     F.when(armed, F.col("vc") - 1).otherwise(F.col("vc") + 1).alias("vc"),
                     F.when(armed, armed_at).otherwise(F.col("arrival_time")).alias("arrival_time"))
    second = F.struct("seq", "vc", "arrival_time")
    # If the last reading armed the timer itself, it stands for both.
    own = F.coalesce(F.col("arm_seq") == F.col("seq"), F.lit(False))
    return state.select("id", F.explode(F.when(own, F.array(second)).otherwise(F.array(first, second))).alias("_r")) \
        .select("id", "_r.*")


def rising_step(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Timers fired by a batch; the state is each sensor's last reading and armed timer."""
    new = batch.where(F.col("vc").isNotNull()).select("id", "seq", F.col("vc").cast("long").alias("vc"), "arrival_time")
    rows = _replayable(state).unionByName(new)
    timers = stored(rising_timers(rows, "id", "seq", "vc", "arrival_time", ALERT_SECONDS), "timers")
    latest = rows.groupBy("id").agg(F.max(F.struct("seq", "vc", "arrival_time")).alias("_l")).select("id", "_l.*")
    after = latest.join(timers.where("armed").select("id", "arm_seq", "fire_time"), "id", "left")
    return timers.where(~F.col("armed")).drop("armed"), after


def sensor_rising_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts when a level rises and no flat or falling reading follows within 5 seconds.

    The main output, every reading unchanged, is stored beside the alerts.
    """
    main = scratch_path(spark, "rising-alert-readings")

    def step(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
        # Named for its first position, so a repeated batch replaces itself.
        batch.write.mode("overwrite").parquet(f"{main}/from={batch.agg(F.min('seq')).first()[0]}")
        return rising_step(batch, state)

    fired, state = run_sensor_job(spark, base_dir, "rising-alert", step, RISING_STATE)
    # The end of input fires the timers that are still armed.
    return fired.unionByName(state.where(F.col("arm_seq").isNotNull()).select(*fired.columns))


# ---------------------------------------------------------------- values so far

def count_sliding_step(batch: DataFrame, tail: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sums over the last five readings on every second one; the state is each sensor's last readings.

    Four or five are kept, as many as leave the numbering odd or even.
    """
    rows = tail.unionByName(batch.select("id", "seq", "vc"))
    fired = count_sliding(rows, ["id"], "seq", "vc", size=5, slide=2, full_only=False)
    total = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    back = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("seq")))
    last = rows.withColumn("_back", back).where(F.col("_back") <= 5).join(total, "id")
    kept = last.where((F.col("_back") <= 4) | (F.col("_n") % 2 == 1))
    return fired.where(F.col("seq") >= _first_seq(batch)), kept.select("id", "seq", "vc")


def sensor_count_sliding_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """On every second reading of a sensor, the level sum of its last five or fewer readings."""
    return run_sensor_job(spark, base_dir, "count-sliding", count_sliding_step, "id string, seq bigint, vc int")[0]


def _profiles(levels: DataFrame) -> DataFrame:
    """Each sensor's profile from its distinct levels: ``_best``, ``_sum``, ``_n`` and ``_top``."""
    seen = levels.where(F.col("vc").isNotNull())
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("vc")))
    top = (seen.withColumn("_r", rank).where(F.col("_r") <= 3)
           .groupBy("id").agg(F.flatten(F.collect_list(F.array_repeat(
               "vc", F.least(F.col("n"), F.lit(3)).cast("int")))).alias("_top")))
    return seen.groupBy("id").agg(
        F.max(_candidate()).alias("_c_best"), F.sum(F.col("vc") * F.col("n")).alias("_c_sum"),
        F.sum("n").alias("_c_n")).join(top, "id")


def _candidate() -> F.Column:
    """Orders readings by level, the earliest first among equals; null levels never win."""
    return F.when(F.col("vc").isNotNull(), F.struct(
        F.col("vc").alias("v"), (-F.col("seq")).alias("neg_seq"), F.col("ts").alias("ts")))


def profile_step(batch: DataFrame, levels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each reading's profile of its sensor so far.

    The state is one row per sensor and distinct level: its count and first reading.
    """
    ranges = sequence_ranges(batch, ["id"], "seq")
    # A known level counts as a reading before the batch.
    known = levels.where(F.col("id").isNotNull()).select("id", "seq", "ts", "vc", F.lit(True).alias("_known"))
    rows = known.unionByName(batch.select("id", "seq", "ts", "vc", F.lit(False).alias("_known")))
    level_ranges = None
    if not ranges.buckets:  # then no level is cut either, and one shuffle serves all scans
        rows, level_ranges = rows.repartition("id"), Ranges(["id", "vc"], 0)
    rows = keyed_running(rows, ["id", "vc"], ["seq", "ts"], [Running("_nth", F.lit(1), "count")], frame="rows",
                         ranges=level_ranges)
    rows = settled(rows.where(~F.col("_known")).drop("_known"), ranges)
    # The last two part copies of a reading, so that the scans below take them in the same order.
    then = ["ts", "vc", "_nth"]
    rows = settled(keyed_running(rows, ["id"], ["seq", *then], [
        Running("_best", _candidate(), "max"), Running("_sum", F.col("vc").cast("long"), "sum"),
        Running("_n", F.col("vc"), "count")], frame="rows", ranges=ranges), ranges)
    rows = rolling_top_n(rows, "id", "seq", "vc", 3, "_new_top", then=then, keep=["_best", "_sum", "_n", "_nth"],
                         ranges=ranges)
    rows = rows.join(_profiles(levels), "id", "left")
    best = F.greatest("_best", "_c_best")
    n = F.col("_n") + F.coalesce("_c_n", F.lit(0))
    total = F.coalesce("_sum", F.lit(0)) + F.coalesce("_c_sum", F.lit(0))
    top = F.concat("_new_top", F.coalesce("_top", F.array().cast("array<int>")))
    found = rows.select(
        "id", "seq", best["v"].alias("max_vc"), best["ts"].alias("max_ts"), (-best["neg_seq"]).alias("max_seq"),
        F.when(n > 0, total.cast("double") / n).alias("vc_avg"),
        F.slice(F.sort_array(top, asc=False), 1, 3).alias("top3"),
        (F.col("_nth") == 1).alias("first_seen"))
    after = levels.unionByName(batch.select("id", "vc", "seq", "ts", F.lit(1).cast("long").alias("n")))
    after = after.groupBy("id", "vc").agg(F.min(F.struct("seq", "ts")).alias("_f"), F.sum("n").alias("n"))
    return found, after.select("id", "vc", "_f.seq", "_f.ts", "n")


def sensor_running_profile_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest reading, mean, top three levels and whether the level is new, after each reading."""
    return run_sensor_job(spark, base_dir, "running-profile", profile_step,
                          "id string, vc int, seq bigint, ts bigint, n bigint")[0]


# ---------------------------------------------------------------- operator switch

def routing_step(batch: DataFrame, switch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Branch of each reading; the state is the last operator switch."""
    switches = switch.unionByName(batch.where("is_switch").select("seq", "value"))
    looked = latest_control(batch.where(~F.col("is_switch")).select("id", "seq"), switches, "seq", "value", "_switch")
    branch = F.when(F.col("_switch").isin("1", "2"), F.col("_switch")).otherwise("default")
    last = switches.agg(F.max(F.struct("seq", "value")).alias("_l")).where(F.col("_l").isNotNull())
    return looked.select("id", "seq", branch.alias("branch")), last.select("_l.*")


def sensor_control_routing_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings routed by the operator switch in force when they arrived; both logs are streams.

    Both are served up to the same position, so no reading meets a batch before its switch does.
    """
    def source(end_seq: int | None) -> DataFrame:
        rows = replayed(spark, base_dir, "sensor_readings", "seq", end_seq)
        switches = replayed(spark, base_dir, "control_changes", "seq", end_seq)
        return rows.select("id", "seq", F.lit(None).cast("string").alias("value"), F.lit(False).alias("is_switch")) \
            .unionByName(switches.select(F.lit(None).cast("string").alias("id"), "seq", "value",
                                         F.lit(True).alias("is_switch")))

    return run_sensor_job(spark, base_dir, "control-routing", routing_step, "seq bigint, value string", source)[0]


# ---------------------------------------------------------------- results released by the watermark

def _watermarks(batch: DataFrame, state: DataFrame) -> tuple[int | None, int]:
    """Watermark before and after a batch; ``top`` in the state is the largest time so far."""
    before = state.agg(F.max("top")).first()[0]
    top = batch.agg(F.max("ts")).first()[0]
    return (None, top - DELAY) if before is None else (before - DELAY, max(before, top) - DELAY)


def _with_watermark(batch: DataFrame, before: int | None) -> DataFrame:
    rows = lateness.with_watermark_before(batch.select("id", "seq", "ts", "vc"), "ts", "seq", DELAY)
    return rows.withColumn("watermark", F.greatest("watermark", F.lit(before).cast("long")))


LATE_STATE = "id string, _wstart bigint, _wend bigint, on_time bigint, late bigint, top bigint"


def _firing(kind: str, n: F.Column, seq: F.Column) -> list[F.Column]:
    return [F.lit(kind).alias("kind"), F.col("id"), F.timestamp_seconds("_wstart").alias("window_start"),
            F.timestamp_seconds("_wend").alias("window_end"), n.cast("long").alias("n"), seq.cast("long").alias("seq")]


def late_windows_step(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Window firings and too-late readings of a batch.

    The state counts the readings of each window that may still get some.
    """
    before, after = _watermarks(batch, state)
    window, status = ["id", "_wstart", "_wend"], F.col("status")
    rows = lateness.classify(_with_watermark(batch, before), "ts", WINDOW, LATENESS)
    rows = stored(rows.select(*window, "seq", "status"), "classified")
    behind = stored(rows.where(status != lateness.ON_TIME), "behind")  # few readings, read several times below
    new = rows.where(status != lateness.TOO_LATE).select(
        *window, (status == lateness.ON_TIME).cast("long").alias("on_time"),
        (status == lateness.LATE).cast("long").alias("late"), F.lit(0).cast("long").alias("_before"))
    counts = (state.drop("top").withColumn("_before", F.col("late")).unionByName(new).groupBy(*window)
              .agg(*[F.sum(c).alias(c) for c in ("on_time", "late", "_before")]))
    late = number_rows(behind.where(status == lateness.LATE).select(*window, "seq"), window, ["seq"], "_k")
    closes = F.col("_wend") <= after
    if before is not None:
        closes = closes & (F.col("_wend") > before)
    # A window's row is there once for each of its late readings; the first one also fires it at the watermark.
    once = F.coalesce("_k", F.lit(1)) == 1
    at_watermark = F.when(closes & (F.col("on_time") > 0) & once,
                          F.struct(*_firing(lateness.ON_TIME, F.col("on_time"), F.lit(None))))
    n = F.col("on_time") + F.col("_before") + F.col("_k")
    again = F.when(F.col("_k").isNotNull(), F.struct(*_firing(lateness.LATE, n, F.col("seq"))))
    fired = counts.join(late, window, "left").select(F.inline(F.array_compact(F.array(at_watermark, again))))
    missed = behind.where(status == lateness.TOO_LATE)
    found = fired.unionByName(missed.select(*_firing(lateness.TOO_LATE, F.lit(None), F.col("seq"))))
    open_ = counts.where(F.col("_wend") + LATENESS > after).drop("_before")
    return found, open_.withColumn("top", F.lit(after + DELAY).cast("long"))


def sensor_late_windows_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window counts fired at the watermark and again for late readings, and the too-late readings."""
    found, state = run_sensor_job(spark, base_dir, "late-windows", late_windows_step, LATE_STATE)
    waiting = state.where((F.col("_wend") > F.col("top") - DELAY) & (F.col("on_time") > 0))
    return found.unionByName(waiting.select(*_firing(lateness.ON_TIME, F.col("on_time"), F.lit(None))))


RANGE_STATE = "id string, seq bigint, ts bigint, vc int, released boolean, top bigint"


def _range_sums(rows: DataFrame) -> DataFrame:
    sums = range_frame_sum(rows, ["id"], "ts", "vc", RANGE, ["seq", "ts", "released"])
    return sums.where(~F.col("released")).select("id", "seq", "ts", "vc_sum")


def range_sum_step(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Range sums of the readings that the watermark has passed.

    The state holds the readings that wait, and those that a later sum still needs.
    """
    before, after = _watermarks(batch, state)
    rows = _with_watermark(batch, before)
    accepted = rows.where(F.col("watermark").isNull() | (F.col("ts") >= F.col("watermark")))
    rows = stored(state.drop("top").unionByName(
        accepted.select("id", "seq", "ts", "vc", F.lit(False).alias("released"))), "accepted")
    kept = rows.where(F.col("ts") >= after - RANGE).withColumn("released", F.col("ts") < after)
    return (_range_sums(rows).where(F.col("ts") < after),
            kept.withColumn("top", F.lit(after + DELAY).cast("long")))


def sensor_over_range_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the level sum of the 2 seconds up to each reading, released by the watermark."""
    found, state = run_sensor_job(spark, base_dir, "over-range", range_sum_step, RANGE_STATE)
    return found.unionByName(_range_sums(state))


# ---------------------------------------------------------------- sessions

def session_step(batch: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The batch's own sessions, and the session table with them merged in."""
    # Read several times below.
    new = stored(gap_sessions(batch, ["id"], "ts", SESSION_GAP, {"vc_sum": "vc"}).select(*table.columns), "new-sessions")
    rows = table.unionByName(new).withColumn("_end", F.col("session_last") + SESSION_GAP)
    merged = (session_starts(rows, ["id"], "session_first", "_end", "_start").groupBy("id", "_start")
              .agg(F.max("session_last").alias("session_last"), F.sum("n").alias("n"), F.sum("vc_sum").alias("vc_sum")))
    return new, merged.withColumnRenamed("_start", "session_first").select(*table.columns)


def sensor_window_session_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per sensor kept current; a late reading can extend a session or join two."""
    table = run_sensor_job(spark, base_dir, "sessions", session_step,
                           "id string, session_first bigint, session_last bigint, n bigint, vc_sum bigint")[1]
    return table.select("id", F.timestamp_seconds("session_first").alias("window_start"),
                        F.timestamp_seconds(F.col("session_last") + SESSION_GAP).alias("window_end"), "n", "vc_sum")


# ---------------------------------------------------------------- reference SQL

RUNNING_PROFILE_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM sensor_readings),
r AS (SELECT *, row_number() OVER (PARTITION BY id, vc ORDER BY rn) AS nth FROM n),
p AS (SELECT id, seq, vc, nth, avg(vc) OVER w AS vc_avg,
             max(CASE WHEN vc IS NOT NULL THEN {'v': vc, 'o': -seq, 't': ts} END) OVER w AS best,
             list(vc) FILTER (vc IS NOT NULL) OVER w AS seen
      FROM r WINDOW w AS (PARTITION BY id ORDER BY rn))
SELECT id, seq, best.v AS max_vc, best.t AS max_ts, -best.o AS max_seq, vc_avg,
       coalesce(list_slice(list_reverse_sort(seen), 1, 3), []) AS top3, nth = 1 AS first_seen
FROM p"""

_WATERMARKS = """
SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
       (ts // 5) * 5 AS ws, row_number() OVER (ORDER BY seq) AS rn
FROM sensor_readings"""

LATE_WINDOWS_SQL = f"""
WITH a AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 5 THEN 'on_time' WHEN wm < ws + 7 THEN 'late'
                          ELSE 'too_late' END AS kind FROM ({_WATERMARKS})),
f AS (SELECT 'on_time' AS kind, id, ws, count(*) AS n, NULL AS seq FROM a WHERE kind = 'on_time' GROUP BY id, ws
      UNION ALL
      SELECT * FROM (SELECT kind, id, ws, count(*) FILTER (kind <> 'too_late') OVER (
                              PARTITION BY id, ws ORDER BY rn) AS n, seq FROM a) WHERE kind = 'late'
      UNION ALL SELECT kind, id, ws, NULL, seq FROM a WHERE kind = 'too_late')
SELECT kind, id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end, n, seq
FROM f"""

OVER_RANGE_SQL = f"""
SELECT id, seq, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
                         AS BIGINT) AS vc_sum
FROM ({_WATERMARKS}) WHERE wm IS NULL OR ts >= wm"""
