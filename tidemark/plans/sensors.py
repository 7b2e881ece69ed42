"""Jobs over water-level sensor readings: projections, routing, rolling state,
alerts, timers, partitioning, SQL and user functions.

Readings are ``id, ts (s), vc, seq, arrival_time``.  Ids are taken as written,
so case and trailing spaces matter; exact copies share ``seq``.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.udfs import MEAN, char_length, register_functions
from tidemark.operators import alerts, rolling
from tidemark.operators.joins import latest_control
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table

# The sensor one job selects by exact id.
WATCHED_SENSOR = "st_east_000007"


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


# ---------------------------------------------------------------- projections

def select_sensor(df: DataFrame, sensor: str = WATCHED_SENSOR) -> DataFrame:
    """Readings of one sensor by exact id, as ``id, ts, vc``; works on a stream unchanged."""
    return df.where(F.col("id") == F.lit(sensor)).select("id", "ts", "vc")


def sensor_select_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sensor's readings by equality filter and projection."""
    return select_sensor(readings(spark, base_dir))


def keyed_project(df: DataFrame, suffix: str = "process", offset: int = 1000) -> DataFrame:
    """Tag the key and offset the level, row by row; no shuffle."""
    return df.select(F.concat(F.col("id"), F.lit(suffix)).alias("id"), "ts",
                     (F.col("vc") + F.lit(offset)).cast("int").alias("vc"), "seq")


def sensor_keyed_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suffix each id with 'process' and add 1000 to its level."""
    return keyed_project(readings(spark, base_dir))


def level_routes(df: DataFrame, limit: int = 5) -> DataFrame:
    """Route each reading to 'main' (level at most ``limit``) or 'side' (the rest, nulls too)."""
    route = F.when(F.col("vc") <= limit, F.lit("main")).otherwise(F.lit("side"))
    return df.select("id", "seq", "vc", route.alias("route"))


def write_routes(routed: DataFrame, folder: str) -> dict[str, str]:
    """Write the main and the side output as two separate tables under ``folder``."""
    import os

    paths = {route: os.path.join(folder, route) for route in ("main", "side")}
    for route, path in paths.items():
        routed.where(F.col("route") == route).write.mode("overwrite").parquet(path)
    return paths


def sensor_level_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading routed to exactly one of two outputs by water level, written separately."""
    paths = write_routes(level_routes(readings(spark, base_dir)), scratch_path(spark, "level-split"))
    return spark.read.parquet(paths["main"]).unionByName(spark.read.parquet(paths["side"]))


def control_branches(rows: DataFrame, controls: DataFrame) -> DataFrame:
    """Branch '1', '2' or 'default' from the latest control value before each row."""
    looked = latest_control(rows.select("id", "seq"), controls.select("seq", "value"),
                            "seq", "value", name="_switch")
    branch = (F.when(F.col("_switch") == "1", F.lit("1"))
              .when(F.col("_switch") == "2", F.lit("2")).otherwise(F.lit("default")))
    return looked.select("id", "seq", branch.alias("branch"))


def sensor_control_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest operator switch before each reading picks its branch."""
    return control_branches(readings(spark, base_dir),
                            read_table(spark, base_dir, "control_changes"))


# ---------------------------------------------------------------- partitioning

def _partitions(df: DataFrame, n: int | None) -> int:
    return n or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def by_key(df: DataFrame, key: str = "id", n: int | None = None) -> DataFrame:
    """Hash-partition so that all rows of one key sit in one partition."""
    return df.repartition(_partitions(df, n), key)


def spread_randomly(df: DataFrame, seed: int = 17, n: int | None = None) -> DataFrame:
    """Random placement that depends only on the row and ``seed``, so retries agree."""
    return df.repartition(_partitions(df, n), F.xxhash64(F.lit(seed), *df.columns))


def rebalance(df: DataFrame, n: int | None = None) -> DataFrame:
    """Round-robin placement: partition sizes differ by at most a few rows."""
    return df.repartition(_partitions(df, n))


def sensor_partition_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings repartitioned so that one sensor's readings sit together."""
    return by_key(readings(spark, base_dir).select("id", "ts", "vc", "seq"))


def sensor_shuffle_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings spread over partitions by a seeded hash of the whole row."""
    return spread_randomly(readings(spark, base_dir).select("id", "ts", "vc", "seq"))


def sensor_rebalance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings spread evenly, whatever the key skew."""
    return rebalance(readings(spark, base_dir).select("id", "ts", "vc", "seq"))


# ---------------------------------------------------------------- rolling state

def sensor_rolling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running level sum per sensor after each reading, with the sensor's first time."""
    return rolling.rolling_sum(readings(spark, base_dir), "id", "seq", "vc", "ts")


def sensor_rolling_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum level per sensor, with the sensor's first time."""
    return rolling.rolling_max(readings(spark, base_dir), "id", "seq", "vc", "ts")


def sensor_rolling_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest reading holding each sensor's maximum so far."""
    return rolling.rolling_max_by(readings(spark, base_dir), "id", "seq", "vc", "ts")


def sensor_rolling_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest time and highest level so far, per sensor."""
    return rolling.rolling_reduce(readings(spark, base_dir), "id", "seq", "vc", "ts")


def sensor_running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean level so far after each reading, as a double."""
    return rolling.rolling_avg(readings(spark, base_dir), "id", "seq", "vc")


def sensor_sum_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running level sum as retract/add pairs."""
    return rolling.sum_changelog(readings(spark, base_dir), "id", "seq", "vc")


def sensor_top3_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three highest levels so far after each reading, highest first."""
    return rolling.rolling_top_n(readings(spark, base_dir), "id", "seq", "vc", 3, name="top3")


def sensor_dedup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first reading of each (sensor, level), with no expiry."""
    out = rolling.dedup_first(readings(spark, base_dir), ["id", "vc"], "seq", ["ts"])
    return out.select("id", "vc", "ts", "seq")


def sensor_jump_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that jump by more than 10 from the sensor's previous level (first vs 0)."""
    return rolling.jump_alerts(readings(spark, base_dir), "id", "seq", "vc", "ts", 10)


def group_sum(df: DataFrame) -> DataFrame:
    """Level sum per sensor; the same definition runs on a stream in update mode."""
    return df.groupBy("id").agg(F.sum(F.col("vc").cast("long")).alias("vc_sum"))


def sensor_group_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relational level sum per sensor."""
    return group_sum(readings(spark, base_dir))


def sensor_udaf_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean level per sensor from a (sum, count) user aggregate."""
    aggs, result = MEAN.over(F.col("vc"), "vc_avg")
    return readings(spark, base_dir).groupBy("id").agg(*aggs).select("id", result)


def top2_levels(df: DataFrame) -> DataFrame:
    """Table aggregate: each sensor's two highest levels with text ranks '1' and '2'.

    A row-number limit per key lets Spark keep only two rows per key and task
    before the shuffle.
    """
    w = Window.partitionBy("id").orderBy(F.col("vc").desc())
    ranked = df.where(F.col("vc").isNotNull()).select("id", "vc", F.row_number().over(w).alias("_r"))
    return ranked.where(F.col("_r") <= 2).select("id", "vc", F.col("_r").cast("string").alias("rank"))


def sensor_top2_table_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two highest levels per sensor, ranked '1' and '2'."""
    return top2_levels(readings(spark, base_dir))


# ---------------------------------------------------------------- alerts and timers

def rising_alert_outputs(df: DataFrame, delay_seconds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Main output: every reading unchanged.  Side output: the alert timers that fired."""
    return df, alerts.rising_alerts(df, "id", "seq", "vc", "arrival_time", delay_seconds)


def sensor_rising_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output of the rising-level alert: timers that fired 5 s after a rise."""
    return rising_alert_outputs(readings(spark, base_dir))[1]


def sensor_event_timer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-time timers 5 s after each reading, one firing per sensor and time."""
    return alerts.event_timers(readings(spark, base_dir), "id", "ts", 5)


def sensor_proc_timer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processing-time timers 5 s after each arrival, one firing per sensor and time."""
    return alerts.processing_timers(readings(spark, base_dir), "id", "arrival_time", 5)


# ---------------------------------------------------------------- curated readings

def one_spelling(name: str = "id") -> F.Column:
    """An id without spaces at its ends and with A-Z in lower case; nothing else changes."""
    return F.translate(F.trim(F.col(name)), string.ascii_uppercase, string.ascii_lowercase)


def curated(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Main output: one row per reading, repeated messages merged.  Side output: rows without a level."""
    found = (df.where(F.col("vc").isNotNull())
             .groupBy(one_spelling().alias("id"), "ts", "vc")
             .agg(F.min(F.struct("seq", "arrival_time")).alias("_first"), F.count(F.lit(1)).alias("deliveries")))
    return found.select("id", "ts", "vc", F.col("_first.seq").alias("first_seq"),
                        F.col("_first.arrival_time").alias("first_arrival"),
                        "deliveries"), df.where(F.col("vc").isNull())


def sensor_readings_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated readings; rows without a level are stored apart in the shared folder."""
    found, unreadable = curated(readings(spark, base_dir))
    unreadable.write.parquet(scratch_path(spark, "unreadable-levels"))
    return found


# ---------------------------------------------------------------- SQL and functions

VIEW_QUERY = "SELECT id, ts, vc, seq FROM sensor_readings"


def query_view(df: DataFrame) -> DataFrame:
    """Register ``df`` (a table or a stream) as ``sensor_readings`` and run the view query on it."""
    df.createOrReplaceTempView("sensor_readings")
    return df.sparkSession.sql(VIEW_QUERY)


def sensor_sql_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings registered as a named view and selected in SQL."""
    return query_view(readings(spark, base_dir))


def sensor_sql_inline(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL over a readings table passed as an object, never registered by name."""
    return spark.sql("SELECT id, ts, vc FROM {r} WHERE vc > 100", r=readings(spark, base_dir))


def sensor_id_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of each sensor id through a scalar function registered by name."""
    register_functions(spark)
    return spark.sql("SELECT id, seq, char_length_udf(id) AS id_len FROM {r}", r=readings(spark, base_dir))


def id_length_inline(df: DataFrame) -> DataFrame:
    """The same scalar function called inline."""
    return df.select("id", "seq", char_length("id").alias("id_len"))


def sensor_id_split_lateral(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor ids cut at underscores by a table function in a lateral join."""
    register_functions(spark)
    return spark.sql(
        "SELECT r.id, r.seq, t.pos, t.piece FROM {r} r, LATERAL split_pieces(r.id, '_') t",
        r=readings(spark, base_dir))


def sensor_id_split_left_lateral(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same, keeping readings for which the function yields nothing."""
    register_functions(spark)
    return spark.sql(
        "SELECT r.id, r.seq, t.pos, t.piece FROM {r} r "
        "LEFT JOIN LATERAL split_pieces(r.id, '_') t ON true",
        r=readings(spark, base_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over views named like the
# tables; the tests compare each job with its statement.

SELECT_WHERE_SQL = "SELECT id, ts, vc FROM sensor_readings WHERE id = 'st_east_000007'"

SQL_VIEW_SQL = "SELECT id, ts, vc, seq FROM sensor_readings"

SQL_INLINE_SQL = "SELECT id, ts, vc FROM sensor_readings WHERE vc > 100"

KEYED_PROJECT_SQL = "SELECT id || 'process' AS id, ts, vc + 1000 AS vc, seq FROM sensor_readings"

LEVEL_SPLIT_SQL = """
SELECT id, seq, vc, CASE WHEN vc <= 5 THEN 'main' ELSE 'side' END AS route FROM sensor_readings"""

CONTROL_ROUTING_SQL = """
SELECT r.id, r.seq,
       CASE WHEN c.value = '1' THEN '1' WHEN c.value = '2' THEN '2' ELSE 'default' END AS branch
FROM sensor_readings r ASOF LEFT JOIN control_changes c ON r.seq > c.seq"""

ALL_READINGS_SQL = "SELECT id, ts, vc, seq FROM sensor_readings"

ROLLING_SUM_SQL = """
SELECT id, seq, arg_min(ts, seq) OVER (PARTITION BY id) AS first_ts,
       CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq) AS BIGINT) AS vc_sum
FROM sensor_readings"""

ROLLING_MAX_SQL = """
SELECT id, seq, arg_min(ts, seq) OVER (PARTITION BY id) AS first_ts,
       max(vc) OVER (PARTITION BY id ORDER BY seq) AS vc_max
FROM sensor_readings"""

ROLLING_MAX_BY_SQL = """
WITH k AS (
  SELECT id, seq, ts, vc,
         CASE WHEN vc IS NOT NULL
              THEN CAST(vc AS HUGEINT) * 1000000000000000000 + (1000000000000000000 - seq) END AS key
  FROM sensor_readings)
SELECT id, seq,
       CAST(1000000000000000000 - max(key) OVER w % 1000000000000000000 AS BIGINT) AS max_seq,
       arg_max(ts, key) OVER w AS max_ts,
       CAST(max(key) OVER w // 1000000000000000000 AS INTEGER) AS max_vc
FROM k WINDOW w AS (PARTITION BY id ORDER BY seq)"""

ROLLING_REDUCE_SQL = """
SELECT id, seq, ts, max(vc) OVER (PARTITION BY id ORDER BY seq) AS vc_max FROM sensor_readings"""

GROUP_SUM_SQL = "SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM sensor_readings GROUP BY id"

SUM_CHANGELOG_SQL = """
WITH s AS (
  SELECT id, seq, coalesce(vc, 0) AS v,
         sum(coalesce(vc, 0)) OVER w AS s, row_number() OVER w AS n
  FROM sensor_readings
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id, seq, true AS is_add, CAST(s AS BIGINT) AS vc_sum FROM s WHERE n = 1
UNION ALL SELECT id, seq, false, CAST(s - v AS BIGINT) FROM s WHERE n > 1 AND v <> 0
UNION ALL SELECT id, seq, true, CAST(s AS BIGINT) FROM s WHERE n > 1 AND v <> 0"""

RUNNING_AVG_SQL = """
SELECT id, seq, avg(vc) OVER (PARTITION BY id ORDER BY seq) AS vc_avg FROM sensor_readings"""

TOP3_ROLLING_SQL = """
SELECT id, seq,
       coalesce(list_slice(list_reverse_sort(list(vc) FILTER (WHERE vc IS NOT NULL)
                OVER (PARTITION BY id ORDER BY seq)), 1, 3), []) AS top3
FROM sensor_readings"""

DEDUP_FIRST_SQL = """
SELECT id, vc, arg_min(ts, seq) AS ts, min(seq) AS seq FROM sensor_readings GROUP BY id, vc"""

JUMP_ALERT_SQL = """
WITH r AS (
  SELECT id, seq, ts, vc, lag(vc, 1, 0) OVER (PARTITION BY id ORDER BY seq) AS prev_vc
  FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, seq, ts, vc, prev_vc FROM r WHERE abs(vc - prev_vc) > 10"""

UDAF_AVG_SQL = "SELECT id, avg(vc) AS vc_avg FROM sensor_readings GROUP BY id"

TOP2_SQL = """
SELECT id, vc, CAST(r AS VARCHAR) AS rank FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS r
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE r <= 2"""

EVENT_TIMER_SQL = """
SELECT DISTINCT id, make_timestamp((ts + 5) * 1000000) AS fire_time FROM sensor_readings"""

PROC_TIMER_SQL = """
SELECT DISTINCT id,
       make_timestamp(epoch_us(arrival_time) // 1000 * 1000 + 5000000) AS fire_time
FROM sensor_readings"""

ID_LENGTH_SQL = "SELECT id, seq, CAST(length(id) AS INTEGER) AS id_len FROM sensor_readings"

_PIECES = """
WITH p AS (
  SELECT id, seq, CASE WHEN rtrim(id, '_') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(id, '_'), '_') END AS parts
  FROM sensor_readings)"""

ID_SPLIT_LATERAL_SQL = _PIECES + """
SELECT id, seq, CAST(i AS INTEGER) AS pos, parts[i] AS piece
FROM p, LATERAL (SELECT unnest(generate_series(1, len(parts))) AS i) g"""

ID_SPLIT_LEFT_LATERAL_SQL = ID_SPLIT_LATERAL_SQL + """
UNION ALL SELECT id, seq, NULL, NULL FROM p WHERE len(parts) = 0"""

READINGS_CLEAN_SQL = """
SELECT translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id, ts, vc,
       min(seq) AS first_seq, arg_min(arrival_time, seq) AS first_arrival, count(*) AS deliveries
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY 1, 2, 3"""
