"""Traffic and marketing metrics: page views, unique visitors, marketing and
ad-click counts, overall and per event-time window.

All counts are hash aggregations, so Spark combines partial counts before the
shuffle and a hot key (one crawler, one ad, one channel) costs one row per task.
Running totals over the whole log use the bucketed prefix scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import Running, keyed_running
from tidemark.operators.windows import millis_to_second_time, window_aggregate
from tidemark.sources.tables import read_table

PAGE_VIEW = "pv"


def behavior_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_behavior")


def is_page_view() -> F.Column:
    return F.coalesce(F.col("behavior") == F.lit(PAGE_VIEW), F.lit(False))


def page_view_total(df: DataFrame) -> DataFrame:
    """One row: behaviour 'pv' and the number of page-view rows (0 if none)."""
    return df.where(is_page_view()).agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit(PAGE_VIEW).alias("behavior"), "n")


def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total page views."""
    return page_view_total(behavior_log(spark, base_dir))


def page_views_so_far(df: DataFrame) -> DataFrame:
    """After every row in arrival order, the number of page views up to it (copies included)."""
    out = keyed_running(df.select("seq", is_page_view().cast("long").alias("_pv")), [], ["seq"],
                        [Running("pv_so_far", F.col("_pv"), "sum")], frame="range")
    return out.select("seq", "pv_so_far")


def page_views_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views so far, after every behaviour row."""
    return page_views_so_far(behavior_log(spark, base_dir))


def unique_visitor_total(df: DataFrame) -> DataFrame:
    """Exact number of distinct users with a page view."""
    return df.where(is_page_view()).agg(F.countDistinct("user_id").alias("uv"))


def unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users with at least one page view."""
    return unique_visitor_total(behavior_log(spark, base_dir))


def unique_visitors_so_far(df: DataFrame) -> DataFrame:
    """After every row in arrival order, the distinct page-viewing users so far.

    Each user's first page view is found by a hash aggregation; a running sum
    of those first views along the arrival order gives the count, with no
    per-row set of users.
    """
    firsts = (df.where(is_page_view()).groupBy("user_id").agg(F.min("seq").alias("seq"))
              .select("seq", F.lit(1).cast("long").alias("_w"), F.lit(False).alias("_row")))
    rows = df.select("seq", F.lit(0).cast("long").alias("_w"), F.lit(True).alias("_row"))
    out = keyed_running(rows.unionByName(firsts), [], ["seq"],
                        [Running("uv_so_far", F.col("_w"), "sum")], frame="range")
    return out.where(F.col("_row")).select("seq", "uv_so_far")


def unique_visitors_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct page-viewing users so far, after every behaviour row."""
    return unique_visitors_so_far(behavior_log(spark, base_dir))


def hourly_views_and_visitors(df: DataFrame) -> DataFrame:
    """Page views and distinct visitors per hour of event time (late rows included)."""
    pv = df.where(is_page_view())
    out = window_aggregate(pv, [], F.timestamp_seconds("ts"), "1 hour",
                           {"pv": F.count(F.lit(1)), "uv": F.countDistinct("user_id")})
    return out.select("window_start", "window_end", "pv", "uv")


def page_views_uv_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and distinct visitors per hour."""
    return hourly_views_and_visitors(behavior_log(spark, base_dir))


def marketing_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "marketing_events")


def count_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per distinct combination of ``keys``, values as written (null is a group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def marketing_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events per channel and behaviour."""
    return count_by(marketing_log(spark, base_dir), ["channel", "behavior"])


def marketing_by_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events per behaviour over all channels."""
    return count_by(marketing_log(spark, base_dir), ["behavior"])


def with_event_time(df: DataFrame, millis: str = "ts", delay: str = "5 seconds") -> DataFrame:
    """Event time computed from milliseconds cut to whole seconds, with a watermark.

    The watermark bounds the state of the same job on a stream; a bounded read
    ignores it, so nothing is dropped there.
    """
    return df.withColumn("event_time", millis_to_second_time(millis)) \
        .withWatermark("event_time", delay)


def channel_minutes(df: DataFrame) -> DataFrame:
    """Marketing events per channel, behaviour and minute of event time."""
    out = window_aggregate(with_event_time(df), ["channel", "behavior"], F.col("event_time"),
                           "1 minute", {"n": F.count(F.lit(1))})
    return out.select("window_start", "window_end", "channel", "behavior", "n")


def marketing_by_channel_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events per channel and behaviour per minute."""
    return channel_minutes(marketing_log(spark, base_dir))


def clicks_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_click_log")


def ad_clicks_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per ad and province; repeated clicks all count."""
    return count_by(clicks_log(spark, base_dir), ["ad_id", "province"])


def ad_clicks_by_province_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per ad, province and hour of event time."""
    out = window_aggregate(clicks_log(spark, base_dir), ["ad_id", "province"],
                           F.timestamp_seconds("ts"), "1 hour", {"n": F.count(F.lit(1))})
    return out.select("window_start", "window_end", "ad_id", "province", "n")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over views named like the
# tables; the tests compare each job with its statement.

PAGE_VIEWS_SQL = "SELECT 'pv' AS behavior, count(*) AS n FROM user_behavior WHERE behavior = 'pv'"

PAGE_VIEWS_ROLLING_SQL = """
SELECT seq, CAST(sum(CASE WHEN behavior = 'pv' THEN 1 ELSE 0 END) OVER (ORDER BY seq) AS BIGINT)
       AS pv_so_far
FROM user_behavior"""

UNIQUE_VISITORS_SQL = "SELECT count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv'"

UNIQUE_VISITORS_ROLLING_SQL = """
WITH f AS (SELECT user_id, min(seq) AS s FROM user_behavior WHERE behavior = 'pv' GROUP BY user_id),
c AS (SELECT s, count(*) AS k FROM f GROUP BY s),
u AS (SELECT DISTINCT seq FROM user_behavior),
r AS (SELECT u.seq, CAST(sum(coalesce(c.k, 0)) OVER (ORDER BY u.seq) AS BIGINT) AS uv_so_far
      FROM u LEFT JOIN c ON u.seq = c.s)
SELECT b.seq, r.uv_so_far FROM user_behavior b JOIN r ON b.seq = r.seq"""

PV_UV_HOURLY_SQL = """
SELECT make_timestamp(ts // 3600 * 3600 * 1000000) AS window_start,
       make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY ts // 3600"""

MARKETING_BY_CHANNEL_SQL = """
SELECT channel, behavior, count(*) AS n FROM marketing_events GROUP BY channel, behavior"""

MARKETING_BY_BEHAVIOR_SQL = "SELECT behavior, count(*) AS n FROM marketing_events GROUP BY behavior"

MARKETING_BY_CHANNEL_MINUTE_SQL = """
SELECT make_timestamp((ts // 1000) // 60 * 60 * 1000000) AS window_start,
       make_timestamp(((ts // 1000) // 60 * 60 + 60) * 1000000) AS window_end,
       channel, behavior, count(*) AS n
FROM marketing_events GROUP BY (ts // 1000) // 60, channel, behavior"""

AD_CLICKS_SQL = "SELECT ad_id, province, count(*) AS n FROM ad_click_log GROUP BY ad_id, province"

AD_CLICKS_HOURLY_SQL = """
SELECT make_timestamp(ts // 3600 * 3600 * 1000000) AS window_start,
       make_timestamp((ts // 3600 * 3600 + 3600) * 1000000) AS window_end,
       ad_id, province, count(*) AS n
FROM ad_click_log GROUP BY ts // 3600, ad_id, province"""
