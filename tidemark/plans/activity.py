"""User activity across the shop's logs: sessions, install attribution and the most viewed items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import bag_union
from tidemark.operators.scan import Running, keyed_running
from tidemark.operators.windows import gap_sessions, window_aggregate
from tidemark.plans.traffic import behavior_log, is_page_view, marketing_log
from tidemark.sources.tables import read_table

SESSION_GAP_MS = 30 * 60 * 1000


def activity_sessions(logs: dict[str, DataFrame], gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each user over several logs together, with the number of events from each.

    ``logs`` maps a count column to rows of ``user_id, ms, seq``.  Delivered copies
    of an event (equal ``seq`` in one log) count once.
    """
    events = bag_union([df.select("user_id", "ms", "seq", F.lit(name).alias("log")) for name, df in logs.items()])
    events = events.dropDuplicates(["log", "seq"])
    counted = events.select("user_id", "ms", *[(F.col("log") == name).cast("long").alias(name) for name in logs])
    found = gap_sessions(counted, ["user_id"], "ms", gap_ms, {name: name for name in logs})
    return found.select("user_id", F.timestamp_millis("session_first").alias("session_start"),
                        F.timestamp_millis("session_last").alias("session_end"), *logs)


def user_activity_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions over clicks, app-store events, ad clicks and logins, ended by 30 idle minutes."""
    def log(name: str, ms: F.Column) -> DataFrame:
        return read_table(spark, base_dir, name).select("user_id", ms.alias("ms"), "seq")

    return activity_sessions({
        "behaviors": log("user_behavior", F.col("ts") * 1000),
        "marketing": log("marketing_events", F.col("ts")),
        "ad_clicks": log("ad_click_log", F.col("ts") * 1000),
        "logins": log("login_log", F.col("event_time") * 1000)})


def credited_installs(events: DataFrame) -> DataFrame:
    """Downloads per channel and the installs credited to it: the user's latest download before each.

    Installs without an earlier download are counted in one row that is not credited.
    """
    download = F.col("behavior") == "download"
    rows = events.where(F.col("behavior").isin("download", "install")).dropDuplicates(["seq"])
    latest = F.when(download, F.struct("ts", "seq", "channel"))
    rows = keyed_running(rows, ["user_id"], ["ts", "seq"], [Running("_last", latest, "max")], frame="before")
    credited = download | F.col("_last").isNotNull()
    return (rows.groupBy(credited.alias("credited"),
                         F.when(download, F.col("channel")).otherwise(F.col("_last.channel")).alias("channel"))
            .agg(F.count_if(download).alias("downloads"), F.count_if(~download).alias("installs")))


def install_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which channel brings installs."""
    return credited_installs(marketing_log(spark, base_dir))


def top_items(clicks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed items of every hour, ties to the smaller item id."""
    per_item = window_aggregate(clicks.where(is_page_view()), ["item_id"], F.timestamp_seconds("ts"), "1 hour",
                                {"views": F.count(F.lit(1)), "visitors": F.countDistinct("user_id")})
    # A limit on the row number lets Spark keep only n rows per hour and task before the shuffle.
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("views"), "item_id"))
    return per_item.withColumn("item_rank", rank).where(F.col("item_rank") <= n).select(
        "window_start", "item_rank", "item_id", "views", "visitors")


def item_top_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most viewed shop items of every hour, with their views and visitors."""
    return top_items(behavior_log(spark, base_dir))


def conversions(clicks: DataFrame, behavior: DataFrame, within: int = 86_400) -> DataFrame:
    """Clicks of each ad, and the purchases and buyers credited to it.

    A purchase is credited to its buyer's latest click at most ``within`` seconds before it.
    Copies of an event (equal ``seq`` in one log) count once.
    """
    clicks = clicks.dropDuplicates(["seq"]).select("user_id", "ts", F.lit(0).alias("is_buy"), "seq", "ad_id")
    buys = behavior.where("behavior = 'buy' AND user_id IS NOT NULL").dropDuplicates(["seq"]).select(
        "user_id", "ts", F.lit(1).alias("is_buy"), "seq", F.lit(None).cast("bigint").alias("ad_id"))
    click = F.when(F.col("is_buy") == 0, F.struct("ts", "seq", "ad_id"))
    # A click in the second of the purchase comes before it.
    rows = keyed_running(bag_union([clicks, buys]), ["user_id"], ["ts", "is_buy", "seq"],
                         [Running("_last", click, "max")], frame="before")
    credited = (F.col("is_buy") == 1) & (F.col("_last.ts") >= F.col("ts") - within)
    return (rows.where((F.col("is_buy") == 0) | credited)
            .groupBy(F.when(F.col("is_buy") == 0, F.col("ad_id")).otherwise(F.col("_last.ad_id")).alias("ad_id"))
            .agg(F.count_if(F.col("is_buy") == 0).alias("clicks"), F.count_if(F.col("is_buy") == 1).alias("purchases"),
                 F.count_distinct(F.when(F.col("is_buy") == 1, F.col("user_id"))).alias("buyers")))


def ad_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ads lead to purchases within a day."""
    return conversions(read_table(spark, base_dir, "ad_click_log"), read_table(spark, base_dir, "user_behavior"))


def retention(rows: DataFrame) -> DataFrame:
    """Users active on each day by the day they were first seen; rows without a user or time don't count."""
    day = F.floor(F.col("ts") / 86_400).cast("int")
    days = rows.where("user_id IS NOT NULL AND ts IS NOT NULL").groupBy("user_id").agg(F.collect_set(day).alias("days"))
    active = days.select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    return active.groupBy(F.date_from_unix_date("first").alias("first_day"), (F.col("day") - F.col("first")).alias("day_no")) \
        .agg(F.count("*").alias("users"))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the users first seen on a day come back on each later day."""
    return retention(read_table(spark, base_dir, "user_behavior"))


def installed_by_day(events: DataFrame) -> DataFrame:
    """Users who have the app at the end of each day, and those gained and lost since the day before.

    Only a user's last event of a day counts, so at most one row per user and day is compared.
    """
    day = F.floor(F.col("ts") / 86_400_000).cast("int")
    ends = events.where(F.col("behavior").isin("install", "uninstall") & F.col("user_id").isNotNull()).groupBy(
        "user_id", day.alias("day")).agg((F.max_by("behavior", F.struct("ts", "seq")) == "install").alias("has"))
    had = F.lag("has", 1, False).over(Window.partitionBy("user_id").orderBy("day"))
    days = ends.withColumn("had", had).groupBy("day").agg(F.count_if(F.col("has") & ~F.col("had")).alias("gained"),
                                                          F.count_if(~F.col("has") & F.col("had")).alias("lost"))
    # One row for each day is left here.
    installed = F.sum(F.col("gained") - F.col("lost")).over(Window.orderBy("day"))
    return days.select(F.date_from_unix_date("day").alias("day"), installed.alias("installed"), "gained", "lost")


def app_installed_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users have the app installed at the end of each day."""
    return installed_by_day(read_table(spark, base_dir, "marketing_events"))


# ---------------------------------------------------------------- reference SQL

ACTIVITY_SESSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT 'b' AS log, seq, user_id, ts * 1000 AS ms FROM user_behavior
  UNION ALL SELECT DISTINCT 'm', seq, user_id, ts FROM marketing_events
  UNION ALL SELECT DISTINCT 'a', seq, user_id, ts * 1000 FROM ad_click_log
  UNION ALL SELECT DISTINCT 'l', seq, user_id, event_time * 1000 FROM login_log),
o AS (
  SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY user_id ORDER BY ms) <= 1800000 THEN 0 ELSE 1 END AS opens
  FROM e),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ms) AS no FROM o)
SELECT user_id, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS session_end,
       count(*) FILTER (log = 'b') AS behaviors, count(*) FILTER (log = 'm') AS marketing,
       count(*) FILTER (log = 'a') AS ad_clicks, count(*) FILTER (log = 'l') AS logins
FROM s GROUP BY user_id, no"""

INSTALL_ATTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT user_id, behavior, channel, ts, seq FROM marketing_events
           WHERE behavior IN ('download', 'install')),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS rn FROM e),
d AS (SELECT * FROM o WHERE behavior = 'download'),
c AS (
  SELECT true AS credited, channel, 1 AS download, 0 AS install FROM d
  UNION ALL
  SELECT d.rn IS NOT NULL, d.channel, 0, 1
  FROM (SELECT * FROM o WHERE behavior = 'install') i ASOF LEFT JOIN d ON i.user_id = d.user_id AND i.rn > d.rn)
SELECT credited, channel, CAST(sum(download) AS BIGINT) AS downloads, CAST(sum(install) AS BIGINT) AS installs
FROM c GROUP BY credited, channel"""

ITEM_TOP_HOURLY_SQL = """
WITH c AS (
  SELECT make_timestamp((ts // 3600) * 3600000000) AS window_start, item_id, count(*) AS views,
         count(DISTINCT user_id) AS visitors
  FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2)
SELECT window_start, CAST(row_number() OVER w AS INTEGER) AS item_rank, item_id, views, visitors
FROM c WINDOW w AS (PARTITION BY window_start ORDER BY views DESC, item_id) QUALIFY item_rank <= 10"""

USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(floor(ts / 86400) AS INTEGER) AS day FROM user_behavior
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT day, min(day) OVER (PARTITION BY user_id) AS first FROM d)
SELECT DATE '1970-01-01' + first AS first_day, day - first AS day_no, count(*) AS users FROM f GROUP BY ALL"""

APP_INSTALLED_DAILY_SQL = """
WITH e AS (SELECT user_id, CAST(floor(ts / 86400000) AS INTEGER) AS day, behavior, ts, seq FROM marketing_events
           WHERE behavior IN ('install', 'uninstall') AND user_id IS NOT NULL),
days AS (SELECT DISTINCT day FROM e),
state AS (SELECT d.day, e.user_id, arg_max(behavior, (ts, seq)) = 'install' AS has
          FROM days d JOIN e ON e.day <= d.day GROUP BY ALL),
step AS (SELECT day, has, coalesce(lag(has) OVER (PARTITION BY user_id ORDER BY day), false) AS had FROM state)
SELECT DATE '1970-01-01' + day AS day, count(*) FILTER (has) AS installed,
       count(*) FILTER (has AND NOT had) AS gained, count(*) FILTER (had AND NOT has) AS lost
FROM step GROUP BY day"""

AD_CONVERSIONS_SQL = """
WITH c AS (SELECT DISTINCT user_id, ad_id, ts, seq FROM ad_click_log),
b AS (SELECT DISTINCT user_id, ts, seq FROM user_behavior WHERE behavior = 'buy'),
m AS (SELECT b.seq, b.user_id, arg_max_null(c.ad_id, (c.ts, c.seq)) AS ad_id
      FROM b JOIN c ON c.user_id = b.user_id AND c.ts BETWEEN b.ts - 86400 AND b.ts GROUP BY ALL),
p AS (SELECT ad_id, count(*) AS n, count(DISTINCT user_id) AS users FROM m GROUP BY ad_id)
SELECT c.ad_id, count(*) AS clicks, coalesce(any_value(p.n), 0) AS purchases, coalesce(any_value(p.users), 0) AS buyers
FROM c LEFT JOIN p ON p.ad_id IS NOT DISTINCT FROM c.ad_id GROUP BY c.ad_id"""
