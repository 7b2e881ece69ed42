"""One current profile per user, kept in a keyed table that new events are merged into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import bag_union
from tidemark.session import scratch_path
from tidemark.sinks.snapshots import SnapshotTable
from tidemark.sources.tables import read_table
from tidemark.streaming.runner import each_batch, replayed, run_available

# Each log's event time in milliseconds, and the profile value that its latest event gives.
LOGS = {"user_behavior": ("ts * 1000", None), "marketing_events": ("ts", "channel"),
        "ad_click_log": ("ts * 1000", "ad_id"), "login_log": ("event_time * 1000", "ip")}
LATEST = {"channel": "string", "ad_id": "bigint", "ip": "string"}
PROFILE = "user_id bigint, first_ms bigint, last_ms bigint, purchases bigint, " + ", ".join(
    f"{name} struct<ms: bigint, seq: bigint, value: {kind}>" for name, kind in LATEST.items())


def as_events(rows: DataFrame, log: str) -> DataFrame:
    """A log's rows in the columns that all logs share."""
    ms, gives = LOGS[log]
    bought = F.expr("behavior <=> 'buy'") if log == "user_behavior" else F.lit(False)
    return rows.select(F.lit(log).alias("log"), "user_id", "seq", F.expr(ms).alias("ms"), bought.alias("bought"),
                       *[(F.col(n) if n == gives else F.lit(None).cast(k)).alias(n) for n, k in LATEST.items()])


def merged(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """New profiles of the users in ``events``; copies of an event (equal ``seq`` in one log) count once."""
    def latest(name: str) -> F.Column:
        # A click without an ad is still the latest click; an empty channel or address says nothing.
        known = F.col("log") == "ad_click_log" if name == "ad_id" else F.col(name).isNotNull()
        return F.max(F.when(known, F.struct("ms", "seq", F.col(name).alias("value")))).alias(name)

    new = events.dropDuplicates(["log", "seq"]).groupBy("user_id").agg(
        F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"), F.count_if("bought").alias("purchases"),
        *[latest(name) for name in LATEST])
    old = profiles.select(*[F.col(c).alias(f"old_{c}") for c in profiles.columns])
    return new.join(old, F.col("user_id").eqNullSafe(F.col("old_user_id")), "left").select(
        "user_id", F.least("first_ms", "old_first_ms").alias("first_ms"),
        F.greatest("last_ms", "old_last_ms").alias("last_ms"),
        (F.col("purchases") + F.coalesce("old_purchases", F.lit(0))).alias("purchases"),
        *[F.greatest(name, f"old_{name}").alias(name) for name in LATEST])


def user_profiles(spark: SparkSession, base_dir: str, parts: int = 3, every: int = 2) -> DataFrame:
    """Profiles over clicks, app-store events, ad clicks and logins, merged in ``parts`` batches of a stream."""
    path = scratch_path(spark, "user-profiles")
    table = SnapshotTable(spark, path, PROFILE, ["user_id"], every)
    ends = {log: read_table(spark, base_dir, log).agg(F.min("seq"), F.max("seq")).first() for log in LOGS}

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.sparkSession, batch_id, lambda profiles: merged(profiles, batch))

    for part in range(1, parts + 1):
        # Copies of an event share its ``seq``, so they come in one batch.
        logs = [as_events(replayed(spark, base_dir, log, "seq", None if part == parts or first is None
                                   else first + (last - first) * part // parts), log)
                for log, (first, last) in ends.items()]
        run_available(each_batch(bag_union(logs), write, "append"), f"{path}-checkpoint")
    return table.read(spark).select(
        "user_id", F.timestamp_millis("first_ms").alias("first_seen"), F.timestamp_millis("last_ms").alias("last_seen"),
        "purchases", *[F.col(f"{name}.value").alias(f"last_{name}") for name in LATEST])


# ---------------------------------------------------------------- reference SQL

USER_PROFILES_SQL = """
WITH e AS (
  SELECT DISTINCT 'b' AS log, seq, user_id, ts * 1000 AS ms, behavior AS v, NULL::BIGINT AS ad FROM user_behavior
  UNION ALL SELECT DISTINCT 'm', seq, user_id, ts, channel, NULL FROM marketing_events
  UNION ALL SELECT DISTINCT 'a', seq, user_id, ts * 1000, NULL, ad_id FROM ad_click_log
  UNION ALL SELECT DISTINCT 'l', seq, user_id, event_time * 1000, ip, NULL FROM login_log)
SELECT user_id, make_timestamp(min(ms) * 1000) AS first_seen, make_timestamp(max(ms) * 1000) AS last_seen,
       count(*) FILTER (log = 'b' AND v = 'buy') AS purchases,
       arg_max(v, (ms, seq)) FILTER (log = 'm') AS last_channel,
       arg_max_null(ad, (ms, seq)) FILTER (log = 'a') AS last_ad_id,
       arg_max(v, (ms, seq)) FILTER (log = 'l') AS last_ip
FROM e GROUP BY user_id"""
