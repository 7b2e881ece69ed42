"""How far users get with each item, kept current by a stream that also logs every change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path
from tidemark.sinks.snapshots import SnapshotTable
from tidemark.sources.tables import read_table
from tidemark.streaming.runner import each_batch, replayed, run_available

AT = "struct<ts: bigint, seq: bigint>"
STEPS = ["viewed", "carted", "bought"]


class ItemFunnel:
    """Users per item who viewed it, then put it in the cart, then bought it.

    A pair of user and item keeps its first view, its last purchase and its cart events,
    so late rows can still complete a sequence.  ``reached`` counts the steps done and
    ``before`` those done before the latest batch; the difference changes the item's counts.
    Once the pair has bought, nothing can change it and its cart events are dropped.
    """

    def __init__(self, spark: SparkSession, path: str, every: int = 10):
        self.pairs = SnapshotTable(
            spark, f"{path}/pairs", f"user_id bigint, item_id bigint, view {AT}, carts array<{AT}>, buy {AT}, "
            "reached int, before int", ["user_id", "item_id"], every)
        old = ", ".join(f"old_{step} bigint" for step in STEPS)
        self.items = SnapshotTable(spark, f"{path}/items", f"item_id bigint, viewed bigint, carted bigint, "
                                   f"bought bigint, {old}", ["item_id"], every)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.pairs.merge(spark, batch_id, lambda now: self._changed_pairs(now, batch))
        # Read back, so that a batch repeated after the pairs were written changes the items alike.
        moved = self.pairs.changes(spark, batch_id)
        self.items.merge(spark, batch_id, lambda now: self._changed_items(now, moved))

    @staticmethod
    def _changed_pairs(now: DataFrame, batch: DataFrame) -> DataFrame:
        at = F.struct("ts", "seq")
        new = batch.where(F.col("behavior").isin("pv", "cart", "buy")).groupBy("user_id", "item_id").agg(
            F.min(F.when(F.col("behavior") == "pv", at)).alias("new_view"),
            F.collect_set(F.when(F.col("behavior") == "cart", at)).alias("new_carts"),
            F.max(F.when(F.col("behavior") == "buy", at)).alias("new_buy"))
        known = now.withColumnsRenamed({"user_id": "_u", "item_id": "_i"})
        same = F.col("user_id").eqNullSafe(F.col("_u")) & F.col("item_id").eqNullSafe(F.col("_i"))
        merged = new.join(known, same, "left").select(
            "user_id", "item_id", F.least("view", "new_view").alias("view"),
            F.array_union(F.coalesce("carts", F.array().cast(f"array<{AT}>")), "new_carts").alias("carts"),
            F.greatest("buy", "new_buy").alias("buy"), F.coalesce("reached", F.lit(0)).alias("before"))
        carted = F.exists("carts", lambda c: c > F.col("view"))
        bought = F.exists("carts", lambda c: (c > F.col("view")) & (c < F.col("buy")))
        reached = (F.when((F.col("before") == 3) | bought, 3).when(carted, 2)
                   .when(F.col("view").isNotNull(), 1).otherwise(0))
        return merged.withColumn("reached", reached).withColumn(
            "carts", F.when(F.col("reached") < 3, F.col("carts"))).select(
            "user_id", "item_id", "view", "carts", "buy", "reached", "before")

    @staticmethod
    def _changed_items(now: DataFrame, moved: DataFrame) -> DataFrame:
        more = moved.where("reached > before").groupBy("item_id").agg(
            *[F.count_if((F.col("before") < i) & (F.col("reached") >= i)).alias(f"more_{step}")
              for i, step in enumerate(STEPS, 1)])
        known = now.select(F.col("item_id").alias("_i"), *STEPS)
        old = more.join(known, F.col("item_id").eqNullSafe(F.col("_i")), "left")
        return old.select("item_id", *[(F.coalesce(s, F.lit(0)) + F.col(f"more_{s}")).alias(s) for s in STEPS],
                          *[F.col(s).alias(f"old_{s}") for s in STEPS])

    def read(self, spark: SparkSession) -> DataFrame:
        return self.items.read(spark).select("item_id", *STEPS)

    def change_log(self, spark: SparkSession) -> DataFrame:
        """Old and new counts of every item that a batch changed; old ones are null for new items."""
        log = spark.createDataFrame([], f"batch bigint, {self.items.schema}")
        for batch in self.items.batches(spark):
            log = log.unionByName(self.items.changes(spark, batch).withColumn("batch", F.lit(batch).cast("bigint")))
        return log


def run_funnel(spark: SparkSession, base_dir: str, parts: int = 3, every: int = 10) -> ItemFunnel:
    """The funnel after the shop log came in ``parts`` batches, with a restart between them."""
    path = scratch_path(spark, "item-funnel")
    first, last = read_table(spark, base_dir, "user_behavior").agg(F.min("seq"), F.max("seq")).first()
    funnel = ItemFunnel(spark, path, every)
    for part in range(1, parts + 1):
        end = None if part == parts or first is None else first + (last - first) * part // parts
        rows = replayed(spark, base_dir, "user_behavior", "seq", end)
        run_available(each_batch(rows, funnel.write_batch, "append"), f"{path}/checkpoint")
    return funnel


def item_funnel_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who viewed, carted and bought each item, kept current by a stream with a log of its changes."""
    return run_funnel(spark, base_dir).read(spark)


# ---------------------------------------------------------------- reference SQL

ITEM_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, item_id, behavior, (ts, seq) AS pos FROM user_behavior),
v AS (SELECT user_id, item_id, min(pos) AS pos FROM e WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT v.user_id, v.item_id, min(e.pos) AS pos FROM v JOIN e
      ON e.user_id IS NOT DISTINCT FROM v.user_id AND e.item_id IS NOT DISTINCT FROM v.item_id
      AND e.behavior = 'cart' AND e.pos > v.pos GROUP BY ALL),
b AS (SELECT DISTINCT c.user_id, c.item_id FROM c JOIN e
      ON e.user_id IS NOT DISTINCT FROM c.user_id AND e.item_id IS NOT DISTINCT FROM c.item_id
      AND e.behavior = 'buy' AND e.pos > c.pos),
s AS (SELECT item_id, 1 AS viewed, 0 AS carted, 0 AS bought FROM v
      UNION ALL SELECT item_id, 0, 1, 0 FROM c UNION ALL SELECT item_id, 0, 0, 1 FROM b)
SELECT item_id, sum(viewed)::BIGINT AS viewed, sum(carted)::BIGINT AS carted, sum(bought)::BIGINT AS bought
FROM s GROUP BY item_id"""
