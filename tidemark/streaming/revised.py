"""Results of a stream that late rows correct.

A result belongs to one row of a key (its anchor) and depends only on the key's
rows less than ``span`` seconds later.  A late row therefore changes only
results anchored in the ``span`` before it.  Each micro-batch is stored, the
(key, day) cells whose results it may change are computed again from the stored
rows of those days, and a cell's latest results replace its earlier ones.

Everything is written under the batch id, so a repeated batch replaces itself.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.upsert import BATCH

DAY = 86_400


def _day(seconds: F.Column) -> F.Column:
    return F.floor(seconds / DAY).cast("int")


class RevisedResults:
    """``find`` applied to rows of ``key`` and ``time`` (seconds), kept right under late rows.

    ``anchor`` is the result column with the time of the anchor row; ``outputs`` are
    result columns that part the stored results into separate folders.
    """

    def __init__(self, path: str, key: str, time: str, span: int, find: Callable[[DataFrame], DataFrame],
                 anchor: str, outputs: list[str] | None = None):
        self.path, self.key, self.time, self.span = path.rstrip("/"), key, time, span
        self.find, self.anchor, self.outputs = find, anchor, outputs or []

    def _write(self, df: DataFrame, part: str, batch_id: int, by: list[str]) -> None:
        df.write.mode("overwrite").partitionBy(*by).parquet(f"{self.path}/{part}/{BATCH}={batch_id}")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch and compute the results it may change again."""
        spark, key, day = batch.sparkSession, self.key, _day(F.col(self.time))
        self._write(batch.withColumn("_day", day), "rows", batch_id, ["_day"])
        rows = spark.read.parquet(f"{self.path}/rows").where(F.col(BATCH) <= batch_id)

        new = rows.where(F.col(BATCH) == batch_id)
        changed = new.select(key, F.explode(F.array_distinct(F.array(
            F.col("_day"), _day(F.col(self.time) - self.span)))).alias("_day")).distinct()
        self._write(changed, "cells", batch_id, [])
        changed = spark.read.parquet(f"{self.path}/cells/{BATCH}={batch_id}")

        # The end of a cell also needs the first seconds of the day after it.
        needed = (changed.select(key, "_day", F.lit(True).alias("_whole"))
                  .unionByName(changed.select(key, (F.col("_day") + 1).alias("_day"), F.lit(False).alias("_whole")))
                  .groupBy(key, "_day").agg(F.max("_whole").alias("_whole")))
        around = rows.join(needed, [key, "_day"]).where(
            F.col("_whole") | (F.col(self.time) - F.col("_day") * DAY < self.span))
        found = self.find(around.select(*batch.columns)).withColumn("_day", _day(F.col(self.anchor)))
        self._write(found.join(changed, [key, "_day"], "left_semi"), "results", batch_id, self.outputs)

    def read(self, spark: SparkSession) -> DataFrame:
        """Current results: those of the latest batch that changed their cell."""
        latest = spark.read.parquet(f"{self.path}/cells").groupBy(self.key, "_day").agg(F.max(BATCH).alias(BATCH))
        found = spark.read.parquet(f"{self.path}/results")
        return found.join(latest, [self.key, "_day", BATCH], "left_semi").drop("_day", BATCH)
