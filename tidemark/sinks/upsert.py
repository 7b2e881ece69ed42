"""An idempotent upsert table for streaming aggregates.

Each micro-batch of an update-mode query holds the current value of every key
it changed.  ``write_batch`` stores the batch under its batch id, overwriting
that batch only, so a batch replayed after a failure replaces its own earlier
attempt and is never counted twice.  ``read`` returns, per key, the row of the
latest batch: the table's current content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


class UpsertTable:
    """Rows keyed by ``keys`` under ``path``; the last written batch wins per key."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def batch_path(self, batch_id: int) -> str:
        return os.path.join(self.path, f"{BATCH}={batch_id}")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Store one micro-batch; writing the same batch id again replaces it."""
        df.write.mode("overwrite").parquet(self.batch_path(batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """Current rows: per key, the row from the latest batch that wrote it."""
        versions = spark.read.parquet(self.path)
        cols = [c for c in versions.columns if c != BATCH]
        latest = versions.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in cols if c not in self.keys]), F.col(BATCH)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in cols if c not in self.keys])
