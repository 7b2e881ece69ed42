"""Partial results of a stream's micro-batches, combined when they are read.

A count or sum over a window needs no streaming state if each batch's own counts
are kept: late rows still count, and the job's memory does not grow with the
number of windows.  A batch is stored under its id, so a repeated one replaces
itself.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.sinks.upsert import BATCH


class PartialResults:
    """``partial`` of every micro-batch under ``path``; ``combine`` joins the parts."""

    def __init__(self, path: str, partial: Callable[[DataFrame], DataFrame],
                 combine: Callable[[DataFrame], DataFrame]):
        self.path, self.partial, self.combine = path.rstrip("/"), partial, combine

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.partial(batch).write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.combine(spark.read.parquet(self.path).drop(BATCH))
