"""Per-row results of a stream, carried from one micro-batch to the next.

Structured Streaming emits aggregates per key and batch, not per input row,
and rejects OVER windows on streams.  Here each micro-batch is processed as a
bounded DataFrame with the skew-safe batch operators, combined with the state
left by the batch before, and the new state is written under the batch id.
State and output of batch ``n`` depend only on the state of batch ``n - 1``
and the batch's own rows, and both are overwritten when a batch is replayed,
so a restart from the checkpoint neither loses nor repeats anything.

The source must deliver arrivals in order across batches, as the
``seq_range`` source does.
"""

from __future__ import annotations

import os
from typing import Callable

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tidemark.sinks.storage import open_folder
from tidemark.sinks.upsert import BATCH


class BatchState:
    """A state table versioned by micro-batch id under ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def version(self, batch_id: int) -> str:
        return os.path.join(self.path, f"{BATCH}={batch_id}")

    def before(self, spark: SparkSession, batch_id: int, schema) -> DataFrame | None:
        """State left by the batch before ``batch_id`` (none for the first batch)."""
        if batch_id == 0:
            return None
        return spark.read.schema(schema).parquet(self.version(batch_id - 1))

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.version(batch_id))

    def latest(self, spark: SparkSession, schema) -> DataFrame:
        """State left by the last batch; empty if none ran."""
        system, path = open_folder(self.path)
        ids = [int(f.base_name.partition("=")[2]) for f in system.get_file_info(fs.FileSelector(path))
               if f.base_name.startswith(f"{BATCH}=")]
        return self.before(spark, max(ids) + 1, schema) if ids else spark.createDataFrame([], schema)


def batch_output(path: str, batch_id: int) -> str:
    return os.path.join(path.rstrip("/"), f"{BATCH}={batch_id}")


def continued(step: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]], state: BatchState,
              schema: str, out: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body of a job with carried state.

    ``step`` takes a batch and the state before it (empty at first) and returns the
    batch's results, appended under ``out``, and the state after it.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = state.before(spark, batch_id, schema)
        rows = batch.persist()
        try:
            found, after = step(rows, spark.createDataFrame([], schema) if before is None else before)
            found.write.mode("overwrite").parquet(batch_output(out, batch_id))
            state.write(after, batch_id)
        finally:
            rows.unpersist()

    return run
