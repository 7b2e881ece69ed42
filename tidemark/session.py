"""Session settings and shared working folders.

The library never owns the SparkSession: callers pass theirs in.  ``configure``
sets the few run-time options that results depend on (UTC time zone, ANSI
casts, adaptive execution) and leaves everything else to the cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Options whose values change results or are needed by the stateful operators.
RUNTIME_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Spark's default and ours for how much packed data one task reads.  Logs unpack to ten times
# their size and more, so a task of the default size would sort gigabytes.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": ("134217728b", "33554432b"),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": ("67108864b", "16777216b"),
}

# Target number of rows handled by one ordered bucket in the skew-safe scans.
ROWS_PER_BUCKET_KEY = "spark.tidemark.scan.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 2_000_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the run-time options the operators rely on and return ``spark``."""
    for key, value in RUNTIME_OPTIONS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, (default, size) in TASK_SIZES.items():
        if spark.conf.get(key) == default:  # a size that the caller chose stays
            spark.conf.set(key, size)
    return spark


def rows_per_bucket(spark: SparkSession) -> int:
    """Rows one ordered bucket may hold before a key's sequence is split."""
    return int(spark.conf.get(ROWS_PER_BUCKET_KEY, str(DEFAULT_ROWS_PER_BUCKET)))


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system.  Only a local
    session without the setting gets a fresh private folder, which is then
    registered as the checkpoint directory so later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one job's files."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps neither repeat it nor lose it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
