"""Upserting each key's latest row into a key-value store.

The latest row per key is chosen in Spark first (one row per key, by the
largest arrival position), so the store receives one write per key and
batch.  Every write carries that position as a version: the store keeps the
value with the highest version, so replaying the same or older input leaves
it unchanged.

Clients are made on the executors by a factory, one per task, and receive
writes in batches.  :class:`VersionedFileStore` is a store on shared storage
with that contract; a client for a networked store implements the same two
methods.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.storage import open_folder


def latest_per_key(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """One row per key: ``key``, ``order`` and ``value`` (JSON of ``cols``) of its latest row."""
    latest = df.groupBy(key).agg(F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols])).alias("_l"))
    return latest.select(F.col(key).alias("key"), F.col("_l._o").alias("version"),
                         F.to_json(F.struct(*[F.col(f"_l.{c}").alias(c) for c in cols])).alias("value"))


def upsert(latest: DataFrame, client_factory, batch_size: int = 500) -> None:
    """Send ``key, version, value`` rows to the store in batches of ``batch_size`` per task."""

    def run(rows):
        client = client_factory()
        try:
            batch = []
            for r in rows:
                batch.append((r["key"], int(r["version"]), r["value"]))
                if len(batch) >= batch_size:
                    client.put_if_newer(batch)
                    batch = []
            if batch:
                client.put_if_newer(batch)
        finally:
            client.close()

    latest.foreachPartition(run)


class VersionedFileStore:
    """Key-value store on shared storage: each write batch is one JSON-lines file of versions.

    A read resolves each key to its highest version, so concurrent tasks,
    retries and replays never need coordination.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def put_if_newer(self, items) -> None:
        system, path = open_folder(self.folder)
        with system.open_output_stream(f"{path}/put-{uuid.uuid4().hex}.jsonl") as f:
            for key, version, value in items:
                f.write((json.dumps({"key": key, "version": version, "value": value}) + "\n").encode())

    def close(self) -> None:
        pass

    @staticmethod
    def read(spark: SparkSession, folder: str) -> DataFrame:
        """Current content: ``key, version, value`` with the highest version per key."""
        versions = spark.read.schema("key string, version bigint, value string").json(folder)
        return versions.groupBy("key").agg(F.max(F.struct("version", "value")).alias("_v")) \
            .select("key", F.col("_v.version").alias("version"), F.col("_v.value").alias("value"))
