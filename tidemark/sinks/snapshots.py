"""A keyed table that batches are merged into, with snapshots that keep reading cheap.

Each batch writes only the rows it changes.  Every few batches all current rows are
written as a snapshot, so a reader opens one snapshot and the few batches after it,
however many there were.  A manifest row, which appears at once when its write is
complete, names the files that make up the table; readers see a batch whole or not
at all.  A batch that the manifest already names is not merged again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MANIFEST = "batch bigint, snapshot bigint, changes array<bigint>"


class SnapshotTable:
    """Rows of ``schema`` keyed by ``keys``; a snapshot is written every ``every`` batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], every: int = 10):
        self.path, self.schema, self.keys, self.every = path.rstrip("/"), schema, keys, every
        spark.createDataFrame([], MANIFEST).write.mode("ignore").parquet(f"{self.path}/manifest/start")

    def _manifests(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MANIFEST).option("recursiveFileLookup", True).parquet(f"{self.path}/manifest")

    def _latest(self, spark: SparkSession) -> Row:
        found = self._manifests(spark).orderBy(F.desc("batch")).first()
        return found or Row(batch=-1, snapshot=None, changes=[])

    def _rows(self, spark: SparkSession, folder: str, batch: int) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{self.path}/{folder}/{batch}").withColumn("_batch", F.lit(batch))

    def _content(self, spark: SparkSession, listed: Row) -> DataFrame:
        parts = [self._rows(spark, "changes", b) for b in listed["changes"]]
        if listed["snapshot"] is not None:
            parts.append(self._rows(spark, "snapshots", listed["snapshot"]))
        if not parts:
            return spark.createDataFrame([], self.schema)
        versions = parts[0]
        for part in parts[1:]:
            versions = versions.unionByName(part)
        values = [c for c in versions.columns if c not in (*self.keys, "_batch")]
        return versions.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v")).select(*self.keys, "_v.*")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        return self._content(spark, self._latest(spark))

    def changes(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return self._rows(spark, "changes", batch_id).drop("_batch")

    def batches(self, spark: SparkSession) -> list[int]:
        """All batches merged so far."""
        return [row["batch"] for row in self._manifests(spark).select("batch").orderBy("batch").collect()]

    def merge(self, spark: SparkSession, batch_id: int, changed: Callable[[DataFrame], DataFrame]) -> None:
        """Write the rows that ``changed`` derives from the current ones; batches come in ascending order."""
        before = self._latest(spark)
        if before["batch"] >= batch_id:
            return
        changed(self._content(spark, before)).write.mode("overwrite").parquet(f"{self.path}/changes/{batch_id}")
        listed = Row(batch=batch_id, snapshot=before["snapshot"], changes=[*before["changes"], batch_id])
        if len(listed["changes"]) >= self.every:
            self._content(spark, listed).write.mode("overwrite").parquet(f"{self.path}/snapshots/{batch_id}")
            listed = Row(batch=batch_id, snapshot=batch_id, changes=[])
        spark.createDataFrame([listed], MANIFEST).coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/manifest/{batch_id}")
