"""Indexing each key's latest row as a document, through bulk requests.

Bodies follow the newline-delimited bulk format of document search engines:
an action line naming the index, the document id and an external version,
then the document itself.  Requests are flushed every ``flush_size``
documents per task.  With external versions the engine ignores a document
older than the one it holds, so a replay creates nothing twice and never
goes back in time.  :class:`BulkFolder` keeps the request bodies on shared
storage, and :func:`read_index` applies them the way the engine would.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.storage import open_folder


def bulk_lines(doc_id: str, version: int, source: str, index: str) -> str:
    action = {"index": {"_index": index, "_id": doc_id, "version": version,
                        "version_type": "external_gte"}}
    return json.dumps(action) + "\n" + source + "\n"


def index_documents(docs: DataFrame, index: str, client_factory, flush_size: int = 1000) -> None:
    """Send ``doc_id, version, source`` rows as bulk requests of ``flush_size`` documents."""

    def run(rows):
        client = client_factory()
        try:
            body, n = [], 0
            for r in rows:
                body.append(bulk_lines(r["doc_id"], int(r["version"]), r["source"], index))
                n += 1
                if n >= flush_size:
                    client.bulk("".join(body))
                    body, n = [], 0
            if body:
                client.bulk("".join(body))
        finally:
            client.close()

    docs.foreachPartition(run)


class BulkFolder:
    """Bulk client that stores each request body as one file in a shared folder."""

    def __init__(self, folder: str):
        self.folder = folder

    def bulk(self, body: str) -> None:
        system, path = open_folder(self.folder)
        with system.open_output_stream(f"{path}/bulk-{uuid.uuid4().hex}.ndjson") as f:
            f.write(body.encode())

    def close(self) -> None:
        pass


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after applying every stored request: ``doc_id, version, source``."""
    bodies = spark.read.text(folder, wholetext=True)
    pairs = bodies.select(F.split(F.regexp_replace("value", "\n$", ""), "\n").alias("ls")) \
        .select(F.explode(F.sequence(F.lit(0), F.floor(F.size("ls") / 2).cast("int") - 1)).alias("k"), "ls") \
        .select(F.get("ls", F.col("k") * 2).alias("action"), F.get("ls", F.col("k") * 2 + 1).alias("source"))
    meta = F.from_json("action", "index struct<_index:string,_id:string,version:bigint>")
    docs = pairs.select(meta["index"]["_id"].alias("doc_id"), meta["index"]["version"].alias("version"),
                        "source")
    return docs.groupBy("doc_id").agg(F.max(F.struct("version", "source")).alias("_d")) \
        .select("doc_id", F.col("_d.version").alias("version"), F.col("_d.source").alias("source"))
