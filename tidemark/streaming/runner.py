"""Start a streaming query, let it process everything available, and stop.

Queries run with ``trigger(availableNow=True)``: they process all input that
exists when they start, in as many micro-batches as the source's limits
allow, and then stop.  Progress and state live in a checkpoint folder under
the cluster's shared checkpoint directory, so running the same query again on
the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.session import configure, scratch_path
from tidemark.sources import replay
from tidemark.sources.tables import SCHEMAS, read_table, table_path


def new_checkpoint(df: DataFrame, name: str) -> str:
    """A fresh checkpoint folder for one query under the shared folder."""
    return scratch_path(df.sparkSession, f"{name}-checkpoint")


def _finished(query: StreamingQuery, timeout_s: int | None) -> StreamingQuery:
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return query


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: int | None = None) -> StreamingQuery:
    """Run ``writer`` on everything available now, wait for it to stop and re-raise failures.

    It runs as long as the input needs, unless ``timeout_s`` is given.
    """
    return _finished(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(), timeout_s)


def run_available_into(writer: DataStreamWriter, table: str, checkpoint: str,
                       timeout_s: int | None = None) -> StreamingQuery:
    """Like :func:`run_available`, appending to the catalog table ``table``."""
    return _finished(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).toTable(table), timeout_s)


def each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None],
               mode: str = "update") -> DataStreamWriter:
    """A writer that hands every micro-batch and its id to ``fn``."""
    configure(stream.sparkSession)
    return stream.writeStream.outputMode(mode).foreachBatch(fn)


def to_files(stream: DataFrame, path: str, fmt: str = "parquet",
             partition_by: list[str] | None = None, **options) -> DataStreamWriter:
    """Append-mode file sink; its commit log makes the written files exactly-once.

    ``partition_by`` writes one sub-folder per value of those columns.
    """
    configure(stream.sparkSession)
    w = stream.writeStream.outputMode("append").format(fmt).option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in options.items():
        w = w.option(k, v)
    return w


def replayed(spark: SparkSession, base_dir: str, name: str, seq: str, end_seq: int | None) -> DataFrame:
    """A stored log served as a stream in arrival order, up to position ``end_seq`` if given."""
    configure(spark)
    replay.register(spark)
    reader = spark.readStream.format(replay.NAME).option("path", table_path(base_dir, name)) \
        .option("seq", seq).schema(SCHEMAS[name])
    if end_seq is not None:
        reader = reader.option("endSeq", end_seq)
    return reader.load()


def halfway(spark: SparkSession, base_dir: str, name: str, seq: str) -> int:
    """The position in the middle of a log."""
    lo, hi = read_table(spark, base_dir, name).agg(F.min(seq), F.max(seq)).first()
    return (lo + hi) // 2 if lo is not None else 0


def two_runs(spark, base_dir, build, name: str) -> str:
    """Run a per-batch job on the first half of a log, stop, and resume it on the rest.

    ``build(end_seq)`` returns the stream writer of one run; both runs share
    one checkpoint, so the second resumes after the first one's last batch.
    """
    checkpoint = scratch_path(spark, f"{name}-checkpoint")
    for end in (halfway(spark, base_dir, *build.log), None):
        run_available(build(end), checkpoint)
    return checkpoint


def with_clock(stream: DataFrame, name: str) -> DataFrame:
    """Add the clock time at which a row's micro-batch began.

    Spark writes that time to the checkpoint before the batch runs, so a batch that is
    run again after a failure gives its rows the same time.
    """
    return stream.withColumn(name, F.current_timestamp())
