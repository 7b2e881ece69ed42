"""User sinks with a per-task resource: open once, write each row, close.

A writer has Spark's ``ForeachWriter`` shape -- ``open(partition_id,
epoch_id)``, ``process(row)``, ``close(error)`` -- so the same object serves
``writeStream.foreach(writer)`` and, through :func:`write_partitions`, a
bounded DataFrame.  ``close`` runs after the last row and also when the task
fails.
"""

from __future__ import annotations

import json
import uuid

from tidemark.sinks.storage import open_folder


class JsonLinesWriter:
    """Writes each task's rows to one JSON-lines file in a shared folder.

    The file is written under a temporary name and renamed into place only
    when the task succeeds, replacing any earlier attempt of the same
    partition and epoch, so retried tasks leave exactly one copy.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._file = None
        self._system = None
        self._tmp = None
        self._final = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._system, path = open_folder(self.folder)
        name = f"part-{epoch_id:06d}-{partition_id:06d}.jsonl"
        self._final = f"{path}/{name}"
        self._tmp = f"{path}/_{name}.{uuid.uuid4().hex}"  # readers skip names that begin so
        self._file = self._system.open_output_stream(self._tmp)
        return True

    def process(self, row) -> None:
        self._file.write((json.dumps(row.asDict(), ensure_ascii=False) + "\n").encode())

    def close(self, error) -> None:
        if self._file is None:
            return
        self._file.close()
        self._file = None
        if error is None:
            self._system.move(self._tmp, self._final)
        else:
            self._system.delete_file(self._tmp)


def write_partitions(df, writer_factory, epoch_id: int = 0) -> None:
    """Run a ForeachWriter-shaped writer over every partition of a bounded DataFrame."""

    def run(rows):
        from pyspark import TaskContext

        writer = writer_factory()
        ctx = TaskContext.get()
        if not writer.open(ctx.partitionId(), epoch_id):
            return
        error = None
        try:
            for row in rows:
                writer.process(row)
        except Exception as exc:
            error = exc
            raise
        finally:
            writer.close(error)

    df.foreachPartition(run)
