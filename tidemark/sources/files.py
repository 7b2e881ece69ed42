"""Text files as tables and streams of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import configure


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of a file, or of every file in a folder."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files that arrive in ``folder`` and below, as an unbounded stream (``value``).

    Only a line feed ends a line; a carriage return belongs to it.
    """
    configure(spark)
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)
