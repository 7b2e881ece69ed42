"""Delimited text files declared as tables.

Text is written and read with leading and trailing spaces kept (Spark trims
them by default when writing CSV) and no header.

Tables written by :func:`write_delimited` and declared by :func:`declare_table`
return every value exactly: null is the field ``\\N``, an empty text is a quoted
empty field, and line breaks and backslashes in a text are escaped, so that a
record stays on one line and files can be split.  Plain exports
(:func:`create_file_table`) write null as an empty field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Options that keep text exact in both directions.
EXACT_TEXT = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


# Options of tables whose values come back exactly.
TABLE_TEXT = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": r"\N",
    "escape": '"',
}


def escape_breaks(text: Column) -> Column:
    """``text`` with backslashes doubled and line breaks written as ``\\n`` and ``\\r``."""
    for char, name in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
        text = F.replace(text, F.lit(char), F.lit(name))
    return text


def unescape_breaks(text: Column) -> Column:
    """The text that :func:`escape_breaks` was given."""
    parts = F.transform(F.split(text, r"\\\\", -1), lambda p: F.replace(
        F.replace(p, F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r")))
    return F.when(text.isNotNull(), F.array_join(parts, "\\"))


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
                       for f in df.schema])


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Write ``df`` as delimited text files, one line per row."""
    _texts(df, escape_breaks).write.mode(mode).options(sep=sep, **TABLE_TEXT).csv(path)


def declare_table(spark: SparkSession, name: str, ddl_schema: str, path: str,
                  sep: str = ",") -> None:
    """Register a named table over delimited files with an explicit schema (no inference)."""
    options = ", ".join(f"'{k}' r'{v}'" for k, v in {**TABLE_TEXT, "sep": sep, "path": path}.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name}_files ({ddl_schema}) USING csv OPTIONS ({options})")
    _texts(spark.table(f"{name}_files"), unescape_breaks).createOrReplaceTempView(name)


def create_file_table(spark: SparkSession, name: str, ddl_schema: str, path: str,
                      sep: str = ",") -> None:
    """Create table ``name`` over delimited files at ``path`` with an explicit schema.

    Rows inserted into the table are written as files with the same options,
    so text comes back exactly as written.  A table of that name must not exist.
    """
    options = ", ".join(f"'{k}' '{v}'" for k, v in {**EXACT_TEXT, "sep": sep}.items())
    spark.sql(f"CREATE TABLE {name} ({ddl_schema}) USING csv OPTIONS ({options}) LOCATION '{path}'")


def stream_table(spark: SparkSession, ddl_schema: str, path: str, sep: str = ",",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same delimited files read as a stream with the declared schema."""
    reader = spark.readStream.schema(ddl_schema).options(sep=sep, **TABLE_TEXT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _texts(reader.csv(path), unescape_breaks)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")
