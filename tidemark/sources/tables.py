"""Typed readers for the keyed event logs.

Every table is read with an explicit schema: nothing is inferred from the data,
so a file whose columns drift fails instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import configure

SCHEMAS: dict[str, T.StructType] = {
    "sensor_readings": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]),
    "bus_messages": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("msg_time", T.TimestampType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]),
    "user_behavior": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "marketing_events": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "ad_click_log": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "login_log": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "order_log": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "receipt_log": T.StructType([
        T.StructField("tx_id", T.StringType()),
        T.StructField("pay_channel", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "control_changes": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one event log with its declared schema."""
    configure(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one event log as a stream of its files, with its declared schema."""
    configure(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return file_stream(reader, table_path(base_dir, name))


def file_stream(reader, path: str):
    """Point a stream reader at ``path``: a folder of files, or one file of a folder.

    File streams watch folders; a single file is read by watching its folder
    with a filter on its name.
    """
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
