"""Message topics: a topic dump on shared storage, or a Kafka cluster.

A topic dump is a table of messages with ``topic, kafka_partition,
msg_offset, msg_key, value, msg_time``, as a connector or an archive job
writes it.  :func:`subscribe` reads one topic as a stream; the query's
checkpoint plays the part of a consumer group's committed offsets, so a
restart on the same checkpoint resumes after the last processed message.
When a Kafka bootstrap address is given, the same call reads the live topic
with Spark's Kafka source instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import OK, csv_reading, json_reading
from tidemark.session import configure
from tidemark.sources.tables import SCHEMAS, file_stream

MESSAGE_COLUMNS = ["kafka_partition", "msg_offset", "msg_key", "value"]


def topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic (exact name), values untouched, copies kept."""
    return messages.where(F.col("topic") == F.lit(topic)).select(*MESSAGE_COLUMNS)


def read_dump(spark: SparkSession, path: str, stream: bool = False,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """All messages of a topic dump, as a table or as a stream of its files."""
    configure(spark)
    schema = SCHEMAS["bus_messages"]
    if not stream:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return file_stream(reader, path)


def subscribe(spark: SparkSession, topic: str, dump_path: str | None = None,
              bootstrap: str | None = None, group: str | None = None,
              starting: str = "earliest") -> DataFrame:
    """Stream one topic from the start (``earliest``), as a consumer group would.

    With ``bootstrap`` the live Kafka topic is read (values cast to text);
    otherwise the topic dump at ``dump_path``.
    """
    if bootstrap:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap)
                  .option("subscribe", topic).option("startingOffsets", starting))
        if group:
            reader = reader.option("kafka.group.id", group)
        raw = reader.load()
        return raw.select(F.col("partition").cast("int").alias("kafka_partition"),
                          F.col("offset").alias("msg_offset"),
                          F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("value"))
    return topic_messages(read_dump(spark, dump_path, stream=True), topic)


def parsed(messages: DataFrame, fmt: str) -> DataFrame:
    """Typed readings of a topic: ``kafka_partition, msg_offset, id, ts, vc, status``.

    ``fmt`` is ``csv`` (``id,ts,vc``) or ``json``.  Values that do not fit get
    status ``bad`` and null fields, keeping their position for the quarantine.
    """
    parse = csv_reading if fmt == "csv" else json_reading
    r = parse(F.col("value"))
    return messages.select("kafka_partition", "msg_offset", r["id"].alias("id"),
                           r["ts"].alias("ts"), r["vc"].alias("vc"), r["status"].alias("status"))


def good(parsed_rows: DataFrame) -> DataFrame:
    return parsed_rows.where(F.col("status") == OK)


def quarantined(parsed_rows: DataFrame) -> DataFrame:
    return parsed_rows.where(F.col("status") != OK)
