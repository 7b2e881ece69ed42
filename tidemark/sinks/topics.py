"""Publishing rows as messages.

Messages are ``(key, value)`` pairs of text.  With a Kafka bootstrap address
they go to the live topic through Spark's Kafka sink; otherwise they are
appended to a topic folder on shared storage, which readers of the topic
consume like the topic itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_messages(df: DataFrame, cols: list[str]) -> DataFrame:
    """One unkeyed message per row; the value is a JSON object of ``cols`` (null fields left out)."""
    return df.select(F.lit(None).cast("string").alias("key"),
                     F.to_json(F.struct(*[F.col(c) for c in cols])).alias("value"))


def publish(messages: DataFrame, topic: str, folder: str | None = None,
            bootstrap: str | None = None) -> None:
    """Write a batch of messages to ``topic``: the Kafka topic if ``bootstrap`` is set, else ``folder``."""
    if bootstrap:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save())
        return
    messages.select(F.lit(topic).alias("topic"), "key", "value").write.mode("append").parquet(folder)


def read_published(spark, folder: str, topic: str) -> DataFrame:
    """What a reader of the topic folder sees: the message values."""
    return spark.read.parquet(folder).where(F.col("topic") == topic).select("value")
