"""Keyless JSON messages, one topic per indicator.

A message frame has ``topic``, ``key`` (binary, NULL for keyless) and
``value`` (JSON text).  ``MessageSink`` sends it with Spark's Kafka writer
or, where no broker is reachable, stores it as Parquet partitioned by topic
with the same columns, which a later job can replay to a broker.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class MessageSink:
    format: str = "kafka"                      # "kafka" or "parquet"
    options: dict[str, str] = field(default_factory=dict)
    path: str | None = None                    # folder for the parquet format

    @staticmethod
    def kafka(servers: str, **options: str) -> "MessageSink":
        return MessageSink("kafka", {"kafka.bootstrap.servers": servers, **options})

    @staticmethod
    def files(path: str) -> "MessageSink":
        return MessageSink("parquet", {}, path)


def publish_messages(messages: DataFrame, sink: MessageSink, mode: str = "errorifexists") -> None:
    """Send every row as one message to its ``topic`` (delivery is at least once)."""
    frame = messages.select("topic", "key", "value")
    if sink.format == "kafka":
        frame.write.format("kafka").options(**sink.options).save()
    else:
        frame.write.mode(mode).partitionBy("topic").options(**sink.options).parquet(sink.path)


def read_messages(spark: SparkSession, sink: MessageSink) -> DataFrame:
    """Messages stored by a file sink, as ``topic, key, value``."""
    return spark.read.parquet(sink.path).select("topic", "key", "value")


def publish_kafka(df: DataFrame, topic: str, servers: str) -> None:
    """Send each row of ``df`` as one keyless JSON message to ``topic`` on a Kafka cluster."""
    from pyspark.sql import functions as F
    from boletim.functions.json import json_row
    frame = json_row(df).select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), "value")
    publish_messages(frame, MessageSink.kafka(servers))
