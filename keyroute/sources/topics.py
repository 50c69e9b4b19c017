"""Topics as sources and sinks: Kafka when its connector is on the classpath,
otherwise a folder of parquet files with Kafka's record columns.

Raw records have ``key BINARY, value BINARY, topic, partition, offset,
timestamp``; typed keyed records carry a decoded ``key`` and a ``value``
struct.  Reads start from the earliest offset.  Kafka writes ask for
acknowledgement by all in-sync replicas (delivery is at least once); folder
writes through the file sink are exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyroute.sources.tables import ANY_AGE
from keyroute.sources.wire import RAW_SCHEMA

KAFKA = "kafka"
FOLDER = "parquet"


def read_topic(spark: SparkSession, location: str, topic: str, fmt: str = FOLDER,
               options: dict | None = None) -> DataFrame:
    """All records of ``topic`` from the earliest offset, as a batch.

    ``location`` is ``kafka.bootstrap.servers`` for Kafka or the root folder of
    topic folders (``<location>/<topic>``)."""
    if fmt == KAFKA:
        reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", location)
                  .option("subscribe", topic).option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in RAW_SCHEMA.fields])
    return spark.read.parquet(f"{location.rstrip('/')}/{topic}")


def stream_topic(spark: SparkSession, location: str, topic: str, fmt: str = FOLDER, schema=None,
                 options: dict | None = None) -> DataFrame:
    """``topic`` as a stream from the earliest offset (on first start; later
    starts continue from the query's checkpoint)."""
    if fmt == KAFKA:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", location)
                  .option("subscribe", topic).option("startingOffsets", "earliest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in RAW_SCHEMA.fields])
    path = f"{location.rstrip('/')}/{topic}"
    return spark.readStream.schema(schema or spark.read.parquet(path).schema).options(**ANY_AGE).parquet(path)


def write_topic(df: DataFrame, location: str, topic: str, fmt: str = FOLDER,
                options: dict | None = None) -> None:
    """Append records to ``topic``.  For Kafka, ``key`` and ``value`` must be
    binary (see :mod:`keyroute.functions.avro` for framing typed values)."""
    if fmt == KAFKA:
        writer = (df.select("key", "value").write.format("kafka")
                  .option("kafka.bootstrap.servers", location).option("topic", topic)
                  .option("kafka.acks", "all"))
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    df.write.mode("append").parquet(f"{location.rstrip('/')}/{topic}")


def stream_to_topic(df: DataFrame, location: str, topic: str, checkpoint: str, fmt: str = FOLDER,
                    options: dict | None = None):
    """Start a streaming append of ``df`` to ``topic`` under ``checkpoint``;
    returns the ``DataStreamWriter`` ready for a trigger and ``start()``."""
    if fmt == KAFKA:
        writer = (df.select("key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", location).option("topic", topic)
                  .option("kafka.acks", "all"))
    else:
        writer = df.writeStream.format("parquet").option("path", f"{location.rstrip('/')}/{topic}")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.option("checkpointLocation", checkpoint)


def typed_records(raw: DataFrame, key: F.Column, value: F.Column) -> DataFrame:
    """Raw records with the key and value decoded by the given expressions."""
    return raw.select(key.alias("key"), value.alias("value"), "topic", "partition", "offset", "timestamp")


def print_records(df: DataFrame, checkpoint: str):
    """Console sink of a keyed stream: key and the value rendered as JSON."""
    from keyroute.functions.labels import json_text
    return (df.select("key", json_text(F.col("value")).alias("value")).writeStream.format("console")
            .option("truncate", "false").option("checkpointLocation", checkpoint))
