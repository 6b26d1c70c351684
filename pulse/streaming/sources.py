"""Streaming sources with Kafka's row schema: a Kafka topic, or a folder of topic files.

The folder form is the file-backed twin of a topic: Parquet files whose rows have the
columns a Kafka source delivers (topic, partition, offset, timestamp, timestampType, key,
value). Producers append files; the stream picks new files up in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulse.sources.tables import TOPIC_SCHEMA


def topic_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the topic files under ``path`` (optionally only names matching ``file_glob``), from
    the earliest file. ``max_files_per_trigger`` or ``max_bytes_per_trigger``
    bounds a micro-batch; a single file is never split."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def kafka_range(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                ending: str = "latest") -> DataFrame:
    """Bounded batch read of a Kafka topic between offsets, over all partitions. Offsets
    are JSON such as '{"posts": {"0": 10, "1": 12}}' with an exclusive end."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting)
            .option("endingOffsets", ending).load())


def line_stream(spark: SparkSession, folder: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Newline-delimited events dropped into a landing folder, one row per line (column
    ``value``): the file-based replacement for a line-oriented network listener."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
