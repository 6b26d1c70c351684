"""Declared schemas of the input tables and a reader that applies them (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulse.session import table_path

# Captured social posts: author snapshot, optional place and optional reposted author.
TWEETS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id_str", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("friends_count", T.LongType()),
        T.StructField("followers_count", T.LongType()),
    ])),
    T.StructField("place", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("user", T.StructType([
            T.StructField("id_str", T.StringType()),
            T.StructField("screen_name", T.StringType()),
        ])),
    ])),
])

# Records of a message topic, as a Kafka source delivers them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

SCHEMAS = {"tweets": TWEETS_SCHEMA, "toot_records": TOPIC_SCHEMA}


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Scan one Parquet table of a data folder, with its declared schema when one exists."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
