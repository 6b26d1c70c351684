"""Publishing key/value messages to a topic: a Kafka topic, or the file-backed twin used
where no broker runs (a folder of Parquet files with Kafka's row schema)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulse.operators.ranking import number_rows
from pulse.sources.tables import TOPIC_SCHEMA
from pulse.streaming.sinks import SNAPSHOT_PREFIX, snapshot_ids, start_batches

DEFAULT_PARTITIONS = 8


def as_messages(df: DataFrame, key: str | None, value: str) -> DataFrame:
    """Project a frame to message columns: key and value as bytes (strings are UTF-8)."""
    def to_bytes(name):
        c = F.col(name)
        return c if dict(df.dtypes)[name] == "binary" else F.encode(c.cast("string"), "UTF-8")
    k = to_bytes(key) if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), to_bytes(value).alias("value"))


# Below the topic's folder, where readers of the topic don't look.
OFFSETS = "_offsets"
MESSAGE_COLUMNS = [f.name for f in TOPIC_SCHEMA]


def numbered_messages(messages: DataFrame, topic: str, partitions: int, following: dict[int, int],
                      unkeyed: int, order: Sequence[Column]) -> tuple[DataFrame, dict[int, int], int]:
    """Messages with the partition and offset that a broker would give them, the offsets that follow
    in each partition, and the number of messages without a key so far.

    All messages of a key go to one partition in ``order``; those without a key take turns. Offsets
    go on from ``following`` without gaps. They are counted in parallel, however many messages a
    partition gets."""
    by_key = F.when(F.col("key").isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64("key"), F.lit(partitions)))
    ranked = number_rows(messages.withColumn("_group", by_key.cast("int")), [F.col("_group"), *order],
                         "_rank", kind="bigint")
    # One row per partition, and one for the messages without a key.
    groups = {x["_group"]: x for x in ranked.groupBy("_group").agg(
        F.min("_rank").alias("first"), F.count(F.lit(1)).alias("n")).collect()}
    loose, before = groups.pop(-1, None), dict(following)
    n_loose, first_loose = (loose.n, loose.first) if loose else (0, 0)
    starts = {p: before.get(p, 0) - (groups[p].first if p in groups else 0) for p in range(partitions)}
    turn = F.col("_rank") - F.lit(first_loose)
    place = F.when(F.col("_group") < 0, F.pmod(turn + unkeyed, F.lit(partitions))).otherwise(F.col("_group"))
    after = {p: before.get(p, 0) + (groups[p].n if p in groups else 0) for p in range(partitions)}
    at = lambda numbers: F.get(F.array(*[F.lit(numbers[p]).cast("long") for p in range(partitions)]),
                               F.col("partition"))
    offset = F.when(F.col("_group") < 0, at(after) + F.call_function("div", turn, F.lit(partitions))) \
        .otherwise(at(starts) + F.col("_rank"))
    records = (ranked.withColumn("partition", place.cast("int")).withColumn("offset", offset)
               .select(F.lit(topic).alias("topic"), "partition", "offset",
                       F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), "key", "value"))
    for turn_of in range(partitions):
        taken = (n_loose - (turn_of - unkeyed) % partitions + partitions - 1) // partitions
        after[turn_of] += max(taken, 0)
    return records, after, unkeyed + n_loose


def append_messages(messages: DataFrame, folder: str, topic: str, batch_id: int,
                    partitions: int = DEFAULT_PARTITIONS, order: Sequence[Column] | None = None) -> None:
    """Append messages to the folder topic as its batch ``batch_id``; the same batch may be written
    again. A topic has one writer at a time, and its batches count from 0."""
    spark = messages.sparkSession
    following, unkeyed = {}, 0
    if batch_id:
        last = spark.read.json(f"{folder}/{OFFSETS}/{SNAPSHOT_PREFIX}{batch_id - 1}").collect()
        following, unkeyed = {x.partition: x.following for x in last}, last[0].unkeyed
        partitions = len(last)
    if order is None:
        messages, order = messages.withColumn("_row", F.monotonically_increasing_id()), [F.col("_row")]
    records, following, unkeyed = numbered_messages(messages, topic, partitions, following, unkeyed, order)
    records.write.mode("overwrite").parquet(f"{folder}/{SNAPSHOT_PREFIX}{batch_id}")
    spark.createDataFrame([(p, n, unkeyed) for p, n in following.items()],
                          "partition int, following long, unkeyed long").coalesce(1) \
        .write.mode("overwrite").json(f"{folder}/{OFFSETS}/{SNAPSHOT_PREFIX}{batch_id}")


def write_topic(df: DataFrame, topic: str, key: str | None, value: str,
                folder: str | None = None, servers: str | None = None,
                partitions: int = DEFAULT_PARTITIONS) -> None:
    """Publish each row as one message keyed by ``key``: to Kafka when ``servers`` is
    given, otherwise appended to the folder topic at ``folder``."""
    messages = as_messages(df, key, value)
    if servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return
    done = snapshot_ids(df.sparkSession, f"{folder}/{OFFSETS}")
    append_messages(messages, folder, topic, done[-1] + 1 if done else 0, partitions)


def stream_to_topic(df: DataFrame, topic: str, key: str | None, value: str, checkpoint: str,
                    folder: str | None = None, servers: str | None = None,
                    partitions: int = DEFAULT_PARTITIONS) -> StreamingQuery:
    """The streaming form of :func:`write_topic`. Into a folder topic, which must be new or from the
    same checkpoint, each message goes exactly once; Kafka's sink is at-least-once, so readers of a
    Kafka topic should tolerate a repeated message after a restart."""
    messages = as_messages(df, key, value)
    if servers:
        return (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    return start_batches(messages, lambda batch, i: append_messages(batch, folder, topic, i, partitions),
                         checkpoint, "append")


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of a folder topic."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(folder).select(*MESSAGE_COLUMNS)
