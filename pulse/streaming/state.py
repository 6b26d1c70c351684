"""Live feeds: consecutive repeats dropped and records packed into batches, over micro-batches.

Every micro-batch runs through the block-wise operators of :mod:`pulse.operators.feeds`, so no feed
is gathered in one task. What a batch must know of earlier ones is little: the last record of each
feed, the number of records kept and the fewer than n that wait for a full group. These are tables
with one folder per micro-batch, beside the batch's output. Batch i reads the tables of batch i - 1
and writes its own, so a batch that runs again after a failure writes the same once more.

Records must arrive in the order of their offsets, as they do from a topic partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulse.operators.feeds import drop_repeats, pack_batches
from pulse.streaming.sinks import SNAPSHOT_PREFIX, snapshot_writer, start_batches

FEED = ("topic", "partition")


def with_feed(rows: DataFrame, feeds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of their feed's row in ``feeds``, null where it has none. Null keys
    equal each other."""
    right = feeds.select(F.struct(*keys).alias("_feed"), *[c for c in feeds.columns if c not in keys])
    return rows.withColumn("_feed", F.struct(*keys)).join(right, "_feed", "left").drop("_feed")


def feed_writer(folder: str, records: T.StructType, n: int | None = None, feed: Sequence[str] = FEED,
                order: str = "offset", payload: str = "value") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch's records without consecutive repeats to
    ``folder/kept`` and, with ``n``, all groups of ``n`` that it completes to ``folder/packed``."""
    keys = list(feed)
    columns = [*keys, order, payload]
    rows = T.StructType([records[c] for c in columns])
    seen = T.StructType([*rows, T.StructField("n_kept", T.LongType())])
    write = {name: snapshot_writer(f"{folder}/{name}") for name in ("kept", "packed")}
    # Only the newest tables are read again.
    write |= {name: snapshot_writer(f"{folder}/{name}", keep=2) for name in ("seen", "waiting")}

    def table(batch: DataFrame, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        spark = batch.sparkSession
        if batch_id < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{folder}/{name}/{SNAPSHOT_PREFIX}{batch_id}")

    def step(batch: DataFrame, batch_id: int) -> None:
        before = table(batch, "seen", batch_id - 1, seen)
        both = (batch.select(*columns, F.lit(False).alias("_before"))
                .unionByName(before.select(*columns, F.lit(True).alias("_before"))))
        write["kept"](drop_repeats(both, keys, order, payload).where("not _before").drop("_before"),
                      batch_id)
        kept = table(batch, "kept", batch_id, rows)
        last = both.groupBy(*keys).agg(F.max_by(F.struct(order, payload), F.col(order)).alias("_last"))
        counts = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        total = F.coalesce("n_kept", F.lit(0)) + F.coalesce("_n", F.lit(0))
        write["seen"](with_feed(with_feed(last, counts, keys), before.select(*keys, "n_kept"), keys)
                      .select(*keys, f"_last.{order}", f"_last.{payload}", total.alias("n_kept")), batch_id)
        if n:
            waiting = kept.unionByName(table(batch, "waiting", batch_id - 1, rows))
            full = pack_batches(waiting, n, keys, order, payload)
            # The groups of earlier batches come first; those that wait have no number yet.
            earlier = F.call_function("div", F.coalesce("n_kept", F.lit(0)), F.lit(n))
            numbered = with_feed(full, before.select(*keys, "n_kept"), keys)
            write["packed"](numbered.withColumn("batch_no", F.col("batch_no") + earlier).drop("n_kept"),
                            batch_id)
            packed = table(batch, "packed", batch_id, full.schema)
            upto = packed.groupBy(*keys).agg(F.max("last_offset").alias("_upto"))
            write["waiting"](with_feed(waiting, upto, keys)
                             .where(F.col("_upto").isNull() | (F.col(order) > F.col("_upto"))).drop("_upto"),
                             batch_id)

    return step


def start_feeds(records: DataFrame, folder: str, n: int | None = None, feed: Sequence[str] = FEED,
                order: str = "offset", payload: str = "value", trigger: str | None = None) -> StreamingQuery:
    """Drop repeats from a stream of records and, with ``n``, pack what stays; see
    :func:`feed_writer`. A later start on the same folder goes on where this one stops."""
    return start_batches(records, feed_writer(folder, records.schema, n, feed, order, payload),
                         f"{folder}/checkpoint", "append", trigger)
