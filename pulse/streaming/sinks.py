"""Exactly-once sinks and the run helpers for streaming queries.

* Append-mode results go to a file sink, whose commit log makes every record land once
  however often the query is stopped and restarted.
* Complete-mode results (running aggregates) are written by ``foreachBatch`` as one
  snapshot folder per batch id, overwritten when a batch is replayed, so a restart never
  doubles anything; readers take the newest finished snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulse.functions.text import one_line

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
SNAPSHOT_PREFIX = "batch_id="


def _trigger(writer, trigger: str | None):
    """None runs what is available now and stops; a duration runs on that cadence."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_append(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None, options: dict | None = None,
                 trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append every new row to files under ``path``."""
    writer = (df.writeStream.outputMode("append").format(fmt)
              .option("checkpointLocation", checkpoint).option("path", path))
    for k, v in (options or {}).items():
        writer = writer.option(k, str(v))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def snapshot_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                    fmt: str = "parquet",
                    keep: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch, post-processed by ``transform``, to
    ``path/batch_id=<id>``. Replaying a batch id overwrites the same folder. With ``keep``,
    only the newest ``keep`` snapshots written by this writer are kept: older ones that it
    wrote itself are removed once a newer one is complete (never folders of earlier runs)."""
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        target = f"{path}/{SNAPSHOT_PREFIX}{batch_id}"
        out.write.mode("overwrite").format(fmt).save(target)
        if target not in written:
            written.append(target)
        while keep is not None and len(written) > keep:
            remove_folder(batch.sparkSession, written.pop(0))
    return write


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def start_batches(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str, trigger: str | None = None) -> StreamingQuery:
    """Run a query whose batches go through ``write`` with their ids."""
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, trigger).start()


def start_snapshots(df: DataFrame, path: str, checkpoint: str, mode: str = "complete",
                    transform: Callable[[DataFrame], DataFrame] | None = None,
                    trigger: str | None = None, fmt: str = "parquet",
                    keep: int | None = None) -> StreamingQuery:
    """Run a (usually complete-mode) query, publishing each batch as a snapshot folder;
    ``keep`` bounds how many of this run's snapshots stay (see :func:`snapshot_writer`)."""
    return start_batches(df, snapshot_writer(path, transform, fmt, keep), checkpoint, mode, trigger)


def finish(query: StreamingQuery, self_stopping: bool = True) -> None:
    """Wait until a query has processed everything available, then stop it. A query
    started with the default trigger stops by itself once the input is drained."""
    if self_stopping:
        query.awaitTermination()
    else:
        query.processAllAvailable()
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def snapshot_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the finished snapshots under ``path`` (those with a _SUCCESS marker),
    read from file-system metadata only."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(ids)


def latest_snapshot(spark: SparkSession, path: str, empty_schema,
                    fmt: str = "parquet") -> DataFrame:
    """The newest finished snapshot, or an empty frame of ``empty_schema`` if none."""
    ids = snapshot_ids(spark, path)
    if not ids:
        return spark.createDataFrame([], empty_schema)
    return spark.read.format(fmt).load(f"{path}/{SNAPSHOT_PREFIX}{ids[-1]}")


def preview(df: DataFrame, rows: int = 20, mode: str = "append", name: str | None = None,
            trigger: str | None = None) -> StreamingQuery:
    """Show each micro-batch: on the console, or, with ``name``, in a queryable in-memory
    table of that name (for small previews only; it lives on the driver)."""
    writer = df.writeStream.outputMode(mode)
    if name:
        writer = writer.format("memory").queryName(name)
    else:
        writer = writer.format("console").option("numRows", str(rows)).option("truncate", "false")
    return _trigger(writer, trigger).start()


def land_text(lines: DataFrame, path: str, checkpoint: str,
              trigger: str | None = None) -> StreamingQuery:
    """Land a stream of text lines (one string column) as text files under ``path``, a
    text with line breaks as one line too."""
    lines = lines.select(*[one_line(c).alias(c) for c in lines.columns])
    return start_append(lines, path, checkpoint, fmt="text", trigger=trigger)


def land_by_time(lines: DataFrame, path: str, checkpoint: str, label: str,
                 max_records: int = 100, trigger: str | None = None) -> StreamingQuery:
    """Land text lines in one folder per value of the ``label`` column (for example an
    hour), no file holding more than ``max_records`` lines. A text with line breaks is one line."""
    lines = lines.select(*[c if c == label else one_line(c).alias(c) for c in lines.columns])
    return start_append(lines, path, checkpoint, fmt="text", partition_by=[label],
                        options={"maxRecordsPerFile": max_records}, trigger=trigger)


def land_avro(events: DataFrame, path: str, checkpoint: str,
              trigger: str | None = None) -> StreamingQuery:
    """Land a stream as Avro files (the Avro file format, addressed by class name)."""
    return start_append(events, path, checkpoint, fmt=AVRO_FORMAT, trigger=trigger)
