"""Long-running streaming queries started with their sinks, for deployment: each returns
the running ``StreamingQuery``; stopping and starting again on the same checkpoint
resumes where the previous run left off, without losing or repeating input."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulse.streaming import aggregates as agg
from pulse.streaming.aggregates import in_sliding_windows
from pulse.streaming.changes import ChangeLog
from pulse.streaming.sinks import snapshot_writer, start_append, start_batches, start_snapshots
from pulse.streaming.sources import topic_stream


def restartable_language_counts(spark: SparkSession, topic: str, out: str, checkpoint: str,
                                trigger: str = "10 seconds", file_glob: str | None = None,
                                keep: int | None = 2) -> StreamingQuery:
    """Running originals per language over a topic folder, on a fixed processing-time
    cadence, complete mode, one snapshot per batch under ``out`` (the newest ``keep`` of
    this run are kept)."""
    posts = agg.originals(topic_stream(spark, topic, file_glob))
    counts = agg.running_counts(posts, agg.language())
    return start_snapshots(counts, out, checkpoint, "complete", trigger=trigger, keep=keep)


def publish_changed_windows(panes: DataFrame, log: ChangeLog, size: int, slide: int,
                            report: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                            trigger: str | None = None) -> StreamingQuery:
    """Publish, for each micro-batch, the report of the sliding windows that it changed to
    ``out/batch_id=<id>``.

    ``panes`` is a stream aggregation per pane of ``slide`` seconds; ``report`` makes the rows of
    windows from panes. A batch that runs again overwrites its own folder."""
    publish = snapshot_writer(out)

    def write(changed: DataFrame, batch_id: int) -> None:
        log.append(changed, batch_id)
        windows = in_sliding_windows(changed, size, slide).select("window_start").distinct()
        ends = changed.agg(F.min("window_start"), F.max("window_start")).first()
        # Other panes of these windows lie less than one window away.
        reach = datetime.timedelta(seconds=size)
        near = (log.newest().where(F.col("window_start").between(ends[0] - reach, ends[1] + reach))
                if ends[0] else log.newest().limit(0))
        publish(report(near).join(windows, "window_start", "left_semi"), batch_id)

    return start_batches(panes, write, checkpoint, "update", trigger)


def closed_window_counts(spark: SparkSession, topic: str, out: str, checkpoint: str,
                         size: str, slide: str | None = None, watermark: str = "10 minutes",
                         event_time: bool = True, trigger: str | None = None,
                         file_glob: str | None = None) -> StreamingQuery:
    """Originals per language and time window with bounded state: each window is appended
    to ``out`` once the watermark (the latest time seen minus ``watermark``) has passed its
    end, and its state is dropped. Records later than the watermark are ignored, which is
    the price of bounded state on an endless stream. Event time is the post's creation
    time; otherwise the broker's arrival time."""
    records = topic_stream(spark, topic, file_glob)
    posts = agg.originals(records, "timestamp")
    if event_time:
        posts = posts.withColumn("event_time", F.try_to_timestamp(F.col("j.created_at"))) \
            .where(F.col("event_time").isNotNull())
    ts = "event_time" if event_time else "timestamp"
    counts = agg.window_counts(posts, ts, size, slide, key=agg.language(), watermark=watermark)
    return start_append(counts, out, checkpoint, trigger=trigger)
