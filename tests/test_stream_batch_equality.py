"""Windowed stream aggregates replayed in several micro-batches, stopped and restarted on
their checkpoint, end equal to the same operators run as a batch."""

from __future__ import annotations

import os
import time
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulse.sources.tables import TOPIC_SCHEMA
from pulse.streaming import aggregates as agg
from pulse.streaming.queries import closed_window_counts
from pulse.streaming.sinks import finish, latest_snapshot, preview, start_snapshots
from pulse.streaming.sources import line_stream, topic_stream
from tests.conftest import folder


def _write_wave(records, path, stamp):
    records.coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def test_sliding_counts_survive_restart(spark, data_root, tmp_path):
    recs = spark.read.schema(TOPIC_SCHEMA).parquet(
        folder(data_root, "sf0.01") + "/toot_records.parquet")
    topic, out, ckpt = str(tmp_path / "t"), str(tmp_path / "o"), str(tmp_path / "c")
    base = time.time() - 1000
    # Windows of 12 hours sliding by one hour keep the 12:1 overlap with enough rows each.
    def build(stream):
        return agg.window_counts(agg.originals(stream, "timestamp"), "timestamp", "12 hours",
                                 "1 hour", key=agg.language("Unknown"))

    for i in range(4):
        _write_wave(recs.where(F.col("offset") % 4 == i), f"{topic}/w{i}", base + i)
        if i in (1, 3):
            q = start_snapshots(build(topic_stream(spark, topic + "/*", max_files_per_trigger=1)),
                                out, ckpt)
            finish(q)
    got = latest_snapshot(spark, out, "x int")
    want = build(recs)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    originals = agg.originals(recs).count()
    assert got.agg(F.sum("count")).first()[0] == 12 * originals


def test_line_stream_preview(spark, tmp_path):
    land = tmp_path / "in"
    land.mkdir()
    (land / "a.txt").write_text("one\ntwo\n")
    q = preview(line_stream(spark, str(land)), name="lines_preview")
    finish(q)
    assert sorted(r.value for r in spark.table("lines_preview").collect()) == ["one", "two"]


@pytest.mark.parametrize("event_time", [False, True])
def test_closed_windows_with_watermark(spark, data_root, tmp_path, event_time):
    recs = spark.read.schema(TOPIC_SCHEMA).parquet(
        folder(data_root, "sf0.01") + "/toot_records.parquet")
    topic, out, ckpt = str(tmp_path / "t"), str(tmp_path / "o"), str(tmp_path / "c")
    base = time.time() - 1000
    # Records arrive in broker-time order, in four files.
    order = F.ntile(4).over(Window.orderBy("timestamp"))
    staged = recs.withColumn("_wave", order)
    for i in range(1, 5):
        _write_wave(staged.where(F.col("_wave") == i).drop("_wave"), f"{topic}/w{i}", base + i)
    # A made-up record two days after the rest closes every real window.
    last = recs.agg(F.max("timestamp")).first()[0]
    closer = spark.createDataFrame(
        [("x", 0, 10 ** 9, last.replace(year=last.year + 1), 0, None,
          b'{"id":"0","created_at":"2999-01-01T00:00:00Z","language":"zz","reblog":null}')],
        TOPIC_SCHEMA)
    _write_wave(closer, f"{topic}/w9", base + 9)
    q = closed_window_counts(spark, topic + "/*", out, ckpt, "1 hour", event_time=event_time,
                             watermark="1 hour")
    finish(q)
    got = spark.read.parquet(out).where("language <> 'zz' or language is null")
    posts = agg.originals(recs, "timestamp")
    if event_time:
        posts = posts.withColumn("t", F.try_to_timestamp(F.col("j.created_at"))) \
            .where(F.col("t").isNotNull())
    want = agg.window_counts(posts, "t" if event_time else "timestamp", "1 hour",
                             key=agg.language())
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_late_records_still_count(spark, tmp_path):
    # Made-up posts: the second wave brings a post created an hour before the first wave.
    def record(offset, created):
        value = ('{"id":"%d","created_at":"%s","language":"ca","reblog":null}'
                 % (offset, created)).encode()
        return ("t", 0, offset, datetime(2023, 11, 6, 13), 0, None, value)

    topic, out, ckpt = str(tmp_path / "t"), str(tmp_path / "o"), str(tmp_path / "c")
    base = time.time() - 1000
    waves = [[record(0, "2023-11-06T12:30:00Z"), record(1, "2023-11-06T12:31:00Z")],
             [record(2, "2023-11-06T11:30:00Z")]]
    for i, wave in enumerate(waves):
        _write_wave(spark.createDataFrame(wave, TOPIC_SCHEMA), f"{topic}/w{i}", base + i)
        stream = topic_stream(spark, topic + "/*", max_files_per_trigger=1)
        timed = agg.originals(stream).withColumn("t", F.to_timestamp("j.created_at"))
        finish(start_snapshots(agg.window_counts(timed, "t", "1 hour", key=agg.language()),
                               out, ckpt))
    got = sorted((str(r.window_start), r["count"]) for r in latest_snapshot(spark, out, "x int").collect())
    assert got == [("2023-11-06 11:00:00", 1), ("2023-11-06 12:00:00", 2)]
