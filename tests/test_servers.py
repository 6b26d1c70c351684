"""Live server activity over several micro-batches and a restart, on posts made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pulse.sources.tables import TOPIC_SCHEMA
from pulse.streaming.servers import join_instance_counts, repost_flow
from pulse.streaming.sinks import finish, start_append
from pulse.streaming.sources import topic_stream


def post(minute, server, author=None):
    created = dt.datetime(2024, 5, 1, 12, 0) + dt.timedelta(minutes=minute)
    reblog = author and {"id": "1", "account": {"acct": author}}
    return json.dumps({"id": "x", "created_at": created.isoformat() + "Z", "reblog": reblog,
                       "account": {"acct": f"someone@{server}"}}).encode()


# The third wave has a late record of the first windows, and the last one closes all others.
WAVES = [[post(0, "a.example"), post(0, "A.example", "y@b.example"), post(1, "b.example", "z@b.example")],
         [post(2, "a.example"), post(2, "a.example", "local"), b"no json", None],
         [post(0, "a.example"), post(61, "b.example")],
         [post(10_000, "end.example"), post(10_000, "end.example", "q@end.example")]]


def run(spark, tmp_path, windows):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    for i, wave in enumerate(WAVES):
        rows = [("t", 0, 10 * i + j, dt.datetime(2024, 5, 1), 0, None, v) for j, v in enumerate(wave)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        # Every wave is a run of its own, which goes on from the checkpoint.
        stream = windows(topic_stream(spark, topic))
        finish(start_append(stream, out, str(tmp_path / "checkpoint")))
    at = lambda t: (t - dt.datetime(2024, 5, 1, 12)).total_seconds() // 60
    return sorted((at(r.window_start), *r[2:]) for r in spark.read.parquet(out).collect())


def test_counts_join_in_one_stream(spark, tmp_path):
    assert run(spark, tmp_path, join_instance_counts) == [
        (0, "a.example", 2, 1), (2, "a.example", 1, 1), (61, "b.example", 1, None)]


@pytest.mark.parametrize("delay", ["3 hours"])
def test_reposts_count_for_both_servers(spark, tmp_path, delay):
    found = run(spark, tmp_path, lambda records: repost_flow(records, delay=delay))
    # originals, reposts made, reposts received, internal
    assert found == [(0, "a.example", 3, 2, 0, 0), (0, "b.example", 0, 1, 2, 1), (60, "b.example", 1, 0, 0, 0)]
