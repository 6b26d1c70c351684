"""The post archive over several runs and with untidy records, all made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from pulse.plans.streams import load_archive
from pulse.sources.tables import TOPIC_SCHEMA
from pulse.streaming.sources import topic_stream


def _write(spark, topic, *values, start, hour):
    at = dt.datetime(2024, 5, 1, hour, tzinfo=dt.timezone.utc)
    rows = [("posts", 0, start + i, at, 0, None, v if v is None or isinstance(v, bytes) else
             json.dumps(v).encode()) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic)


def test_later_runs_go_on_where_the_last_one_stopped(spark, tmp_path):
    topic, folder = str(tmp_path / "topic"), str(tmp_path / "archive")

    def run():
        sample = spark.read.schema(TOPIC_SCHEMA).parquet(topic)
        got = load_archive(spark, topic_stream(spark, topic), sample, folder)
        return {r.id: (r.content, r.replies_count, r.reblog_id, r.tags) for r in got.collect()}

    _write(spark, topic, {"id": "1", "content": "first", "replies_count": 2, "reblog": None,
                          "tags": [{"name": "a"}, {"name": "a"}]},
           b"\xff{", None, {"id": None}, b'{"id":"9"} {"id":"8"}', start=0, hour=5)
    first = {"1": ("first", 2, None, ["a", "a"])}
    assert run() == first
    assert run() == first  # nothing new

    # A later copy of a post changes nothing. A field that was always null before is read too.
    _write(spark, topic, {"id": "1", "content": "changed"},
           {"id": "2", "content": "x", "tags": [], "reblog": {"id": "1"}}, start=5, hour=6)
    later = run()
    assert later["1"] == first["1"]
    assert later["2"] == ("x", None, "1", [])
    assert spark.read.parquet(f"{folder}/quarantine").count() == 4
    assert spark.read.parquet(f"{folder}/posts").count() == 3
