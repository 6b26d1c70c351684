"""Hand-made topic records with malformed, partial and unusual posts. All records are made
up for the test."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from pulse.operators import toots
from pulse.sources.tables import TOPIC_SCHEMA

T0 = datetime(2023, 11, 6, 12, 0, 0, tzinfo=timezone.utc)

VALUES = [
    '{"id":"1","created_at":"2023-11-06T12:00:01.000Z","language":"ca","content":"<p>a</p>",'
    '"account":{"acct":"x@Host.Example","followers_count":5,"url":"https://host.example/@x"},'
    '"reblog":null,"tags":[{"name":"Foo"}]}',
    '{"id":"2","created_at":"2023-11-06T12:00:02.000Z","language":null,"content":"",'
    '"account":{"acct":"y","followers_count":null,"url":"https://local.example/@y"},'
    '"reblog":{}}',
    '{"id":"3","created_at":"2023-11-06T12:00:03Z","content":"\\u00e9 &amp; \\"q\\"",'
    '"account":{"acct":"z@h.example","url":null}}',
    '{"id":"4","created_at":"not a time","language":"ca","account":{"acct":"w"}}',
    '{"id":"5","created_at":"2023-11-06T12:00',
    "",
    "[1, 2]",
    '"just text"',
    '{"id":"6","created_at":"2023-11-06T12:01:00Z","language":"ca","content":"<p>b</p>",'
    '"account":{"acct":"v@host.example","followers_count":5},"tags":[{"name":"foo"}]}',
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [("t", 0, i, T0, 0, None, v.encode()) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_only_objects_are_parsed(records):
    got = sorted(r.offset for r in toots.compact_payloads(records).collect())
    assert got == [0, 1, 2, 3, 8]


def test_compact_payload_text(records):
    got = {r.offset: r.payload for r in toots.compact_payloads(records).collect()}
    assert got[2] == '{"data":"2023-11-06T12:00:03Z","missatge":"é &amp; \\"q\\"","usuari":"z@h.example"}'
    assert got[3] == '{"data":"not a time","missatge":null,"usuari":"w"}'
    for payload in got.values():
        assert list(json.loads(payload)) == ["data", "missatge", "usuari"]


def test_language_key_states(records):
    got = {r.state: r.messages for r in toots.language_key_state(records).collect()}
    assert got == {"set": 3, "null": 1, "absent": 1}


def test_instances_and_kinds(records):
    got = sorted((r.mastodon_instance, r.kind, r["count"])
                 for r in toots.instance_window_counts(records).collect())
    # Offset 3 has an unreadable time and is skipped; 'y' has no '@', so its url host counts.
    assert got == [("h.example", "original", 1), ("host.example", "original", 1),
                   ("host.example", "original", 1), ("local.example", "reblog", 1)]


def test_most_followed_ties_and_nulls(records):
    got = {r.language: (r.user, r.followers, r.posts)
           for r in toots.most_followed_per_language(records).collect()}
    # Two accounts with 5 followers: the greater acct in binary order wins ('x' > 'v');
    # offset 3, without a follower count, counts as a post with 0.
    assert got == {"ca": ("x@Host.Example", 5, 3)}


def test_timeline_tag_is_case_insensitive(records):
    got = [r.id for r in toots.tag_timeline(records, "#FOO", 5).collect()]
    assert got == ["6", "1"]


def test_plain_text_skips_missing_content(records):
    got = {r.offset: r.text for r in toots.plain_text(records).collect()}
    assert got == {0: "a", 1: "", 2: 'é & "q"', 8: "b"}


def test_timeline_without_tag(records):
    got = [r.id for r in toots.tag_timeline(records, None, 3).collect()]
    # Originals only (offset 1 is a repost), newest first; an unreadable time sorts last.
    assert got == ["6", "3", "1"]


def test_compact_payloads_stream_to_topic(spark, tmp_path):
    from pulse.sources.topics import read_topic_folder, stream_to_topic
    from pulse.streaming.sinks import finish
    from pulse.streaming.sources import topic_stream
    rows = [("t", 0, i, T0, 0, None, v.encode()) for i, v in enumerate(VALUES)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(str(tmp_path / "in"))
    stream = toots.parse_records(topic_stream(spark, str(tmp_path / "in")),
                                 fields=["account.acct"]).select(
        "offset", F.col("j.account.acct").alias("acct"))
    q = stream_to_topic(stream.select("acct", F.col("offset").cast("string").alias("v")),
                        "acct_topic", "acct", "v", str(tmp_path / "ckpt"),
                        folder=str(tmp_path / "topic"))
    finish(q)
    back = read_topic_folder(spark, str(tmp_path / "topic")).collect()
    assert sorted((r.key, r.value) for r in back) == sorted(
        [(a.encode(), str(o).encode()) for o, a in
         [(0, "x@Host.Example"), (1, "y"), (2, "z@h.example"), (3, "w"), (8, "v@host.example")]])
    assert {r.topic for r in back} == {"acct_topic"}
