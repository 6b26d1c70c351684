"""Topic-record jobs against DuckDB, and literal cases of parsing, HTML text and feeds."""

from __future__ import annotations

import json

import pytest

from pulse.functions.html import html_text
from pulse.operators import feeds


@pytest.mark.parametrize("html,text", [
    ("<p>a <b>b</b></p><p>c &amp; d</p>", "a b c & d"),
    ("#<span>x</span>", "# x"),
    ("", ""),
    ("<p>&amp;lt; &#233;&#x4e2d; &#39;q&#39; &bogus;</p>", "&lt; é中 'q' &bogus;"),
    ("<script>var a = '</p>';</script><p>ok</p><!-- <p>no</p> --><style>p{}</style>", "ok"),
    ("<p>  spaced  </p><br />end", "spaced end"),
])
def test_html_literals(spark, html, text):
    df = spark.createDataFrame([(html,)], "h string")
    assert df.select(html_text("h")).first()[0] == text


def _feed(spark, values, block):
    rows = [("t", 0, i, v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 16])
def test_drop_repeats_neighbour_only(spark, block):
    df = _feed(spark, ["A", "A", "B", "A", "A", "A", "C", "C"], block)
    kept = feeds.drop_repeats(df, block=block).orderBy("offset")
    assert [r.offset for r in kept.collect()] == [0, 2, 3, 6]


def test_drop_repeats_with_offset_gaps(spark):
    rows = [("t", 0, o, v.encode()) for o, v in [(0, "A"), (5, "A"), (9, "B"), (200, "B"),
                                                 (201, "C")]]
    rows += [("t", 1, o, v.encode()) for o, v in [(3, "A"), (4, "A"), (8, "A")]]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    kept = feeds.drop_repeats(df, block=4)
    assert sorted((r.partition, r.offset) for r in kept.collect()) == [(0, 0), (0, 9), (0, 201),
                                                                        (1, 3)]


def test_feeds_keep_rows_with_null_keys_or_offsets(spark):
    rows = [("t", None, 0, b"A"), ("t", None, 1, b"A"), ("t", None, 2, b"B"), ("t", 0, None, b"A"),
            ("t", 0, None, b"A"), ("t", 0, 0, None), ("t", 0, 1, b"A")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    kept = {(r.partition, r.offset) for r in feeds.drop_repeats(df).collect()}
    assert feeds.drop_repeats(df).count() == 6
    assert kept == {(None, 0), (None, 2), (0, None), (0, 0), (0, 1)}
    packed = feeds.drop_and_pack(df.where("partition is null"), 2).collect()
    assert [(r.first_offset, r.last_offset, r.payload) for r in packed] == [(0, 2, '["A","B"]')]


@pytest.mark.parametrize("block", [1, 3, 1 << 16])
def test_null_payloads_repeat_each_other(spark, block):
    rows = [("t", 0, i, v) for i, v in enumerate([None, None, b"", b"", None, b"A", None, None])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    assert sorted(r.offset for r in feeds.drop_repeats(df, block=block).collect()) == [0, 2, 4, 5, 6]


def test_packing_moves_each_payload_once_to_order_it_and_once_to_batch_it(spark):
    df = _feed(spark, ["a", "b", "c"], 2)
    plan = lambda d: d._jdf.queryExecution().executedPlan().toString()
    assert "struct(p, value" not in plan(feeds.drop_repeats(df))
    assert plan(feeds.drop_and_pack(df)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("block", [2, 5, 1 << 16])
def test_pack_batches_holds_back_remainder(spark, block):
    df = _feed(spark, [f"v{i}" for i in range(12)], block)
    got = feeds.pack_batches(df, 5, block=block).orderBy("batch_no").collect()
    assert [(r.batch_no, r.first_offset, r.last_offset) for r in got] == [(0, 0, 4), (1, 5, 9)]
    assert json.loads(got[1].payload) == ["v5", "v6", "v7", "v8", "v9"]


@pytest.mark.parametrize("block", [2, 3, 7, 1 << 16])
def test_drop_and_pack_matches_two_steps(spark, block):
    values = ["a", "a", "b", "c", "c", "c", "d", "e", "f", "f", "g", "h", "i", "j", "k", "k",
              "l", "m", "n", "o", "p", "q"]
    df = _feed(spark, values, block)
    one = feeds.drop_and_pack(df, 3, block=block)
    two = feeds.pack_batches(feeds.drop_repeats(df, block=block), 3, block=block)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))
    assert one.count() == (len(values) - 5) // 3
