"""Messages that are no clean JSON posts: bad bytes, text after the object, fields of unexpected
types and line breaks. All are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pulse.functions.html import html_text
from pulse.functions.json import is_object, object_keys
from pulse.operators import toots
from pulse.operators.sampling import stratified_sample
from pulse.session import run_folder
from pulse.sources.schemas import infer_json_schema
from pulse.sources.tables import TOPIC_SCHEMA
from pulse.streaming.sinks import finish, land_text
from pulse.streaming.sources import topic_stream
from pulse.streaming.state import start_feeds


def topic(spark, values):
    rows = [("t", 0, i, datetime(2024, 1, 1), 0, None, v) for i, v in enumerate(values)]
    named = spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, timestampType int, "
              "key binary, value binary")
    return named.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_SCHEMA.fields])


def test_only_whole_objects_in_valid_utf8_are_parsed(spark):
    values = [b'{"id":"0"}', b'{"id":"\xff"}', b'{"id":"2"}xyz', b'{"id":"3"} {"id":"3"}',
              b'{"id":"4"}]', b'{"id":"5"},', b'["6"]', b"", None, b' {\n"id":"9"\n} ']
    records = topic(spark, values)
    assert [r.offset for r in toots.parse_records(records).orderBy("offset").collect()] == [0, 9]
    assert toots.language_key_state(records).collect() == [("absent", 2)]


def test_a_text_is_an_object_when_its_keys_can_be_listed(spark):
    texts = ['{"a":1}', "{}", ' \t\r\n{"a":{"b":[1]}} \n', "[{}]", "[]", '"{}"', "5", "null", "", " ", None,
             "{", "}", '{"a":}', '{"a":1', "{'a':1}", "{a:1}", "{} {}", "{},{}", "{}]", "{}],[{}", "{},5] {}",
             "{}] {}", "\x0b{}", "\u00a0{}", "\ufeff{}", "\x00{}", '{"a":1,"a":2}', '{"a":"\n"}', "/**/{}",
             '{"a":' * 999 + "1" + "}" * 999, '{"a":' * 1000 + "1" + "}" * 1000]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select("t", is_object("t").alias("is"), object_keys("t").isNotNull().alias("keys")).collect()
    assert [r.t for r in found if r["is"] != r["keys"]] == []
    assert {r.t for r in found if r["is"]} >= set(texts[:3])


def test_only_string_contents_have_a_text(spark):
    values = [b'{"content":"<p>a</p>"}', b'{"content":5}', b'{"content":true}', b'{"content":null}',
              b'{"content":{"a":1}}', b'{"content":["b"]}', b'{"content":""}', b"{}"]
    got = toots.plain_text(topic(spark, values)).orderBy("offset").collect()
    assert [(r.offset, r.text) for r in got] == [(0, "a"), (6, "")]


def test_any_reblog_but_null_is_a_repost(spark):
    values = [b'{"reblog":null}', b"{}", b'{"reblog":false}', b'{"reblog":"x"}', b'{"reblog":""}',
              b'{"reblog":{"id":"1"}}', b'{"reblog":{}}']
    parsed = toots.parse_records(topic(spark, values), fields=["reblog.id"])
    kinds = parsed.orderBy("offset").select(toots.kind_of()).collect()
    assert [k[0] for k in kinds] == ["original"] * 2 + ["reblog"] * 5


@pytest.mark.parametrize("html, text", [
    ("&#00000039;&#x000000E9;", "'é"),
    ("&#99999999;", "&#99999999;"),
    ("<p title='x>y'>z</p>", "z"),
    ('<a href="a>b" title=\'"\'>c</a>', "c"),
    ("a < b and c > d", "a < b and c > d"),
    ('<p title="open>e</p>', "e"),
])
def test_html_text_of_odd_markup(spark, html, text):
    assert spark.range(1).select(html_text(F.lit(html))).first()[0] == text


def test_messages_with_line_breaks_land_as_one_line(spark):
    folder = run_folder(spark, "untidy")
    topic(spark, [b'{\r\n"id":\n"1"}', b"", b"\xff\n"]).write.parquet(f"{folder}/topic")
    lines = topic_stream(spark, f"{folder}/topic").select(
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"))
    finish(land_text(lines, f"{folder}/out", f"{folder}/checkpoint"))
    landed = sorted(r.value for r in spark.read.text(f"{folder}/out").collect())
    assert landed == ["", '{  "id": "1"}', "� "]


def test_schema_of_an_object_over_several_lines(spark):
    texts = spark.createDataFrame([('{\n"a": 1,\n"b": {"c": "x"}}',), ("no json",)], "value string")
    schema = infer_json_schema(texts)
    assert schema.simpleString() == "struct<a:bigint,b:struct<c:string>>"


def test_streams_of_feeds_take_null_values(spark):
    folder = run_folder(spark, "untidy")
    topic(spark, [None, None, b"a", b"a", None, b"b\x0b\n"]).write.parquet(f"{folder}/topic")
    finish(start_feeds(topic_stream(spark, f"{folder}/topic"), f"{folder}/feeds", n=2))
    kept = spark.read.parquet(f"{folder}/feeds/kept").orderBy("offset").collect()
    assert [r.offset for r in kept] == [0, 2, 4, 5]
    packed = spark.read.parquet(f"{folder}/feeds/packed").orderBy("batch_no").collect()
    assert [r.payload for r in packed] == ['[null,"a"]', '[null,"b\\u000B\\n"]']


def test_fractions_of_very_many_strata_are_not_broadcast(spark):
    rows = spark.range(10).select("id", F.col("id").cast("string").alias("name"))
    def plan(strata):
        fractions = spark.range(strata).select(F.col("id").cast("string").alias("capital"),
                                               F.lit(0.5).alias("fraction"))
        sample = stratified_sample(rows, fractions, "name")
        return sample._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan(100)
    assert "strategy=broadcast" not in plan(100_001)
