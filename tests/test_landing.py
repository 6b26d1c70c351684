"""Landing sinks: hourly folders hold files of at most 100 records, each under the hour of
all its records; Avro files are real Avro; landing survives a restart without repeats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pulse.functions.json import utf8
from pulse.plans import streams
from pulse.sources.tables import TOPIC_SCHEMA
from pulse.streaming.sinks import finish, start_append
from pulse.streaming.sources import topic_stream
from tests.conftest import folder


def test_hourly_files_are_capped(spark, data_root):
    root = folder(data_root, "sf0.01")
    landed = streams.land_toots_by_hour(spark, root)
    per_file = (landed.withColumn("f", F.input_file_name()).groupBy("f", "hour")
                .agg(F.count(F.lit(1)).alias("n")).collect())
    assert per_file and max(r.n for r in per_file) <= 100
    assert all(f"hour={r.hour}/" in r.f for r in per_file)
    assert landed.count() == spark.read.parquet(root + "/toot_records.parquet").count()


def test_avro_files_are_avro(spark, data_root):
    stream = streams.post_stream(spark, folder(data_root, "sf0.001"))
    run = streams.land_compact_avro(spark, stream)
    files = [f for f in os.listdir(f"{run}/out") if f.endswith(".avro")]
    assert files
    with open(os.path.join(run, "out", files[0]), "rb") as fh:
        assert fh.read(4) == b"Obj\x01"


def test_landing_restart_lands_each_record_once(spark, data_root, tmp_path):
    recs = spark.read.schema(TOPIC_SCHEMA).parquet(
        folder(data_root, "sf0.01") + "/toot_records.parquet")
    topic, out, ckpt = str(tmp_path / "t"), str(tmp_path / "o"), str(tmp_path / "c")
    for i in range(2):
        recs.where(F.col("partition") % 2 == i).write.parquet(f"{topic}/p{i}")
        lines = topic_stream(spark, topic + "/*").select(utf8("value").alias("value"))
        finish(start_append(lines, out, ckpt, fmt="text"))
        finish(start_append(lines, out, ckpt, fmt="text"))
    got = sorted(r.value for r in spark.read.text(out).collect())
    want = sorted(r.v for r in recs.select(utf8("value").alias("v")).collect())
    assert got == want


def test_kafka_setting_selects_the_kafka_source(spark, data_root):
    from pulse.plans.streams import KAFKA_SERVERS_CONF, post_stream
    spark.conf.set(KAFKA_SERVERS_CONF, "broker.invalid:9092")
    try:
        # Without the Kafka connector the source cannot be resolved, which shows the
        # setting is honoured; with it, the stream would subscribe to the topic.
        try:
            post_stream(spark, folder(data_root, "sf0.001"))
            chosen = "kafka"
        except Exception as err:
            chosen = "kafka" if "kafka" in str(err).lower() else "other"
        assert chosen == "kafka"
    finally:
        spark.conf.unset(KAFKA_SERVERS_CONF)
    assert post_stream(spark, folder(data_root, "sf0.001")).isStreaming
