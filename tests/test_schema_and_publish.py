"""Schema inference freezes a schema that parses the topic; per-batch publishing is
idempotent on the batch id."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pulse.functions.json import utf8
from pulse.plans import streams
from pulse.sources.schemas import freeze_schema, infer_json_schema, load_frozen_schema
from pulse.sources.tables import TOPIC_SCHEMA
from pulse.streaming.sinks import snapshot_ids, snapshot_writer
from tests.conftest import folder


def test_inferred_schema_round_trip(spark, data_root, tmp_path):
    recs = spark.read.schema(TOPIC_SCHEMA).parquet(
        folder(data_root, "sf0.01") + "/toot_records.parquet")
    texts = recs.select(utf8("value").alias("value"))
    schema = infer_json_schema(texts)
    names = set(schema.fieldNames())
    assert {"id", "created_at", "language", "content", "account", "reblog", "tags"} <= names
    assert "_corrupt_record" not in names
    freeze_schema(schema, str(tmp_path / "schema.json"))
    frozen = load_frozen_schema(spark, str(tmp_path / "schema.json"))
    assert frozen == schema
    parsed = texts.where(F.json_object_keys("value").isNotNull()) \
        .select(F.from_json("value", frozen).alias("j"))
    assert parsed.where(F.col("j.id").isNull()).count() == 0


def test_schema_fields_listing(spark, data_root):
    fields = {r.path: r.data_type for r in
              streams.infer_toot_schema(spark, folder(data_root, "sf0.001")).collect()}
    assert fields["account.followers_count"] == "bigint"
    assert fields["tags[].name"] == "string"


def test_snapshot_writer_is_idempotent(spark, tmp_path):
    write = snapshot_writer(str(tmp_path / "out"))
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write(batch, 0)
    write(batch, 0)
    write(batch.where("k = 1"), 1)
    assert snapshot_ids(spark, str(tmp_path / "out")) == [0, 1]
    assert spark.read.parquet(str(tmp_path / "out" / "batch_id=0")).count() == 2
    assert len([f for f in os.listdir(tmp_path / "out") if f.startswith("batch_id=")]) == 2


def test_dashboard_batches_are_ranked(spark, data_root):
    out = streams.per_batch_dashboard_publish(spark, folder(data_root, "sf0.01"))
    per_window = out.groupBy("batch_id", "window_start").count()
    assert per_window.agg(F.max("count")).first()[0] <= 10


def test_snapshot_writer_keeps_newest_of_its_own(spark, tmp_path):
    out = tmp_path / "out"
    batch = spark.createDataFrame([(1, "a")], "k int, v string")
    # A folder from an earlier run: never removed by a later writer.
    snapshot_writer(str(out))(batch, 0)
    write = snapshot_writer(str(out), keep=2)
    for batch_id in range(1, 5):
        write(batch, batch_id)
    assert snapshot_ids(spark, str(out)) == [0, 3, 4]


def test_last_published_batch_is_the_dashboard(spark, data_root):
    from pulse.plans.streams import LANGUAGE_DASHBOARD_SQL
    from tests.conftest import assert_same_rows, duck_query
    root = folder(data_root, "sf0.01")
    out = streams.per_batch_dashboard_publish(spark, root)
    last = out.agg(F.max("batch_id")).first()[0]
    got = out.where(F.col("batch_id") == last).drop("batch_id")
    assert_same_rows(got, duck_query(root, LANGUAGE_DASHBOARD_SQL))


def test_inferred_fields_match_python(spark, data_root):
    import json as js
    import pyarrow.parquet as pq
    root = folder(data_root, "sf0.01")
    paths = set()

    def walk(obj, prefix):
        if isinstance(obj, dict):
            for k, v in obj.items():
                p = f"{prefix}.{k}" if prefix else k
                paths.add(p)
                walk(v, p)
        elif isinstance(obj, list):
            for v in obj:
                walk(v, f"{prefix}[]")

    for v in pq.read_table(root + "/toot_records.parquet").column("value").to_pylist():
        try:
            doc = js.loads(v.decode("utf-8"))
        except ValueError:
            continue
        if isinstance(doc, dict):
            walk(doc, "")
    got = {r.path for r in streams.infer_toot_schema(spark, root).collect()}
    assert got == paths


def test_frozen_schema_parses_records(spark, data_root, tmp_path):
    from pulse.operators.toots import parse_records
    recs = spark.read.schema(TOPIC_SCHEMA).parquet(
        folder(data_root, "sf0.001") + "/toot_records.parquet")
    schema = infer_json_schema(recs.select(utf8("value").alias("value")))
    freeze_schema(schema, str(tmp_path / "schema.json"))
    frozen = load_frozen_schema(spark, str(tmp_path / "schema.json"))
    with_frozen = parse_records(recs, fields=["id", "account.acct"], schema=frozen)
    declared = parse_records(recs, fields=["id", "account.acct"])
    pick = ["partition", "offset", "j.id", "j.account.acct"]
    assert sorted(map(tuple, with_frozen.select(*pick).collect())) == \
        sorted(map(tuple, declared.select(*pick).collect()))
