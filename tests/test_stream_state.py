"""Streaming repeat-dropping and batching equal their batch twins however the feed is
split into micro-batches, across restarts and when a batch runs twice."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from pulse.operators import feeds
from pulse.sources.tables import TOPIC_SCHEMA
from pulse.streaming.sinks import finish
from pulse.streaming.sources import topic_stream
from pulse.streaming.state import feed_writer, start_feeds
from tests.conftest import folder


def _replay(spark, records, topic, cuts):
    """Write the records as topic files, one per offset range, oldest first."""
    bounds = [0, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = records.where(F.col("offset") >= lo)
        if hi is not None:
            part = part.where(F.col("offset") < hi)
        path = f"{topic}/f{i:03d}"
        part.coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + i
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))


def _records_with_repeats(spark, data_root):
    recs = spark.read.schema(TOPIC_SCHEMA).parquet(
        folder(data_root, "sf0.01") + "/toot_records.parquet")
    # Made-up repeats for the test: every value of offsets 10-29 replaced by one of two.
    fake = F.when(F.col("offset").between(10, 29),
                  F.encode(F.when(F.col("offset") % 7 < 4, "A").otherwise("B"), "UTF-8"))
    return recs.withColumn("value", F.coalesce(fake, F.col("value")))


def _rows(df):
    return sorted(map(tuple, df.drop("batch_id").collect()))


def _expected(recs):
    kept = feeds.drop_repeats(recs).select("topic", "partition", "offset", "value")
    return _rows(kept), _rows(feeds.pack_batches(kept, 5))


@pytest.mark.parametrize("cuts", [[5], [3, 17, 25, 26, 60, 200]])
def test_drop_and_pack_match_batch(spark, data_root, tmp_path, cuts):
    recs = _records_with_repeats(spark, data_root)
    topic, out = str(tmp_path / "topic"), str(tmp_path / "feeds")
    _replay(spark, recs, topic, cuts)
    finish(start_feeds(topic_stream(spark, topic + "/*", max_files_per_trigger=1), out, n=5))
    kept, packed = _expected(recs)
    assert _rows(spark.read.parquet(f"{out}/kept")) == kept
    assert _rows(spark.read.parquet(f"{out}/packed")) == packed


def test_a_batch_that_runs_again_changes_nothing(spark, data_root, tmp_path):
    recs = _records_with_repeats(spark, data_root)
    out = str(tmp_path / "feeds")
    parts = [recs.where(F.col("offset") < 12), recs.where(F.col("offset").between(12, 33)),
             recs.where(F.col("offset") > 33)]
    for batch_id, part in enumerate(parts):
        # A new writer each time, as after a failure.
        for _ in range(2):
            feed_writer(out, recs.schema, n=5)(part, batch_id)
    kept, packed = _expected(recs)
    assert _rows(spark.read.parquet(f"{out}/kept")) == kept
    assert _rows(spark.read.parquet(f"{out}/packed")) == packed
