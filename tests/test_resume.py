"""Streaming jobs that stop and go on: each runs over part of the topic and again, on the same
folder, after more has arrived, with small micro-batches and records out of order."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from pulse.plans import streams
from pulse.sources.tables import TOPIC_SCHEMA
from pulse.streaming.changes import ChangeLog
from tests.conftest import assert_same_rows, duck_query, folder
from tests.test_streams import CASES


@pytest.fixture(scope="module")
def arriving(spark, data_root, tmp_path_factory):
    """A data folder whose topics are folders of part files, and a function that lets the second
    half of them arrive. The halves are mixed, so the second brings many late records."""
    root = str(tmp_path_factory.mktemp("arriving"))
    source = folder(data_root, "sf0.01")

    def arrive(job: str, half: int) -> str:
        for name in ("toot_records", "poll_records"):
            recs = spark.read.schema(TOPIC_SCHEMA).parquet(f"{source}/{name}.parquet")
            # Feeds need their records in order; windows take them in any order.
            late = F.col("offset") > 150 if "stream_" in job else F.xxhash64("offset") % 2 == 0
            path = f"{root}/{job}/{name}.parquet"
            recs.where(late if half else ~late).repartition(3, "partition").write.mode("append").parquet(path)
            for part in os.listdir(path):
                if not part.startswith((".", "_")) and half:
                    os.utime(os.path.join(path, part), (time.time(), time.time()))
        return f"{root}/{job}"
    return arrive


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_goes_on_where_it_stopped(spark, data_root, tmp_path, arriving, job, sql):
    spark.conf.set(streams.BATCH_BYTES_CONF, "1")
    try:
        for half in (0, 1):
            result = job(spark, arriving(job.__name__, half), folder=str(tmp_path / "job"))
            result.count()
    finally:
        spark.conf.unset(streams.BATCH_BYTES_CONF)
    assert_same_rows(result, duck_query(folder(data_root, "sf0.01"), sql))


def test_published_windows_are_those_that_changed(spark, tmp_path, arriving):
    spark.conf.set(streams.BATCH_BYTES_CONF, "1")
    try:
        root = arriving("publish", 0)
        out = streams.per_batch_dashboard_publish(spark, root, folder=str(tmp_path / "job"))
        whole = streams.language_dashboard(spark, root)
    finally:
        spark.conf.unset(streams.BATCH_BYTES_CONF)
    batches = out.groupBy("batch_id").agg(F.count_distinct("window_start").alias("n")).collect()
    assert len(batches) > 1
    # The newest publication of each window is the window of the whole dashboard.
    newest = out.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    got = out.join(newest, ["window_start", "batch_id"]).select(*whole.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, whole.collect()))


def test_change_log_merges_its_folders(spark, tmp_path):
    path, schema = str(tmp_path / "log"), spark.range(0).selectExpr("id as k", "id as v").schema
    log, want = ChangeLog(spark, path, schema, ["k"]), {}
    for batch in range(75):
        changed = {batch % 7: batch, batch % 5: batch}
        if batch == 40:
            log = ChangeLog(spark, path, schema, ["k"])
        rows = spark.createDataFrame(list(changed.items()), schema).coalesce(1)
        log.append(rows, batch)
        if batch % 20 == 0:
            log.append(rows, batch)
        want |= changed
    assert dict(map(tuple, log.newest().collect())) == want
    # Batches 0 to 63 are one folder, 64 to 71 another, and the last three have their own.
    assert len(log.folders()) == 5
