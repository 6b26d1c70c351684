"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from pulse.__main__ import jobs, main
from tests.conftest import folder


def test_jobs_are_listed():
    found = jobs()
    assert "social.repost_ratio" in found and "streams.sliding_top_languages" in found
    assert all(name.count(".") == 1 for name in found)


def test_job_result_written(spark, data_root, tmp_path):
    out = str(tmp_path / "ratio")
    main(["social.repost_ratio", folder(data_root, "sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns[0] == "screen_name" and written.count() > 0
