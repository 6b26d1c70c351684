"""Streaming jobs: their final results against DuckDB over the whole topic."""

from __future__ import annotations

import pytest

from pulse.plans import streams
from tests.conftest import assert_same_rows, duck_query, folder

CASES = [
    (streams.running_original_total, streams.RUNNING_ORIGINAL_TOTAL_SQL),
    (streams.interval_original_counts, streams.INTERVAL_ORIGINAL_COUNTS_SQL),
    (streams.interval_top_languages, streams.INTERVAL_TOP_LANGUAGES_SQL),
    (streams.running_language_counts, streams.RUNNING_LANGUAGE_COUNTS_SQL),
    (streams.sliding_top_languages, streams.SLIDING_TOP_LANGUAGES_SQL),
    (streams.language_dashboard, streams.LANGUAGE_DASHBOARD_SQL),
    (streams.tumbling_language_counts, streams.TUMBLING_LANGUAGE_COUNTS_SQL),
    (streams.sliding_language_counts, streams.SLIDING_LANGUAGE_COUNTS_SQL),
    (streams.toot_post_table, streams.TOOT_POST_TABLE_SQL),
    (streams.toot_text_feed, streams.TOOT_TEXT_FEED_SQL),
    (streams.land_toot_lines, streams.LAND_TOOT_LINES_SQL),
    (streams.land_toots_by_hour, streams.LAND_TOOTS_BY_HOUR_SQL),
    (streams.land_toots_avro, streams.LAND_TOOTS_AVRO_SQL),
    (streams.read_landed_avro, streams.READ_LANDED_AVRO_SQL),
    (streams.stream_repeat_drop, streams.STREAM_REPEAT_DROP_SQL),
    (streams.stream_batch_packing, streams.STREAM_BATCH_PACKING_SQL),
    (streams.toot_archive_load, streams.TOOT_ARCHIVE_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, job, sql):
    root = folder(data_root, "sf0.01")
    assert_same_rows(job(spark, root), duck_query(root, sql))
