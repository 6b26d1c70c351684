"""Social-post jobs against their DuckDB statements, at two scales and on the odd tables."""

from __future__ import annotations

import pytest

from pulse.functions.text import hashtags
from pulse.plans import social
from tests.conftest import assert_same_rows, duck_query, folder

CASES = [
    (social.repost_ratio, social.REPOST_RATIO_SQL),
    (social.user_activity_es, social.USER_ACTIVITY_ES_SQL),
    (social.reposts_received, social.REPOSTS_RECEIVED_SQL),
    (social.posts_per_place, social.POSTS_PER_PLACE_SQL),
    (social.hashtag_extraction, social.HASHTAG_EXTRACTION_SQL),
    (social.hashtag_counts_originals, social.HASHTAG_COUNTS_ORIGINALS_SQL),
    (social.posts_per_hour_day, social.POSTS_PER_HOUR_DAY_SQL),
    (social.hourly_profile, social.HOURLY_PROFILE_SQL),
    (social.posts_per_seat, social.POSTS_PER_SEAT_SQL),
    (social.distinct_users_per_language, social.DISTINCT_USERS_PER_LANGUAGE_SQL),
    (social.hashtag_pairs, social.HASHTAG_PAIRS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    root = folder(data_root, scale)
    assert_same_rows(job(spark, root), duck_query(root, sql))


def test_repost_ratio_order(spark, data_root):
    rows = social.repost_ratio(spark, folder(data_root, "sf0.01")).collect()
    keys = [(-r.ratio_tweet_retweeted, r.screen_name) for r in rows]
    assert keys == sorted(keys)


def test_hashtag_literal(spark):
    df = spark.createDataFrame([("#España #a#b x#y ##z +1 # #! #+1 #Tag #tag",)], "t string")
    got = df.select(hashtags("t")).first()[0]
    assert got == ["#España", "#a", "#b", "#y", "#z", "#Tag", "#tag"]


def test_hashtag_accents_and_marks(spark):
    # A combining accent (U+0301) is not a letter, so the tag stops before it.
    text = "#cafe\u0301 #ni\u00f1o_2, #\u00c0B. #x\u00b2"
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(hashtags("t")).first()[0] == ["#cafe", "#ni\u00f1o_2", "#\u00c0B", "#x"]


def test_per_seat_has_no_python_and_broadcasts(spark, data_root):
    df = social.posts_per_seat(spark, folder(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Broadcast" in plan


def test_hour_and_day_in_another_zone(spark, data_root):
    from pulse.operators import social as so
    root = folder(data_root, "sf0.01")
    got = so.posts_per_hour_day(social.posts(spark, root), tz="Europe/Madrid")
    sql = """SELECT hour(created_at AT TIME ZONE 'Europe/Madrid')::INTEGER AS hour,
                    strftime(created_at AT TIME ZONE 'Europe/Madrid', '%m-%d-%y') AS day,
                    count(*) AS count FROM tweets GROUP BY 1, 2"""
    assert_same_rows(got, duck_query(root, sql))
