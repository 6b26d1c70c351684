"""A key holding a third of all rows: results stay whole and exact, and every grouped
count is combined on the map side before its shuffle, so the hot key never reaches one
task as raw rows. The posts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulse.operators import graph, social, words
from pulse.sources.tables import TWEETS_SCHEMA


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        author = "bot" if hot else f"u{i % 97}"
        reposted = {"user": {"id_str": "1", "screen_name": "star" if hot else f"a{i % 13}"}}
        rows.append({"id": i, "created_at": None, "text": "#hot" if hot else f"#t{i % 7} x",
                     "lang": "es", "place": {"name": "Hot" if hot else f"P{i % 5}"},
                     "user": {"id_str": str(i % 97), "screen_name": author, "lang": "es",
                              "friends_count": i, "followers_count": i},
                     "retweeted_status": reposted if i % 2 else None})
    return spark.createDataFrame(rows, TWEETS_SCHEMA).repartition(6)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda p: social.user_activity(p),
    lambda p: social.posts_per_place(p),
    lambda p: social.hashtag_counts(p, originals_only=False),
    lambda p: social.reposts_received(p),
    lambda p: graph.repost_edges(p, 1),
    lambda p: social.distinct_users_per_language(p),
], ids=["activity", "places", "hashtags", "received", "edges", "distinct_users"])
def test_hot_keys_are_combined_before_the_shuffle(skewed, build):
    df = build(skewed)
    df.collect()
    plan = plan_of(df)
    assert "partial_" in plan
    assert plan.index("partial_") > plan.index("Exchange hashpartitioning")


def test_hot_key_counts_are_whole(skewed):
    activity = {r.screen_name: r.tweets for r in social.user_activity(skewed).collect()}
    assert activity["bot"] == 1000 and sum(activity.values()) == 3000
    places = {r.name: r.tweets for r in social.posts_per_place(skewed).collect()}
    assert places["Hot"] == 1000
    received = {r.screen_name: r.retweeted for r in social.reposts_received(skewed).collect()}
    assert received["star"] == 500 and sum(received.values()) == 1500


def test_hot_word_counts_are_whole(spark):
    lines = spark.createDataFrame([(i, "posa posa posa x" if i % 3 else f"w{i}")
                                   for i in range(3000)], "line_id bigint, value string")
    counts = {r.word: r["count"] for r in words.word_counts(lines).collect()}
    assert counts["posa"] == 6000 and counts["x"] == 2000
    index = {r.word: r for r in words.word_line_index(lines, block=100).collect()}
    assert index["posa"].occurrences == 6000 and len(index["posa"].lines) == 2000
    assert index["posa"].lines == sorted(index["posa"].lines)
