"""Jobs over captured social posts (``tweets``) and parliamentary districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulse.operators import social, trends
from pulse.session import run_folder
from pulse.sources.catalog import read_catalog_table
from pulse.sources.files import read_json
from pulse.sources.tables import TWEETS_SCHEMA, read_table


def posts(spark: SparkSession, root: str) -> DataFrame:
    """The captured posts, read with their declared nested schema."""
    return read_table(spark, root, "tweets")


def repost_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Authors with profile language 'es' ranked by reposts received per post written."""
    return social.repost_ratio(posts(spark, root), lang="es")


REPOST_RATIO_SQL = """
WITH activity AS (
  SELECT "user".screen_name AS screen_name, max("user".friends_count) AS friends_count,
         count(*) AS tweets, max("user".followers_count) AS followers_count
  FROM tweets WHERE "user".lang = 'es' GROUP BY 1),
received AS (
  SELECT retweeted_status."user".screen_name AS screen_name, count(*) AS retweeted
  FROM tweets WHERE retweeted_status IS NOT NULL
    AND retweeted_status."user".screen_name IS NOT NULL GROUP BY 1)
SELECT a.screen_name, a.friends_count, a.tweets, a.followers_count, r.retweeted,
       r.retweeted::DOUBLE / a.tweets AS ratio_tweet_retweeted
FROM activity a JOIN received r USING (screen_name)
ORDER BY ratio_tweet_retweeted DESC, screen_name
"""


def user_activity_es(spark: SparkSession, root: str) -> DataFrame:
    """Posts and largest friend/follower counts of authors whose profile language is 'es'."""
    return social.user_activity(posts(spark, root), lang="es")


USER_ACTIVITY_ES_SQL = """
SELECT "user".screen_name AS screen_name, max("user".friends_count) AS friends_count,
       count(*) AS tweets, max("user".followers_count) AS followers_count
FROM tweets WHERE "user".lang = 'es' GROUP BY 1 ORDER BY tweets DESC, screen_name
"""


def reposts_received(spark: SparkSession, root: str) -> DataFrame:
    """Times each author was reposted, over all posts and languages."""
    return social.reposts_received(posts(spark, root))


REPOSTS_RECEIVED_SQL = """
SELECT retweeted_status."user".screen_name AS screen_name, count(*) AS retweeted
FROM tweets WHERE retweeted_status IS NOT NULL
  AND retweeted_status."user".screen_name IS NOT NULL GROUP BY 1
"""


def posts_per_place(spark: SparkSession, root: str) -> DataFrame:
    """Geolocated posts per place name, busiest first."""
    return social.posts_per_place(posts(spark, root))


POSTS_PER_PLACE_SQL = """
SELECT place.name AS name, count(*) AS tweets FROM tweets
WHERE place IS NOT NULL AND place.name IS NOT NULL AND place.name <> ''
GROUP BY 1 ORDER BY tweets DESC, name
"""

# Hashtag: '#' then a maximal run of Unicode letters, decimal digits or '_'.
_HASHTAG_RE = r"#[\p{L}\p{Nd}_]+"


def hashtag_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Every post's hashtags in text order, repeats kept."""
    return social.hashtag_lists(posts(spark, root))


HASHTAG_EXTRACTION_SQL = f"""
SELECT id, regexp_extract_all(text, '{_HASHTAG_RE}') AS hashtags FROM tweets
"""


def hashtag_counts_originals(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag occurrences in original posts, most used first."""
    return social.hashtag_counts(posts(spark, root), originals_only=True)


HASHTAG_COUNTS_ORIGINALS_SQL = f"""
SELECT hashtag, count(*) AS num FROM (
  SELECT unnest(regexp_extract_all(text, '{_HASHTAG_RE}')) AS hashtag
  FROM tweets WHERE retweeted_status IS NULL)
GROUP BY 1 ORDER BY num DESC, hashtag
"""


def posts_per_hour_day(spark: SparkSession, root: str) -> DataFrame:
    """Post volume in each UTC hour of each day."""
    return social.posts_per_hour_day(posts(spark, root), tz="UTC")


POSTS_PER_HOUR_DAY_SQL = """
SELECT hour(created_at AT TIME ZONE 'UTC')::INTEGER AS hour,
       strftime(created_at AT TIME ZONE 'UTC', '%m-%d-%y') AS day, count(*) AS count
FROM tweets GROUP BY 1, 2 ORDER BY 1, 2
"""


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average posts per hour of day over the days with posts in that hour."""
    return social.hourly_profile(social.posts_per_hour_day(posts(spark, root), "UTC"), 1.0)


HOURLY_PROFILE_SQL = f"""
SELECT hour, avg(count) / 1.0 AS tweets FROM ({POSTS_PER_HOUR_DAY_SQL.replace("ORDER BY 1, 2", "")})
GROUP BY hour ORDER BY hour
"""


def posts_per_seat(spark: SparkSession, root: str) -> DataFrame:
    """Posts placed in each district capital per parliamentary seat, least covered first."""
    return social.posts_per_seat(posts(spark, root), read_table(spark, root, "districts"))


POSTS_PER_SEAT_SQL = """
SELECT d.capital, d.diputados, count(*) AS tweets,
       count(*)::DOUBLE / d.diputados AS ratio_tweets_diputado
FROM tweets t JOIN districts d ON t.place.name = d.capital
WHERE t."user".id_str IS NOT NULL
GROUP BY d.capital, d.diputados ORDER BY ratio_tweets_diputado, capital
"""


def distinct_users_per_language(spark: SparkSession, root: str) -> DataFrame:
    """Distinct authors per profile language."""
    return social.distinct_users_per_language(posts(spark, root))


DISTINCT_USERS_PER_LANGUAGE_SQL = """
SELECT "user".lang AS lang, count(DISTINCT "user".id_str) AS users FROM tweets GROUP BY 1
"""



def post_table_load(spark: SparkSession, root: str, target: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Load the captured posts with their declared schema, set invalid rows aside, keep one
    row per post id and write the flattened posts table; the table read back."""
    run = run_folder(spark, "post_table_load")
    target = target or f"{run}/posts"
    quarantine = quarantine or f"{run}/quarantine"
    load_posts(posts(spark, root), target, quarantine)
    return spark.read.parquet(target)


def load_posts(raw: DataFrame, target: str, quarantine: str) -> None:
    """Write invalid rows (no id, time or author name) to ``quarantine`` and one flattened
    row per valid post id to ``target``, replacing both folders."""
    valid = social.valid_posts()
    raw.where(~valid).write.mode("overwrite").parquet(quarantine)
    social.flatten_posts(social.one_per_key(raw.where(valid), "id")) \
        .write.mode("overwrite").parquet(target)


POST_TABLE_LOAD_SQL = """
SELECT id, created_at, text, lang, "user".screen_name AS screen_name, "user".lang AS user_lang,
       "user".friends_count AS friends_count, "user".followers_count AS followers_count,
       place.name AS place_name, retweeted_status."user".screen_name AS retweeted_screen_name
FROM (SELECT *, row_number() OVER (PARTITION BY id) AS k FROM tweets
      WHERE id IS NOT NULL AND created_at IS NOT NULL AND "user".screen_name IS NOT NULL
        AND "user".screen_name <> '') WHERE k = 1"""


def hashtag_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Which hashtags go together in original posts, and how much more often than chance."""
    return social.hashtag_pairs(posts(spark, root))


HASHTAG_PAIRS_SQL = f"""
WITH o AS (SELECT id, text FROM tweets WHERE retweeted_status IS NULL AND id IS NOT NULL),
t AS (SELECT DISTINCT id, unnest(regexp_extract_all(text, '{_HASHTAG_RE}')) AS tag FROM o),
f AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
      FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag GROUP BY 1, 2)
SELECT tag_a, tag_b, posts,
       posts * (SELECT count(DISTINCT id) FROM o)::DOUBLE / (fa.n::DOUBLE * fb.n) AS lift
FROM p JOIN f fa ON fa.tag = tag_a JOIN f fb ON fb.tag = tag_b"""


def daily_post_report(spark: SparkSession, json_path: str, table: str) -> DataFrame:
    """Load posts from JSON files into the new catalog table ``table``, with its files in a run
    folder, and report each day's activity per post language from there."""
    target = f"{run_folder(spark, 'daily_post_report')}/posts"
    read_json(spark, json_path, TWEETS_SCHEMA).write.option("path", target).saveAsTable(table)
    return social.daily_activity(read_catalog_table(spark, table))


def trending_hashtags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The hashtags that rise most each day against their own use in the week before."""
    return trends.trending_hashtags(posts(spark, root), k)


TRENDING_HASHTAGS_SQL = f"""
WITH o AS (SELECT id, created_at, text FROM tweets WHERE retweeted_status IS NULL AND id IS NOT NULL),
p AS (SELECT id, min((created_at AT TIME ZONE 'UTC')::DATE) AS day FROM o GROUP BY id),
t AS (SELECT DISTINCT id, unnest(regexp_extract_all(text, '{_HASHTAG_RE}')) AS hashtag FROM o),
d AS (SELECT hashtag, day, count(*) AS posts FROM t JOIN p USING (id) GROUP BY ALL),
r AS (SELECT day, hashtag, posts, coalesce((SELECT sum(b.posts) FROM d b WHERE b.hashtag = d.hashtag
               AND b.day BETWEEN d.day - 7 AND d.day - 1), 0)::BIGINT AS posts_before FROM d),
k AS (SELECT *, 7 * posts - posts_before AS rise FROM r)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY rise DESC, hashtag)::INTEGER AS rank, hashtag,
       posts, posts_before, rise
FROM k WHERE rise > 0 AND day >= (SELECT min(day) FROM p) + 7 QUALIFY rank <= 10"""
