"""Rollups over nested social posts: authors, reposts, places, hashtags and time of day.

Each operator aggregates before it joins, so a join only ever meets one row per key, and
every grouped count is computed partially on the map side before the shuffle, which keeps
a hot author or place from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.functions.numeric import ratio
from pulse.functions.text import hashtags
from pulse.functions.time import day_label, hour_of_day, local_date
from pulse.operators.joins import bounded_broadcast

REPOST_MARKER = "retweeted_status"


def originals(posts: DataFrame, marker: str = REPOST_MARKER) -> DataFrame:
    """Posts that are not reposts: the repost struct is null."""
    return posts.where(F.col(marker).isNull())


def reposts(posts: DataFrame, marker: str = REPOST_MARKER) -> DataFrame:
    """Reposts: the repost struct is set."""
    return posts.where(F.col(marker).isNotNull())


def author_activity(posts: DataFrame, lang: str = "es") -> DataFrame:
    """Per author whose profile language is ``lang``: posts written (reposts included) and
    the largest friend and follower counts seen. Unordered."""
    return (posts.where(F.col("user.lang") == F.lit(lang))
            .groupBy(F.col("user.screen_name").alias("screen_name"))
            .agg(F.max("user.friends_count").alias("friends_count"),
                 F.count(F.lit(1)).alias("tweets"),
                 F.max("user.followers_count").alias("followers_count")))


def user_activity(posts: DataFrame, lang: str = "es") -> DataFrame:
    """:func:`author_activity`, most active first."""
    return author_activity(posts, lang).orderBy(F.desc("tweets"), F.asc("screen_name"))


def reposts_received(posts: DataFrame, marker: str = REPOST_MARKER) -> DataFrame:
    """Times each author was reposted, over all posts; an unnamed author is dropped."""
    author = F.col(f"{marker}.user.screen_name")
    return (reposts(posts, marker).where(author.isNotNull())
            .groupBy(author.alias("screen_name"))
            .agg(F.count(F.lit(1)).alias("retweeted")))


def repost_ratio(posts: DataFrame, lang: str = "es") -> DataFrame:
    """Authors with profile language ``lang``: posts, reposts received and reposts received
    per post, highest ratio first. Authors missing on either side drop out.

    Both sides are aggregated on ``screen_name`` first, so they arrive hash-partitioned on
    the join key and the join adds no shuffle of its own."""
    activity = author_activity(posts, lang)
    received = reposts_received(posts)
    return (activity.join(received, "screen_name", "inner")
            .select("screen_name", "friends_count", "tweets", "followers_count", "retweeted",
                    ratio("retweeted", "tweets").alias("ratio_tweet_retweeted"))
            .orderBy(F.desc("ratio_tweet_retweeted"), F.asc("screen_name")))


def posts_per_place(posts: DataFrame) -> DataFrame:
    """Geolocated posts per place name exactly as stored; busiest first."""
    name = F.col("place.name")
    return (posts.where(name.isNotNull() & (name != F.lit("")))
            .groupBy(name.alias("name"))
            .agg(F.count(F.lit(1)).alias("tweets"))
            .orderBy(F.desc("tweets"), F.asc("name")))


def hashtag_lists(posts: DataFrame, text: str = "text") -> DataFrame:
    """One row per post: id and its hashtags in text order, repeats kept."""
    return posts.select("id", hashtags(text).alias("hashtags"))


def hashtag_counts(posts: DataFrame, originals_only: bool = True, text: str = "text",
                   count_name: str = "num") -> DataFrame:
    """Occurrences of each hashtag (case-sensitive, '#' kept), most used first."""
    source = originals(posts) if originals_only else posts
    return (source.select(F.explode(hashtags(text)).alias("hashtag"))
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc("hashtag")))


def posts_per_hour_day(posts: DataFrame, tz: str = "UTC", ts: str = "created_at") -> DataFrame:
    """Post volume in each hour of each day (MM-dd-yy) in ``tz``; empty hours have no row."""
    return (posts.select(hour_of_day(ts, tz).alias("hour"), day_label(ts, tz).alias("day"))
            .groupBy("hour", "day").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("hour", "day"))


def hourly_profile(per_hour_day: DataFrame, fraction: float = 1.0) -> DataFrame:
    """Mean posts per hour over the days that had posts in that hour, scaled up by a
    sampling fraction."""
    return (per_hour_day.groupBy("hour")
            .agg((F.avg("count") / F.lit(float(fraction))).alias("tweets"))
            .orderBy("hour"))


def posts_per_seat(posts: DataFrame, districts: DataFrame) -> DataFrame:
    """Posts placed in each district capital (exact name, author id present) per seat,
    least covered first. The district table is small and broadcast after a size check,
    so the posts are never shuffled, only their per-capital partial counts."""
    capitals = bounded_broadcast(districts.select("capital", "diputados"))
    placed = posts.where(F.col("user.id_str").isNotNull()).select(
        F.col("place.name").alias("capital"))
    return (placed.join(capitals, "capital", "inner")
            .groupBy("capital", "diputados").agg(F.count(F.lit(1)).alias("tweets"))
            .select("capital", "diputados", "tweets",
                    ratio("tweets", "diputados").alias("ratio_tweets_diputado"))
            .orderBy(F.asc("ratio_tweets_diputado"), F.asc("capital")))


def distinct_users_per_language(posts: DataFrame) -> DataFrame:
    """Distinct authors per profile language; null language is its own group."""
    return (posts.select(F.col("user.lang").alias("lang"), F.col("user.id_str").alias("uid"))
            .groupBy("lang").agg(F.count_distinct("uid").alias("users")))


def valid_posts() -> Column:
    """A post is valid with an id, a creation time and a non-empty author name."""
    name = F.col("user.screen_name")
    return (F.col("id").isNotNull() & F.col("created_at").isNotNull() & name.isNotNull()
            & (name != F.lit("")))


def flatten_posts(posts: DataFrame) -> DataFrame:
    """Posts as a flat table; nested parents that are null give null fields."""
    return posts.select("id", "created_at", "text", "lang",
                        F.col("user.screen_name").alias("screen_name"),
                        F.col("user.lang").alias("user_lang"),
                        F.col("user.friends_count").alias("friends_count"),
                        F.col("user.followers_count").alias("followers_count"),
                        F.col("place.name").alias("place_name"),
                        F.col(f"{REPOST_MARKER}.user.screen_name").alias("retweeted_screen_name"))


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: among rows sharing it, the greatest by their other columns, so
    the choice never depends on partitioning or retries. A partial aggregate, so a key
    repeated a million times is reduced on the map side."""
    others = [c for c in df.columns if c != key]
    best = F.max(F.struct(*[F.col(c) for c in others])).alias("_row")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_row.{c}").alias(c) for c in others]) \
        .select(*df.columns)


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Hashtags that stand together in original posts: the number of posts with both, and the
    lift over chance. Repeats in a post and repeated captures of it count once. Only the tags
    of one post are ever paired, never all tags."""
    tags = (originals(posts).where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(hashtags("text")))))
                 .alias("tags")))
    total = tags.agg(F.count(F.lit(1)).cast("double")).scalar()
    per_tag = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"))
    pairs = (tags.select("tags", F.posexplode("tags").alias("at", "tag_a"))
             .select("tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags")))
                     .alias("tag_b"))
             .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts")))
    lift = F.col("posts") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return (pairs.join(per_tag.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a")
            .join(per_tag.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b")
            .select("tag_a", "tag_b", "posts", lift.alias("lift")))


def daily_activity(posts: DataFrame) -> DataFrame:
    """Per UTC day and post language: distinct posts, those that are originals, those with a
    place, and distinct authors. A post captured twice counts once."""
    place = F.col("place.name")
    return (posts.groupBy(local_date("created_at", "UTC").alias("day"), "lang")
            .agg(F.count_distinct("id").alias("posts"),
                 F.count_distinct(F.when(F.col("retweeted_status").isNull(), F.col("id")))
                 .alias("originals"),
                 F.count_distinct(F.when(place != "", F.col("id"))).alias("geolocated"),
                 F.count_distinct("user.screen_name").alias("authors")))
