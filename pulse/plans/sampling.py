"""Sampling jobs over the captured posts: keyed uniform and per-district quota samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulse.operators import sampling as m
from pulse.operators import social
from pulse.plans.graph import SAMPLE_PREDICATE_SQL
from pulse.plans.social import POSTS_PER_HOUR_DAY_SQL, POSTS_PER_SEAT_SQL
from pulse.sources.tables import read_table

FRACTION = 0.01
SEED = 42


def uniform_sample_posts(spark: SparkSession, root: str) -> DataFrame:
    """The keyed 1% Bernoulli sample of posts (seed 42), all columns unchanged."""
    return m.uniform_sample(read_table(spark, root, "tweets"), FRACTION, SEED, "id")


UNIFORM_SAMPLE_POSTS_SQL = f"SELECT * FROM tweets WHERE {SAMPLE_PREDICATE_SQL}"


def _fractions(spark: SparkSession, root: str) -> DataFrame:
    # One row per district capital: posts_per_seat joins the size-checked district table.
    per_seat = social.posts_per_seat(read_table(spark, root, "tweets"),
                                     read_table(spark, root, "districts"))
    return m.quota_fractions(per_seat)


def seat_quota_fractions(spark: SparkSession, root: str) -> DataFrame:
    """Per capital, the fraction that equalises posts per seat across capitals."""
    return _fractions(spark, root)


_PER_SEAT = POSTS_PER_SEAT_SQL.replace("ORDER BY ratio_tweets_diputado, capital", "")
QUOTA_SQL_CTE = f"""
per_seat AS ({_PER_SEAT}),
fr AS (SELECT capital,
              diputados * (SELECT floor(min(ratio_tweets_diputado) * 100) / 100 FROM per_seat)
                / tweets AS fraction
       FROM per_seat)"""

SEAT_QUOTA_FRACTIONS_SQL = f"WITH {QUOTA_SQL_CTE} SELECT capital, fraction FROM fr"


def stratified_seat_sample(spark: SparkSession, root: str) -> DataFrame:
    """Posts of district capitals sampled with each capital's quota fraction."""
    return m.stratified_sample(read_table(spark, root, "tweets"), _fractions(spark, root),
                               "place.name", SEED, "id")


_STRATIFIED_WHERE = ("('0x' || substr(md5('42:' || t.id::VARCHAR), 1, 8))::BIGINT"
                     " / 4294967296.0 < least(fr.fraction, 1.0)")

STRATIFIED_SEAT_SAMPLE_SQL = f"""WITH {QUOTA_SQL_CTE}
SELECT t.* FROM tweets t JOIN fr ON t.place.name = fr.capital WHERE {_STRATIFIED_WHERE}"""


def stratified_sample_audit(spark: SparkSession, root: str) -> DataFrame:
    """Achieved posts per seat of the stratified sample."""
    return m.sample_audit(stratified_seat_sample(spark, root),
                          read_table(spark, root, "districts"))


STRATIFIED_SAMPLE_AUDIT_SQL = f"""WITH {QUOTA_SQL_CTE},
s AS (SELECT t.* FROM tweets t JOIN fr ON t.place.name = fr.capital WHERE {_STRATIFIED_WHERE})
SELECT d.capital, d.diputados, count(*) AS tweets,
       count(*)::DOUBLE / d.diputados AS ratio_tweets_diputado
FROM s JOIN districts d ON s.place.name = d.capital WHERE s."user".id_str IS NOT NULL
GROUP BY d.capital, d.diputados ORDER BY ratio_tweets_diputado, diputados, capital"""


def hashtag_sample_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag occurrences over all posts beside those over the 1% sample."""
    return m.compare_hashtags(read_table(spark, root, "tweets"), FRACTION, SEED, "id")


HASHTAG_SAMPLE_COMPARISON_SQL = rf"""
WITH tags AS (
  SELECT unnest(regexp_extract_all(text, '#[\p{{L}}\p{{Nd}}_]+')) AS hashtag,
         {SAMPLE_PREDICATE_SQL} AS s FROM tweets)
SELECT hashtag, count(*) AS population_num,
       CASE WHEN count(*) FILTER (WHERE s) > 0 THEN count(*) FILTER (WHERE s) END AS sample_num
FROM tags GROUP BY hashtag ORDER BY population_num DESC, hashtag"""


def sampled_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average posts per hour of day estimated from the 1% sample."""
    per_hour_day = social.posts_per_hour_day(uniform_sample_posts(spark, root), "UTC")
    return social.hourly_profile(per_hour_day, FRACTION)


SAMPLED_HOURLY_PROFILE_SQL = f"""
SELECT hour, avg(count) / 0.01 AS tweets FROM (
  {POSTS_PER_HOUR_DAY_SQL.replace("FROM tweets", f"FROM tweets WHERE {SAMPLE_PREDICATE_SQL}")
                         .replace("ORDER BY 1, 2", "")})
GROUP BY hour ORDER BY hour"""
