"""Repeatable sampling. A row's fate depends only on a hash of its key and the seed, so a
sample never changes with partitioning, retries or row order, and repeated captures of one
post are kept or dropped together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.functions.numeric import floor2, ratio
from pulse.functions.sampling import unit_fraction, unit_hash
from pulse.functions.text import hashtags
from pulse.operators.joins import bounded_broadcast


def uniform_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42,
                   key: str = "id") -> DataFrame:
    """Bernoulli sample without replacement, keyed: keep a row when the hash of
    '<seed>:<key>' scaled to [0, 1) falls below ``fraction``."""
    return df.where(unit_fraction(seed, F.col(key)) < F.lit(float(fraction)))


def quota_fractions(per_seat: DataFrame) -> DataFrame:
    """Per capital, the fraction that would leave every capital with the smallest posts per
    seat, rounded down to two decimals: diputados * floor2(min ratio) / tweets. The minimum
    is a scalar subquery, evaluated once and inlined, not a join."""
    smallest = per_seat.agg(F.min("ratio_tweets_diputado")).scalar()
    r = floor2(smallest)
    return per_seat.select("capital", ratio(F.col("diputados") * r, "tweets").alias("fraction"))


def stratified_sample(df: DataFrame, fractions: DataFrame, stratum: str = "place.name",
                      seed: int = 42, key: str = "id") -> DataFrame:
    """Keep a row of a listed stratum when its keyed hash falls below the stratum's fraction
    (values above 1 act as 1); rows of unlisted strata drop out. ``fractions`` holds one
    row per stratum (columns capital, fraction). Fractions of few enough strata are broadcast,
    so that the sampled table isn't shuffled."""
    table = fractions.select(F.col("capital").alias("_stratum"),
                             F.least(F.col("fraction"), F.lit(1.0)).alias("_fraction"))
    cols = df.columns
    return (df.join(bounded_broadcast(table), F.col(stratum) == F.col("_stratum"), "inner")
            .where(unit_fraction(seed, F.col(key)) < F.col("_fraction"))
            .select(*cols))


def sample_audit(sample: DataFrame, districts: DataFrame) -> DataFrame:
    """Achieved posts per seat of a sample: ratio, then seats, then capital ascending."""
    capitals = bounded_broadcast(districts.select("capital", "diputados"))
    kept = sample.where(F.col("user.id_str").isNotNull()).select(
        F.col("place.name").alias("capital"))
    return (kept.join(capitals, "capital", "inner")
            .groupBy("capital", "diputados").agg(F.count(F.lit(1)).alias("tweets"))
            .select("capital", "diputados", "tweets",
                    ratio("tweets", "diputados").alias("ratio_tweets_diputado"))
            .orderBy("ratio_tweets_diputado", "diputados", "capital"))


def compare_hashtags(posts: DataFrame, fraction: float = 0.01, seed: int = 42,
                     key: str = "id", text: str = "text") -> DataFrame:
    """Hashtag occurrences over all posts beside those over the keyed uniform sample, in
    one scan and one aggregation: each occurrence carries whether its post is sampled.
    sample_num is null for a tag absent from the sample."""
    in_sample = unit_fraction(seed, F.col(key)) < F.lit(float(fraction))
    tags = posts.select(F.explode(hashtags(text)).alias("hashtag"), in_sample.alias("s"))
    sampled = F.count(F.when(F.col("s"), 1))
    return (tags.groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("population_num"), sampled.alias("n"))
            .select("hashtag", "population_num",
                    F.when(F.col("n") > 0, F.col("n")).alias("sample_num"))
            .orderBy(F.desc("population_num"), F.asc("hashtag")))


def sample_n(df: DataFrame, n: int, seed: int, parts: list[Column],
             ties: list[Column]) -> DataFrame:
    """Exactly n pseudo-random rows (fewer only if the table has fewer): the rows with the
    smallest hash of '<seed>:<part1>:<part2>...', ties by ``ties``. Each partition keeps its
    own top n and one small merge picks the final n, so nothing else is shuffled."""
    return df.withColumn("_h", unit_hash(seed, *parts)).orderBy(F.col("_h"), *ties).limit(n)
