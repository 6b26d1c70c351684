"""Live activity per server, from the raw topic to closed windows in one query.

Windows are over the posts' creation time and appear once, after they have closed: ``delay`` is how
late a record may come, measured against the newest one before it. The state of a window is dropped
when it closes, so it doesn't grow with the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.operators.toots import (instance_of, is_original, kind_of, parse_records, server_of,
                                   with_event_time)

FIELDS = ["created_at", "account.acct", "account.url", "reblog"]


def _timed(records: DataFrame, delay: str) -> DataFrame:
    return with_event_time(parse_records(records, fields=FIELDS)).withWatermark("event_time", delay)


def join_instance_counts(records: DataFrame, size: str = "1 minute",
                         delay: str = "3 hours") -> DataFrame:
    """Originals and reposts per window and server: window_start, window_end, mastodon_instance,
    original_count and retweet_count, which is null when the window had no repost there. Windows
    with reposts only are absent.

    Both counts are aggregations of the same stream, and their join follows in the same query. It
    waits until the watermark has passed a window before it gives up on a partner."""
    timed = _timed(records, delay).select("event_time", instance_of().alias("mastodon_instance"),
                                          kind_of().alias("kind")).where("mastodon_instance is not null")

    def counts(kind: str, name: str) -> DataFrame:
        return (timed.where(F.col("kind") == kind)
                .groupBy(F.window("event_time", size).alias("window"), "mastodon_instance")
                .agg(F.count(F.lit(1)).cast("int").alias(name)))

    joined = counts("original", "original_count").join(
        counts("reblog", "retweet_count"), ["window", "mastodon_instance"], "left")
    return joined.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "mastodon_instance", "original_count", "retweet_count")


def repost_flow(records: DataFrame, size: str = "1 hour", delay: str = "3 hours") -> DataFrame:
    """What each server writes and spreads per window: window_start, window_end, server, originals,
    reposts_made there, reposts_received by its accounts, and internal, those that are both.

    A repost counts for two servers, its own and that of the author. An unknown server has no row."""
    own, author = F.col("own"), F.col("author")
    posts = _timed(records, delay).select(
        "event_time", instance_of().alias("own"), is_original().alias("original"),
        server_of(F.get_json_object("j.reblog", "$.account.acct")).alias("author"))
    inside = ~F.col("original") & own.eqNullSafe(author)

    def side(server: Column, original: Column, made: Column, received: Column) -> Column:
        return F.struct(server.alias("server"), original.alias("originals"), made.alias("reposts_made"),
                        received.alias("reposts_received"), (made & received).alias("internal"))

    no = F.lit(False)
    sides = F.array(side(own, F.col("original"), ~F.col("original"), inside),
                    side(F.when(~inside, author), no, no, ~F.col("original")))
    counted = posts.select("event_time", F.explode(sides).alias("s")).select("event_time", "s.*")
    names = ["originals", "reposts_made", "reposts_received", "internal"]
    return (counted.where("server is not null").groupBy(F.window("event_time", size).alias("w"), "server")
            .agg(*[F.count_if(name).alias(name) for name in names])
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "server", *names))
