"""Stream aggregations over parsed post records, and the per-window ranking applied to each
micro-batch (ranking functions cannot run on a stream itself).

All of them work unchanged on batch DataFrames, which is how their results are checked.
Without a watermark a windowed aggregate keeps every window in state and counts records
however late they arrive (complete mode). With ``watermark`` set, state older than the
delay is dropped and late records may be ignored (append or update mode).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulse.functions.text import with_default
from pulse.operators.toots import is_original, parse_records

# Post fields read by the stream aggregations.
POST_FIELDS = ["created_at", "language", "content", "account.acct", "account.followers_count",
               "reblog.id"]


def originals(records: DataFrame, *keep: str) -> DataFrame:
    """Parsed original posts (reblog absent or null) with column ``j``."""
    return parse_records(records, *keep, fields=POST_FIELDS).where(is_original())


def running_total(posts: DataFrame) -> DataFrame:
    """Cumulative number of rows: one row, ``count``."""
    return posts.groupBy().agg(F.count(F.lit(1)).alias("count"))


def language(unknown: str | None = None) -> Column:
    """The post language; absent and null become ``unknown`` when it is given."""
    lang = F.col("j.language")
    return with_default(lang, unknown) if unknown is not None else lang


def window_counts(posts: DataFrame, ts: str, size: str, slide: str | None = None,
                  key: Column | None = None, key_name: str = "language",
                  watermark: str | None = None) -> DataFrame:
    """Rows per time window (tumbling, or sliding when ``slide`` is given), optionally per
    key, as window_start, window_end[, key], count."""
    if watermark:
        posts = posts.withWatermark(ts, watermark)
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    keys = [win.alias("w")] + ([key.alias(key_name)] if key is not None else [])
    out = [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]
    out += [key_name] if key is not None else []
    return posts.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).select(*out, "count")


def running_counts(posts: DataFrame, key: Column, key_name: str = "language") -> DataFrame:
    """Cumulative rows per non-null key."""
    return (posts.where(key.isNotNull()).groupBy(key.alias(key_name))
            .agg(F.count(F.lit(1)).alias("count")))


def in_sliding_windows(panes: DataFrame, size: int, slide: int) -> DataFrame:
    """Rows of panes, which are windows of ``slide`` seconds, under each window of ``size`` seconds
    that holds them. A stream then keeps and writes one row per pane, not one per window."""
    if size % slide:
        raise ValueError(f"windows of {size} s don't consist of whole panes of {slide} s")
    seconds = lambda n: F.make_dt_interval(secs=n)
    before = F.explode(F.sequence(F.lit(0), F.lit(size - slide), F.lit(slide)))
    start = F.col("window_start") - seconds(F.col("_before"))
    return (panes.withColumn("_before", before).withColumn("window_start", start).drop("_before")
            .withColumn("window_end", F.col("window_start") + seconds(F.lit(size))))


def sliding_counts(panes: DataFrame, size: int, slide: int, key: str = "language") -> DataFrame:
    """Counts per sliding window and key from the counts of its panes."""
    return (in_sliding_windows(panes, size, slide).groupBy("window_start", "window_end", key)
            .agg(F.sum("count").alias("count")))


DASHBOARD_PANES = ("window_start timestamp, window_end timestamp, lang string, num_toots bigint, "
                   "n_chars bigint, best struct<followers: bigint, acct: string>")


def dashboard_panes(posts: DataFrame, ts: str, slide: int) -> DataFrame:
    """Per pane of ``slide`` seconds and language of posts with language and content: posts,
    characters of raw content and the most-followed account (null followers as 0, ties to the
    greatest acct)."""
    usable = posts.where(F.col("j.language").isNotNull() & F.col("j.content").isNotNull())
    best = F.max(F.struct(F.coalesce(F.col("j.account.followers_count"), F.lit(0)).alias("followers"),
                          F.col("j.account.acct").alias("acct")))
    return (usable.groupBy(F.window(ts, f"{slide} seconds").alias("w"), F.col("j.language").alias("lang"))
            .agg(F.count(F.lit(1)).alias("num_toots"), F.sum(F.length("j.content")).alias("n_chars"),
                 best.alias("best"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lang",
                    "num_toots", "n_chars", "best"))


def dashboard(panes: DataFrame, size: int, slide: int) -> DataFrame:
    """Per sliding window and language: posts, mean raw content length and the most-followed
    account, from :func:`dashboard_panes`."""
    return (in_sliding_windows(panes, size, slide).groupBy("window_start", "window_end", "lang")
            .agg(F.sum("num_toots").alias("num_toots"),
                 (F.sum("n_chars") / F.sum("num_toots")).alias("avg_len_content"),
                 F.max("best").alias("best"))
            .select("window_start", "window_end", "lang", "num_toots", "avg_len_content",
                    F.col("best.acct").alias("user"), F.col("best.followers").alias("followers")))


def top_per_window(counts: DataFrame, k: int, order: Sequence[Column],
                   window: Sequence[str] = ("window_start",),
                   rank: str | None = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each window by ``order`` (a total order), numbered from
    1 without gaps. Meant for one micro-batch or a batch result; each window is one small
    group (one row per key), never the whole stream."""
    w = Window.partitionBy(*window).orderBy(*order)
    ranked = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank:
        return ranked.withColumnRenamed("_rank", rank)
    return ranked.drop("_rank")
