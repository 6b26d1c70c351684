"""Reports over time: hashtags that rise, and how a hotel's months fill up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulse.functions.text import hashtags
from pulse.functions.time import local_date
from pulse.operators.social import originals
from pulse.operators.warehouse import departs_after_arrival

LEADS = (0, 7, 14, 30, 60, 90, 180)


def trending_hashtags(posts: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """The ``k`` hashtags of original posts that rise most each UTC day: day, rank, hashtag, posts,
    posts_before (those of the ``days`` days before, together) and rise, the day's posts times
    ``days`` less posts_before. Only a rise above 0 counts.

    A post captured twice counts once, on its first day. The first days have no complete past and
    therefore no rows. A hashtag has at most one row per day when its past is added up."""
    tagged = (originals(posts).where("id is not null").groupBy("id")
              .agg(F.min(local_date("created_at", "UTC")).alias("day"),
                   F.array_distinct(F.flatten(F.collect_set(hashtags("text")))).alias("tags")))
    first = tagged.agg(F.min("day")).scalar()
    daily = (tagged.select("day", F.explode("tags").alias("hashtag")).groupBy("hashtag", "day")
             .agg(F.count(F.lit(1)).alias("posts")))
    past = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    risen = (daily.withColumn("posts_before", F.coalesce(F.sum("posts").over(past), F.lit(0)))
             .withColumn("rise", days * F.col("posts") - F.col("posts_before"))
             .where((F.col("rise") > 0) & (F.col("day") >= F.date_add(first, days))))
    best = Window.partitionBy("day").orderBy(F.desc("rise"), "hashtag")
    return (risen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("day", "rank", "hashtag", "posts", "posts_before", "rise"))


def booking_pace(reservations: DataFrame, leads: Sequence[int] = LEADS) -> DataFrame:
    """What was on the books of each hotel for each month of arrival, ``leads`` days before arrival:
    reservations, room_nights, revenue and room_nights_year_before, the room nights at the same lead
    twelve months earlier (null if the hotel had no reservation then).

    A reservation is on the books from its sale until it is cancelled. Those that don't depart after
    they arrive count nowhere."""
    day = F.date_sub("fecha_entrada", F.col("lead"))
    booked = (F.col("fecha_venta") <= day) & (F.col("fecha_cancelacion").isNull()
                                              | (F.col("fecha_cancelacion") > day))
    nights = F.date_diff("fecha_salida", "fecha_entrada")
    rows = reservations.where(departs_after_arrival()).select(
        "*", F.explode(F.array(*map(F.lit, leads))).alias("lead"))
    total = lambda value: F.coalesce(F.sum(F.when(booked, value)), F.lit(0))
    pace = (rows.groupBy("id_hotel", F.trunc("fecha_entrada", "month").alias("month"), "lead")
            .agg(F.count_if(booked).alias("reservations"),
                 total(F.col("habitaciones") * nights).cast("long").alias("room_nights"),
                 total(F.col("importe")).cast("double").alias("revenue")))
    year_before = (Window.partitionBy("id_hotel", "lead")
                   .orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12))
    return pace.withColumn("room_nights_year_before", F.max("room_nights").over(year_before))
