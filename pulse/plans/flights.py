"""Jobs over polled aircraft state vectors (``flight_states``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulse.operators import flights as fl
from pulse.session import run_folder
from pulse.sources.tables import read_table
from pulse.sources.topics import read_topic_folder, write_topic

FEED_TOPIC = "flight_positions"


def states(spark: SparkSession, root: str) -> DataFrame:
    """The polled aircraft state vectors."""
    return read_table(spark, root, "flight_states")


def flights_in_box(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft states inside the watched latitude-longitude box."""
    return fl.within_bbox(states(spark, root), **fl.IBERIA_BOX)


FLIGHTS_IN_BOX_SQL = """
SELECT * FROM flight_states
WHERE latitude BETWEEN 36.173357 AND 44.024422 AND longitude BETWEEN -10.137019 AND 1.736138"""

_FEED_SCHEMA = T.StructType([T.StructField("callsign", T.StringType()),
                             T.StructField("country", T.StringType()),
                             T.StructField("longitude", T.DoubleType()),
                             T.StructField("latitude", T.DoubleType()),
                             T.StructField("velocity", T.DoubleType()),
                             T.StructField("vertical_rate", T.DoubleType())])


def flight_position_feed(spark: SparkSession, root: str, folder: str | None = None,
                         servers: str | None = None) -> DataFrame:
    """Publish the states inside the box as JSON messages keyed by callsign, then read the
    topic back: key, the six fields parsed from the value, and the value text."""
    folder = folder or f"{run_folder(spark, 'flight_position_feed')}/topic"
    messages = fl.position_messages(flights_in_box(spark, root))
    write_topic(messages, FEED_TOPIC, "key", "value", folder=folder, servers=servers)
    back = read_topic_folder(spark, folder).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    parsed = back.select("key", F.from_json("value", _FEED_SCHEMA).alias("f"), "value")
    return parsed.select("key", *[F.col(f"f.{c}").alias(c) for c in fl.FEED_FIELDS], "value")


def random_flights_n(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Five pseudo-random aircraft states, repeatable whatever the partitioning."""
    return fl.random_states(states(spark, root), n, 42)


_DRAW_ORDER = ("h, icao24 NULLS FIRST, snapshot_time NULLS FIRST, callsign NULLS FIRST, "
               "origin_country NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST, "
               "baro_altitude NULLS FIRST, velocity NULLS FIRST, vertical_rate NULLS FIRST")

RANDOM_FLIGHTS_N_SQL = f"""
SELECT row_number() OVER (ORDER BY {_DRAW_ORDER})::INTEGER AS rank, icao24,
       snapshot_time, callsign, origin_country, longitude, latitude, baro_altitude, velocity,
       vertical_rate
FROM (SELECT *, ('0x' || substr(md5('42:' || icao24 || ':' || epoch_us(snapshot_time)::VARCHAR),
                                1, 8))::BIGINT AS h FROM flight_states)
ORDER BY {_DRAW_ORDER} LIMIT 5"""


def aircraft_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct aircraft and polls per country of registration."""
    return fl.aircraft_per_country(states(spark, root))


AIRCRAFT_PER_COUNTRY_SQL = """
SELECT origin_country, count(DISTINCT icao24) AS aircraft, count(*) AS polls,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS positioned
FROM flight_states GROUP BY 1 ORDER BY aircraft DESC, origin_country"""


def flight_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The tracks of every aircraft, split where contact was lost for over half an hour."""
    return fl.tracks(states(spark, root), gap_minutes=30)


FLIGHT_TRACKS_SQL = """
WITH p AS (
  SELECT icao24, snapshot_time AS t, min({'a': latitude, 'o': longitude}) AS p,
         max(baro_altitude) AS alt
  FROM flight_states WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(t) OVER w AS t0, lag(p) OVER w AS p0 FROM p
      WINDOW w AS (PARTITION BY icao24 ORDER BY t)),
k AS (SELECT *, coalesce(t - t0 <= INTERVAL 30 MINUTE, false) AS same FROM l),
n AS (SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY icao24 ORDER BY t)
                ::INTEGER AS track_no,
             CASE WHEN same THEN 2 * 6371 * asin(sqrt(least(1,
               sin(radians(p.a - p0.a) / 2) ** 2 + cos(radians(p.a)) * cos(radians(p0.a))
               * sin(radians(p.o - p0.o) / 2) ** 2))) ELSE 0 END AS km FROM k)
SELECT icao24, track_no, min(t) AS start_time, max(t) AS end_time, count(*) AS positions,
       sum(km)::DOUBLE AS distance_km, max(alt) AS max_altitude
FROM n GROUP BY icao24, track_no"""
