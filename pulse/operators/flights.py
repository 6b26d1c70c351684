"""Aircraft state vectors: positions in a box, keyed JSON messages, repeatable draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulse.operators.sampling import sample_n

# The box watched by the position feed: latitude and longitude bounds, in degrees.
IBERIA_BOX = {"lat_min": 36.173357, "lat_max": 44.024422,
              "lon_min": -10.137019, "lon_max": 1.736138}

FEED_FIELDS = ["callsign", "country", "longitude", "latitude", "velocity", "vertical_rate"]


def within_bbox(states: DataFrame, lat_min: float, lat_max: float, lon_min: float,
                lon_max: float) -> DataFrame:
    """States whose position lies in the rectangle, bounds inclusive; no position is
    outside. Plain column ranges, so the scan skips row groups outside the box."""
    return states.where(F.col("latitude").between(lat_min, lat_max)
                        & F.col("longitude").between(lon_min, lon_max))


def position_messages(states: DataFrame) -> DataFrame:
    """Six fields of each state as a JSON object, keyed by the trimmed callsign (an empty
    or missing callsign gives a null key and field)."""
    callsign = F.nullif(F.trim(F.col("callsign")), F.lit(""))
    fields = states.select(callsign.alias("callsign"), F.col("origin_country").alias("country"),
                           "longitude", "latitude", "velocity", "vertical_rate")
    value = F.to_json(F.struct(*FEED_FIELDS), {"ignoreNullFields": "false"})
    return fields.select(F.col("callsign").alias("key"), *FEED_FIELDS, value.alias("value"))


# Columns returned by the random draw, in order.
DRAW_COLUMNS = ["icao24", "snapshot_time", "callsign", "origin_country", "longitude",
                "latitude", "baro_altitude", "velocity", "vertical_rate"]


def random_states(states: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly n pseudo-random states, repeatable whatever the partitioning: the smallest
    hashes of '<seed>:<icao24>:<snapshot epoch microseconds>', ranked from 1. Polls of one
    aircraft at one time share a hash; they are ordered by their remaining columns."""
    parts = [F.col("icao24"), F.unix_micros(F.col("snapshot_time"))]
    ties = [F.col(c).asc_nulls_first() for c in DRAW_COLUMNS]
    top = sample_n(states, n, seed, parts, ties)
    rank = F.row_number().over(Window.orderBy(F.col("_h"), *ties))
    return top.select(rank.alias("rank"), *DRAW_COLUMNS).orderBy("rank")


def aircraft_per_country(states: DataFrame) -> DataFrame:
    """Per country of registration: distinct aircraft, polls, and polls with a position.
    Repeated identical polls count as polls each time."""
    return (states.groupBy("origin_country")
            .agg(F.count_distinct("icao24").alias("aircraft"), F.count(F.lit(1)).alias("polls"),
                 F.count(F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                                1)).alias("positioned"))
            .orderBy(F.desc("aircraft"), F.asc("origin_country")))


EARTH_RADIUS_KM = 6371.0


def _great_circle_km(lat1, lon1, lat2, lon2):
    """Distance between two points given in degrees, by the haversine formula."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def tracks(states: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of an aircraft's positions no more than ``gap_minutes`` apart, numbered from 1 in
    time order, with their duration, distance and top altitude. Polls without position don't
    count. Of several positions at one time the one with the least latitude, then longitude,
    stands, so repeated polls change nothing."""
    positions = (states.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                 .groupBy("icao24", "snapshot_time")
                 .agg(F.min(F.struct("latitude", "longitude")).alias("p"),
                      F.max("baro_altitude").alias("altitude")))
    in_time = Window.partitionBy("icao24").orderBy("snapshot_time")
    before = positions.withColumn(
        "last", F.lag(F.struct("snapshot_time", "p")).over(in_time))
    waited = F.unix_micros("snapshot_time") - F.unix_micros("last.snapshot_time")
    joined = F.coalesce(waited <= gap_minutes * 60_000_000, F.lit(False))
    km = _great_circle_km(F.col("last.p.latitude"), F.col("last.p.longitude"),
                          F.col("p.latitude"), F.col("p.longitude"))
    return (before.withColumn("km", F.when(joined, km).otherwise(0.0))
            .withColumn("track_no", F.sum(F.when(joined, 0).otherwise(1)).over(in_time).cast("int"))
            .groupBy("icao24", "track_no")
            .agg(F.min("snapshot_time").alias("start_time"), F.max("snapshot_time").alias("end_time"),
                 F.count(F.lit(1)).alias("positions"), F.sum("km").alias("distance_km"),
                 F.max("altitude").alias("max_altitude")))
