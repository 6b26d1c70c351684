"""Flights, warehouse star query, catalog listing, post loading and topic publishing."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pulse.operators import flights as fl
from pulse.plans import flights, social
from tests.conftest import assert_same_rows, duck_query, folder


def test_post_table_load(spark, data_root):
    root = folder(data_root, "sf0.01")
    assert_same_rows(social.post_table_load(spark, root), duck_query(root, social.POST_TABLE_LOAD_SQL))
    # Repeated keys of the odd tables may differ, and which copy stays is open: ids only.
    odd = folder(data_root, "odd")
    got = social.post_table_load(spark, odd).select("id")
    assert_same_rows(got, duck_query(odd, f"SELECT id FROM ({social.POST_TABLE_LOAD_SQL})"))


def test_one_per_key_is_deterministic(spark):
    from pulse.operators.social import one_per_key
    rows = [(1, "b", 2), (1, "a", 9), (1, "b", 1), (2, None, 3), (2, None, None)]
    df = spark.createDataFrame(rows, "k int, s string, n int")
    want = {(1, "b", 2), (2, None, 3)}
    assert {tuple(r) for r in one_per_key(df, "k").collect()} == want
    assert {tuple(r) for r in one_per_key(df.repartition(3), "k").collect()} == want


def test_position_feed_round_trip(spark, data_root):
    root = folder(data_root, "sf0.01")
    got = flights.flight_position_feed(spark, root)
    box = flights.flights_in_box(spark, root)
    assert got.count() == box.count()
    for r in got.collect():
        v = json.loads(r.value)
        assert list(v) == fl.FEED_FIELDS
        assert r.key == r.callsign == v["callsign"]
        assert r.key is None or (r.key == r.key.strip() and r.key != "")
        for c in ["longitude", "latitude", "velocity", "vertical_rate"]:
            assert v[c] == r[c]


def test_position_messages_literals(spark):
    rows = [("AB1     ", "X", 1.5, 40.0, None, -0.0001), ("   ", "Y", 0.0, 37.0, 5.0, 1e-7),
            (None, "Z", -3.0, 38.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "callsign string, origin_country string, longitude double, "
                                     "latitude double, velocity double, vertical_rate double")
    got = fl.position_messages(df).collect()
    assert [r.key for r in got] == ["AB1", None, None]
    assert json.loads(got[0].value) == {"callsign": "AB1", "country": "X", "longitude": 1.5,
                                        "latitude": 40.0, "velocity": None,
                                        "vertical_rate": -0.0001}
    assert json.loads(got[1].value)["vertical_rate"] == 1e-7


def test_random_flights_stable_under_repartition(spark, data_root):
    states = spark.read.parquet(folder(data_root, "sf0.01") + "/flight_states.parquet")
    a = [tuple(r) for r in fl.random_states(states).collect()]
    b = [tuple(r) for r in fl.random_states(states.repartition(5)).collect()]
    assert a == b and len(a) == 5


def test_post_load_quarantine(spark, data_root, tmp_path):
    raw = social.posts(spark, folder(data_root, "odd"))
    social.load_posts(raw, str(tmp_path / "posts"), str(tmp_path / "q"))
    kept = spark.read.parquet(str(tmp_path / "posts"))
    bad = spark.read.parquet(str(tmp_path / "q"))
    assert kept.count() == kept.select("id").distinct().count()
    assert bad.where(F.col("id").isNotNull() & F.col("created_at").isNotNull()
                     & (F.col("user.screen_name") != "")).count() == 0
