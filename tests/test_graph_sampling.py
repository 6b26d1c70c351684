"""Repost graph and sampling jobs against DuckDB, with their invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulse.operators import graph as g
from pulse.operators import sampling as m
from pulse.plans import graph, sampling
from tests.conftest import assert_same_rows, duck_query, folder

CASES = [
    (graph.repost_edges, graph.REPOST_EDGES_SQL),
    (graph.repost_out_degrees, graph.REPOST_OUT_DEGREES_SQL),
    (graph.repost_in_degrees, graph.REPOST_IN_DEGREES_SQL),
    (graph.repost_vertex_ids, graph.REPOST_VERTEX_IDS_SQL),
    (graph.repost_graph_vertices, graph.REPOST_GRAPH_VERTICES_SQL),
    (graph.vertex_profiles, graph.VERTEX_PROFILES_SQL),
    (graph.sampled_repost_graph, graph.SAMPLED_REPOST_GRAPH_SQL),
    (sampling.uniform_sample_posts, sampling.UNIFORM_SAMPLE_POSTS_SQL),
    (sampling.seat_quota_fractions, sampling.SEAT_QUOTA_FRACTIONS_SQL),
    (sampling.stratified_seat_sample, sampling.STRATIFIED_SEAT_SAMPLE_SQL),
    (sampling.stratified_sample_audit, sampling.STRATIFIED_SAMPLE_AUDIT_SQL),
    (sampling.hashtag_sample_comparison, sampling.HASHTAG_SAMPLE_COMPARISON_SQL),
    (sampling.sampled_hourly_profile, sampling.SAMPLED_HOURLY_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    root = folder(data_root, scale)
    assert_same_rows(job(spark, root), duck_query(root, sql))


def test_literal_graph(spark):
    posts = spark.createDataFrame(
        [("a", "b"), ("a", "b"), ("a", "c"), ("d", None)],
        "s string, t string").select(
        F.struct(F.col("s").alias("screen_name")).alias("user"),
        F.struct(F.struct(F.col("t").alias("screen_name")).alias("user"))
        .alias("retweeted_status"))
    edges = g.repost_edges(posts, 2)
    assert [tuple(r) for r in edges.collect()] == [("a", "b", 2)]
    verts = sorted(tuple(r) for r in g.vertices(edges).collect())
    assert verts == [("a", 1, None), ("b", None, 1)]


def test_degree_invariants(spark, data_root):
    edges = graph.edges(spark, folder(data_root, "sf0.01"))
    n = edges.count()
    verts = g.vertices(edges)
    sums = verts.agg(F.sum("outDegree"), F.sum("inDegree")).first()
    assert sums[0] == n and sums[1] == n
    assert verts.where(F.col("outDegree").isNull() & F.col("inDegree").isNull()).count() == 0
    assert verts.count() == g.vertex_ids(edges).count()


def test_quota_literal(spark):
    per_seat = spark.createDataFrame([("A", 3, 8, 8 / 3), ("B", 4, 83, 83 / 4)],
                                     "capital string, diputados int, tweets bigint, "
                                     "ratio_tweets_diputado double")
    got = dict(m.quota_fractions(per_seat).collect())
    assert got["B"] == 0.12819277108433735


def test_sample_independent_of_partitioning(spark, data_root):
    posts = spark.read.parquet(folder(data_root, "sf0.01") + "/tweets.parquet")
    a = m.uniform_sample(posts, 0.05).select("id").collect()
    b = m.uniform_sample(posts.repartition(7), 0.05).select("id").collect()
    assert sorted(a) == sorted(b)
    bigger = {r.id for r in m.uniform_sample(posts, 0.2).select("id").collect()}
    assert {r.id for r in a} <= bigger


def test_sample_matches_python_md5(spark):
    import hashlib
    ids = list(range(1712000000000000000, 1712000000000000400))
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = {r.id for r in m.uniform_sample(df, 0.1).collect()}
    want = {i for i in ids
            if int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.1}
    assert got == want
