"""Jobs building the repost graph of the captured posts and its vertex statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulse.operators import graph as g
from pulse.operators.cores import core_numbers
from pulse.operators.sampling import uniform_sample
from pulse.sources.tables import read_table


def edges(spark: SparkSession, root: str, min_weight: int = 2) -> DataFrame:
    """Repost edges of all posts with at least ``min_weight`` reposts."""
    return g.repost_edges(read_table(spark, root, "tweets"), min_weight)


def repost_edges(spark: SparkSession, root: str) -> DataFrame:
    """Reposter-to-author edges seen at least twice."""
    return edges(spark, root)


EDGES_SQL_CTE = """
edges AS (
  SELECT "user".screen_name AS src, retweeted_status."user".screen_name AS dst,
         count(*) AS weight
  FROM tweets WHERE retweeted_status IS NOT NULL AND "user".screen_name IS NOT NULL
    AND retweeted_status."user".screen_name IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 2)"""

REPOST_EDGES_SQL = f"WITH {EDGES_SQL_CTE} SELECT src, dst, weight FROM edges"


def repost_out_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Edges leaving each vertex."""
    return g.out_degrees(edges(spark, root))


REPOST_OUT_DEGREES_SQL = f"""WITH {EDGES_SQL_CTE}
SELECT src AS id, count(*) AS outDegree FROM edges GROUP BY 1"""


def repost_in_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Edges arriving at each vertex."""
    return g.in_degrees(edges(spark, root))


REPOST_IN_DEGREES_SQL = f"""WITH {EDGES_SQL_CTE}
SELECT dst AS id, count(*) AS inDegree FROM edges GROUP BY 1"""


def repost_vertex_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids of both edge ends."""
    return g.vertex_ids(edges(spark, root))


REPOST_VERTEX_IDS_SQL = f"""WITH {EDGES_SQL_CTE}
SELECT src AS id FROM edges UNION SELECT dst FROM edges"""


def repost_graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex with its out- and in-degree (null when missing)."""
    return g.vertices(edges(spark, root))


VERTICES_SQL_CTE = f"""{EDGES_SQL_CTE},
od AS (SELECT src AS id, count(*) AS outDegree FROM edges GROUP BY 1),
idg AS (SELECT dst AS id, count(*) AS inDegree FROM edges GROUP BY 1),
verts AS (SELECT id, od.outDegree, idg.inDegree FROM od FULL OUTER JOIN idg USING (id))"""

REPOST_GRAPH_VERTICES_SQL = f"WITH {VERTICES_SQL_CTE} SELECT id, outDegree, inDegree FROM verts"


def vertex_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Vertices with their collapsed account profile, most followed first."""
    return g.enrich_vertices(g.vertices(edges(spark, root)),
                             read_table(spark, root, "user_profiles"))


VERTEX_PROFILES_SQL = f"""WITH {VERTICES_SQL_CTE},
prof AS (SELECT id, min(lang) AS lang, max(followers) AS followers
         FROM user_profiles GROUP BY id)
SELECT v.id, v.outDegree, v.inDegree, p.lang, p.followers
FROM verts v JOIN prof p USING (id) ORDER BY followers DESC NULLS LAST, id"""


def sampled_repost_graph(spark: SparkSession, root: str) -> DataFrame:
    """Repost edges (weight at least 2) of the keyed 1% sample of posts."""
    sample = uniform_sample(read_table(spark, root, "tweets"), 0.01, 42, "id")
    return g.repost_edges(sample, 2)


# The keyed uniform-sample test: first 8 hex digits of MD5('42:<id>') over 2^32 below 0.01.
SAMPLE_PREDICATE_SQL = ("('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::BIGINT"
                        " / 4294967296.0 < 0.01")

SAMPLED_REPOST_GRAPH_SQL = f"""
SELECT "user".screen_name AS src, retweeted_status."user".screen_name AS dst,
       count(*) AS weight
FROM tweets WHERE retweeted_status IS NOT NULL AND "user".screen_name IS NOT NULL
  AND retweeted_status."user".screen_name IS NOT NULL AND {SAMPLE_PREDICATE_SQL}
GROUP BY 1, 2 HAVING count(*) >= 2"""


def repost_influence(spark: SparkSession, root: str) -> DataFrame:
    """Every account of the repost graph scored by PageRank, so that being reposted by
    influential accounts counts more."""
    return g.influence(edges(spark, root))


def repost_cores(spark: SparkSession, root: str) -> DataFrame:
    """How deep each account sits in the repost graph, among accounts that are tightly knit."""
    return core_numbers(edges(spark, root))
