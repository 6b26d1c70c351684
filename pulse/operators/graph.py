"""The repost graph as two DataFrames: weighted directed edges and vertices with degrees.

Degrees are plain grouped counts, so no graph library is needed. Vertices are built in one
aggregation over both edge ends instead of a full outer join of two degree tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulse.operators.joins import shuffled
from pulse.operators.social import REPOST_MARKER, reposts
from pulse.session import run_folder


def repost_edges(posts: DataFrame, min_weight: int = 2, marker: str = REPOST_MARKER,
                 src: str = "user.screen_name",
                 dst: str = "retweeted_status.user.screen_name") -> DataFrame:
    """Reposter to reposted author, weighted by the number of reposts; pairs seen fewer
    than ``min_weight`` times are dropped, self-loops kept, null ends skipped."""
    s, d = F.col(src), F.col(dst)
    return (reposts(posts, marker).where(s.isNotNull() & d.isNotNull())
            .groupBy(s.alias("src"), d.alias("dst")).agg(F.count(F.lit(1)).alias("weight"))
            .where(F.col("weight") >= F.lit(min_weight)))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Edges leaving each vertex, unweighted; vertices without one are absent."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outDegree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Edges arriving at each vertex, unweighted; vertices without one are absent."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("inDegree"))


def vertex_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids from both edge ends."""
    return edges.select(F.col("src").alias("id")).union(
        edges.select(F.col("dst").alias("id"))).distinct()


def vertices(edges: DataFrame) -> DataFrame:
    """Every endpoint with its out- and in-degree; a missing degree is null, never 0."""
    one, none = F.lit(1).cast("bigint"), F.lit(None).cast("bigint")
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), one.alias("o"), none.alias("i")),
        F.struct(F.col("dst").alias("id"), none.alias("o"), one.alias("i")))).alias("e"))
    return (ends.groupBy(F.col("e.id").alias("id"))
            .agg(F.sum("e.o").alias("outDegree"), F.sum("e.i").alias("inDegree")))


def collapse_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per id: the largest non-null follower count, the smallest language."""
    return profiles.groupBy("id").agg(F.min("lang").alias("lang"),
                                      F.max("followers").alias("followers"))


def enrich_vertices(verts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach collapsed profiles, drop vertices without one, most followed first."""
    return (verts.join(collapse_profiles(profiles), "id", "inner")
            .select("id", "outDegree", "inDegree", "lang", "followers")
            .orderBy(F.desc_nulls_last("followers"), F.asc("id")))


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7,
              steps: int = 4) -> DataFrame:
    """PageRank of every vertex of weighted ``edges`` (src, dst, weight) as id and score; the
    scores sum to 1.

    What vertices without outgoing edges hold is spread evenly, which only scales all scores
    alike. So each vertex starts with 1, receives its neighbours' damped shares until the total
    grows by no more than ``tolerance``, and is divided by the total at the end. No score is
    then off by more than ``tolerance / (1 - damping)`` of itself. Self-loops are solved for
    directly. Vertices that receive nothing keep their first score, so what they pass on is
    added up once, and the steps work on the edges between receivers alone. Every few steps the
    scores are written as a table, so a lost executor costs those steps and plans stay short."""
    spark, run = edges.sparkSession, run_folder(edges.sparkSession, "influence")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    def sum_of(df: DataFrame) -> float:
        return df.agg(F.coalesce(F.sum("y"), F.lit(0.0))).first()[0]

    def received(links: DataFrame, scores: DataFrame) -> DataFrame:
        return (links.join(shuffled(scores.withColumnRenamed("id", "src")), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("share") * F.col("y")).alias("received")))

    leaving = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = stored(edges.join(shuffled(leaving), "src").select(
        "src", "dst", (damping * F.col("weight") / F.col("total")).alias("share")), "shares")
    loop, nothing = F.col("src").eqNullSafe(F.col("dst")), F.lit(0.0)
    ends = shares.select(F.col("src").alias("id"), nothing.alias("loop"), F.lit(False).alias("receives")).union(
        shares.select("dst", F.when(loop, F.col("share")).otherwise(nothing), ~loop))
    vertices = stored(ends.groupBy("id").agg((1 - F.sum("loop")).alias("kept"),
                                             F.max("receives").alias("receives")), "vertices")
    links, receivers = shares.where(~loop), vertices.where("receives")
    settled = vertices.where("NOT receives").select("id", (1 / F.col("kept")).alias("y"))
    receivers = stored(receivers.join(shuffled(received(links, settled)), "id", "left").select(
        "id", "kept", (1 + F.coalesce("received", nothing)).alias("base")), "receivers")
    links = stored(links.join(shuffled(receivers.select(F.col("id").alias("src"))), "src", "left_semi"), "links")
    scores = receivers.select("id", (F.col("base") / F.col("kept")).alias("y"))
    rest, total, turn = sum_of(settled), 0.0, 0
    while True:
        for _ in range(steps):
            scores = receivers.join(shuffled(received(links, scores)), "id", "left").select(
                "id", ((F.col("base") + F.coalesce("received", nothing)) / F.col("kept")).alias("y"))
        scores, turn = stored(scores, f"scores-{turn}"), turn + 1
        grown = rest + sum_of(scores)
        # Scores only grow, so the last step's growth is at most that of all steps together.
        # Growth below the rounding of the total can't be told from none.
        if grown - total <= max(tolerance, 1e-14 * grown):
            return scores.union(settled).select("id", (F.col("y") / F.lit(grown)).alias("score"))
        total = grown
