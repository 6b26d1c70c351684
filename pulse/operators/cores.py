"""The cores of a graph: how deep each vertex sits among vertices that are well connected too."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulse.operators.joins import shuffled
from pulse.session import run_folder


def core_numbers(edges: DataFrame) -> DataFrame:
    """Every vertex of ``edges`` (src, dst) as id, neighbours (their number, in either direction and
    without itself) and core: the greatest k for which it belongs to a set of vertices that each have
    at least k neighbours within the set.

    Each vertex starts with its number of neighbours as an upper bound. It then lowers the bound to
    the greatest k for which k neighbours have bounds of at least k, until no bound changes; these are
    the cores. A vertex's neighbours are counted by their bounds, so the neighbours of a very popular
    one are never gathered. Each step is written as a table, so a lost executor costs one step."""
    spark, run = edges.sparkSession, run_folder(edges.sparkSession, "cores")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    both = edges.select("src", "dst").union(edges.select("dst", "src"))
    pairs, apart = stored(both.distinct().toDF("id", "other"), "links"), F.col("id") != F.col("other")
    links, bounds = pairs.where(apart), pairs.groupBy("id").agg(F.count(F.when(apart, 1)).alias("neighbours"))
    bounds = stored(bounds.withColumn("core", F.col("neighbours")), "bounds")
    sums, step = None, 0
    while (found := bounds.agg(F.sum("core")).first()[0]) != sums:
        sums, step = found, step + 1
        known = bounds.select(F.col("id").alias("other"), F.col("core").alias("bound"))
        counted = links.join(shuffled(known), "other").groupBy("id", "bound").agg(F.count(F.lit(1)).alias("n"))
        reached = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bound")))
        lower = (counted.withColumn("reached", reached).groupBy("id")
                 .agg(F.max(F.least("bound", "reached")).alias("lower")))
        bounds = stored(bounds.join(shuffled(lower), "id", "left").select(
            "id", "neighbours", F.least("core", "lower").alias("core")), f"bounds-{step}")
    return bounds.select("id", "neighbours", F.col("core").cast("int").alias("core"))
