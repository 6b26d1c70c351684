"""Connected components of links between ids, found in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulse.llm.columns import join_by_key, written


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two id columns. Returns ``id`` and ``component``, the smallest id it is
    connected with, for every id other than such a smallest one.

    Stars are contracted in turn: first all larger neighbours of an id, then all smaller ones,
    are linked to the smallest neighbour instead. The links soon form one star per component,
    in a number of steps that grows with the logarithm of its size. An id with very many links
    is never gathered: its smallest neighbour comes from a partial aggregation.
    """
    a, b = links.columns
    edges = written(links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("other"))
                    .where(F.col("id") != F.col("other")).distinct(), "components")
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("id"), F.col("id").alias("other")))
        # In a star each id has one link, to a smaller one that has no smaller neighbour itself.
        smaller = F.count_if(F.col("other") < F.col("id"))
        if both.groupBy("id").agg(smaller.alias("n"), F.count("id").alias("all")).where(
                "n > 1 or n = 1 and all > 1").isEmpty():
            return edges.withColumnRenamed("other", "component")
        smallest = both.groupBy("id").agg(F.least("id", F.min("other")).alias("least"))
        large = (join_by_key(both.where(F.col("other") > F.col("id")), smallest, ["id"])
                 .select(F.col("other").alias("id"), F.col("least").alias("other")).distinct())
        large = written(large, "components")
        smallest = large.groupBy("id").agg(F.min("other").alias("least"))
        small = (join_by_key(large, smallest, ["id"])
                 .select(F.col("other").alias("id"), F.col("least").alias("other"))
                 .where(F.col("id") != F.col("other"))
                 .unionByName(smallest.withColumnRenamed("least", "other")))
        edges = written(small.distinct(), "components")
