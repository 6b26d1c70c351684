"""Numbering rows in a global order without gathering them into one task.

A window ordered over a whole table runs in a single task. Here the rows are instead
range-partitioned on the order and sorted inside each partition; each row gets its number
inside its partition plus the number of rows in all earlier partitions, taken from a
table with one row per partition. The partitioned rows are checkpointed once, so both
uses see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulse.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None, kind: str = "int") -> DataFrame:
    """``df`` with a column ``name`` numbering the rows 1, 2, ... in ``order``, which must
    be a total order (ties broken by the last keys) for the numbers to be repeatable. ``kind`` is
    the type of the numbers; more than two billion rows need ``bigint``."""
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    sizes = spread.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition: small by construction, so it is broadcast.
    offsets = F.broadcast(sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before")))
    numbered = spread.withColumn("_local", local).join(offsets, "_part")
    return numbered.withColumn(name, (F.col("_before") + F.col("_local")).cast(kind)) \
        .drop("_part", "_local", "_before")
