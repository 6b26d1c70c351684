"""Shards cut from a Hilbert curve through several metadata dimensions.

Language, source and size are quantised to cells that keep their order: names by their rank among
all names, sizes by quantiles. Cells that are near each other on the curve agree in most dimensions,
so a shard covers a small range of each, and readers can skip files by the least and greatest value
of any of them. Rows are sorted by curve index and the order is cut into runs of equal length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulse.llm.columns import join_by_key, kept_on_disk
from pulse.operators.ranking import number_rows

# Bits of each dimension: 32 cells along every axis.
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each row of ``cells`` (unsigned integers below 2**bits, one column per
    dimension) on the Hilbert curve that fills their cube."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    # Undo the rotations and reflections of the curve, from the coarsest cube to the finest.
    for level in range(bits - 1, 0, -1):
        half, below = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis & half) != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            first = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
            axes[0] = first
    # Gray code across the dimensions.
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ flip) >> level) & 1)
    return index


def _curve(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.column_stack([a, b, c])))


def name_cells(rows: DataFrame, name: str) -> DataFrame:
    """Each value of the column ``name`` with its ``<name>_cell``: the values in order, spread
    evenly over the axis. Null comes first."""
    values = number_rows(rows.select(name).distinct(), [F.col(name).asc_nulls_first()], "place", kind="bigint")
    n = max(values.count(), 1)
    return values.select(name, F.floor((F.col("place") - 1) * (1 << BITS) / n).alias(f"{name}_cell"))


def size_cell(rows: DataFrame) -> Column:
    """The cell of a row's ``size``: how many of the borders between equal shares of the rows
    are smaller."""
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    borders = rows.agg(F.percentile_approx("size", shares, 10_000)).first()[0] or []
    return sum(((F.col("size") > x).cast("int") for x in borders), F.lit(0))


def curve_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id",
                 text_col: str = "text", lang_col: str = "lang",
                 source_col: str = "source") -> DataFrame:
    """Deal every row to one of ``shards`` runs along the curve; counts differ by one at most.

    Returns the id under its own name, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``curve`` (the index), ``shard`` and ``slot`` (from 0 within the shard).
    Equal texts take the smallest language and source among them, so copies lie next to each
    other and only a border between shards parts them. Null text counts as empty, null metadata
    as a cell of its own. Repeated rows each get their own slot.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), docs[lang_col].cast("string").alias("lang"),
                       docs[source_col].cast("string").alias("source"),
                       (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.xxhash64(text).alias("content"))
    group = ["size", "text_crc32", "content"]
    shared = rows.groupBy(*group).agg(F.min("lang").alias("lang"), F.min("source").alias("source"))
    for name in ("lang", "source"):
        shared = join_by_key(shared, name_cells(rows, name), [name])
    curve = F.pandas_udf(_curve, "long")
    indexed = shared.select(*group, curve("lang_cell", "source_cell", size_cell(rows)).alias("curve"))
    order = ["curve", "size", "text_crc32", "content", "id"]
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A row's place in its partition is in the low 33 bits of the generated id, the partition in
    # the others; written once, so that the counts below see the same places.
    placed = kept_on_disk(join_by_key(rows.drop("lang", "source"), indexed, group)
                          .repartitionByRange(n, *order).sortWithinPartitions(*order)
                          .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    # One row for each partition.
    counts = placed.groupBy(part.alias("part")).agg(F.count("place").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    starts = F.broadcast(counts.select("part", before.alias("before")))
    total = placed.count()
    at = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    shard = F.call_function("div", F.col("at") * shards, F.lit(max(total, 1)))
    first = F.call_function("div", F.col("shard") * total + (shards - 1), F.lit(shards))
    return (placed.withColumn("part", part).join(starts, "part").withColumn("at", at).withColumn("shard", shard)
            .select(F.col("id").alias(id_col), "size", "text_crc32", "curve",
                    F.col("shard").cast("int").alias("shard"), (F.col("at") - first).alias("slot")))
