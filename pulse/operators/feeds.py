"""Ordered per-feed operators: drop consecutive repeats and pack records into batches.

A feed (for instance one topic partition) can hold billions of records, so no operator
puts a whole feed into one task. Records are cut into blocks of consecutive offsets; each
block is ordered in its own task, and the few facts that cross a block boundary (the last
record of the previous block, the number of records before a block) come from a small
per-block summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulse.functions.json import utf8
from pulse.operators.joins import bounded_broadcast
from pulse.session import ensure_checkpoint_dir

BLOCK = 1 << 16


def _block(order: str, block: int):
    return F.call_function("div", F.col(order), F.lit(block))


def _with_ghosts(tagged: DataFrame, keys: list[str], order: str, payload: str) -> DataFrame:
    # The last record of every block, taken by a partial aggregate over (offset, payload),
    # handed to the next non-empty block of its feed. Records without offset have no place in
    # the feed and precede nothing.
    last = (tagged.where(F.col("_blk").isNotNull()).groupBy(*keys, "_blk")
            .agg(F.max_by(F.struct(F.col(order).alias("o"), F.col(payload).alias("p")),
                          F.col(order)).alias("last")))
    nxt = F.lead("_blk").over(Window.partitionBy(*keys).orderBy("_blk"))
    ghosts = (last.select(*keys, nxt.alias("_blk"), "last")
              .where(F.col("_blk").isNotNull())
              .select(*keys, "_blk", F.col("last.o").alias(order), F.col("last.p").alias(payload)))
    cols = [c for c in tagged.columns if c not in ("_blk", "_ghost")]
    ghost_rows = ghosts.select(*[F.col(c) if c in ghosts.columns else
                                 F.lit(None).cast(tagged.schema[c].dataType).alias(c)
                                 for c in cols], "_blk", F.lit(True).alias("_ghost"))
    return tagged.select(*cols, "_blk", "_ghost").unionByName(ghost_rows)


def _drop_in_blocks(df: DataFrame, keys: list[str], order: str, payload: str,
                    block: int) -> DataFrame:
    """Kept records with their block ``_blk`` and ``_rn``, their rank among the kept
    records of the block (from 1), computed in the same ordered pass as the comparison."""
    tagged = df.withColumn("_blk", _block(order, block)).withColumn("_ghost", F.lit(False))
    both = _with_ghosts(tagged, keys, order, payload)
    cols = df.columns
    w = Window.partitionBy(*keys, "_blk").orderBy(order)
    # A record without one before it has no previous flag; a previous payload may itself be null.
    # A struct of the payload would tell both, but it would be shuffled beside the payload.
    first = F.lag("_ghost").over(w).isNull()
    keep = ~F.col("_ghost") & (F.col(order).isNull() | F.col("_first")
                               | ~F.col("_prev").eqNullSafe(F.col(payload)))
    running = F.sum(F.col("_keep").cast("long")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    flagged = both.withColumns({"_first": first, "_prev": F.lag(payload).over(w)}).withColumn("_keep", keep)
    kept = flagged.withColumn("_rn", running).where(F.col("_keep"))
    return kept.select(*cols, "_blk", "_rn")


def drop_repeats(df: DataFrame, feed: Sequence[str] = ("topic", "partition"),
                 order: str = "offset", payload: str = "value", block: int = BLOCK) -> DataFrame:
    """Drop each record whose payload equals that of the record just before it in the same
    feed (A A B A gives A B A); the first record of a feed is kept, and so is every record
    without offset. Null keys are a feed of their own. Columns unchanged."""
    return _drop_in_blocks(df, list(feed), order, payload, block).drop("_blk", "_rn")


def _pack_numbered(numbered: DataFrame, n: int, keys: list[str], order: str,
                   payload: str) -> DataFrame:
    # The records are read twice (to count each block, then to pack them), so they are
    # written once to the session's checkpoint folder rather than computed twice.
    ensure_checkpoint_dir(numbered.sparkSession)
    numbered = numbered.select(*keys, "_blk", "_rn", order, payload).checkpoint(eager=True)
    # A record's index in its feed: its rank in the block plus the number of records in
    # the feed's earlier blocks (a small table with one row per block).
    sizes = numbered.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_blk")
                              .rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select(*keys, "_blk", F.coalesce(before, F.lit(0)).alias("_base"))
    index = F.col("_base") + F.col("_rn") - 1
    # Kept as well, so that counting its rows doesn't count the blocks once more. Up to a bound it is
    # broadcast, and the records stay where they are.
    bases = bases.select(F.struct(*keys, "_blk").alias("_place"), "_base").checkpoint(eager=True)
    # Places are compared as structs, in which null keys and offsets equal each other.
    rows = (numbered.withColumn("_place", F.struct(*keys, "_blk")).join(bounded_broadcast(bases), "_place")
            .withColumn("batch_no", F.call_function("div", index, F.lit(n))))
    # Most of a batch's records sit in one task, so the partial aggregate assembles the
    # batch before the shuffle; the shuffle carries whole batches.
    item = F.struct(F.col(order).alias("o"), utf8(payload).alias("v"))
    batches = (rows.groupBy(*keys, "batch_no")
               .agg(F.sort_array(F.collect_list(item)).alias("items"),
                    F.count(F.lit(1)).alias("_size"))
               .where(F.col("_size") == n))
    return batches.select(*keys, "batch_no", F.col("items")[0]["o"].alias("first_offset"),
                          F.col("items")[n - 1]["o"].alias("last_offset"),
                          F.to_json(F.transform("items", lambda x: x["v"])).alias("payload"))


def pack_batches(kept: DataFrame, n: int = 5, feed: Sequence[str] = ("topic", "partition"),
                 order: str = "offset", payload: str = "value",
                 block: int = BLOCK) -> DataFrame:
    """Number each feed's records from 0 in order; record i joins batch i div n. Emit each
    complete batch once as a compact JSON array of its payloads (decoded as UTF-8), with
    its first and last offsets; an incomplete last batch is held back."""
    keys = list(feed)
    rank = F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(order))
    numbered = kept.withColumn("_blk", _block(order, block)).withColumn("_rn", rank)
    return _pack_numbered(numbered, n, keys, order, payload)


def drop_and_pack(df: DataFrame, n: int = 5, feed: Sequence[str] = ("topic", "partition"),
                  order: str = "offset", payload: str = "value", block: int = BLOCK) -> DataFrame:
    """:func:`drop_repeats` then :func:`pack_batches` in one ordered pass: the rank of the
    kept records is counted while they are compared, so no second sort is needed."""
    keys = list(feed)
    kept = _drop_in_blocks(df, keys, order, payload, block)
    return _pack_numbered(kept, n, keys, order, payload)
