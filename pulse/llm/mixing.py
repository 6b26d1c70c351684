"""Mix sources by temperature: flatten their token shares, then realise the weights.

A source with share s gets a weight in proportion to s ** exponent: 1 keeps the corpus as it
is, 0 gives every source the same. The exponent is found by bisection, so that the mixture
reaches a target entropy or so that no source is repeated more than a limit. Each source is
then read in passes. A pass is a permutation of the source's blocks of documents, and the last
pass stops where the source's budget of tokens ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulse.llm.columns import join_by_key, kept_on_disk
from pulse.operators.joins import bounded_broadcast

# Blocks of each source; a budget is met to about one part in this many.
BLOCKS = 4096
# The bisection halves four times per pass over the table of sources, by trying 15 exponents.
TRIED, PASSES = 15, 8


def token_count(text: Column) -> Column:
    """Words of a text, at least 1, so that empty documents take part too."""
    return F.greatest(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)).cast("long")


def find_exponent(sources: DataFrame, max_epochs: float, entropy: float | None = None,
                  budget: int | None = None) -> float:
    """The flattest exponent that repeats no source more than ``max_epochs`` times or, with
    ``entropy``, the one whose weights have that entropy (nats), by bisection.

    ``sources`` has one row per source with its ``share`` of the tokens and the ``total``."""
    low, high = 0.0, 1.0 if entropy is None else 8.0
    log = F.log("share")
    for _ in range(PASSES):
        steps = [low + (high - low) * (i + 1) / (TRIED + 1) for i in range(TRIED)]
        row = sources.agg(F.max("total").alias("total"), F.min(log).alias("least"),
                          F.max(log).alias("most"),
                          *[F.sum(F.exp(a * log)).alias(f"sum{i}") for i, a in enumerate(steps)],
                          *[F.sum(log * F.exp(a * log)).alias(f"log{i}")
                            for i, a in enumerate(steps)]).first()
        if row["total"] is None:
            return 1.0
        for i, a in enumerate(steps):
            if entropy is not None:
                flat = math.log(row[f"sum{i}"]) - a * row[f"log{i}"] / row[f"sum{i}"] > entropy
            else:
                once = (row[f"sum{i}"] * row["total"] / budget if budget
                        else math.exp((a - 1) * row["most"]))
                flat = math.exp((a - 1) * row["least"]) / once > max_epochs
            if not flat:
                high = a
                break
            low = a
    return high


def _fraction(block: Column, epoch: Column, seed: int) -> Column:
    """A block's place in the permutation of one pass, in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, block), 11) / F.lit(float(1 << 53))


def _block(row_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), row_id), F.lit(BLOCKS)).cast("int")


def source_plan(docs: DataFrame, max_epochs: float = 2.0, entropy: float | None = None,
                budget: int | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 7) -> DataFrame:
    """One row per source: ``source``, ``tokens``, its normalised ``weight``, ``epochs`` (passes
    to read, with a fraction), ``full`` (whole passes) and ``cut`` (the place in the last,
    partial pass after which no block is read). ``budget`` is the mixture's size in tokens;
    without it the mixture is as small as it can be with every source read once in full."""
    blocks = kept_on_disk(
        docs.select(docs[source_col].alias("source"), _block(docs[id_col], seed).alias("block"),
                    token_count(F.coalesce(docs[text_col], F.lit(""))).alias("n"))
        .groupBy("source", "block").agg(F.sum("n").alias("n")))
    sizes = blocks.groupBy("source").agg(F.sum("n").alias("tokens"))
    total = sizes.agg(F.sum("tokens")).first()[0] or 1
    shares = kept_on_disk(sizes.withColumn("total", F.lit(total))
                          .withColumn("share", F.col("tokens") / F.col("total")))
    exponent = find_exponent(shares, max_epochs, entropy, budget)
    raw = F.pow("share", F.lit(exponent))
    ends = shares.agg(F.sum(raw).alias("sum"), F.min(raw / F.col("share")).alias("least")).first()
    weight = raw / F.lit(ends["sum"] or 1.0)
    once = ends["sum"] * total / budget if budget else ends["least"] or 1.0
    # A little slack, so that rounding doesn't turn one whole pass into none.
    plan = (shares.withColumn("weight", weight)
            .withColumn("epochs", F.round(raw / F.col("share") / F.lit(once), 9))
            .withColumn("full", F.floor("epochs").cast("int")))
    # At most BLOCKS rows of a source meet in this window, whatever the source's size.
    joined = join_by_key(blocks, plan, ["source"]).withColumn(
        "place", _fraction(F.col("block"), F.col("full"), seed))
    read = F.sum("n").over(Window.partitionBy("source").orderBy("place", "block"))
    wanted = (F.col("epochs") - F.col("full")) * F.col("tokens")
    inside = F.when(F.col("read") - F.col("n") / 2 < wanted, F.col("place"))
    return (joined.withColumn("read", read)
            .groupBy("source", "tokens", "weight", "epochs", "full")
            .agg(F.max(inside).alias("cut")))


def mix_sources(docs: DataFrame, max_epochs: float = 2.0, entropy: float | None = None,
                budget: int | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 7) -> DataFrame:
    """``docs`` with each row as often as its source's plan (:func:`source_plan`) reads it.

    Adds ``epoch`` (from 0) and ``position`` in [0, 1): read in order of ``position``, the
    sources alternate at their weights from start to end. Columns that already have these names
    are replaced. Rows without source form a source of their own; empty texts count one token;
    repeated rows are read alike. An empty table gives an empty result.
    """
    plan = source_plan(docs, max_epochs, entropy, budget, id_col, text_col, source_col, seed)
    plan = plan.select(F.col("source").alias("plan_source"), "epochs", "full", "cut")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       docs[source_col].alias("row_source"), _block(docs[id_col], seed).alias("block"))
    last = F.when(F.col("cut") >= _fraction(F.col("block"), F.col("full"), seed), 1).otherwise(0)
    passes = F.col("full") + last
    place = _fraction(F.col("block"), F.col("epoch"), seed)
    return (rows.join(bounded_broadcast(plan), F.col("row_source").eqNullSafe(F.col("plan_source")))
            .where(passes > 0)
            .select("row", "block", "epochs",
                    F.explode(F.sequence(F.lit(0), passes - 1)).alias("epoch"))
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns
                      if c not in ("epoch", "position")], "epoch",
                    F.least((F.col("epoch") + place) / F.col("epochs"),
                            F.lit(1 - 2.0 ** -53)).alias("position")))
