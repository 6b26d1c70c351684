"""Ranked lexical search by a pipeline of term owners.

The documents are indexed in blocks: for each term of a block, the documents that hold it. The
terms that the items ask for are dealt to a few owners, the rarest first. A bundle of items passes
from owner to owner with its accumulators, the scores that each item has given to documents of the
block so far; each owner adds the contributions of its terms. Only documents with one of the rarer
terms are thus ever passed on. The owner of the most frequent terms comes last and selects the best
documents of its block, of which the best of all blocks remain. All scores are whole numbers, so
their sums don't depend on the order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pulse.llm.columns import join_by_key, kept_on_disk
from pulse.operators.joins import bounded_broadcast

# Documents and words of a block, and items of a bundle: what one task holds at once.
BLOCK, BLOCK_WORDS, BUNDLE = 4096, 4_000_000, 256
OWNERS = 3
# Runs of ASCII letters and digits and of other characters beyond ASCII are terms.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32
                    for b in range(256))
# The term of every document with a term, under which a block lists all its documents.
ANY = b""


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in order, with A-Z as a-z."""
    return text.translate(_TERM_BYTES).split()


def _inverted(block: int, ids: list, words: list[np.ndarray], vocabulary: list[bytes],
              kind: pa.DataType) -> pa.RecordBatch:
    # Places in the block follow the ids, so that the smaller place wins a tie.
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i]))
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    lengths = np.array([len(x) for x in words])
    found, counts = np.unique(np.concatenate(words) * BLOCK + np.repeat(place, lengths),
                              return_counts=True)
    found = np.concatenate([np.arange(len(ids)), found + BLOCK])
    places = found % BLOCK
    ends = np.searchsorted(found // BLOCK, np.arange(len(vocabulary) + 2))
    lists = lambda values: pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(values, pa.int32()))
    return pa.record_batch(
        [pa.array(np.full(len(vocabulary) + 1, block)), pa.array([ANY, *vocabulary], pa.binary()),
         lists(places), lists(np.concatenate([np.zeros(len(ids), int), counts])),
         lists(lengths[order][places]),
         pa.array([[ids[i] for i in order], *[None] * len(vocabulary)], pa.list_(kind))],
        names=["block", "term", "places", "counts", "lengths", "ids"])


def index_terms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """An inverted index in blocks: a row for each ``term`` of each ``block`` with the ``places`` of
    its documents in the block, its ``counts`` there and these documents' ``lengths`` in terms. The
    row of the term ANY has all documents of the block with a term, and their ``ids``."""
    kind = docs.schema[id_col].dataType.simpleString()

    def inverted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, words, held = [], [], 0
        number: defaultdict[bytes, int] = defaultdict(lambda: len(number))
        for batch in batches:
            id_type = batch.column(0).type
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = terms_of(text.as_py())
                if not terms:
                    continue
                ids.append(own)
                words.append(np.fromiter(map(number.__getitem__, terms), np.int64, len(terms)))
                held += len(terms)
                if len(ids) == BLOCK or held > BLOCK_WORDS:
                    yield _inverted(block, ids, words, list(number), id_type)
                    block, ids, words, held = block + 1, [], [], 0
                    number.clear()
        if ids:
            yield _inverted(block, ids, words, list(number), id_type)

    texts = docs.select(docs[id_col].alias("id"),
                        F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(inverted, "block long, term binary, places array<int>, counts array<int>, "
                                      f"lengths array<int>, ids array<{kind}>")


def _item_terms(items: DataFrame) -> DataFrame:
    """A row for each ``item`` of ``items`` and each of its distinct terms, ANY included."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if found := set(terms_of(text.as_py())):
                    yield pa.record_batch([pa.array([item] * (len(found) + 1)),
                                           pa.array([ANY, *found], pa.binary())], names=["item", "term"])
    return items.select("item", "text").mapInArrow(terms, "item long, term binary")


def _owned(index: DataFrame, bundles: DataFrame) -> DataFrame:
    """The weight and owner of each term of the index for each bundle that asks for it.

    Terms are dealt by the power of two of their document frequency, so that one small table tells
    how much work the terms up to a frequency make."""
    counts = index.groupBy("term").agg(
        F.sum(F.size("places")).alias("df"),
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("words"))
    terms = kept_on_disk(join_by_key(bundles, counts, ["term"]))
    power = F.floor(F.log2("df"))
    work = terms.groupBy(power.alias("power")).agg(
        F.sum(F.col("df") * F.size("items")).alias("n")).orderBy("power").collect()
    upto = list(accumulate(x.n for x in work))
    ends = [max((x.power for x, n in zip(work, upto) if n * OWNERS <= upto[-1] * i), default=-1)
            for i in range(1, OWNERS)]
    owner = sum(((power > end).cast("int") for end in ends), F.lit(0))
    every = terms.where(F.col("term") == ANY).select("df", "words").first() or (0, 0)
    weight = F.floor(1000 * F.log((2 * F.lit(every[0]) + 2) / (2 * F.col("df") + 1)))
    return terms.select("term", "bundle", "items", owner.alias("owner"),
                        F.when(F.col("term") == ANY, 0).otherwise(weight).cast("long").alias("weight"),
                        F.lit(every[0]).alias("n_docs"), F.lit(every[1]).alias("n_words"))


def contributions(weight: int, counts: np.ndarray, lengths: np.ndarray, n_docs: int,
                  n_words: int) -> np.ndarray:
    """What a term of this weight adds to the scores of documents that hold it ``counts`` times."""
    relative = 50 + 50 * lengths * n_docs // n_words
    return weight * (10**9 * counts // (1000 * counts + 20 * relative))


def _visited(bundle: pa.Table, owned: pa.Table) -> tuple[dict[int, np.ndarray], list | None]:
    """The scores of each item of a bundle after a visit, by place in the block, and the block's
    ids where this owner has them."""
    scores: defaultdict[int, np.ndarray] = defaultdict(lambda: np.zeros(BLOCK, np.int64))
    ids = None
    for item, places, values in zip(bundle["item"].to_pylist(), bundle["places"], bundle["scores"]):
        scores[item][places.values.to_numpy()] = values.values.to_numpy()
    for row in range(len(owned)):
        at = {name: owned[name][row] for name in owned.column_names}
        if at["term"].as_py() == ANY:
            ids = at["ids"].as_py()
            continue
        places, counts, lengths = (at[x].values.to_numpy().astype(np.int64)
                                   for x in ("places", "counts", "lengths"))
        more = contributions(at["weight"].as_py(), counts, lengths, at["n_docs"].as_py(),
                             at["n_words"].as_py())
        for item in at["items"].values.to_numpy():
            scores[item][places] += more
    return scores, ids


def _passed_on(key: tuple, bundle: pa.Table, owned: pa.Table) -> pa.Table:
    scores, _ = _visited(bundle, owned)
    places = [np.flatnonzero(x) for x in scores.values()]
    return pa.table({
        "block": pa.array([key[0].as_py()] * len(scores), pa.int64()),
        "bundle": pa.array([key[1].as_py()] * len(scores), pa.int32()),
        "item": pa.array(list(scores), pa.int64()),
        "places": pa.array(places, pa.list_(pa.int32())),
        "scores": pa.array([x[at] for x, at in zip(scores.values(), places)], pa.list_(pa.int64()))})


def _selected(k: int, kind: pa.DataType):
    """The last visit: the ``k`` best documents of the block for each item."""
    def select(bundle: pa.Table, owned: pa.Table) -> pa.Table:
        scores, ids = _visited(bundle, owned)
        best = {item: (at := np.flatnonzero(x))[np.argsort(-x[at], kind="stable")[:k]]
                for item, x in scores.items()}
        return pa.table({
            "item": pa.array(np.repeat(list(best), [len(x) for x in best.values()]), pa.int64()),
            "doc_id": pa.array([ids[i] for x in best.values() for i in x], kind),
            "score": pa.array([n for item, x in best.items() for n in scores[item][x]], pa.int64())})
    return select


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id",
           text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that match each row of ``items`` best.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. A document scores for each
    distinct term that it shares with the item; rare terms count more, repeats in the document less
    and less, and long documents less. Equal scores are ranked by ascending id, rows without id
    last. Every row of ``docs`` is a document and every row of ``items`` an item, repeated ids
    included. A null or empty text, or one without terms, matches nothing; so does an empty table.
    """
    spark = docs.sparkSession
    known = items.select(F.monotonically_increasing_id().alias("item"), items[item_col].alias("item_id"),
                         F.coalesce(items[item_text], F.lit("")).cast("binary").alias("text"))
    known = kept_on_disk(known)
    n_bundles = known.count() // BUNDLE + 1
    bundles = kept_on_disk(
        _item_terms(known).groupBy("term", F.pmod(F.hash("item"), n_bundles).alias("bundle"))
        .agg(F.collect_list("item").alias("items")))
    # Only the terms that some item asks for are stored; every block's ANY is one of them.
    wanted = bounded_broadcast(bundles.select("term").distinct(), 1_000_000)
    index = kept_on_disk(index_terms(docs, id_col, text_col).join(wanted, "term", "left_semi"))
    owned = index.join(bounded_broadcast(_owned(index, bundles)), "term")
    by = ["block", "bundle"]
    passing = spark.createDataFrame(
        [], "block long, bundle int, item long, places array<int>, scores array<long>")
    visit = lambda i: passing.groupBy(*by).cogroup(owned.where(F.col("owner") == i).groupBy(*by))
    for i in range(OWNERS - 1):
        passing = visit(i).applyInArrow(_passed_on, passing.schema)
    id_type = docs.schema[id_col].dataType
    found = visit(OWNERS - 1).applyInArrow(
        _selected(k, to_arrow_type(id_type)), f"item long, doc_id {id_type.simpleString()}, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(known.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
