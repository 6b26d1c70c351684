"""Hard negatives for contrastive training, found through an inverted multi-index.

Two codebooks, one for each half of a vector, part the vectors into cells. A cell's score with an
anchor can't exceed the sum of two bounds, one per half: the score of the half's centre plus the
reach of its members. A heap gives the cells in the order of these sums without listing them all,
and a search stops as soon as the next cell can't change what was found, so results are exact.

The vectors are dealt to shards of a few thousand and the anchors to blocks. Each block meets each
shard twice: first for the anchors' positives, then for the negatives inside the windows that
the positives' scores define.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pulse.llm.columns import kept_on_disk

# Vectors of a shard and anchors of a block.
SHARD, BLOCK = 4096, 4096
# Codes of each half, vectors that the codebooks are fitted on, and rounds of fitting.
CODES, SAMPLE, ROUNDS = 16, 4096, 10
# Vectors scored at once.
GULP = 512
# A component in units; scores are whole numbers then.
UNITS = 256
ANY_SCORE = (-(1 << 62), 1 << 62)


def fit_codebook(part: np.ndarray, codes: int = CODES, seed: int = 5) -> np.ndarray:
    """Centres of one half of sampled vectors, by k-means."""
    if not len(part):
        return np.zeros((1, part.shape[1]))
    centres = part[np.random.default_rng(seed).permutation(len(part))[:codes]]
    for _ in range(ROUNDS):
        code = nearest(part, centres)
        centres = np.array([part[code == i].mean(0) if (code == i).any() else x
                            for i, x in enumerate(centres)])
    return centres


def nearest(part: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the centre nearest to each vector."""
    return ((centres ** 2).sum(1) - 2 * part @ centres.T).argmin(1)


class MultiIndex:
    """The vectors of a shard by the codes of their halves."""

    def __init__(self, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.vectors, self._halves = vectors, []
        cells = np.zeros(len(vectors), np.int64)
        at = 0
        for centres in codebooks:
            part = vectors[:, at:at + centres.shape[1]]
            code = nearest(part, centres)
            reach = np.full(len(centres), -1.0)
            np.maximum.at(reach, code, np.linalg.norm(part - centres[code], axis=1))
            used = np.flatnonzero(reach >= 0)
            self._halves.append((slice(at, at + centres.shape[1]), centres[used], reach[used], used))
            cells = cells * len(centres) + code
            at += centres.shape[1]
        self._order = np.argsort(cells, kind="stable")
        self._ends = np.searchsorted(cells[self._order],
                                     np.arange(len(codebooks[0]) * len(codebooks[1]) + 1)).tolist()
        self._columns = len(codebooks[1])
        self._largest = max(vectors.max(initial=0), -vectors.min(initial=0))

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Every cell's rows, with a bound that no score in this or a later cell exceeds."""
        bounds, codes = [], []
        for half, centres, reach, used in self._halves:
            norm = np.linalg.norm(query[half])
            # A little more, so that rounding can't make the bound too small.
            bound = centres @ query[half] + norm * reach * (1 + 1e-9) + 1e-6 * (1 + norm)
            order = np.argsort(-bound)
            bounds.append(bound[order].tolist())
            codes.append(used[order].tolist())
        first, second = bounds
        # The cells of one first code come in the order of the second codes. The heap holds the next
        # cell of each first code that has begun; one begins when the first cell before it is given.
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heap[0]
            cell = codes[0][i] * self._columns + codes[1][j]
            yield -bound, self._order[self._ends[cell]:self._ends[cell + 1]]
            if j + 1 < len(second):
                heapreplace(heap, (-first[i] - second[j + 1], i, j + 1))
            else:
                heappop(heap)
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[0], i + 1, 0))

    def best(self, query: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (both ends included) the ``k`` allowed rows with the highest
        scores inside it, smaller rows first among equal ones, and these scores."""
        none = np.zeros(0, np.int64)
        found, waiting, held = [(none, none)] * len(windows), [], 0
        # The lowest score that can still change what was found for each window.
        least = [low for low, _ in windows]

        def scored() -> None:
            rows = np.concatenate([none, *waiting])
            rows = rows[allowed[rows]]
            scores = exact_scores(self.vectors.take(rows, 0), query, self._largest)
            for i, (_, high) in enumerate(windows):
                inside = np.flatnonzero((scores >= least[i]) & (scores <= high))
                if len(inside):
                    both = (np.concatenate([found[i][0], rows[inside]]),
                            np.concatenate([found[i][1], scores[inside]]))
                    order = np.lexsort((both[0], -both[1]))[:k]
                    found[i] = both[0][order], both[1][order]
                    if len(order) == k:
                        least[i] = int(found[i][1][-1])

        lowest = min(least, default=float("inf"))
        for bound, rows in self.cells(query):
            if held >= GULP:
                scored()
                waiting, held, lowest = [], 0, min(least)
            if bound < lowest:
                break
            waiting.append(rows)
            held += len(rows)
        scored()
        return found


def exact_scores(vectors: np.ndarray, query: np.ndarray, largest: float) -> np.ndarray:
    """Inner products of whole numbers, in the vectors none above ``largest`` in size. Doubles hold
    them exactly up to 2 ** 53."""
    if largest * np.abs(query).sum() < 2 ** 53:
        return (vectors @ query).astype(np.int64)
    return (vectors.astype(np.int64) * query.astype(np.int64)).sum(1)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(UNITS * flat.reshape(len(vectors), -1))


def _search(codebooks: list[np.ndarray], same_label: bool, k: int, kind: pa.DataType,
            window: tuple[int, int]):
    """Search one shard for one block of anchors. Without ``positives`` an anchor has one window,
    all scores; otherwise one for each positive's score, between two percentages of it."""
    def search(shard: pa.Table, anchors: pa.Table) -> pa.Table:
        ids = shard["id"].to_pylist()
        # Rows in the order of ids, so that the smaller id wins a tie.
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i]))
        labels, rows = (shard[x].to_numpy()[order] for x in ("label", "row"))
        out = []
        if ids and len(anchors):
            index = MultiIndex(_matrix(shard["vector"])[order], codebooks)
            scores = anchors["scores"].to_pylist()
            for row, label, query, given in zip(anchors["row"].to_pylist(), anchors["label"].to_pylist(),
                                                _matrix(anchors["vector"]), scores):
                allowed = (labels == label) & (rows != row) if same_label else labels != label
                windows = [ANY_SCORE] if same_label else [(-(-window[0] * x // 100), window[1] * x // 100)
                                                          for x in given]
                for place, (found, values) in enumerate(index.best(query, allowed, windows, k)):
                    out += [(row, place, ids[order[i]], n) for i, n in zip(found, values.tolist())]
        return pa.table([pa.array([x[i] for x in out], t) for i, t in
                         enumerate((pa.int64(), pa.int32(), kind, pa.int64()))],
                        names=["row", "place", "id", "score"])
    return search


def mine_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives of the rows for which ``anchors`` holds.

    A row's score is its inner product with the anchor, each component rounded down to a
    multiple of 1/256 and counted in these units. An anchor's positives are the ``positives`` other
    rows of its label with the highest scores. For each of them, its negatives are the
    ``negatives`` highest rows of other labels whose score lies between the two percentages
    ``window`` of the positive's; closer rows may well be positives with a wrong label. Equal scores
    go by ascending id, null last.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``; a positive without negatives has no row. Rows take no part where the
    label or vector is null, a component is null or not finite, or the vector is empty or has
    another length than most. Repeated rows are rows of their own. Components must stay below
    2 ** 20 in size. An empty table gives an empty result.
    """
    spark, kind = rows.sparkSession, rows.schema[id_col].dataType
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = kept_on_disk(
        rows.where(rows[label_col].isNotNull() & (F.size(rows[vector_col]) > 0)
                   & F.forall(rows[vector_col], finite))
        .select(F.monotonically_increasing_id().alias("row"), rows[id_col].alias("id"),
                rows[label_col].cast("long").alias("label"), rows[vector_col].alias("vector"),
                F.coalesce(anchors, F.lit(False)).alias("anchor")))
    length, n_anchors = whole.agg(F.mode(F.size("vector"), True), F.count_if("anchor")).first()
    usable = whole.where(F.size("vector") == F.lit(length))
    n_shards, n_blocks = usable.count() // SHARD + 1, n_anchors // BLOCK + 1
    sample = usable.orderBy(F.xxhash64("row"), "row").select("vector").limit(SAMPLE).toArrow()
    sampled = _matrix(sample["vector"]) if len(sample) else np.zeros((0, 2))
    half = sampled.shape[1] // 2
    codebooks = [fit_codebook(sampled[:, :half]), fit_codebook(sampled[:, half:])]

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    shards = (usable.select("row", "id", "label", "vector", dealt(n_shards).alias("shard"),
                            every(n_blocks).alias("block")).groupBy("shard", "block"))

    def searched(asking: DataFrame, same_label: bool, k: int) -> DataFrame:
        blocks = asking.select("row", "label", "vector", "scores", dealt(n_blocks).alias("block"),
                               every(n_shards).alias("shard")).groupBy("shard", "block")
        best = Window.partitionBy("row", "place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        return (shards.cogroup(blocks).applyInArrow(
            _search(codebooks, same_label, k, to_arrow_type(kind), window),
            f"row long, place int, id {kind.simpleString()}, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))

    asked = usable.where("anchor").withColumn("scores", F.lit(None).cast("array<long>"))
    nearest_rows = searched(asked, True, positives)
    listed = nearest_rows.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    paired = kept_on_disk(asked.drop("scores").join(listed, "row")
                          .withColumn("scores", F.col("positives.score")))
    positive = F.get("positives", F.col("place"))
    return (searched(paired, False, negatives).withColumnRenamed("id", "negative_id")
            .join(paired.select("row", "id", "positives"), "row")
            .select(F.col("id").alias("anchor_id"), positive["id"].alias("positive_id"), "rank",
                    "negative_id", positive["score"].alias("positive_score"),
                    F.col("score").alias("negative_score")))
