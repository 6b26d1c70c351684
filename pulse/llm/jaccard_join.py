"""Near duplicates by the Jaccard similarity of word shingles, exactly.

One minus the similarity is a metric, and pivots can divide a metric space into regions. Unrelated
texts, however, are all at distance 1 from each other and from any pivot, which would put each of
them on every region's border. The corpus is therefore first cut into neighbourhoods that keep
unrelated texts apart:

* Two sets within the radius differ in at most k shingles. If all shingles are dealt to more
  than k classes by their hash, some class holds the same shingles of both. Each set joins one
  neighbourhood per class, named by the shingles that it has there. No pair within the radius is
  missed, and sets that merely share a common phrase rarely meet.
* Most neighbourhoods hold texts that share no more than a phrase. How many shingles of a text fall
  into each of some classes is a small sketch of it, and two texts differ at least as much as their
  sketches. Neighbourhoods fall apart where no chain of possible links holds them together.
* A neighbourhood takes one member as its pivot. Members within the radius are linked to it
  directly, so a group of thousands of near copies costs one comparison each and not all pairs.
* The distance to the pivot parts a neighbourhood into a near and a far side, with the texts on
  the border in both. Sides that the pivots' links have not joined into one component are then
  compared block by block, so that no link is missed.

Documents with equal sets are one node throughout, so copies add no work.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulse.llm.columns import id_and_text, join_by_key, kept_on_disk
from pulse.llm.components import connected_components
from pulse.llm.hashing import mix, shingles
from pulse.operators.joins import bounded_broadcast

# Times that a set with too many empty classes is dealt anew, before it joins a neighbourhood
# of all such sets of its size.
DEALS = 12
_SALT = np.random.default_rng(11).integers(0, 2**63, DEALS + 3, dtype=np.uint64)
# Rows of outgoing batches are flushed at about this many signatures.
FLUSH = 200_000
# Sets of a block, of which at most two are compared at once, and shingles per step.
BLOCK, COLUMNS = 250, 4096
# Distance to the pivot from which on members count as its far side.
FAR = 0.5


def size_steps(threshold: int) -> list[int]:
    """Upper ends of the ranges of set sizes: sets within the radius lie in one range or in
    neighbouring ones."""
    ends, low = [], 1
    while low < 1 << 40:
        ends.append(100 * low // threshold)
        low = ends[-1] + 1
    return ends


def neighbourhoods(s: np.ndarray, threshold: int, steps: list[int]) -> np.ndarray:
    """Names of the neighbourhoods of a set of hashes: any two different sets whose similarity is
    at least ``threshold`` percent share one."""
    names, at = [], bisect_left(steps, len(s))
    # A set is compared within its own range of sizes and with the next one.
    for end in steps[at:at + 2]:
        differ = 2 * end * (100 - threshold) // (100 + threshold)
        if not differ:
            continue  # only equal sets are that similar
        spare = differ // 8 + 1
        classes = differ + 1 + spare
        for deal in range(DEALS):
            h = mix(s ^ _SALT[deal])
            own = (h >> np.uint64(32)).astype(np.int64) % classes
            filled = np.flatnonzero(np.bincount(own, minlength=classes))
            low = np.bincount(own, (h & np.uint64(0xFFFFFFFF)).astype(float), classes)[filled]
            high = np.bincount(own, (h >> np.uint64(32)).astype(float), classes)[filled]
            salt = mix(np.array([end * DEALS + deal], np.uint64))
            names.append(mix(mix(low.astype(np.uint64) + salt) + high.astype(np.uint64) * _SALT[-2]
                             + filled.astype(np.uint64) * _SALT[-3]))
            # At least spare + 1 classes agree, so with this few empty ones a filled one does.
            if classes - len(filled) <= spare:
                break
        else:
            names.append(mix(np.array([end], np.uint64) * _SALT[-1]))
    return np.concatenate(names) if names else np.zeros(0, np.uint64)


def _prints(s: np.ndarray) -> tuple[int, int]:
    """Two independent 64-bit hashes of a set."""
    both = np.array([s.sum(dtype=np.uint64), mix(s ^ _SALT[-1]).sum(dtype=np.uint64)], np.uint64)
    return tuple(mix(both).view(np.int64).tolist())


def sketch(s: np.ndarray) -> bytes:
    """How many hashes of a set fall into each of some classes, a byte for each of them; empty where
    a count doesn't fit. It takes about an eighth of a byte per hash."""
    classes = 1 << max(4, (len(s) // 8).bit_length())
    counts = np.bincount((mix(s ^ _SALT[-3]) % np.uint64(classes)).astype(np.int64), minlength=classes)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else b""


def may_link(one: bytes, other: bytes, sizes: int, threshold: int) -> bool:
    """Whether two sets with these sketches and ``sizes`` hashes together can be that similar. They
    differ in at least as many hashes as their counts do."""
    if not one or not other:
        return True
    few, many = sorted((np.frombuffer(x, np.uint8).astype(np.int64) for x in (one, other)), key=len)
    differ = int(np.abs(many.reshape(-1, len(few)).sum(0) - few).sum())
    return 100 * (sizes - differ) >= threshold * (sizes + differ)


def _possible(threshold: int):
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            good = [may_link(x, y, n, threshold) for x, y, n in
                    zip(rows["a_sketch"], rows["b_sketch"], rows["sizes"])]
            yield batch.select(["pivot", "most"]).filter(pa.array(good, pa.bool_()))
    return possible


def possible_groups(sketches: list[bytes], sizes: np.ndarray, threshold: int) -> np.ndarray:
    """For each set the first one that a chain of possible links connects it with."""
    if not all(sketches):
        return np.zeros(len(sketches), np.int64)
    classes = min(map(len, sketches))
    counts = np.array([np.frombuffer(x, np.uint8).astype(np.int64).reshape(-1, classes).sum(0)
                       for x in sketches])
    differ, both = np.abs(counts - counts[0]).sum(1), sizes + sizes[0]
    if (100 * (both - differ) >= threshold * (both + differ)).all():
        # The usual case among near copies.
        return np.zeros(len(sketches), np.int64)
    differ = np.abs(counts[:, None] - counts[None]).sum(2)
    both = sizes[:, None] + sizes
    return smallest_reachable(100 * (both - differ) >= threshold * (both + differ))


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first one that a chain of links connects it with."""
    np.fill_diagonal(linked, True)
    least = np.arange(len(linked))
    while (smaller := np.where(linked, least, len(linked)).min(1)).tolist() != least.tolist():
        least = smaller
    return least


def _parted(threshold: int):
    """Part neighbourhoods, whose rows follow each other, where no chain of possible links connects
    their members. Members on their own go. One of more than BLOCK sets stays as it is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, held, large = None, [], False

        def groups() -> list[tuple]:
            held.sort()
            least = possible_groups([x[2] for x in held], np.array([x[1] for x in held]), threshold)
            alone = np.bincount(least, minlength=len(held)) == 1
            return [(hash((name, i)), x[0], held[i][0]) for x, i in zip(held, least.tolist()) if not alone[i]]

        for batch in batches:
            out = []
            for key, own, pivot, n, counts in zip(*(x.to_pylist() for x in batch.columns)):
                if key != name:
                    if held and not large:
                        out += groups()
                    name, held, large = key, [], False
                if large:
                    out.append((key, own, pivot))
                    continue
                held.append((own, n, counts, pivot))
                if len(held) > BLOCK:
                    out += [(key, x[0], x[3]) for x in held]
                    large, held = True, []
            yield _members(out)
        yield _members(groups() if held and not large else [])
    return run


def _members(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([x[i] for x in rows], pa.int64()) for i in range(3)],
                           names=["name", "a", "pivot"])


def _sets(batches: Iterator[pa.RecordBatch], words: int):
    for batch in batches:
        for i, text in enumerate(batch.column(1)):
            yield batch.column(0)[i], shingles(text.as_py().encode(), words)


def _measured(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """``pairs`` of the prints ``a`` and ``b`` with their sets' ids, whether they are ``linked``
    and their ``distance``."""
    one, other = (sets.select(F.col("a").alias(x), F.col("id").alias(f"{x}_id"),
                              F.col("shingles").alias(f"{x}_set")) for x in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - F.col("common")
    return (pairs.join(one, "a").join(other, "b").withColumn("common", common)
            .select("a", "b", "a_id", "b_id", (100 * F.col("common") >= threshold * union)
                    .alias("linked"), (1 - F.col("common") / union).alias("distance")))


def near_duplicates(docs: DataFrame, words: int = 5, threshold: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The group of near duplicates of every row of ``docs``.

    Two documents are linked when the sets of their distinct shingles of ``words`` words have a
    similarity of ``threshold`` percent or more; A-Z count as a-z. Returns the id under its own
    name, ``n_shingles`` and ``component_id``, the smallest id reachable by links. A text with
    fewer words is one shingle; one without words (or null) has none and is linked with nothing.
    Rows that repeat an id are linked with each other. A row without id takes the component of its
    text. An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = id_and_text(docs, id_col, text_col)
    steps = size_steps(threshold)

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), *_prints(s), sketch(s)) for _, s in _sets([batch], words)]
            yield pa.record_batch([batch.column(0), *[pa.array([x[i] for x in found], t) for i, t in
                                                      enumerate([pa.int64()] * 3 + [pa.binary()])]],
                                  names=["id", "n_shingles", "a", "b", "sketch"])

    def names_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task names the neighbourhoods of equal sets once.
        seen: set[int] = set()
        names: list[np.ndarray] = []
        prints: list[int] = []

        def flushed() -> pa.RecordBatch:
            a = np.repeat(np.array(prints, np.int64), [len(x) for x in names])
            every = np.concatenate([np.zeros(0, np.uint64), *names]).view(np.int64)
            names.clear(), prints.clear()
            return pa.record_batch([pa.array(every), pa.array(a)], names=["name", "a"])

        held = 0
        for _, s in _sets(batches, words):
            a = _prints(s)[0]
            if a not in seen:
                seen.add(a)
                names.append(neighbourhoods(s, threshold, steps))
                prints.append(a)
                held += len(names[-1])
                if held > FLUSH:
                    yield flushed()
                    held = 0
        yield flushed()

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [(s, *_prints(s)) for _, s in _sets([part], words)]
                yield pa.record_batch(
                    [part.column(0), pa.array([x[1] for x in found], pa.int64()),
                     pa.array([x[2] for x in found], pa.int64()),
                     pa.array([x[0].view(np.int64) for x in found], pa.list_(pa.int64()))],
                    names=["id", "a", "b", "shingles"])

    prints = kept_on_disk(texts.mapInArrow(
        prints_of, f"id {kind}, n_shingles long, a long, b long, sketch binary"))
    nodes = prints.where("n_shingles > 0").groupBy("a", "b").agg(F.min("id").alias("node"))

    by_name = Window.partitionBy("name")
    own, pair = F.col("a"), ["pivot", "most"]
    named = kept_on_disk(
        texts.mapInArrow(names_of, "name long, a long")
        .withColumn("pivot", F.min("a").over(by_name)).withColumn("most", F.max("a").over(by_name))
        .where(F.col("pivot") != F.col("most"))
        .withColumn("more", F.max((own != F.col("pivot")) & (own != F.col("most"))).over(by_name))
        .distinct())
    # Most neighbourhoods are two texts that share a phrase. Their sketches tell them apart.
    sketches = prints.where("n_shingles > 0").groupBy("a").agg(
        F.max("n_shingles").alias("n"), F.max("sketch").alias("sketch"))
    of = lambda name, x: sketches.select(F.col("a").alias(name), F.col("n").alias(f"{x}_n"),
                                         F.col("sketch").alias(f"{x}_sketch"))
    possible = (named.where("not more").select(*pair).distinct()
                .join(of("pivot", "a"), "pivot").join(of("most", "b"), "most")
                .withColumn("sizes", F.col("a_n") + F.col("b_n"))
                .mapInArrow(_possible(threshold), "pivot long, most long"))
    large = (named.where("more").join(of("a", "a"), "a").select("name", "a", "pivot", "a_n", "a_sketch")
             .repartition("name").sortWithinPartitions("name")
             .mapInArrow(_parted(threshold), "name long, a long, pivot long"))
    members = kept_on_disk(large.unionByName(
        named.where("not more").join(possible, pair, "left_semi").select("name", "a", "pivot")))
    near = kept_on_disk(members.select("a").distinct().join(nodes, "a")
                        .where(F.col("node").isNotNull()))
    # The sets of those that have a neighbour, made again from their texts.
    again = texts.join(bounded_broadcast(near.select(F.col("node").alias("id")).distinct(), 500_000),
                       "id").mapInArrow(sets_of, f"id {kind}, a long, b long, shingles array<long>")
    sets = kept_on_disk(again.join(near.select("a", "b", F.col("node").alias("id")), ["id", "a", "b"],
                                   "left_semi").dropDuplicates(["a", "b"]))

    spokes = kept_on_disk(_measured(
        members.where(F.col("a") != F.col("pivot")).select("a", F.col("pivot").alias("b")).distinct(),
        sets, threshold))
    repeated = prints.where("n_shingles > 0").groupBy("id").count().where("count > 1 and id is not null")
    same = (prints.join(repeated, "id", "left_semi").join(nodes, ["a", "b"])
            .select("node", F.min("node").over(Window.partitionBy("id")).alias("first")))
    links = spokes.where("linked").select("a_id", "b_id").union(same.where("node <> first"))
    component = connected_components(links)
    more = kept_on_disk(_across(members, sets, spokes, component, threshold))
    if not more.isEmpty():
        # What is known to be connected goes in as one link for each document.
        component = connected_components(
            component.select(F.col("id").alias("a_id"), F.col("component").alias("b_id"))
            .unionByName(more))

    whole = nodes.join(component, F.col("node") == F.col("id"), "left").select(
        "a", "b", F.coalesce("component", "node").alias("component_id"))
    return join_by_key(prints, whole, ["a", "b"], "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
        .alias("component_id"))


def linked_sets(ids: list, sets: list[np.ndarray], threshold: int) -> list[tuple]:
    """Links that connect what the similarities among ``sets`` connect: a row for each set that
    has a path to one with a smaller place, with the ids of both."""
    sizes = np.array([len(x) for x in sets])
    _, value, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of one set alone add nothing to an intersection.
    shared = copies > 1
    row = np.repeat(np.arange(len(sets)), sizes)[shared[value]]
    column = (np.cumsum(shared) - 1)[value[shared[value]]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = min(COLUMNS, int(shared.sum()))
    for first in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + width]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[row[part], column[part] - first] = 1
        common += holds @ holds.T
    union = sizes[:, None] + sizes - common
    near = 100 * common >= threshold * union
    least = smallest_reachable(near)
    moved = np.flatnonzero(least != np.arange(len(sets)))
    return [(ids[i], ids[least[i]]) for i in moved]


def _compared(threshold: int):
    """Links within each run of rows that have the same ``cell``, as a function of batches with
    the columns cell, id and shingles in the order of cells. It holds one cell at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            order = sorted(range(len(ids)), key=ids.__getitem__)
            found = linked_sets([ids[i] for i in order], [sets[i] for i in order], threshold)
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], id_type)
                                               for i in (0, 1)], names=["a_id", "b_id"])

        for batch in batches:
            id_type = batch.column(1).type
            for key, own, s in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                   batch.column(2), strict=True):
                if key != cell:
                    if len(ids) > 1:
                        yield links()
                    cell, ids, sets = key, [], []
                ids.append(own)
                sets.append(s.values.to_numpy().view(np.uint64))
        if len(ids) > 1:
            yield links()
    return run


def _across(members: DataFrame, sets: DataFrame, spokes: DataFrame, component: DataFrame,
            threshold: int) -> DataFrame:
    """Links among neighbours that no path connects yet.

    By the triangle inequality, a link can't join a member that is nearer to the pivot than FAR to
    one that is farther than FAR and the radius. So each neighbourhood is parted there, and what
    lies between belongs to both sides. The near sides of overlapping neighbourhoods form a region
    of near copies; a far side holds texts that share little more than a phrase. Where a region or
    far side isn't one component yet, its sets are compared as a matrix product, which puts out
    links and no pairs. One of more than BLOCK sets is cut into blocks, and each pair of blocks is
    compared on its own."""
    border = FAR + 1 - threshold / 100
    region = connected_components(spokes.where(F.col("distance") <= border).select("a_id", "b_id"))
    nodes = kept_on_disk(
        sets.select("a", "id").join(region.withColumnRenamed("component", "region"), "id", "left")
        .join(component, "id", "left").select("a", "id", F.coalesce("region", "id").alias("region"),
                                              F.coalesce("component", "id").alias("component")))
    far = (members.join(spokes.where(F.col("distance") > FAR)
                        .select("a", F.col("b").alias("pivot")).distinct(), ["a", "pivot"])
           .join(nodes, "a").select(F.xxhash64("name", F.lit("far")).alias("part"), "id", "component"))
    near = nodes.select(F.xxhash64("region").alias("part"), "id", "component")
    parts = kept_on_disk(near.unionByName(far))
    sizes = (parts.groupBy("part").agg(F.count("id").alias("n"), F.min("component").alias("least"),
                                       F.max("component").alias("most"))
             .where(F.col("least") != F.col("most")).select("part", "n"))
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = (parts.join(sizes, "part").withColumn("own", F.pmod(F.xxhash64("id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("id", F.xxhash64("part", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("cell")))
    kind = sets.schema["id"].dataType.simpleString()
    return (dealt.join(sets.select("id", "shingles"), "id").select("cell", "id", "shingles")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_compared(threshold), f"a_id {kind}, b_id {kind}"))
