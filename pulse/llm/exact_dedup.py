"""Exact duplicates, found by inserting whole texts into compressed radix tries.

Texts are dealt to partitions by length and content hash, so equal texts meet. Each partition inserts
its texts as they come into a trie whose edges are split where two texts part; the node where a
text ends keeps its smallest id and the number of rows that have it. A trie holds a bounded number
of bytes. Beyond that it gives up whole subtrees, whose texts leave as digests with what is known
about them so far. A last aggregation by digest joins these parts, and shuffles no texts.

Every input task first merges its own copies in such a trie, so a text that makes up a large part
of the rows reaches its partition a few times per task rather than once per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pulse.llm.columns import id_and_text, join_by_key

# Bytes that a task's trie holds before it gives up subtrees, and what a node takes beside its text.
TRIE_BYTES, NODE_BYTES = 64 << 20, 400
# Outgoing batches are flushed at about this many bytes of text.
BATCH_BYTES = 8 << 20

def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by doubling and then halving compared slices."""
    end, step = min(len(a), len(b)), 16
    low = 0
    while low < end and a[low:low + step] == b[low:low + step]:
        low, step = min(low + step, end), step * 2
    high = min(low + step, end)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """The end of an edge with the bytes ``label``. ``copies`` is 0 where no text ends."""

    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner, self.copies = label, {}, None, 0


class RadixTrie:
    """A compressed radix trie over byte strings, inserted in any order. Each keeps the smallest
    (or largest) of its owners other than null."""

    def __init__(self, largest: bool, limit: int = TRIE_BYTES):
        self._choose, self._limit = max if largest else min, limit
        self._root, self.held = Node(b""), 0

    def insert(self, key: bytes, owner, copies: int = 1) -> None:
        node, at = self._root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                self.held += len(child.label) + NODE_BYTES
            elif not key.startswith(child.label, at):
                child = self._split(node, child, common_prefix(child.label, key[at:]))
            node, at = child, at + len(child.label)
        both = [x for x in (node.owner, owner) if x is not None]
        node.owner = self._choose(both) if both else None
        node.copies += copies

    def _split(self, parent: Node, child: Node, at: int) -> Node:
        upper = parent.children[child.label[0]] = Node(child.label[:at])
        child.label = child.label[at:]
        upper.children[child.label[0]] = child
        self.held += NODE_BYTES
        return upper

    def spilled(self) -> Iterator[tuple]:
        """Where the trie holds too much, the key, owner and copies of each text of its heaviest
        subtrees, which it gives up until half of its room is free."""
        if self.held <= self._limit:
            return
        order = [self._root]
        for node in order:
            order.extend(node.children.values())
        weight = {}
        for node in reversed(order):
            weight[node] = len(node.label) + NODE_BYTES + sum(weight[x] for x in node.children.values())
        node, prefix = self._root, b""
        while self.held > self._limit // 2 and node.children:
            heaviest = max(node.children.values(), key=weight.__getitem__)
            if weight[heaviest] - len(heaviest.label) - NODE_BYTES > self._limit // 2:
                node, prefix = heaviest, prefix + heaviest.label
                continue
            del node.children[heaviest.label[0]]
            self.held -= weight[heaviest]
            yield from self._texts(heaviest, prefix)

    def close(self) -> Iterator[tuple]:
        """Key, owner and copies of all texts that the trie still holds."""
        root, self._root, self.held = self._root, Node(b""), 0
        yield from self._texts(root, b"")

    @staticmethod
    def _texts(top: Node, prefix: bytes) -> Iterator[tuple]:
        left = [(top, prefix)]
        while left:
            node, prefix = left.pop()
            key = prefix + node.label
            if node.copies:
                yield key, node.owner, node.copies
            left.extend((x, key) for x in node.children.values())


def _merged(batches: Iterator[pa.RecordBatch], trie: RadixTrie) -> Iterator[tuple]:
    for batch in batches:
        for key, owner, copies in zip(*batch.columns, strict=True):
            trie.insert(key.as_py(), owner.as_py(), copies.as_py())
            yield from trie.spilled()
    yield from trie.close()


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                largest: bool = False, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per distinct text: ``text_sha256`` (lowercase hex of its UTF-8), ``keep_id``
    (the smallest id having it, or the largest) and ``group_size`` (rows having it). A task's
    trie holds about ``trie_bytes``; the result doesn't depend on it."""
    id_type = docs.schema[id_col].dataType
    arrow_id = to_arrow_type(id_type)

    def rows_of(name: str, kind: pa.DataType, value):
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = kind, arrow_id, pa.int64()
            return pa.record_batch([pa.array([x[i] for x in rows], t) for i, t in enumerate(types)],
                                   names=[name, "owner", "copies"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for key, owner, copies in _merged(batches, RadixTrie(largest, trie_bytes)):
                rows.append((value(key), owner, copies))
                size += len(rows[-1][0])
                if size > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            yield batch_of(rows)
        return run

    kind = id_type.simpleString()
    rows = (id_and_text(docs, id_col, text_col)
            .select(F.col("text").cast("binary").alias("key"), F.col("id").alias("owner"),
                    F.lit(1).cast("long").alias("copies")))
    local = rows.mapInArrow(rows_of("key", pa.binary(), lambda key: key),
                            f"key binary, owner {kind}, copies long")
    parts = (local.repartition(F.octet_length("key"), F.xxhash64("key"))
             .mapInArrow(rows_of("text_sha256", pa.string(), lambda key: hashlib.sha256(key).hexdigest()),
                         f"text_sha256 string, owner {kind}, copies long"))
    owner = F.max("owner") if largest else F.min("owner")
    return parts.groupBy("text_sha256").agg(owner.alias("keep_id"), F.sum("copies").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     largest: bool = False) -> DataFrame:
    """Which document of each group of equal texts stays, for every row of ``docs``.

    Returns the id under its own name, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. A null text counts as empty. A row without id never stays where its text
    also has a row with one; rows that repeat an id and a text share one verdict. Other columns
    are not read. An empty table gives an empty result.
    """
    owners = text_owners(docs, id_col, text_col, largest)
    rows = (id_and_text(docs, id_col, text_col)
            .select("id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")))
    return (join_by_key(rows, owners, ["text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
