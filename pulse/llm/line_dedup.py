"""Repeated runs of lines, deleted wherever they occur again.

A document is a sequence of line ids. Names for runs of 1, 2, 4, ... lines come from prefix
doubling: a run's name combines the names of its two halves. Runs with equal names are the
intervals of the sequences' suffix array whose common prefix is at least that long, so grouping
by name yields the intervals without a global sort.

A repeated run counts when it has ``min_words`` words. Every line of such a run lies in a
shortest run of that many words that begins or ends inside it, and these shortest runs are
repeated with it. So two names per line suffice to find all maximal repeated runs, and the
earliest place of each name tells which copies come later.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulse.llm.columns import held, id_and_text, join_by_key, kept_on_disk
from pulse.llm.hashing import mix

MIN_WORDS = 20
# Texts taken together by a task.
ROWS = 200
_FACTORS = np.array([[0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F],
                     [0x165667B19E3779F9, 0xD6E8FEB86659FD93]], np.uint64)


def run_names(texts: list[str], min_words: int) -> tuple[np.ndarray, ...]:
    """The shortest runs with ``min_words`` words that begin or end at each line of each text:
    their names (two numbers each), the number of the text, first line and last line. Lines
    without words are passed over."""
    split = [x.encode().split(b"\n") for x in texts]
    sizes = np.array([len(x) for x in split])
    lines = [line.strip() for x in split for line in x]
    words = np.array([len(line.split()) for line in lines])
    filled = np.flatnonzero(words)
    text = np.repeat(np.arange(len(texts)), sizes)[filled]
    place = filled - (np.cumsum(sizes) - sizes)[text]
    total = np.concatenate([[0], np.cumsum(words[filled])])
    n = len(filled)
    # All texts lie in one sequence; runs that would cross into another text are left out.
    ends = np.searchsorted(total, total[:-1] + min_words)
    begins = np.searchsorted(total, total[1:] - min_words, "right") - 1
    own = np.arange(n)
    forward = (ends <= n) & (text[np.minimum(ends, n) - 1] == text)
    back = (begins >= 0) & (text[begins] == text)
    runs = np.unique(np.concatenate([own[forward] * (n + 1) + ends[forward],
                                     begins[back] * (n + 1) + own[back] + 1]))
    first, last = runs // (n + 1), runs % (n + 1)
    size = last - first
    level = np.frexp(size)[1] - 1
    out = np.zeros((len(runs), 2), np.uint64)
    ids = b"".join([hashlib.blake2b(lines[i], digest_size=16).digest() for i in filled])
    names = np.frombuffer(ids, np.uint64).reshape(n, 2)
    for k in range(int(level.max(initial=-1)) + 1):
        if k:
            half = 1 << (k - 1)
            names = mix(names[:-half] * _FACTORS[0] + names[half:] * _FACTORS[1])
        # A run of any length is two overlapping runs of the largest power of two in it.
        at = np.flatnonzero(level == k)
        out[at] = mix(names[first[at]] * _FACTORS[1] + names[last[at] - (1 << k)] * _FACTORS[0]
                      + size[at, None].astype(np.uint64))
    return out, text[first], place[first], place[last - 1]


def later_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines that occurred before, in a document with a smaller id or further up: ``id``
    and ``spans``, the first and last lines (from 0) of its runs, which may overlap."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                names, text, first, last = run_names(part.column(1).to_pylist(), min_words)
                names = names.view(np.int64)
                yield pa.record_batch(
                    [pa.array(names[:, 0].copy()), pa.array(names[:, 1].copy()),
                     part.column(0).take(pa.array(text)), pa.array(first.astype(np.int32)),
                     pa.array(last.astype(np.int32))], names=["a", "b", "id", "first", "last"])

    rows = id_and_text(docs, id_col, text_col).where(F.col("id").isNotNull())
    runs = kept_on_disk(rows.mapInArrow(run, f"a long, b long, id {kind}, first int, last int"))
    place = F.struct("id", "first")
    earliest = (runs.groupBy("a", "b").agg(F.min(place).alias("earliest"),
                                           F.max(place).alias("latest"))
                .where(F.col("earliest") != F.col("latest")).drop("latest"))
    return (join_by_key(runs, earliest, ["a", "b"]).where(place != F.col("earliest"))
            .groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("spans")))


def _without_spans(text: str, spans) -> str:
    lines = text.split("\n")
    change = np.zeros(len(lines) + 1, np.int64)
    for span in spans:
        change[span["first"]] += 1
        change[span["last"] + 1] -= 1
    inside = np.cumsum(change)
    return "\n".join(line for line, n in zip(lines, inside, strict=False) if not n)


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([None if x is None or s is None else _without_spans(x, s)
                      for x, s in zip(texts, spans, strict=True)], dtype=object)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the later copies of repeated runs of lines of ``min_words`` words.

    The earliest copy, by id and then by line, stays. Lines are compared without the white space
    around them. Adds ``n_removed_lines`` (an existing column of that name is replaced). Rows
    are never dropped: a text that repeats others from start to end becomes empty. Null texts
    stay null, rows without id stay as they are, and rows that repeat an id count as one
    document. An empty table gives an empty result.
    """
    spans = later_copies(docs, id_col, text_col, min_words).select(
        F.col("id").alias("cut_id"), "spans")
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                      docs[id_col].alias("row_id"))
    text = F.col("row").getField(text_col)
    joined = row.join(spans, F.col("row_id") == F.col("cut_id"), "left")
    # Held, since a filter on the result would else cut every text a second time.
    cut = joined.select("row", held(F.pandas_udf(_cut, "string")(
        F.when(F.col("spans").isNotNull(), text), F.col("spans")), "cut"))
    n_lines = lambda x: F.when(x == "", 0).otherwise(F.size(F.split(x, "\n")))
    removed = F.when(F.col("cut").isNull(), 0).otherwise(n_lines(text) - n_lines(F.col("cut")))
    return cut.select(
        *[F.coalesce("cut", text).alias(c) if c == text_col else F.col("row").getField(c).alias(c)
          for c in docs.columns if c != "n_removed_lines"], removed.alias("n_removed_lines"))
