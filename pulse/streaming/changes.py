"""A log of changed rows: what a stream aggregation changes in each micro-batch, merged now and then.

A running aggregation has a row per key. Writing all of them in every micro-batch costs more with
each key that was ever seen, so only the rows that changed are appended. The newest row of a key
counts. Readers would soon face very many small folders; therefore each eight batches are merged
into one folder, each eight of those into one of the next level, and so on. A row is thus written a
few times in all, and a reader opens a few folders per level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulse.streaming.sinks import SNAPSHOT_PREFIX, remove_folder, snapshot_ids, start_batches

FANOUT = 8


class ChangeLog:
    """The newest row for each value of ``keys`` below ``path``; ``schema`` is that of the rows."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]):
        self.spark, self.path, self.keys = spark, path, list(keys)
        self.schema = schema
        self._stored = T.StructType([*schema, T.StructField("_batch", T.LongType())])
        # Folders that this object wrote, and those of them that a merged folder replaces.
        self._own: set[str] = set()
        self._replaced: dict[int, list[str]] = {}

    def _folder(self, level: int, last: int) -> str:
        return f"{self.path}/level={level}/{SNAPSHOT_PREFIX}{last}"

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.mode("overwrite").parquet(folder)
        self._own.add(folder)

    def _read(self, folders: list[str]) -> DataFrame:
        values = [c for c in self.schema.names if c not in self.keys]
        if not folders:
            return self.spark.createDataFrame([], self._stored)
        rows = self.spark.read.schema(self._stored).parquet(*folders)
        newest = F.max_by(F.struct(*values, "_batch"), "_batch").alias("_row")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, "_row.*")

    def append(self, changed: DataFrame, batch_id: int) -> None:
        """Store the rows that a batch changed. The same batch may be stored again."""
        self._write(changed.select(*self.schema.names, F.lit(batch_id).cast("long").alias("_batch")),
                    self._folder(0, batch_id))
        level, step = 1, FANOUT
        while (batch_id + 1) % step == 0:
            part = step // FANOUT
            merged = [self._folder(level - 1, last)
                      for last in range(batch_id - step + part, batch_id + 1, part)]
            self._write(self._read(merged), self._folder(level, batch_id))
            # Readers may still be at the folders replaced just now, so the ones before them go.
            for folder in self._replaced.pop(level, []):
                remove_folder(self.spark, folder)
            self._replaced[level] = [x for x in merged if x in self._own]
            level, step = level + 1, step * FANOUT

    def folders(self) -> list[str]:
        """The fewest folders that hold every batch."""
        levels = []
        while ids := set(snapshot_ids(self.spark, f"{self.path}/level={len(levels)}")):
            levels.append(ids)
        last, at, found = max((max(ids) for ids in levels), default=-1), 0, []
        while at <= last:
            level = next((i for i in reversed(range(len(levels)))
                          if at % FANOUT ** i == 0 and at + FANOUT ** i - 1 in levels[i]), None)
            if level is None:
                raise RuntimeError(f"{self.path} lacks the changes of batch {at}")
            at += FANOUT ** level
            found.append(self._folder(level, at - 1))
        return found

    def newest(self) -> DataFrame:
        """The newest row of each key."""
        return self._read(self.folders()).select(*self.schema.names)


def start_changes(aggregated: DataFrame, log: ChangeLog, checkpoint: str,
                  trigger: str | None = None) -> StreamingQuery:
    """Run a stream aggregation and append what each batch changes to ``log``."""
    return start_batches(aggregated, log.append, checkpoint, "update", trigger)
