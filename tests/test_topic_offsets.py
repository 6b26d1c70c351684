"""Offsets and partitions of published messages, and what can be done with such a topic."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from pulse.operators.feeds import drop_repeats
from pulse.sources.topics import append_messages, as_messages, read_topic_folder, write_topic


def _partitions(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        found[r.partition].append(r.offset)
    return found


def test_offsets_go_on_over_several_appends(spark, tmp_path):
    folder = str(tmp_path / "topic")
    sent = []
    for start, n in ((0, 1000), (1000, 1), (1001, 0), (1001, 777)):
        rows = spark.range(start, start + n).select(
            # One key has half of all messages, and every seventh message has none.
            F.when(F.col("id") % 7 == 0, None).when(F.col("id") % 2 == 0, "hot")
            .otherwise(F.concat(F.lit("k"), F.col("id") % 20)).alias("k"), F.col("id").cast("string").alias("v"))
        sent += [(r.k and r.k.encode(), r.v.encode()) for r in rows.collect()]
        write_topic(rows, "t", "k", "v", folder=folder, partitions=5)
    got = read_topic_folder(spark, folder).collect()
    assert sorted((r.key or b"", r.value) for r in got) == sorted((k or b"", v) for k, v in sent)
    assert all(offsets == list(range(len(offsets))) for offsets in _partitions(got).values())
    places, values, loose = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in sorted(got, key=lambda r: (r.partition, r.offset)):
        if r.key is None:
            loose[r.partition] += 1
        else:
            places[r.key].add(r.partition)
            values[r.key].append(int(r.value))
    assert all(len(x) == 1 for x in places.values())
    assert all(x == sorted(x) for x in values.values())
    assert len(loose) == 5 and max(loose.values()) - min(loose.values()) <= 1


def test_a_batch_written_again_replaces_itself(spark, tmp_path):
    folder = str(tmp_path / "topic")
    rows = as_messages(spark.range(20).selectExpr("cast(id % 3 as string) k", "cast(id as string) v"), "k", "v")
    for batch_id in (0, 1, 1):
        append_messages(rows, folder, "t", batch_id, partitions=2)
    got = read_topic_folder(spark, folder).collect()
    assert len(got) == 40
    assert all(offsets == list(range(len(offsets))) for offsets in _partitions(got).values())


def test_repeats_in_a_published_topic_can_be_dropped(spark, tmp_path):
    folder = str(tmp_path / "topic")
    rows = spark.createDataFrame([("a", x) for x in "xxyyyx"], "k string, v string").coalesce(1)
    write_topic(rows, "t", "k", "v", folder=folder)
    kept = drop_repeats(read_topic_folder(spark, folder)).orderBy("offset").collect()
    assert [bytes(r.value) for r in kept] == [b"x", b"y", b"x"]
