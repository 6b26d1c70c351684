"""Influence scores against a direct solution of their equations, and how jobs on the graph join."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from pulse.operators.cores import core_numbers
from pulse.operators.graph import influence
from pulse.plans import graph
from tests.conftest import folder


def solved(edges: list[tuple]) -> dict:
    ids = sorted({v for e in edges for v in e[:2]})
    at, n = {v: i for i, v in enumerate(ids)}, len(ids)
    move = np.zeros((n, n))
    for src, dst, weight in edges:
        move[at[dst], at[src]] += weight
    out = move.sum(0)
    move = np.where(out > 0, move / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))))


EDGES = {"cycle, self-loops and a dead end": [
    ("a", "b", 3), ("b", "a", 2), ("b", "c", 5), ("c", "c", 2), ("d", "d", 4), ("d", "e", 2)],
    "one self-loop": [("a", "a", 2)]}


@pytest.mark.parametrize("edges", EDGES.values(), ids=EDGES)
def test_scores_of_small_graphs(spark, edges):
    got = dict(map(tuple, influence(spark.createDataFrame(edges, "src string, dst string, weight long"))
                   .collect()))
    assert got == pytest.approx(solved(edges), rel=1e-6)


def test_no_edges_give_no_scores(spark):
    assert influence(spark.createDataFrame([], "src string, dst string, weight long")).collect() == []


def test_scores_of_the_repost_graph(spark, data_root):
    root = folder(data_root, "sf0.01")
    got = dict(map(tuple, graph.repost_influence(spark, root).collect()))
    assert got == pytest.approx(solved(list(map(tuple, graph.edges(spark, root).collect()))), rel=1e-5)
    assert sum(got.values()) == pytest.approx(1)


@pytest.mark.parametrize("job", [influence, core_numbers])
def test_steps_send_no_table_through_the_driver(spark, monkeypatch, job):
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    edges = EDGES["cycle, self-loops and a dead end"]
    job(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)
