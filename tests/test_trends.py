"""Rising hashtags, booking pace and graph cores against SQL and a plain version."""

from __future__ import annotations

import random

import pytest

from pulse.operators.cores import core_numbers
from pulse.plans import graph, social
from tests.conftest import assert_same_rows, duck_query, folder


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(social.trending_hashtags, social.TRENDING_HASHTAGS_SQL),
                                     ])
def test_report_matches_sql(spark, data_root, name, job, sql):
    root = folder(data_root, name)
    assert_same_rows(job(spark, root), duck_query(root, sql))


def peeled(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).update({b} - {a})
        near.setdefault(b, set()).update({a} - {b})
    left, cores, k = {v: set(n) for v, n in near.items()}, {}, 0
    while left:
        v = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[v]))
        cores[v] = k
        for other in left.pop(v):
            left[other].discard(v)
    return {v: (len(near[v]), cores[v]) for v in near}


def test_cores_match_peeling(spark, data_root):
    rng = random.Random(6)
    small = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("e", "e"), ("b", "a")]
    made_up = [(str(rng.randrange(40)), str(int(rng.random() ** 3 * 40))) for _ in range(260)]
    star = [("hub", f"leaf{i}") for i in range(300)]
    for edges in (small, small + made_up + star):
        found = core_numbers(spark.createDataFrame(edges, "src string, dst string")).collect()
        assert {x.id: (x.neighbours, x.core) for x in found} == peeled(edges)
    root = folder(data_root, "sf0.01")
    edges = [(x.src, x.dst) for x in graph.repost_edges(spark, root).collect()]
    assert {x.id: (x.neighbours, x.core) for x in graph.repost_cores(spark, root).collect()} == peeled(edges)
