"""Ranked search, secret scans and hard negatives against brute-force versions, on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from heapq import heappush

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulse.llm import hard_negatives, lexical_search, secret_scan
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASSIGN = re.compile(r'''(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)''',
                    re.I | re.A)


def terms(text):
    return TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def by_id(row):
    return row[0] is None, row[0] or 0


def brute_search(docs, items, k):
    held = [(i, c, sum(c.values())) for i, c in ((i, Counter(terms(t))) for i, t in docs) if c]
    total, df = sum(n for *_, n in held), Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, counts, n in held:
            m = 50 + 50 * n * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in set(terms(text)) if t in counts)
            if score > 0:
                scores.append((i, score))
        best = sorted(scores, key=lambda x: (-x[1], by_id(x)))[:k]
        out += [(item, rank, i, score) for rank, (i, score) in enumerate(best, 1)]
    return Counter(out)


@pytest.mark.parametrize("k", [1, 7])
def test_search_ranks_like_scoring_every_pair(spark, documents, k, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUNDLE", 3)
    items = [(1, prose(3, 30)), (2, "Word"), (2, "two WORDS, licensed"), (None, "the made-up x \U0001f600"),
             (4, None), (5, ""), (6, "nothing-like-this"), (7, prose(5, 200))]
    given = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.search(documents, given, k=k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    docs = [(x.doc_id, x.text) for x in documents.collect()]
    assert Counter(map(tuple, found.collect())) == brute_search(docs, items, k)


def test_search_of_small_blocks_and_empty_tables(spark, documents, monkeypatch):
    items = spark.createDataFrame([(1, prose(3, 30)), (2, "of")], "item_id long, text string")
    whole = Counter(map(tuple, lexical_search.search(documents, items).collect()))
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    assert Counter(map(tuple, lexical_search.search(documents, items).collect())) == whole
    assert lexical_search.search(documents.limit(0), items).count() == 0
    assert lexical_search.search(documents, items.limit(0)).count() == 0


def pattern_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


# Credentials made up for the test.
SECRET_TEXTS = [
    "secret: token: abcdefgh", "PASSWORD = 'hunter22' and password=short", 'api_key="\U0001f600abcdef"',
    "\U0001f600 é token=aaaaaaa, passwd:bbbbbb", "AKIA" + "Q7" * 8 + " AKIA123 xAKIAAKIA" + "Z9" * 8,
    "0123456789abcdef" * 3, "token=" + "0a1b2c3d" * 5, "password=", "apikey:abc.def", None, "",
    ("made-up words " * 30 + "secret=xyzxyz ") * 40]


def test_pattern_spans_match_a_plain_search(spark, documents):
    texts = documents.select("doc_id", "text").unionByName(
        spark.createDataFrame([(1000 + i, t) for i, t in enumerate(SECRET_TEXTS)], "doc_id long, text string"))
    want = Counter()
    for doc_id, text in texts.collect():
        spans = pattern_spans(text or "")
        n = Counter(kind for _, kind, _ in spans)
        joined = ",".join(f"{secret_scan.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        want[doc_id, n[0], n[1], n[2], hashlib.sha256(joined.encode()).hexdigest()] += 1
    found = secret_scan.scan_secrets(texts)
    assert Counter(tuple(x)[:5] for x in found.collect()) == want
    assert secret_scan.scan_secrets(texts.limit(0)).count() == 0


def test_character_models_find_random_strings_only(spark):
    rng = random.Random(4)
    letters = secret_scan.CHARACTERS[:62]
    made_up = lambda n: "".join(rng.choice(letters) for _ in range(n))
    parts = "get set user name file read write open close line count index value table row left right".split()
    name = lambda: "_".join(rng.choice(parts) for _ in range(5))
    samples = spark.createDataFrame([(made_up(30), True) for _ in range(300)]
                                    + [(name(), False) for _ in range(300)], "text string, secret boolean")
    keys, names = [made_up(32) for _ in range(40)], [name() for _ in range(40)]
    docs = spark.createDataFrame(
        [(i, f"é the value {x} is here") for i, x in enumerate(keys + names)]
        + [(100, "4041894974608795123"), (101, f"password={keys[0]}")], "doc_id long, text string")
    found = {x.doc_id: x for x in secret_scan.scan_secrets(docs, samples).collect()}
    assert sum(found[i].spans == "random:12:44" for i in range(40)) >= 39
    assert all(found[i].spans == "" for i in range(40, 80))
    # Digits alone are a number, and a string that a pattern has isn't told twice.
    assert found[100].spans == "" and found[101].spans == "assign:0:41"


def brute_negatives(rows, anchors, positives, negatives, low, high):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if label is not None and v and len(v) == 6
             and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a in whole:
        if a[0] not in anchors:
            continue
        scored = sorted(((b[0], sum(x * y for x, y in zip(a[2], b[2])), b[1]) for b in whole if b is not a),
                        key=lambda x: (-x[1], by_id(x)))
        for positive, p, _ in [x for x in scored if x[2] == a[1]][:positives]:
            inside = [x for x in scored if x[2] != a[1] and low * p <= 100 * x[1] <= high * p][:negatives]
            out += [(a[0], positive, rank, x[0], p, x[1]) for rank, x in enumerate(inside, 1)]
    return Counter(out)


@pytest.mark.parametrize("shard", [4096, 60])
def test_negatives_match_scoring_every_pair(spark, monkeypatch, shard):
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    monkeypatch.setattr(hard_negatives, "BLOCK", shard // 4)
    monkeypatch.setattr(hard_negatives, "GULP", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + rng.normal(size=6) / 3).tolist(), i % 4) for i in range(400)]
    rows += [(400 + i, rows[7][1], i % 3) for i in range(40)]
    rows += [(500, None, 1), (501, [1.0] * 6, None), (502, [1.0, None] * 3, 1), (503, [float("nan")] * 6, 1),
             (504, [float("inf")] * 6, 1), (505, [], 1), (506, [1.0], 1), (None, rows[3][1], 2),
             (507, [0.0] * 6, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("row", F.lit("x"))
    chosen = F.col("vec_id") % 20 == 0
    found = hard_negatives.mine_negatives(df.repartition(5), chosen, positives=3, negatives=4)
    anchors = {i for i, *_ in rows if i is not None and i % 20 == 0}
    want = brute_negatives(rows, anchors, 3, 4, 30, 90)
    assert want and Counter(map(tuple, found.collect())) == want
    assert hard_negatives.mine_negatives(df.limit(0), chosen).count() == 0


def test_cells_come_by_falling_bounds_and_searches_stop_early():
    rng = np.random.default_rng(8)
    vectors = np.floor(np.repeat(rng.normal(size=(40, 8)) * 400, 25, 0) + rng.normal(size=(1000, 8)) * 5)
    books = [hard_negatives.fit_codebook(vectors[:, :4]), hard_negatives.fit_codebook(vectors[:, 4:])]
    index = hard_negatives.MultiIndex(vectors, books)
    query = vectors[0]
    cells = list(index.cells(query))
    bounds = [bound for bound, _ in cells]
    assert bounds == sorted(bounds, reverse=True)
    assert sorted(i for _, rows in cells for i in rows) == list(range(1000))
    assert all((vectors[rows] @ query <= bound).all() for bound, rows in cells)
    seen = []
    index.cells = lambda q: (seen.append(1) or cell for cell in cells)
    index.best(query, np.ones(1000, bool), [hard_negatives.ANY_SCORE], 3)
    assert len(seen) < len(cells)


def test_searches_find_the_best_of_each_window_with_a_short_heap():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(900, 8)) * 256)
    vectors[::3] = vectors[0]
    books = [hard_negatives.fit_codebook(vectors[:, :4]), hard_negatives.fit_codebook(vectors[:, 4:])]
    index, query = hard_negatives.MultiIndex(vectors, books), vectors[1]
    scores, allowed = (vectors @ query).astype(int), np.arange(900) % 7 > 0
    top = int(scores.max())
    windows = [hard_negatives.ANY_SCORE, (top // 4, top // 2), (top + 1, top + 9), (int(scores[0]), int(scores[0]))]
    for asked in (windows, windows[:1], []):
        for (low, high), (rows, found) in zip(asked, index.best(query, allowed, asked, 5), strict=True):
            want = sorted((-x, i) for i, x in enumerate(scores.tolist()) if allowed[i] and low <= x <= high)[:5]
            assert [(-x, i) for i, x in zip(rows.tolist(), found.tolist())] == want
    # Each first code has one cell waiting at most, so the heap stays as short as a codebook.
    longest = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hard_negatives, "heappush", lambda heap, x: (heappush(heap, x), longest.append(len(heap))))
        assert len(list(index.cells(query))) == len(books[0]) * len(books[1])
    assert max(longest) <= len(books[0])
