"""The text operators against brute-force versions, on made-up rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulse.llm import (exact_dedup, jaccard_join, license_scan, line_dedup, mixing, quality_rules,
                       sharding)
from pulse.llm.components import connected_components
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def rows(df, *columns):
    return Counter(tuple(x) for x in df.select(*columns).collect())


@pytest.mark.parametrize("largest", [True, False])
def test_exact_copies_match_grouping_by_text(documents, largest):
    groups = defaultdict(list)
    given = [(x.doc_id, x.text or "") for x in documents.collect()]
    for i, text in given:
        groups[text].append(i)
    choose = max if largest else min
    owner = {t: choose([i for i in ids if i is not None], default=None) for t, ids in groups.items()}
    want = Counter((i, owner[t], len(groups[t]), i == owner[t],
                    hashlib.sha256(t.encode()).hexdigest()) for i, t in given)
    assert rows(exact_dedup.exact_duplicates(documents, largest=largest), "*") == want


@pytest.mark.parametrize("limit", [1 << 30, 3000, 1])
def test_trie_takes_texts_in_any_order_and_gives_up_subtrees(limit):
    keys = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"b" * 100, b"b" * 100, b"b" * 99 + b"c", b"abd", b""] * 3
    random.Random(limit).shuffle(keys)
    trie, found, parts = exact_dedup.RadixTrie(False, limit), defaultdict(list), 0
    for i, key in enumerate(keys):
        trie.insert(key, i)
        for text, owner, copies in trie.spilled():
            found[text].append((owner, copies))
            parts += 1
        assert trie.held <= limit
    for text, owner, copies in trie.close():
        found[text].append((owner, copies))
    assert {k: (min(x)[0], sum(n for _, n in x)) for k, x in found.items()} == {
        k: (keys.index(k), keys.count(k)) for k in set(keys)}
    assert (parts > 0) == (limit < 1 << 30)


def test_owners_do_not_depend_on_the_room_for_tries(documents):
    small, large = (exact_dedup.text_owners(documents, trie_bytes=n) for n in (2000, 1 << 26))
    assert rows(small, "*") == rows(large, "*")


def brute_components(given, words, threshold):
    sets = {}
    for i, text in given:
        w = WORD.findall(lower(text or ""))
        sets[i] = (sets.get(i, set()) | {tuple(w[j:j + words]) for j in range(len(w) - words + 1)}
                   if len(w) >= words else {tuple(w)} if w else set())
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.mark.parametrize(("words", "threshold"), [(3, 90), (5, 80), (1, 60)])
def test_near_duplicates_match_all_pairs(spark, documents, words, threshold):
    # Chains of edits, so that groups hold pairs beyond the radius too.
    chains, i = [], 1000
    for seed in range(12):
        text = prose(seed + 500, 12 + 25 * seed).split()
        for step in range(12):
            chains.append((i, " ".join(text)))
            i += 1
            text[(step * 13) % len(text)] = f"new{seed}-{step}"
    given = {(x.doc_id, x.text) for x in documents.where("doc_id is not null and doc_id <> 2").collect()}
    given |= set(chains)
    df = spark.createDataFrame(list(given), "doc_id long, text string")
    found = {x[0]: (x[1], x[2]) for x in
             jaccard_join.near_duplicates(df, words, threshold).collect()}
    assert found == brute_components(sorted(given, key=lambda x: x[0]), words, threshold)


def test_rows_with_one_id_are_linked(spark):
    a, b, c = prose(1, 40), prose(2, 40), prose(3, 40)
    df = spark.createDataFrame([(1, a), (2, a), (2, b), (3, b), (4, c)], "doc_id long, text string")
    found = {(x.doc_id, x.component_id) for x in jaccard_join.near_duplicates(df).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 4)}


def test_texts_that_share_a_passage_fall_apart(spark):
    # A passage and a few words of their own, which make them too different to be linked.
    shared = prose(77, 60)
    texts = [(i, f"{shared} {prose(1000 + i, 40)}") for i in range(300)]
    texts += [(300 + i, texts[i][1].replace(" ", " x", 1)) for i in range(5)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    found = {x.doc_id: x.component_id for x in jaccard_join.near_duplicates(df).collect()}
    assert found == {i: i % 300 for i in range(305)}


def test_sketches_never_rule_out_a_link():
    rng = np.random.default_rng(1)
    for size in (1, 9, 130, 3000):
        for change in (0, size // 20, size // 9, size // 4):
            one = rng.integers(0, 2**63, size, dtype=np.uint64)
            other = np.concatenate([one[change:], rng.integers(0, 2**63, change, dtype=np.uint64)])
            common, both = size - change, 2 * size
            for threshold in (60, 80, 90):
                linked = 100 * common >= threshold * (both - common)
                assert not linked or jaccard_join.may_link(
                    jaccard_join.sketch(one), jaccard_join.sketch(other), both, threshold)


def test_near_duplicates_keep_odd_rows(documents):
    found = jaccard_join.near_duplicates(documents)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert found.count() == documents.count()
    assert jaccard_join.near_duplicates(documents.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(300, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == ({i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)} | {300: 200})


def test_repeated_runs_leave_their_first_copy(spark, documents):
    shared = ["made-up line number " + " ".join(f"w{i}{j}" for j in range(6)) for i in range(4)]
    rows_ = [(0, "\n".join(["first", *shared, "end"])), (1, "\n".join([*shared, "own line"])),
             (2, "\n".join(["other", shared[0], "between", shared[1]])),
             (3, "\n".join(["x", shared[2], "", shared[3] + " ", "y"])), (4, "\n".join(shared)),
             (5, None), (6, "")]
    df = spark.createDataFrame(rows_, "doc_id long, text string")
    found = dict(line_dedup.drop_repeated_lines(df, min_words=15).select("doc_id", "text").collect())
    # Single shared lines have nine words, so only runs of two or more are deleted.
    assert found == {0: rows_[0][1], 1: "own line", 2: rows_[2][1], 3: "x\ny", 4: "", 5: None, 6: ""}
    odd = line_dedup.drop_repeated_lines(documents)
    assert odd.count() == documents.count()
    assert odd.columns == [*documents.columns, "n_removed_lines"]
    assert line_dedup.drop_repeated_lines(documents.limit(0)).count() == 0


def test_a_filter_on_cut_texts_does_not_cut_them_twice(spark, documents):
    found = line_dedup.drop_repeated_lines(documents).where("n_removed_lines = 0 or trim(text) <> ''")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def brute_deleted(docs, min_words):
    """Lines covered by any repeated run with enough words that occurred before."""
    seq = [(i, n, x.strip()) for i, t in docs for n, x in enumerate(t.split("\n")) if x.split()]
    gone = set()
    for b in range(len(seq)):
        for a in range(b):
            n = words = 0
            while (b + n < len(seq) and seq[a + n][2] == seq[b + n][2] and seq[b + n][0] == seq[b][0]
                   and seq[a + n][0] == seq[a][0]):
                words += len(seq[b + n][2].split())
                n += 1
            if words >= min_words:
                gone |= {seq[b + k][:2] for k in range(n)}
    return gone


def test_repeated_runs_match_all_pairs_of_places(spark):
    import random
    rng = random.Random(4)
    lines = [" ".join(f"{i}{j}" for j in range(1 + i % 4)) for i in range(5)]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 25)))) for i in range(25)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    gone = {(x.id, n) for x in line_dedup.later_copies(df, min_words=9).collect()
            for first, last in x.spans for n in range(first, last + 1)}
    assert gone == brute_deleted(docs, 9)


def test_mixture_reads_the_largest_source_once_and_none_too_often(spark, documents):
    df = spark.createDataFrame([(i, "a b c", "big" if i < 3000 else "mid" if i < 3900 else None)
                                for i in range(4000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df, max_epochs=3)
    n = {x.source: x["count"] for x in mixed.groupBy("source").count().collect()}
    assert n["big"] == 3000
    assert abs(n[None] - 300) <= 3
    assert 900 < n["mid"] < 2700
    assert mixed.select("doc_id").distinct().count() == 4000
    assert 0 <= mixed.agg(F.min("position")).first()[0] <= mixed.agg(F.max("position")).first()[0] < 1
    # In any stretch of the order the sources keep their weights.
    half = mixed.where("position < 0.5").where("source = 'big'").count()
    assert abs(half - 1500) < 120
    assert mixing.mix_sources(documents).select("doc_id").distinct().count() == \
        documents.select("doc_id").distinct().count()
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_mixture_meets_budget_and_entropy(spark):
    import math
    df = spark.createDataFrame([(i, "a b c d", f"s{0 if i < 900 else 1}") for i in range(1000)],
                               "doc_id long, text string, source string")
    plan = {x.source: x for x in mixing.source_plan(df, entropy=0.6, budget=2000).collect()}
    weights = [x.weight for x in plan.values()]
    assert abs(-sum(w * math.log(w) for w in weights) - 0.6) < 1e-6
    assert abs(sum(x.epochs * x.tokens for x in plan.values()) - 2000) < 1
    tokens = mixing.mix_sources(df, entropy=0.6, budget=2000).count() * 4
    assert abs(tokens - 2000) <= 16


def brute_measures(text):
    w = WORD.findall(text or "")
    seen = defaultdict(list)
    for i in range(len(w) - 2):
        seen[tuple(w[i:i + 3])].append(i)
    repeated = {i + j for places in seen.values() if len(places) > 1 for i in places for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), sum(x in "#*$%&|<>" for x in text or ""),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_match_plain_python(spark, documents):
    more = spark.createDataFrame([(5000 + i, x) for i, x in enumerate(
        ["a b a b a b a b", "a a a a", "x y z " * 40 + "#<>|", "one two\none two\n\n \n one two", "a b"])],
        "doc_id long, text string")
    df = documents.unionByName(more, allowMissingColumns=True)
    found = quality_rules.judge_documents(df)
    got = Counter(tuple(x) for x in found.select(
        F.col("row.doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed").collect())
    want = Counter()
    for x in df.collect():
        m = brute_measures(x.text)
        want[(x.doc_id, *m, m[0] < 50 or 100 * m[4] > 50 * m[0])] += 1
    assert got == want
    assert quality_rules.judge_documents(documents.limit(0)).count() == 0


def test_hosts_are_judged_by_shrunk_rates(spark):
    good, bad = prose(1, 80), "too short"
    df = spark.createDataFrame(
        [(i, bad if i % 10 else good, "junk") for i in range(200)]
        + [(1000 + i, bad if i % 20 == 0 else good, f"fine{i % 37}") for i in range(2000)]
        + [(5000, bad, "tiny"), (5001, good, "tiny")], "doc_id long, text string, source string")
    failed = {x[0] for x in quality_rules.judge_documents(df).where("host_failed")
              .select("row.source").distinct().collect()}
    assert failed == {"junk"}


def test_documents_that_break_a_rule_go_from_good_hosts(spark):
    good = prose(1, 80)
    # Made-up junk: prose full of symbols, and a line that recurs.
    symbols, lines = good.replace(" ", " $%# "), "\nmore\n".join(good.split())
    df = spark.createDataFrame(
        [(i, good, f"s{i % 4}") for i in range(200)] + [(1000, symbols, "s1"), (1001, lines, "s2")],
        "doc_id long, text string, source string")
    judged = quality_rules.judge_documents(df)
    assert judged.where("host_failed or base_failed").count() == 0
    assert {x[0] for x in judged.where("not kept").select("row.doc_id").collect()} == {1000, 1001}


def test_limits_are_stricter_at_bad_hosts(spark):
    # Made-up texts: a tenth of symbols is too much; this one has a little less.
    near = " ".join(["wordsword"] * 3 + [f"number{i}" for i in range(97)]) + " " + "$" * 80
    bad = near + "$" * 400
    df = spark.createDataFrame(
        [(i, bad if i % 5 < 2 else near, "bad") for i in range(200)]
        + [(1000 + i, near, f"fine{i % 20}") for i in range(2000)],
        "doc_id long, text string, source string")
    judged = quality_rules.judge_documents(df)
    assert judged.where("host_failed").count() == 0
    assert judged.where("row.source = 'bad' and kept").count() == 0
    assert judged.where("row.source <> 'bad' and not kept").count() == 0


def test_shards_are_even_and_gapless(documents):
    found = sharding.curve_shards(documents, 4).collect()
    given = documents.collect()
    assert Counter((x.doc_id, x["size"], x.text_crc32) for x in found) == Counter(
        (x.doc_id, len((x.text or "").encode()) + 1, zlib.crc32((x.text or "").encode())) for x in given)
    slots = defaultdict(list)
    for x in found:
        slots[x.shard].append(x.slot)
    assert set(slots) == set(range(4))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.curve_shards(documents.limit(0)).count() == 0


def test_readers_can_skip_shards_by_each_dimension(spark):
    rng = random.Random(5)
    df = spark.createDataFrame([(i, f"{i:04}" + "x" * int(rng.lognormvariate(6, 1)), f"host{rng.randrange(20):02}",
                                 rng.choice(["ca", "de", "en", "en", "en", "es", "fr"])) for i in range(4000)],
                               "doc_id long, text string, source string, lang string")
    rows = df.join(sharding.curve_shards(df, 16), "doc_id").select("shard", "source", "lang", "size").collect()

    def opened(column, shard_of):
        """Mean number of shards whose range of ``column`` has a row's value."""
        ranges = {}
        for i, x in enumerate(rows):
            low, high = ranges.get(shard_of(i), (x[column], x[column]))
            ranges[shard_of(i)] = min(low, x[column]), max(high, x[column])
        return sum(low <= x[column] <= high for x in rows for low, high in ranges.values()) / len(rows)

    for column in ("source", "lang", "size"):
        assert opened(column, lambda i: rows[i].shard) < 0.6 * opened(column, lambda i: i % 16)


def test_hilbert_curve_steps_to_a_neighbour():
    import numpy as np
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = sharding.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1)
    assert (steps == 1).all()


def brute_phrases(text):
    w = re.findall(license_scan.WORD, lower(text or ""))
    places, labels = [], set()
    for phrase, label in license_scan.PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(w)) if w[i:i + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    return (len(w), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(labels)))


def test_license_phrases_match_plain_python(spark, documents):
    # Made-up notices, some with a word too many or too few.
    more = spark.createDataFrame([(6000, "All  Rights-Reserved, ALL rights. reserved all rights"),
                                  (6001, "Released under the original MIT License."),
                                  (6002, "This work is licensed under GNU General Public License, version 3"),
                                  (6003, "cc by general public license cc")], "doc_id long, text string")
    df = documents.unionByName(more, allowMissingColumns=True)
    found = license_scan.scan_licenses(df)
    assert rows(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == \
        Counter((x.doc_id, *brute_phrases(x.text)) for x in df.collect())
    labels = {x.doc_id: x.labels for x in found.collect()}
    assert labels[6001] == "mit"
    assert labels[6002] == "gpl,gpl-3.0"
    assert all(set(x.base_labels.split(",")) - {""} <= set(x.labels.split(",")) for x in found.collect())
    assert license_scan.scan_licenses(documents.limit(0)).count() == 0


def test_notices_of_other_licenses_are_told_apart(spark):
    # Made-up notices.
    gnu = "This work is licensed under the GNU {}General Public License, version {}"
    mozilla = "subject to the terms of the Mozilla Public License, version {}"
    want = {gnu.format("", 3): "gpl,gpl-3.0", gnu.format("", 2): "gpl", gnu.format("Lesser ", 3): "gpl",
            gnu.format("Affero ", 3): "gpl", "see CC BY, CC BY, CC BY, CC BY, CC BY": "cc-by",
            "licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0", "licensed under CC BY-NC-SA 4.0": "cc-by",
            mozilla.format("2.0"): "mpl-2.0", mozilla.format("1.1"): ""}
    df = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    found = {x.doc_id: x for x in license_scan.scan_licenses(df).collect()}
    assert [found[i].labels for i in range(len(want))] == list(want.values())
    assert found[4].score == 1 and found[4].n_base == 5


def test_standard_notices_get_the_label_of_their_license(spark):
    # Openings of the public standard notices.
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "{}General Public License as published by the Free Software Foundation, either version {} of the "
           "License, or (at your option) any later version.")
    want = {
        gnu.format("", 3): "gpl,gpl-3.0", gnu.format("", 2): "gpl,gpl-2.0",
        gnu.format("Lesser ", 2.1): "gpl,lgpl-2.1", gnu.format("Affero ", 3): "agpl-3.0,gpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies.": "isc",
        "// SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0",
        "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
        "licensed under a Creative Commons Attribution-NonCommercial License": "",
        "the terms of the license as published by the foundation": "", "spdx license identifier": ""}
    df = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    found = {x.doc_id: x.labels for x in license_scan.scan_licenses(df).collect()}
    assert {text: found[i] for i, text in enumerate(want)} == want
