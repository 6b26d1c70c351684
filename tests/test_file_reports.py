"""Reports over JSON and text files, and the quarantines of the reservation jobs, on small rows
with known answers. All posts, lines and reservations here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from pulse.operators import words as w
from pulse.plans import corpus, social
from tests.conftest import folder


def test_daily_post_report_reads_json_files_through_the_catalog(spark, tmp_path):
    def post(i, day, **more):
        return {"id": i, "created_at": f"2024-05-{day:02d}T23:30:00.000Z", "lang": "ca",
                "user": {"screen_name": "ana"}} | more
    rows = [post(1, 1), post(1, 1),  # captured twice
            post(2, 1, place={"name": "Reus"}, user={"screen_name": "pol"}),
            post(3, 1, place={"name": ""}, retweeted_status={"user": {"screen_name": "ana"}}),
            post(4, 2, lang=None)]
    (tmp_path / "posts.json").write_text("\n".join(map(json.dumps, rows)), encoding="utf-8")
    table = f"posts_{uuid.uuid4().hex}"
    got = social.daily_post_report(spark, str(tmp_path), table).collect()
    assert sorted(map(tuple, got)) == [(dt.date(2024, 5, 1), "ca", 3, 2, 1, 2),
                                       (dt.date(2024, 5, 2), None, 1, 1, 0, 1)]
    assert spark.table(table).count() == 5


def test_adjacent_pairs_of_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("The cat, the cat\rsat\n\nsat\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text("no no no\n", encoding="utf-8")
    got = {r[:2]: r[2:] for r in map(tuple, corpus.adjacent_word_pairs(spark, str(tmp_path)).collect())}
    assert got == {("the", "cat"): (2, 2 * 5 / (2 * 2)), ("cat", "the"): (1, 5.0),
                   ("no", "no"): (2, 2 * 5 / (2 * 2))}


def test_no_lines_give_no_pairs_or_positions(spark):
    lines = spark.createDataFrame([(1, ""), (2, None), (3, "one")], "line_id bigint, value string")
    assert w.adjacent_pairs(lines).collect() == []
    assert [tuple(r) for r in w.word_positions(lines).collect()] == [("one", 3, [1])]


def test_positions_agree_with_the_line_index(spark, data_root):
    root = folder(data_root, "sf0.001")
    found = {}
    for r in corpus.word_positions(spark, root).collect():
        lines, n = found.get(r.word, ([], 0))
        found[r.word] = (lines + [r.line_id], n + len(r.positions))
    index = {r.word: (r.lines, r.occurrences) for r in corpus.word_line_index(spark, root).collect()}
    assert {word: (sorted(lines), n) for word, (lines, n) in found.items()} == index
