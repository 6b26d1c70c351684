"""Corpus word jobs against DuckDB, plus the literal cases of the word statistics."""

from __future__ import annotations

import pytest

from pulse.functions.text import normalize_text
from pulse.operators import words as w
from pulse.plans import corpus
from tests.conftest import assert_same_rows, duck_query, folder

CASES = [
    (corpus.normalized_lines, corpus.NORMALIZED_LINES_SQL),
    (corpus.corpus_word_counts, corpus.CORPUS_WORD_COUNTS_SQL),
    (corpus.corpus_vocabulary_stats, corpus.CORPUS_VOCABULARY_STATS_SQL),
    (corpus.corpus_top_words, corpus.CORPUS_TOP_WORDS_SQL),
    (corpus.words_with_two_s, corpus.WORDS_WITH_TWO_S_SQL),
    (corpus.seven_letter_word_ranking, corpus.SEVEN_LETTER_WORD_RANKING_SQL),
    (corpus.consonant_heavy_words, corpus.CONSONANT_HEAVY_WORDS_SQL),
    (corpus.plural_word_lengths, corpus.PLURAL_WORD_LENGTHS_SQL),
    (corpus.word_line_index, corpus.WORD_LINE_INDEX_SQL),
    (corpus.greatest_tokens, corpus.GREATEST_TOKENS_SQL),
    (corpus.word_positions, corpus.WORD_POSITIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    root = folder(data_root, scale)
    assert_same_rows(job(spark, root), duck_query(root, sql))


def word_list(spark):
    rows = [(i, x) for i, x in enumerate(
        ["lion", "cat", "tiger", "elephant", "rat", "tiger", "rat", "cat"])]
    return spark.createDataFrame(rows, "line_id bigint, value string")


def test_word_list_counts(spark):
    got = sorted(map(tuple, w.word_counts(word_list(spark)).collect()))
    assert got == [("cat", 2), ("elephant", 1), ("lion", 1), ("rat", 2), ("tiger", 2)]
    stats = w.vocabulary_stats(w.word_counts(word_list(spark))).first()
    assert (stats.tokens, stats.distinct_words, stats.mean_frequency) == (8, 5, 1.6)


def test_plural_lengths(spark):
    got = {r.word: r.length for r in w.plural_lengths(w.word_counts(word_list(spark))).collect()}
    assert [got[x] for x in ["lion", "cat", "tiger", "elephant"]] == [5, 4, 6, 9]


def test_normalize_literals(spark):
    df = spark.createDataFrame([(" The Elephant's 4 cats. ",), ("\tAño_2!  ok ",),
                                (" x ",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(normalize_text("v")).collect()]
    assert got == ["the elephants 4 cats", "ao2  ok", "x", "", None]


def test_empty_corpus_stats(spark):
    empty = spark.createDataFrame([(1, "  !! ")], "line_id bigint, value string")
    row = w.vocabulary_stats(w.word_counts(empty)).first()
    assert (row.tokens, row.distinct_words, row.mean_frequency) == (0, 0, None)


def test_line_index_small_blocks(spark):
    lines = spark.createDataFrame([(1, "a b a"), (5, "b"), (9, "a"), (2, "c a")],
                                  "line_id bigint, value string")
    got = {r.word: (r.lines, r.occurrences)
           for r in w.word_line_index(lines, block=2).collect()}
    assert got == {"a": ([1, 2, 9], 4), "b": ([1, 5], 2), "c": ([2], 1)}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_number_rows_matches_a_single_window(spark, parts):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from pulse.operators.ranking import number_rows
    rows = [(f"w{i % 37}", (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "word string, count bigint").distinct()
    order = [F.desc("count"), F.asc("word")]
    got = {(r.word, r["count"]): r["rank"] for r in number_rows(df, order, partitions=parts).collect()}
    want = {(r.word, r["count"]): r["rank"] for r in
            df.select("*", F.row_number().over(Window.orderBy(*order)).alias("rank")).collect()}
    assert got == want


def test_counts_sum_to_tokens(spark, data_root):
    from pyspark.sql import functions as F
    lines = corpus.lines(spark, folder(data_root, "odd"))
    counts = w.word_counts(lines)
    stats = w.vocabulary_stats(counts).first()
    assert counts.agg(F.sum("count")).first()[0] == stats.tokens
    index = w.word_line_index(lines)
    joined = index.join(counts, "word")
    assert joined.where("occurrences <> count or size(lines) > occurrences").count() == 0
    assert joined.count() == counts.count()
