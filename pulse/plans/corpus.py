"""Jobs over the text corpus (``corpus_lines``): normalised lines and word statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulse.operators import words as w
from pulse.sources.files import read_lines
from pulse.sources.tables import read_table


def lines(spark: SparkSession, root: str) -> DataFrame:
    """The corpus lines table."""
    return read_table(spark, root, "corpus_lines")


def counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of the whole corpus (the input of most word jobs)."""
    return w.word_counts(lines(spark, root))


# Unicode white space, spelled out the same way as in the Spark expressions.
_WS = r"\t\n\x0B\f\r\x{85}\p{Z}"
NORMALIZED_LINES_SQL_CTE = rf"""
norm AS (
  SELECT line_id, regexp_replace(
           lower(regexp_replace(value, '[^A-Za-z0-9{_WS}]', '', 'g')),
           '\A[{_WS}]+|[{_WS}]+\z', '', 'g') AS text
  FROM corpus_lines),
tok AS (SELECT line_id, unnest(regexp_extract_all(text, '[^{_WS}]+')) AS word FROM norm),
wc AS (SELECT word, count(*) AS count FROM tok GROUP BY word)"""


def normalized_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every corpus line normalised, with its word count."""
    return w.normalized_lines(lines(spark, root))


NORMALIZED_LINES_SQL = f"""WITH {NORMALIZED_LINES_SQL_CTE}
SELECT line_id, text, len(regexp_extract_all(text, '[^{_WS}]+'))::INTEGER AS words FROM norm
"""


def corpus_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every distinct normalised word over the whole corpus."""
    return counts(spark, root)


CORPUS_WORD_COUNTS_SQL = f"WITH {NORMALIZED_LINES_SQL_CTE} SELECT word, count FROM wc"


def corpus_vocabulary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Total words, distinct words and mean occurrences per distinct word."""
    return w.vocabulary_stats(counts(spark, root))


CORPUS_VOCABULARY_STATS_SQL = f"""WITH {NORMALIZED_LINES_SQL_CTE}
SELECT coalesce(sum(count), 0)::BIGINT AS tokens, count(*) AS distinct_words,
       CASE WHEN count(*) > 0 THEN sum(count)::DOUBLE / count(*) END AS mean_frequency
FROM wc
"""


def corpus_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The 15 most frequent words."""
    return w.top_words(counts(spark, root), k=15)


CORPUS_TOP_WORDS_SQL = f"""WITH {NORMALIZED_LINES_SQL_CTE}
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM wc ORDER BY rank LIMIT 15
"""


def words_with_two_s(spark: SparkSession, root: str) -> DataFrame:
    """Distinct words with exactly two letters 's', with their counts."""
    return w.words_with_char(counts(spark, root), "s", 2)


WORDS_WITH_TWO_S_SQL = f"""WITH {NORMALIZED_LINES_SQL_CTE}
SELECT word, count FROM wc WHERE length(word) - length(replace(word, 's', '')) = 2
"""


def seven_letter_word_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Frequency ranking of the seven-character words."""
    return w.words_of_length(counts(spark, root), 7)


SEVEN_LETTER_WORD_RANKING_SQL = f"""WITH {NORMALIZED_LINES_SQL_CTE}
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
FROM wc WHERE length(word) = 7 ORDER BY rank
"""


def consonant_heavy_words(spark: SparkSession, root: str) -> DataFrame:
    """Distinct words with more consonants than vowels."""
    return w.consonant_heavy_words(counts(spark, root))


CONSONANT_HEAVY_WORDS_SQL = f"""WITH {NORMALIZED_LINES_SQL_CTE}
SELECT word, consonants, vowels FROM (
  SELECT word,
         len(regexp_extract_all(word, '[bcdfghjklmnpqrstvwxyz]'))::INTEGER AS consonants,
         len(regexp_extract_all(word, '[aeiou]'))::INTEGER AS vowels FROM wc)
WHERE consonants > vowels
"""


def plural_word_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct word with its plural ('s' appended) and the plural's length."""
    return w.plural_lengths(counts(spark, root), "s")


PLURAL_WORD_LENGTHS_SQL = f"""WITH {NORMALIZED_LINES_SQL_CTE}
SELECT word, word || 's' AS plural, length(word || 's')::INTEGER AS length FROM wc
"""


def word_line_index(spark: SparkSession, root: str) -> DataFrame:
    """Per word: the sorted distinct lines it occurs on and its total occurrences."""
    return w.word_line_index(lines(spark, root))


WORD_LINE_INDEX_SQL = f"""WITH {NORMALIZED_LINES_SQL_CTE}
SELECT word, list_sort(list(DISTINCT line_id)) AS lines, count(*) AS occurrences
FROM tok GROUP BY word
"""


def greatest_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The five greatest word occurrences, repeats kept."""
    return w.greatest_tokens(lines(spark, root), k=5)


GREATEST_TOKENS_SQL = f"""WITH {NORMALIZED_LINES_SQL_CTE}
SELECT row_number() OVER (ORDER BY word DESC)::INTEGER AS rank, word
FROM (SELECT word FROM tok ORDER BY word DESC LIMIT 5) ORDER BY rank
"""


def word_positions(spark: SparkSession, root: str) -> DataFrame:
    """Per word and line: the places where the word stands in the line."""
    return w.word_positions(lines(spark, root))


WORD_POSITIONS_SQL = f"""WITH {NORMALIZED_LINES_SQL_CTE},
t AS (SELECT line_id, regexp_extract_all(text, '[^{_WS}]+') AS w FROM norm),
p AS (SELECT line_id, unnest(w) AS word, generate_subscripts(w, 1)::INTEGER AS place FROM t)
SELECT word, line_id, list(place ORDER BY place) AS positions FROM p GROUP BY word, line_id
"""


def adjacent_word_pairs(spark: SparkSession, *paths: str) -> DataFrame:
    """Words that follow each other in the text files under ``paths``, with count and lift."""
    return w.adjacent_pairs(read_lines(spark, *paths))
