"""Word statistics over a corpus of text lines.

Lines are normalised and split with built-in expressions, exploded to one row per word
occurrence, and counted with a partial (map-side) aggregate, so a shuffle carries at most
one row per distinct word per task however large the corpus is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulse.functions.text import (add_suffix, char_count, consonant_count, normalize_text,
                                  tokens, vowel_count, word_count)
from pulse.operators.ranking import number_rows

# Line ids are grouped into blocks of this many ids when building per-word line lists, so
# a word found on most lines is sorted and de-duplicated by many tasks, not one.
LINE_BLOCK = 1 << 16


def normalized_lines(lines: DataFrame, value: str = "value", key: str = "line_id") -> DataFrame:
    """Every line in normalised form with its number of words; empty lines stay."""
    text = normalize_text(value)
    return lines.select(F.col(key), text.alias("text")).select(
        key, "text", word_count("text").alias("words"))


def words(lines: DataFrame, value: str = "value", *keep: str) -> DataFrame:
    """One row per word occurrence of the normalised lines (lines empty after normalising
    give none), with the ``keep`` columns carried along."""
    return lines.select(*keep, F.explode(tokens(normalize_text(value))).alias("word"))


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of each distinct word over all lines, repeated lines included."""
    return words(lines, value).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def vocabulary_stats(counts: DataFrame) -> DataFrame:
    """tokens, distinct_words and mean_frequency (tokens per distinct word) of a word-count
    table; exactly one row, with a null mean when there are no words."""
    return counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("tokens"),
                      F.count(F.lit(1)).alias("distinct_words")).select(
        "tokens", "distinct_words",
        F.try_divide(F.col("tokens").cast("double"), F.col("distinct_words").cast("double"))
        .alias("mean_frequency"))


def top_words(counts: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent words, ties by word, ranked 1..k."""
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.alias("rank"), "word", "count").orderBy("rank")


def words_with_char(counts: DataFrame, ch: str = "s", n: int = 2) -> DataFrame:
    """Distinct words holding character ``ch`` exactly ``n`` times, with their counts."""
    return counts.where(char_count("word", ch) == n).select("word", "count")


def words_of_length(counts: DataFrame, n: int = 7) -> DataFrame:
    """Frequency ranking of the words of exactly ``n`` characters: rank 1 is the most
    repeated; the number of rows is the number of such words. The ranks are assigned in
    parallel over range partitions of the ranking, not in one task."""
    order = [F.desc("count"), F.asc("word")]
    ranked = number_rows(counts.where(F.length("word") == n), order)
    return ranked.select("rank", "word", "count").orderBy("rank")


def consonant_heavy_words(counts: DataFrame) -> DataFrame:
    """Distinct words with strictly more consonants than vowels, with both numbers. The
    letters are counted once per distinct word: the test also reads the word's count, so
    the optimizer keeps it after the aggregation instead of running it on every
    occurrence of every word."""
    letters = counts.select("word", "count", consonant_count("word").alias("consonants"),
                            vowel_count("word").alias("vowels"))
    heavy = F.when(F.col("count") > 0, F.col("consonants") > F.col("vowels"))
    return letters.where(heavy).select("word", "consonants", "vowels")


def plural_lengths(counts: DataFrame, suffix: str = "s") -> DataFrame:
    """Each distinct word, its plural (the word plus ``suffix``) and the plural's length."""
    plural = add_suffix("word", suffix)
    return counts.select("word", plural.alias("plural"), F.length(plural).alias("length"))


def word_line_index(lines: DataFrame, value: str = "value", key: str = "line_id",
                    block: int = LINE_BLOCK) -> DataFrame:
    """Per distinct word: the ascending distinct line ids where it occurs and its total
    occurrences. The id sets are built per block of line ids in parallel, de-duplicated
    on the map side already, and only then concatenated, block by block."""
    occurrences = words(lines, value, key)
    per_block = (occurrences.groupBy("word", F.floor(F.col(key) / block).alias("block"))
                 .agg(F.sort_array(F.collect_set(key)).alias("ids"),
                      F.count(F.lit(1)).alias("n")))
    ordered = F.sort_array(F.collect_list(F.struct("block", "ids")))
    return (per_block.groupBy("word")
            .agg(F.flatten(F.transform(ordered, lambda b: b["ids"])).alias("lines"),
                 F.sum("n").cast("bigint").alias("occurrences")))


def greatest_tokens(lines: DataFrame, k: int = 5, value: str = "value") -> DataFrame:
    """The k greatest word occurrences by binary order, repeats kept, ranked from 1.
    A per-partition top-k feeds one small final merge; nothing else is shuffled."""
    top = words(lines, value).orderBy(F.desc("word")).limit(k)
    return (top.select(F.row_number().over(Window.orderBy(F.desc("word"))).alias("rank"), "word")
            .orderBy("rank"))


def word_positions(lines: DataFrame, value: str = "value", key: str = "line_id") -> DataFrame:
    """Per distinct word and line: the ascending places, from 1, where the word stands in the
    line. A positional index for phrase search whose rows are never longer than one line,
    however common the word."""
    placed = lines.select(key, F.posexplode(tokens(normalize_text(value))).alias("at", "word"))
    return (placed.groupBy("word", key)
            .agg(F.sort_array(F.collect_list(F.col("at") + 1)).alias("positions")))


def adjacent_pairs(lines: DataFrame, value: str = "value") -> DataFrame:
    """Neighbouring words of a line, in order, with their count and lift: how much more often
    they follow each other than if the words were drawn independently. Only distinct pairs are
    shuffled, and a common word's total comes from partial sums."""
    split = lines.select(F.explode(F.array(tokens(normalize_text(value)))).alias("w"))
    follow = F.size("w") - 1
    pairs = (split.where(follow > 0)
             .select(F.explode(F.arrays_zip(F.slice("w", F.lit(1), follow).alias("a"),
                                            F.slice("w", F.lit(2), follow).alias("b"))).alias("p"))
             .groupBy(F.col("p.a").alias("first_word"), F.col("p.b").alias("second_word"))
             .agg(F.count(F.lit(1)).alias("count")))
    firsts = pairs.groupBy("first_word").agg(F.sum("count").alias("f"))
    seconds = pairs.groupBy("second_word").agg(F.sum("count").alias("s"))
    total = pairs.agg(F.sum("count").cast("double")).scalar()
    lift = F.col("count") * total / (F.col("f").cast("double") * F.col("s"))
    return (pairs.join(firsts, "first_word").join(seconds, "second_word")
            .select("first_word", "second_word", "count", lift.alias("lift")))
