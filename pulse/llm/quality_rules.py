"""Quality rules with verdicts per host.

Each document is measured and tested against a few rules. A host's share of failures is then
shrunk towards what is usual, with a beta prior fitted to all hosts, so that a host with three
documents isn't condemned for two bad ones. Hosts whose shrunk share of any rule is above the
limit lose all their documents. At the others each document has to keep every rule itself, and the
more of a host's documents are full of symbols or repeated lines, the fewer of them are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.llm.columns import SPACE, held, kept_on_disk, words_of
from pulse.operators.joins import bounded_broadcast

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
# A host fails where more than this share of its documents breaks one rule.
MAX_HOST_RATE = 0.5


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measures(docs: DataFrame, text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """``docs`` as the struct ``row`` (all columns, or only ``columns``), with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` and ``n_repeat_words`` (words in three-word
    windows that occur twice or more in the text)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    counted = (docs.select(F.struct(*[docs[c] for c in columns or docs.columns]).alias("row"),
                           docs[text_col].alias("text"))
               .select("row", "text", F.length(_without(text, SPACE)).cast("long").alias("word_chars"),
                       (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long")
                       .alias("n_symbols"), held(words_of(text), "words"))
               .select("row", "word_chars", "n_symbols", "words", held(lines, "lines")))
    # Windows with their start, sorted by content: equal ones become neighbours.
    words, n = F.col("words"), F.size("words")
    later = lambda i: F.slice(words, i + 1, F.greatest(n - 2, F.lit(0)))
    window = F.transform(F.arrays_zip(later(0).alias("a"), later(1).alias("b"),
                                      later(2).alias("c")),
                         lambda x, i: F.struct(F.xxhash64(x["a"], x["b"], x["c"]).alias("h"),
                                               i.alias("i")))
    sorted_windows = counted.select(
        "row", "word_chars", "n_symbols", n.cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        held(F.sort_array(window), "w"))
    w, size = F.col("w"), F.size("w")
    nothing = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    near = F.arrays_zip(w.alias("w"), F.concat(nothing, w).alias("before"),
                        F.slice(w, 2, F.greatest(size, F.lit(1))).alias("after"))
    repeated = F.filter(near, lambda x: (x["w"]["h"] == x["before"]["h"])
                        | (x["w"]["h"] == x["after"]["h"]))
    starts = sorted_windows.select(
        *[c for c in sorted_windows.columns if c != "w"],
        held(F.sort_array(F.transform(repeated, lambda x: x["w"]["i"])), "starts"))
    # The windows' union: each adds three words, or fewer where the next begins earlier.
    s = F.col("starts")
    covered = F.aggregate(s, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("end")),
                          lambda acc, i: F.struct(
                              (acc["n"] + F.least(F.lit(3), i - acc["end"])).alias("n"),
                              i.alias("end")), lambda acc: acc["n"])
    return starts.select("row", "n_words", "word_chars", "n_symbols", "n_lines",
                         "n_dup_lines", covered.alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def own_failed() -> Column:
    """Too many symbols or repeated lines. The limits of the rules shrink by the host's failure
    rates, the columns ``symbols`` and ``repeated_lines``."""
    return ((10 * F.col("n_symbols") > (1 - F.col("symbols")) * F.col("word_chars"))
            | (10 * F.col("n_dup_lines") > 3 * (1 - F.col("repeated_lines")) * F.col("n_lines")))


#: The rules whose failures are counted per host.
RULES = {
    "short": lambda: F.col("n_words") < MIN_WORDS,
    "repetitive": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("word_chars"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
}


def host_verdicts(measured: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per ``host`` with its documents ``n``, the shrunk failure rate of each rule and
    ``host_failed``. ``measured`` has ``host`` and the columns of :func:`measures`."""
    hosts = kept_on_disk(measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(rule().cast("long")).alias(name) for name, rule in RULES.items()]))
    # A beta prior by moments: its mean is the hosts' mean rate, its strength follows from how
    # much the rates differ beyond the noise of their counts.
    moments = hosts.agg(*[x for name in RULES for x in (
        F.avg(F.col(name) / F.col("n")).alias(f"{name}_mean"),
        F.var_pop(F.col(name) / F.col("n")).alias(f"{name}_spread"))],
        F.avg(1 / F.col("n")).alias("noise")).first()
    rates = []
    for name in RULES:
        mean = min(max(moments[f"{name}_mean"] or 0.0, 1e-6), 1 - 1e-6)
        own = mean * (1 - mean)
        between = max((moments[f"{name}_spread"] or 0.0) - own * (moments["noise"] or 0.0),
                      own / 1000)
        strength = max(own / between - 1, 1.0)
        rates.append(((F.col(name) + mean * strength) / (F.col("n") + strength)).alias(name))
    return (hosts.select("host", "n", *rates)
            .withColumn("host_failed", F.greatest(*[F.col(name) for name in RULES]) > max_rate))


def judge(measured: DataFrame, host_col: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``measured`` (see :func:`measures`) with ``base_failed``, ``own_failed``, ``host_failed``
    and ``kept`` (none failed). It is read twice, for the hosts and for the verdicts: store it before where
    it is small, as it is without the texts."""
    measured = measured.withColumn("host", F.col("row").getField(host_col))
    verdicts = host_verdicts(measured, max_rate).select(
        F.col("host").alias("judged"), "host_failed", "symbols", "repeated_lines")
    return (measured.join(bounded_broadcast(verdicts), F.col("host").eqNullSafe(F.col("judged")))
            .withColumn("base_failed", base_failed()).withColumn("own_failed", own_failed())
            .drop("host", "judged", "symbols", "repeated_lines")
            .withColumn("kept", ~F.col("base_failed") & ~F.col("own_failed") & ~F.col("host_failed")))


def judge_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                    max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its measures and its verdict.

    A null text has no words and fails. Rows without host are judged as one host. Repeated rows
    are judged alike; an empty table gives an empty result.
    """
    return judge(measures(docs, text_col), host_col, max_rate)
