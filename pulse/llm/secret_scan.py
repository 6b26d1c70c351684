"""Secrets in texts: by patterns, and by character models that tell random strings from words.

Patterns find keys and passwords that stand where such things stand or look like them. What they
miss are random strings anywhere else. For these, two Markov models of characters are trained on
labelled strings, one on secrets and one on ordinary identifiers. A long string is a secret where
the first model makes it much likelier than the second. A model is a table of character pairs, so
everything runs in column expressions.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulse.llm.columns import held, kept_on_disk

# The kinds of spans by rank: pattern, the group that holds the secret, and its least length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "random": (r"[A-Za-z0-9+/_-]{16,}={0,2}", 0, 16),
}
KINDS = list(PATTERNS)
RANDOM = KINDS.index("random")
CHARACTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-=."
# Least log-likelihood ratio of a secret, in nats. Ordinary strings are far more frequent, so one
# must be some 20,000 times likelier as a secret.
MIN_RATIO = 10.0


def _found(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row for each match of each pattern with its place (``start`` and ``end``), its ``secret``
    and whether that is long enough (``good``), and one row of no kind for each document."""
    text = F.coalesce(docs[text_col], F.lit(""))
    every = F.array(*[F.regexp_extract_all(text, F.lit(p), F.lit(0)) for p, *_ in PATTERNS.values()])
    texts = docs.select(docs[id_col].alias("id"), F.monotonically_increasing_id().alias("row"),
                        text.alias("text"), held(every, "matches"))

    def placed(kind: int, pattern: str) -> Column:
        # Between its matches a pattern splits the text; the lengths of both give the places.
        pairs = F.zip_with(F.col("matches")[kind], F.split("text", pattern), lambda match, gap: F.struct(
            F.lit(kind).alias("kind"), F.length(gap).alias("gap"), match.alias("match")))
        return F.when(F.size(F.col("matches")[kind]) > 0, pairs)

    none = F.array(F.struct(F.lit(None).cast("int").alias("kind"), F.lit(0).alias("gap"),
                            F.lit("").alias("match")))
    lists = F.array(none, *[placed(i, p) for i, (p, *_) in enumerate(PATTERNS.values())])
    rows = texts.select("id", "row", F.posexplode(F.flatten(F.filter(lists, lambda x: x.isNotNull())))
                        .alias("at", "found")).select("id", "row", "at", "found.*")
    before = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("match")).over(before)
    secret, good = F.col("match"), F.lit(True)
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        secret = F.when(F.col("kind") == kind, F.regexp_extract("match", pattern, group)).otherwise(secret)
        good = F.when(F.col("kind") == kind, F.length("secret") >= least).otherwise(good)
    return (rows.where(F.col("match").isNotNull()).withColumn("end", end)
            .select("id", "row", "kind", (F.col("end") - F.length("match")).alias("start"), "end",
                    secret.alias("secret")).where(good))


def _apart(spans: DataFrame) -> DataFrame:
    """``spans`` without the random strings that overlap a span of another kind."""
    other = F.col("kind") != RANDOM
    left = Window.partitionBy("row").orderBy("start", "kind")
    right = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind"))
    ended = F.max(F.when(other, F.col("end"))).over(left)
    begins = F.min(F.when(other, F.col("start"))).over(right)
    return (spans.withColumn("ended", ended).withColumn("begins", begins)
            .where(F.col("kind").isNull() | other | (F.coalesce(F.col("ended") <= F.col("start"), F.lit(True))
                                                     & F.coalesce(F.col("begins") >= F.col("end"), F.lit(True))))
            .drop("ended", "begins"))


def fit_ratios(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each pair of CHARACTERS, first character by first, from strings
    ``text`` of which some are ``secret``."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda i: F.substr("text", i, F.lit(2)))
    counted = (samples.where(F.length("text") > 1).select("secret", F.explode(pairs).alias("pair"))
               .groupBy("pair", "secret").count())
    # At most two rows for each pair of the characters.
    known = counted.where(F.translate("pair", CHARACTERS, "") == "").collect()
    seen = Counter({(x.secret, x.pair): x["count"] for x in known})
    size, starts, ends, every = len(CHARACTERS), Counter(), Counter(), Counter()
    for (secret, pair), n in seen.items():
        starts[secret, pair[0]] += n
        ends[secret, pair[1]] += n
        every[secret] += n

    def share(secret: bool, a: str, b: str) -> float:
        # Rare pairs lean on how frequent their second character is in all.
        alone = (ends[secret, b] + 1) / (every[secret] + size)
        return math.log((seen[secret, a + b] + size * alone) / (starts[secret, a] + size))

    return [share(True, a, b) - share(False, a, b) for a in CHARACTERS for b in CHARACTERS]


def likelihood_ratio(text: Column, ratios: list[float]) -> Column:
    """How much likelier a string of CHARACTERS is as a secret than as an identifier, in nats."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    code = lambda i: F.instr(F.lit(CHARACTERS), F.substr(text, i, F.lit(1))) - 1
    steps = F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1)))
    return F.aggregate(steps, F.lit(0.0), lambda total, i: total + F.coalesce(
        F.get(table, code(i) * len(CHARACTERS) + code(i + 1)), F.lit(0.0)))


def scan_secrets(docs: DataFrame, samples: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """The secrets in every row of ``docs``.

    Returns the id under its own name, ``n_assign``, ``n_access`` and ``n_hex`` (secrets by
    pattern), ``base_sha256`` (a hash of these spans), ``spans`` (all spans, random strings too, as
    kind:start:end in code points, by start) and ``n_random``. ``samples`` are labelled strings
    (``text``, ``secret``) for the character models; without them, the patterns label the strings of
    ``docs``. A random string has 16 characters or more, not all of them digits, and overlaps no
    other span. A null text counts as empty, and an empty one has no spans. Repeated rows each give
    a row; an empty table gives an empty result.
    """
    spans = kept_on_disk(_apart(_found(docs, id_col, text_col)))
    if samples is None:
        samples = spans.where("kind is not null").select(
            F.col("secret").alias("text"), (F.col("kind") != RANDOM).alias("secret"))
    likely = likelihood_ratio(F.col("secret"), fit_ratios(samples)) >= min_ratio
    counted = spans.where(F.col("kind").isNull() | (F.col("kind") != RANDOM)
                          | (F.col("secret").rlike("[A-Za-z]") & likely))
    n = lambda kind: F.count_if(F.col("kind") == KINDS.index(kind)).alias(f"n_{kind}")
    listed = F.sort_array(F.collect_list(F.when(
        F.col("kind").isNotNull(), F.struct("start", "kind", "end"))))
    texts = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")
    base = F.filter("listed", lambda s: s["kind"] != RANDOM)
    return (counted.groupBy("row", "id").agg(*map(n, KINDS), listed.alias("listed"))
            .select(F.col("id").alias(id_col), "n_assign", "n_access", "n_hex",
                    F.sha2(texts(base), 256).alias("base_sha256"), texts(F.col("listed")).alias("spans"),
                    "n_random"))
