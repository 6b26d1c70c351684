"""License notices found by diagonal voting.

Every run of neighbouring words of every text is joined to the places of equal runs in the
templates: pairs for short phrases, runs of four words for passages of the standard notices, whose
word pairs are too common. A run at word i of the text and word j of a template votes for the
diagonal i - j; a verbatim notice puts all its votes on one diagonal, and an inserted or lost word
moves the rest to a diagonal nearby. Neighbouring diagonals are merged into spans. A span counts where
it has enough different runs of the template, and all of those that tell one license from another.
"""

from __future__ import annotations

import re
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulse.llm.columns import held

# Phrases that count only word for word, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices that count when most of their word pairs are there, with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license version 2 0": "mpl-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under a creative commons attribution license": "cc-by",
}
# Names of the GNU licenses as their file headers give them, with version and label.
GNU = [("general", "2", "gpl-2.0"), ("general", "3", "gpl-3.0"), ("library general", "2", "lgpl-2.0"),
       ("lesser general", "2 1", "lgpl-2.1"), ("lesser general", "3", "lgpl-3.0"),
       ("affero general", "3", "agpl-3.0")]
# Creative Commons licenses by their conditions, and their versions.
COMMONS = {"": "cc-by", " sharealike": "cc-by-sa", " noncommercial": "cc-by-nc", " noderivatives": "cc-by-nd",
           " noncommercial sharealike": "cc-by-nc-sa", " noncommercial noderivatives": "cc-by-nc-nd"}
COMMONS_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]
# Identifiers that source files name after "SPDX-License-Identifier:".
SPDX = ["MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0",
        "AGPL-3.0", "MPL-2.0", "EPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "Unlicense"]
# Passages of standard notices, compared by runs of LONG words.
PASSAGES = {
    "permission to use copy modify and or distribute this software for any purpose with or without fee "
    "is hereby granted provided that the above copyright notice and this permission notice appear in "
    "all copies": "isc",
    "you may not use this file except in compliance with the license you may obtain a copy of the license "
    "at http www apache org licenses license 2 0": "apache-2.0",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    **{f"under the terms of the gnu {name} public license as published by the free software foundation "
       f"either version {version} of the license": label for name, version, label in GNU},
    **{f"creative commons attribution{terms} {version.replace('.', ' ')}": f"{label}-{version}"
       for terms, label in COMMONS.items() for version in COMMONS_VERSIONS},
    **{f"spdx license identifier {re.sub('[.-]', ' ', x.lower())}": x.lower() for x in SPDX},
}
LONG = 4
# Share of a notice's runs that must be found, and how far apart merged diagonals may be.
MIN_SHARE, DRIFT = 0.75, 2
# Word pairs that tell licenses apart: those with a version number or a qualifier, and those after whose
# first word another license has a qualifier.
_QUALIFIER = (r"(?:[0-9]+|nc|nd|sa|lesser|library|affero|sharealike|noncommercial|noderivatives)")
TELLING = re.compile(rf"(?:gnu|attribution|identifier) .*|{_QUALIFIER} .*|.* {_QUALIFIER}")

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _pairs(words: Column) -> Column:
    """Hashes of the pairs of neighbouring words."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    both = F.arrays_zip(F.slice(words, 1, n).alias("a"), F.slice(words, 2, n).alias("b"))
    return F.transform(both, lambda x: F.xxhash64(x["a"], x["b"]))


def _with_next(pairs: Column) -> Column:
    """Each pair beside the one two words on; both together are a run of LONG words."""
    return F.arrays_zip(pairs.alias("pair"), F.slice(pairs, 3, F.greatest(F.size(pairs), F.lit(0))).alias("next"))


def _long(runs: str) -> Column:
    """Hash of a run of LONG words, null where the text ends before."""
    return F.when(F.col(f"{runs}.next").isNotNull(), F.xxhash64(f"{runs}.pair", f"{runs}.next"))


def _telling(words: list[str], length: int) -> list[int]:
    """Places of the runs of ``length`` words that hold a telling pair."""
    pairs = [bool(TELLING.fullmatch(" ".join(x))) for x in pairwise(words)]
    return [i for i in range(len(words) - length + 1) if any(pairs[i:i + length - 1])]


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str],
                  passages: dict[str, str]) -> DataFrame:
    """A row for each run of each template: ``run`` (its hash), ``place``, ``template`` (a number),
    ``label``, ``size`` (runs of the template), ``exact``, ``telling`` (whether the run tells
    licenses apart) and ``n_telling`` (such runs of the template)."""
    given = [(text.split(), label, length, exact) for texts, length, exact in
             [(phrases, 2, True), (notices, 2, False), (passages, LONG, False)]
             for text, label in texts.items()]
    rows = [(i, words, _telling(words, length), label, exact, length)
            for i, (words, label, length, exact) in enumerate(given)]
    table = spark.createDataFrame(rows, "template int, words array<string>, places array<int>, "
                                        "label string, exact boolean, length int")
    size = F.size("words") - F.col("length") + 1
    return (table.select("template", "label", "exact", "length", size.alias("size"), "places",
                         F.size("places").alias("n_telling"),
                         held(_pairs(F.col("words")), "pairs"))
            .select("*", F.posexplode(_with_next(F.col("pairs"))).alias("place", "runs"))
            .where(F.col("place") < F.col("size"))
            .withColumn("run", F.when(F.col("length") == 2, F.col("runs.pair")).otherwise(_long("runs")))
            .withColumn("telling", F.array_contains("places", F.col("place")))
            .drop("places", "pairs", "runs", "length"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", min_share: float = MIN_SHARE,
                  passages: dict[str, str] | None = None) -> DataFrame:
    """The license phrases and notices of every row of ``docs``.

    Returns the id under its own name, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (smallest and largest of these places, null without any),
    ``base_labels``, ``labels`` (those of notices too; distinct, sorted, comma-joined) and
    ``score`` (largest share of a template found, 0 to 1; shares under ``min_share``, and notices
    with another version number or qualifier, give a score but no label). Words are runs of ASCII
    letters and digits and of non-ASCII characters, without regard to the case of A-Z. A null text
    counts as empty. Repeated rows each give a row. Phrases and notices have two words at least,
    passages LONG.
    """
    spark = docs.sparkSession
    templates = template_runs(spark, PHRASES if phrases is None else phrases,
                              NOTICES if notices is None else notices,
                              PASSAGES if passages is None else passages)
    text = F.translate(F.coalesce(docs[text_col], F.lit("")), _UPPER, _LOWER)
    words = docs.select(docs[id_col].alias("id"), F.monotonically_increasing_id().alias("row"),
                        held(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), "words"))
    # Each row also carries an entry without runs, at place -1, so that texts without any vote
    # stay in the result.
    paired = words.select("row", "id", F.size("words").cast("long").alias("n_words"),
                          held(_pairs(F.col("words")), "pairs"))
    entries = paired.select("row", "id", "n_words", F.posexplode(
        F.concat(F.array(F.lit(None)), _with_next(F.col("pairs")))).alias("at", "runs"))
    each = entries.select("row", "id", "n_words", "at",
                          F.explode(F.array(F.col("runs.pair"), _long("runs"))).alias("run"))
    # The templates are constants of this module or arguments: a few hundred rows.
    voted = (each.join(F.broadcast(templates), "run", "left")
             .where(F.col("template").isNotNull() | (F.col("at") == 0))
             .withColumn("diagonal", F.col("at") - 1 - F.col("place")))
    key = ["row", "id", "n_words"]
    template = ["template", "label", "exact", "size", "n_telling"]
    # Neighbouring diagonals of one text and notice within the drift are one span.
    one = Window.partitionBy(*key, *template).orderBy("diagonal")
    drift = F.when(F.col("exact"), 0).otherwise(DRIFT)
    fresh = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(one) > drift, F.lit(True))
    # A run that the text repeats counts once.
    places = (voted.withColumn("fresh", fresh.cast("int"))
              .withColumn("span", F.sum("fresh").over(one))
              .groupBy(*key, *template, "span", "place", "telling")
              .agg(F.min("diagonal").alias("diagonal")))
    spans = places.groupBy(*key, *template, "span").agg(
        F.count("place").alias("votes"), F.count_if("telling").alias("told"),
        F.min("diagonal").alias("start"))
    share = F.col("votes") / F.col("size")
    base = F.col("exact") & (F.col("votes") == F.col("size"))
    found = base | (~F.col("exact") & (share >= min_share) & (F.col("told") == F.col("n_telling")))
    joined = lambda test: F.array_join(F.sort_array(F.collect_set(F.when(test, F.col("label")))), ",")
    return (spans.groupBy(*key)
            .agg(F.count_if(base).alias("n_base"),
                 F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
                 joined(base).alias("base_labels"), joined(found).alias("labels"),
                 F.coalesce(F.max(share), F.lit(0.0)).alias("score"))
            .withColumnRenamed("id", id_col).drop("row"))
