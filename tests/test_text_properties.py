"""Column expressions checked against plain-Python versions on many random strings built
from letters, digits, accents, marks, white space of several kinds, '#', '&' and markup."""

from __future__ import annotations

import random

import pytest
import regex
from pulse.functions.text import hashtags, normalize_text, tokens

ALPHABET = (list("abcXYZ019_#&;<>/!'-.,") + ["é", "Ñ", "ß", "中", "٣", "²", "́",
            " ", "\t", "\n", " ", " ", "　", "​", "#", "##", "&amp;"])
WS = "\t\n\x0b\x0c\r\x85" + "".join(chr(c) for c in [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                                      0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def random_texts(n=400, seed=7):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 40))) for _ in range(n)]


def py_normalize(s: str) -> str:
    kept = "".join(ch for ch in s if (ch.isascii() and ch.isalnum()) or ch in WS)
    return kept.lower().strip(WS)


@pytest.fixture(scope="module")
def texts(spark):
    values = random_texts()
    return values, spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")


def test_normalize_matches_python(texts):
    values, df = texts
    got = {r.i: r.n for r in df.select("i", normalize_text("t").alias("n")).collect()}
    assert all(got[i] == py_normalize(v) for i, v in enumerate(values))


def test_normalize_is_idempotent_and_tokens_split_on_white_space(texts):
    values, df = texts
    once = df.select("i", normalize_text("t").alias("n"))
    rows = once.select("i", "n", normalize_text("n").alias("nn"), tokens("n").alias("w")).collect()
    for r in rows:
        assert r.n == r.nn
        assert r.w == [w for w in regex.split(f"[{regex.escape(WS)}]+", r.n) if w]


def test_hashtags_match_python(texts):
    values, df = texts
    got = {r.i: r.h for r in df.select("i", hashtags("t").alias("h")).collect()}
    for i, v in enumerate(values):
        assert got[i] == regex.findall(r"#[\p{L}\p{Nd}_]+", v), v


def _random_html(rnd: random.Random) -> str:
    words = ["a", "Bé", "中文", "x_y", "5", "&amp;", "&lt;", "&gt;", "&quot;", "&#39;",
             "&#233;", "&#x4E2D;", "&amp;lt;", "&bogus;", "#tag", "’", " ", " ", "\t"]
    tags = ["<p>", "</p>", "<br />", '<span class="h">', "</span>", '<a href="#">', "</a>",
            "<b>", "</b>"]
    extras = ["<script>var s = '</p>';</script>", "<!-- <p>hidden</p> -->",
              "<style>p { x: 1 }</style>"]
    parts = []
    for _ in range(rnd.randint(0, 25)):
        roll = rnd.random()
        parts.append(rnd.choice(tags) if roll < 0.3 else rnd.choice(extras) if roll < 0.36
                     else rnd.choice(words) + rnd.choice(["", " ", "  "]))
    return "".join(parts)


def _python_html_text(doc: str) -> str:
    from html.parser import HTMLParser

    class Texts(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.nodes, self.skip, self.buf = [], 0, []

        def flush(self):
            text = "".join(self.buf).strip(WS)
            if text:
                self.nodes.append(text)
            self.buf = []

        def handle_starttag(self, tag, attrs):
            self.flush()
            self.skip += tag in ("script", "style")

        def handle_startendtag(self, tag, attrs):
            self.flush()

        def handle_endtag(self, tag):
            self.flush()
            self.skip -= tag in ("script", "style")

        def handle_comment(self, data):
            self.flush()

        def handle_data(self, data):
            if not self.skip:
                self.buf.append(data)

    parser = Texts()
    parser.feed(doc)
    parser.close()
    parser.flush()
    return " ".join(parser.nodes)


def test_html_text_matches_python_parser(spark):
    from pulse.functions.html import html_text
    rnd = random.Random(11)
    docs = [_random_html(rnd) for _ in range(400)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, h string")
    got = {r.i: r.t for r in df.select("i", html_text("h").alias("t")).collect()}
    for i, d in enumerate(docs):
        assert got[i] == _python_html_text(d), d
