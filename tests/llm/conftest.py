"""Rows made up for the tests of the text operators: ordinary prose beside odd cases."""

import random

import pytest

WORDS = ("the of and a to in is you that it he was for on are as with his they at be this have from "
         "or one had by word but not what all were we when your can said there").split()


def prose(seed: int, words: int) -> str:
    """Made-up text: random words, with a line break now and then."""
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + str(rng.randrange(90)) + rng.choice("   \n") for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with exact and near copies, nulls, repeated rows, an id used twice, a
    very long text, and columns whose names the operators use themselves."""
    texts = [prose(i, 60 + i * 7) for i in range(12)]
    near = [texts[3].replace(texts[3].split()[20 + i], "changed", 1) for i in range(6)]
    rows = [(i, x) for i, x in enumerate(
        [*texts, *near, *texts[:4], texts[0], texts[0], None, "", " \n\t", "word", "two words",
         "TWO Words", prose(99, 30_000), "한글 \U0001f600 ▁ x", "a\n\n\nb", "x" * 50_000,
         "Licensed under CC BY-NC 4.0.\n" + texts[5], "cc by cc by all rights reserved"])]
    rows += [rows[2], (2, "another text with the id 2"), (None, texts[1]), (None, None)]
    return spark.createDataFrame(
        [(i, x, None if i is None or i % 5 == 0 else f"s{i % 3}", "en" if i else None, -1, "x")
         for i, x in rows],
        "doc_id long, text string, source string, lang string, id int, row string").repartition(3)
