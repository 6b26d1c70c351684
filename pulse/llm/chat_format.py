"""Chat transcripts: recover who speaks in each turn and render it in one canonical form.

A turn's speaker stands in a role column, which may be missing or misspelt, or before a colon where a
text holds several turns. A hidden Markov model has the roles as its states. Its transitions and its
emissions for the features of a turn (length, question, list or code) are counted on the turns whose
marker is known; the marker itself is one more emission. Viterbi's algorithm then finds the likeliest
roles of a whole conversation.

Long conversations are decoded in stretches, in parallel and exactly: the best scores from each role
before a stretch to each role at its end are a small matrix, and these matrices tell in which roles
the best path of the whole conversation enters and leaves every stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulse.llm.columns import kept_on_disk

ROLES = ("system", "user", "assistant")
# What speakers are called in transcripts, in lower case.
NAMES = {
    "system": ("system", "instruction", "instructions", "developer"),
    "user": ("user", "human", "customer", "question", "q", "prompter"),
    "assistant": ("assistant", "ai", "bot", "agent", "gpt", "model", "answer", "a"),
}
_ROLE_OF = {name: i for i, role in enumerate(ROLES) for name in NAMES[role]}
_MARKER = re.compile(r"^[ \t]*(" + "|".join(_ROLE_OF) + r")[ \t]*:[ \t]?", re.IGNORECASE | re.MULTILINE | re.ASCII)
_LIST_OR_CODE = re.compile(r"^(```|[-*] |\d+\. )", re.MULTILINE)
# The chance that a marker, where there is one, names the right role.
TRUST = 0.98
# Turn numbers of a stretch.
STRETCH = 1000
FEATURES = 4 * 2 * 2
PLACE = ["chat", "stretch", "turn", "order", "row", "part"]


def spoken_parts(role: str | None, text: str) -> list[tuple[int | None, str]]:
    """The turns in one text, each with the number of the role that its marker names, or None.

    Where the role is known, the whole text is one turn. Otherwise a text that starts with a
    speaker's name is a transcript. It calls each speaker by one name and gives instructions only at
    its start, so other lines that begin with such a word and a colon are ordinary text."""
    known = _ROLE_OF.get((role or "").strip(" \t\n\x0b\x0c\r:").lower())
    found = [] if known is not None else list(_MARKER.finditer(text))
    if not found or text[:found[0].start()].strip():
        return [(known, text)]
    names: dict[int, str] = {}
    starts = [m for m in found if (name := m[1].lower()) == names.setdefault(_ROLE_OF[name], name)
              and (_ROLE_OF[name] or m is found[0])]
    ends = [*(m.start() - 1 for m in starts[1:]), len(text)]
    return [(_ROLE_OF[m[1].lower()], text[m.end():end]) for m, end in zip(starts, ends)]


def feature_of(text: str) -> int:
    """Length by powers of ten, whether it asks and whether it has a list or code, as one number."""
    return (min(len(str(len(text))) - 1, 3) * 4 + ("?" in text) * 2
            + (_LIST_OR_CODE.search(text) is not None))


def split_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn: ``conv`` and ``turn``, ``part`` (from 0 within a row of ``turns``),
    ``marker`` (role number or null), ``feature`` and ``text``, with the columns of PLACE."""
    kind = turns.schema[conv_col].dataType.simpleString()
    text, conv = F.coalesce(turns[text_col], F.lit("")), turns[conv_col]
    row = F.monotonically_increasing_id()
    rows = turns.select(
        conv.alias("conv"), turns[turn_col].cast("long").alias("turn"), row.alias("row"),
        F.when(conv.isNull(), F.concat(F.lit("row "), row)).otherwise(
            F.concat(F.lit("chat "), conv.cast("string"))).alias("chat"),
        F.coalesce(F.floor(turns[turn_col].cast("long") / STRETCH), F.lit(0)).cast("long").alias("stretch"),
        F.xxhash64(text).alias("order"), turns[role_col].cast("string").alias("role"), text.alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [spoken_parts(x, y) for x, y in zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
            sizes = [len(x) for x in parts]
            flat = [x for y in parts for x in y]
            same = batch.select(["conv", "turn", "row", "chat", "stretch", "order"]).take(
                pa.array(np.repeat(np.arange(len(parts)), sizes)))
            yield pa.record_batch(
                [*same.columns, pa.array([i for n in sizes for i in range(n)], pa.int32()),
                 pa.array([x for x, _ in flat], pa.int32()), pa.array([feature_of(x) for _, x in flat], pa.int32()),
                 pa.array([x for _, x in flat], pa.string())],
                names=[*same.schema.names, "part", "marker", "feature", "text"])
    return rows.mapInArrow(split, f"conv {kind}, turn long, row long, chat string, stretch long, order long, "
                                  "part int, marker int, feature int, text string")


def fit_roles(parts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probabilities of the first role, of each role after another and of each feature given
    the role, counted with one added to every count."""
    known = parts.where(F.col("marker").isNotNull())
    emission = np.ones((len(ROLES), FEATURES))
    for row in known.groupBy("marker", "feature").count().collect():  # roles times features
        emission[row["marker"], row["feature"]] += row["count"]
    first, following = np.ones(len(ROLES)), np.ones((len(ROLES), len(ROLES)))
    starts = known.where((F.col("turn") == 0) & (F.col("part") == 0))
    for row in starts.groupBy("marker").count().collect():
        first[row["marker"]] += row["count"]
    # The role one turn earlier, joined by turn number, so that no conversation is gathered.
    ends = known.groupBy("conv", "turn").agg(F.min_by("marker", "part").alias("opens"),
                                             F.max_by("marker", "part").alias("closes"))
    before = ends.select("conv", (F.col("turn") + 1).alias("turn"), F.col("closes").alias("before"))
    for row in ends.join(before, ["conv", "turn"]).groupBy("before", "opens").count().collect():
        following[row["before"], row["opens"]] += row["count"]
    log = lambda x: np.log(x / x.sum(-1, keepdims=True))
    return log(first), log(following), log(emission)


def viterbi(first: list[float], following: list[list[float]], emitted: list[list[float]],
            last: int | None = None) -> list[int]:
    """The likeliest sequence of states, given the log probability that each state emits what
    was seen at each step; it ends in the state ``last`` where that is known."""
    states = range(len(first))
    score, back = [x + y for x, y in zip(first, emitted[0])], []
    for seen in emitted[1:]:
        best = [max(states, key=lambda i: score[i] + following[i][j]) for j in states]
        score = [score[i] + following[i][j] + seen[j] for j, i in enumerate(best)]
        back.append(best)
    path = [max(states, key=score.__getitem__) if last is None else last]
    for best in reversed(back):
        path.append(best[path[-1]])
    return path[::-1]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole stretches of rows that are sorted by stretch, several at once where they are short."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = list(zip(batch["chat"].to_pylist(), batch["stretch"].to_pylist()))
        start = len(keys)
        while start and keys[start - 1] == keys[-1]:
            start -= 1
        if start:
            cut = len(held) - len(keys) + start
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held is not None and len(held):
        yield held


def _stretches(table: pa.Table) -> Iterator[tuple[int, int]]:
    keys = list(zip(table["chat"].to_pylist(), table["stretch"].to_pylist()))
    starts = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
    yield from zip(starts, [*starts[1:], len(keys)])


def stretch_scores(start: np.ndarray, following: np.ndarray, emitted: list[list[float]]) -> np.ndarray:
    """The best score of a stretch for each row of ``start`` (the log probabilities of its first
    state, given the state before it) and each state at its end."""
    score = start + emitted[0]
    for seen in emitted[1:]:
        score = (score[:, :, None] + following[None]).max(1) + seen
    return score


def border_states(scores: list[np.ndarray]) -> list[int]:
    """The state of the best path at the end of each stretch of a conversation. The first stretch
    has a single row of scores, the others one for each state before them."""
    reached = [scores[0][0]]
    for score in scores[1:]:
        reached.append((reached[-1][:, None] + score).max(0))
    states = [int(reached[-1].argmax())]
    for before, score in zip(reached[-2::-1], scores[:0:-1]):
        states.append(int((before + score[:, states[-1]]).argmax()))
    return states[::-1]


def _borders(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("stretch")
    last = border_states([np.reshape(x, (-1, len(ROLES))) for x in rows["scores"]])
    return pd.DataFrame({"chat": rows["chat"], "stretch": rows["stretch"],
                         "before": pd.array([None, *last[:-1]], "Int32"), "last": last})


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn with the recovered role and its canonical rendering.

    Returns the conversation and turn under their own names, ``part`` (from 0, where one text
    holds several turns), ``role``, ``marked`` (whether a marker named a role) and ``rendered``. The
    rendering keeps the text as it is, but writes ``<|`` in it as ``<\\|`` (and ``<\\|`` as
    ``<\\\\|``), so that no text can start or end a turn. Roles follow the order of turns; the order of
    those that share a number depends on their texts alone, and the parts of a text stay together. Each
    row without conversation is a conversation of its own. Empty texts are turns too. Repeated rows
    each give a row. An empty table gives an empty result.
    """
    parts = kept_on_disk(split_turns(turns, conv_col, turn_col, role_col, text_col))
    first, following, emission = fit_roles(parts)
    wrong = (1 - TRUST) / (len(ROLES) - 1)
    trusted = np.log(np.full((len(ROLES), len(ROLES)), wrong) + np.eye(len(ROLES)) * (TRUST - wrong))
    # By marker (the last for none) and feature: how well each role fits.
    fits = [[(emission[:, f] + (trusted[:, m] if m < len(ROLES) else 0)).tolist() for f in range(FEATURES)]
            for m in range(len(ROLES) + 1)]
    emitted = lambda table: [fits[len(ROLES) if m is None else m][f] for m, f in
                             zip(table["marker"].to_pylist(), table["feature"].to_pylist())]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            seen, at = emitted(table), list(_stretches(table))
            opens = table["opens"].to_pylist()
            scores = [stretch_scores(first[None] if opens[i] else following, following, seen[i:j]).ravel().tolist()
                      for i, j in at]
            rows = table.take([i for i, _ in at]).combine_chunks()
            yield from rows.select(["chat", "stretch"]).append_column(
                "scores", pa.array(scores, pa.list_(pa.float64()))).to_batches()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, start = following.tolist(), first.tolist()
        for table in _groups(batches):
            seen, states = emitted(table), []
            before, last = table["before"].to_pylist(), table["last"].to_pylist()
            for i, j in _stretches(table):
                states += viterbi(start if before[i] is None else chain[before[i]], chain, seen[i:j], last[i])
            yield from table.select(["conv", "turn", "part", "marker", "text"]).append_column(
                "state", pa.array(states, pa.int32())).combine_chunks().to_batches()

    together = lambda rows: rows.repartition("chat", "stretch").sortWithinPartitions(*PLACE)
    long = (parts.groupBy("chat").agg(F.min("stretch").alias("opening"), F.max("stretch").alias("closing"))
            .where("opening < closing"))
    scores = together(parts.drop("text").join(long, "chat").withColumn("opens", F.col("stretch") == F.col("opening"))
                      ).mapInArrow(measured, "chat string, stretch long, scores array<double>")
    borders = scores.groupBy("chat").applyInPandas(_borders, "chat string, stretch long, before int, last int")
    kind = turns.schema[conv_col].dataType.simpleString()
    states = together(parts.join(borders, ["chat", "stretch"], "left")).mapInArrow(
        decoded, f"conv {kind}, turn long, part int, marker int, text string, state int")
    role = F.element_at(F.array(*[F.lit(x) for x in ROLES]), F.col("state") + 1)
    text = F.regexp_replace("text", r"<(\\*)\|", r"<\\$1|")
    return states.select(
        F.col("conv").alias(conv_col), F.col("turn").alias(turn_col), "part", role.alias("role"),
        F.col("marker").isNotNull().alias("marked"),
        F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n<|end|>\n")).alias("rendered"))
