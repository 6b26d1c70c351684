"""A byte-level convolutional network that scores the quality of whole texts.

Each learned filter looks at a few bytes at a time. Its largest response is taken in every one
of the overlapping chunks that cover the text, and the mean and maximum over the chunks are
combined into one probability. The network is small: it is trained on the caller's machine
from a bounded sample of labelled rows, and Spark applies it to every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulse.llm.columns import id_and_text

FILTERS, WIDTH = 8, 6
# Half of a chunk, in bytes: chunks are twice as long and begin at every half.
HALF = 128
# Bytes convolved at once.
BLOCK = 64 * HALF
# Texts scored at once.
ROWS = 100
# Labelled rows that the network is fitted on, at most so many of each label.
SAMPLE_PER_LABEL = 1500
PASSES, BATCH, RATE = 12, 32, 0.02


@dataclass
class ByteNetwork:
    """``taps[j, byte]`` holds what each filter adds for a byte at its place j."""

    taps: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def pairs(self) -> list[np.ndarray]:
        """What each filter adds for two neighbouring bytes, for every second place: half as
        many look-ups as one per byte."""
        return [(self.taps[j][:, None] + self.taps[j + 1][None]).reshape(1 << 16, FILTERS)
                for j in range(0, WIDTH, 2)]

    def responses(self, raw: np.ndarray, pairs: list[np.ndarray], places: bool = False):
        """Each filter's largest response to every half chunk of ``raw``, padded to whole halves
        and WIDTH zeros, and where it was."""
        best, where = [], []
        for at in range(0, len(raw) - WIDTH, BLOCK):
            part = raw[at:min(at + BLOCK, len(raw) - WIDTH) + WIDTH].astype(np.intp)
            n = len(part) - WIDTH
            both = part[:-1] * 256 + part[1:]
            total = pairs[0].take(both[:n], 0, mode="clip")
            for j in range(1, WIDTH // 2):
                total += pairs[j].take(both[2 * j:n + 2 * j], 0, mode="clip")
            halves = total.reshape(-1, HALF, FILTERS)
            best.append(halves.max(1))
            if places:
                first = np.arange(at, at + n, HALF)[:, None]
                where.append(first + halves.argmax(1))
        return np.concatenate(best), np.concatenate(where) if places else None


def _packed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each padded to whole halves, and the half where each begins.
    Zeros before each text keep the filters from seeing two texts at once."""
    halves = np.array([(len(x) + WIDTH) // HALF + 1 for x in texts])
    raw = b"".join([(bytes(WIDTH) + x).ljust(n * HALF, b"\0")
                    for x, n in zip(texts, halves.tolist(), strict=True)])
    return (np.frombuffer(raw + bytes(WIDTH), np.uint8),
            np.concatenate([[0], np.cumsum(halves)[:-1]]))


def _pooled(network: ByteNetwork, halves: np.ndarray, starts: np.ndarray):
    """Chunk responses after the rectifier, and the features of each text."""
    following = np.roll(halves, -1, axis=0)
    ends = np.append(starts[1:], len(halves)) - 1
    following[ends] = halves[ends]
    chunks = np.maximum(np.maximum(halves, following) + network.bias, 0)
    sizes = np.diff(np.append(starts, len(halves)))[:, None]
    return chunks, following, np.hstack([np.add.reduceat(chunks, starts) / sizes,
                                         np.maximum.reduceat(chunks, starts)])


def _probability(network: ByteNetwork, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ network.weights + network.offset, -30, 30)))


def score(network: ByteNetwork, texts: list[bytes], pairs: list[np.ndarray] | None = None):
    """The probability of label 1 for each text, empty ones included. ``pairs`` may hold
    ``network.pairs()`` from an earlier call."""
    raw, starts = _packed(texts)
    halves, _ = network.responses(raw, pairs or network.pairs())
    return _probability(network, _pooled(network, halves, starts)[2])


def train(texts: list[bytes], labels: np.ndarray, seed: int = 3) -> ByteNetwork:
    """Fit the network by stochastic gradient descent (Adam) on the logistic loss, both labels
    weighing the same. The same rows in the same order give the same network."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
                          np.zeros(FILTERS, np.float32),
                          rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), 0.0)
    labels = np.asarray(labels, np.float32)
    if not len(labels):
        return network
    share = min(max(float(labels.mean()), 1e-3), 1 - 1e-3)
    worth = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    values = [network.taps, network.bias, network.weights, np.zeros(1, np.float32)]
    first, second, step = [0 * x for x in values], [0 * x for x in values], 0
    for _ in range(PASSES):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            own, step = order[at:at + BATCH], step + 1
            gradients = _gradients(network, [texts[i] for i in own], labels[own], worth[own])
            for value, gradient, m, v in zip(values, gradients, first, second, strict=True):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                value -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)
            network.offset = float(values[3][0])
    return network


def _gradients(network: ByteNetwork, texts: list[bytes], labels: np.ndarray, worth: np.ndarray):
    raw, starts = _packed(texts)
    halves, where = network.responses(raw, network.pairs(), places=True)
    chunks, following, features = _pooled(network, halves, starts)
    error = (_probability(network, features) - labels) * worth / len(texts)
    sizes = np.diff(np.append(starts, len(halves)))
    text = np.repeat(np.arange(len(texts)), sizes)
    to_features = error[:, None] * network.weights
    # The mean passes its gradient to every chunk, the maximum to the largest one.
    to_chunks = to_features[text, :FILTERS] / sizes[text, None]
    largest = chunks == features[text, FILTERS:]
    ties = np.add.reduceat(largest.astype(np.float32), starts)
    to_chunks += largest * (to_features[:, FILTERS:] / ties)[text]
    to_chunks *= chunks > 0
    # A chunk's response is that of one of its halves, and a half's that of one place.
    source = np.arange(len(halves))[:, None] + (following > halves)
    place = where[source, np.arange(FILTERS)]
    taps = np.empty_like(network.taps)
    column = np.arange(FILTERS)
    for j in range(WIDTH):
        cell = raw[place + j].astype(np.int64) * FILTERS + column
        taps[j] = np.bincount(cell.ravel(), to_chunks.ravel(), 256 * FILTERS).reshape(256, FILTERS)
    return [taps, to_chunks.sum(0), features.T @ error, np.array([error.sum()], np.float32)]


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", label_col: str = "quality",
                      per_label: int = SAMPLE_PER_LABEL) -> ByteNetwork:
    """Train on at most ``per_label`` labelled documents of each label, chosen by a hash of
    their id. Labels other than 0 and 1, and null ids, are passed over; an id that is labelled
    twice counts once, with its smaller label. Without labelled rows the network is untrained
    and its scores mean nothing."""
    known = (labels.select(labels[id_col].alias("id"), labels[label_col].alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("id").isNotNull())
             .groupBy("id").agg(F.min("label").alias("label")))
    chosen = [known.where(F.col("label") == x).orderBy(F.xxhash64("id"), "id").limit(per_label)
              for x in (0, 1)]
    # Two times per_label rows at most, so they can be broadcast and their texts collected.
    rows = (id_and_text(docs, id_col, text_col)
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")
            .groupBy("id", "label").agg(F.min("text").alias("text")).collect())
    rows.sort(key=lambda x: x["id"])
    return train([x["text"].encode() for x in rows], np.array([x["label"] for x in rows]))


def score_quality(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The id under its own name and ``score`` (0 to 1, higher for label 1) of every row, read
    from the whole text alone. A null text counts as empty; repeated rows score alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = network.pairs()
        for batch in batches:
            scores = [score(network, [x.as_py().encode() for x in batch.column(1).slice(at, ROWS)],
                            pairs) for at in range(0, len(batch), ROWS)]
            if scores:
                yield pa.record_batch([batch.column(0), pa.array(np.concatenate(scores)
                                                                 .astype(np.float64))],
                                      names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double")
