"""Sub-word encoding and decoding with the vocabulary of a SentencePiece model.

An Aho-Corasick automaton over all pieces reads a text once. At each position its output links
name every piece that ends there. Scores of a unigram model are log probabilities: a Viterbi step
keeps the best score of a segmentation up to that position. Scores of a BPE model are the ranks by
which neighbours merge: of the pieces that end at a position, one alone stays unmerged next to the
piece before it. Characters that no piece has are written as their UTF-8 bytes.

White space only begins pieces, so the segmentation of a text is that of its parts, each a run of
blanks with the word after it. A character that no longer piece has, as most Chinese ones, is a part
of its own. Parts recur often; each process remembers recent ones.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulse.llm.columns import id_and_text

BLANK = "▁"
# Parts, and pairs of pieces, remembered by a process (about 100 MB each).
REMEMBERED = 500_000
# Rows of an outgoing batch.
ROWS = 500
_UNREACHED = float("-inf")


@dataclass(frozen=True)
class Vocabulary:
    """Scored pieces, and the ids of the 256 single bytes. With ``by_rank`` the scores order the
    merges of a BPE model; else they are log probabilities."""

    pieces: tuple[tuple[str, int, float], ...]
    byte_ids: tuple[int, ...]
    by_rank: bool = False


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The pieces of the SentencePiece model file at ``path``, read on the caller's machine; by
    default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
    pieces = tuple((model.id_to_piece(i), i, model.get_score(i)) for i in ids
                   if i not in set(special) and not model.is_byte(i))
    single = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
    if len(single) < 256:
        raise ValueError("the model has no pieces for single bytes, so it can't encode every text")
    if any(BLANK in text.lstrip(BLANK) for text, _, _ in pieces):
        raise ValueError("a piece has white space after a word, so texts can't be cut at blanks")
    proto = ModelProto.FromString(model.serialized_model_proto())
    by_rank = proto.trainer_spec.model_type == TrainerSpec.BPE
    whole = (ModelProto.SentencePiece.USER_DEFINED, ModelProto.SentencePiece.UNUSED)
    if by_rank and any(x.type in whole for x in proto.pieces):
        raise ValueError("the model has user-defined or unused pieces, which don't merge by rank")
    return Vocabulary(pieces, tuple(single[i] for i in range(256)), by_rank)


class Neighbours(dict):
    """Maps two texts to whether merging by rank leaves them as two pieces side by side; with an
    empty first text, whether it makes the second one piece."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._scores = {text: score for text, _, score in vocabulary.pieces}

    def merge(self, text: str) -> list[str]:
        """The characters of a short text, merged: the neighbours that form the piece with the
        highest score come first, and the leftmost of equals."""
        parts = list(text)
        while ways := [(-self._scores[a + b], i) for i, (a, b) in enumerate(pairwise(parts))
                       if a + b in self._scores]:
            i = min(ways)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = found = self.merge("".join(pair)) == [x for x in pair if x]
        return found


class Encoder(dict):
    """Maps a part of a text to its piece ids, as the bytes of 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._bytes = vocabulary.byte_ids
        self._automaton = ahocorasick.Automaton()
        for text, piece, score in vocabulary.pieces:
            self._automaton.add_word(text, (len(text), piece, score, text))
        self._automaton.make_automaton()
        self._neighbours = Neighbours(vocabulary) if vocabulary.by_rank else None
        joined = {BLANK}.union(*[text for text, _, _ in vocabulary.pieces if len(text) > 1])
        self._parts = re.compile(f" *[{re.escape(''.join(sorted(joined)))}]+| +|[^ ]")
        # Worse than any piece, so that bytes are the last resort.
        self._last_resort = min((x[2] for x in vocabulary.pieces), default=0.0) * 2 - 100

    def best(self, text: str) -> list[int]:
        """The piece ids of the model's segmentation, with ``BLANK`` for white space."""
        size = len(text)
        back = self._best_scored(text) if self._neighbours is None else self._merged(text)
        ids: list[int] = []
        while size:
            if back[size]:
                ids.append(back[size][1])
                size -= back[size][0]
            else:
                size -= 1
                ids += [self._bytes[x] for x in reversed(text[size].encode("utf-8"))]
        return ids[::-1]

    def _merged(self, text: str) -> list[tuple | None]:
        # The last piece of every beginning of the text. A merge depends on nothing beyond a border
        # that stays, so it is enough that each piece stays next to the one before it. None marks
        # characters that are no piece.
        back, before, stay, settled = [None] * (len(text) + 1), ["", *text], self._neighbours, -1
        for last, found in self._automaton.iter(text):
            if last != settled and stay[before[last + 1 - found[0]], found[3]]:
                back[last + 1], before[last + 1], settled = found, found[3], last
        return back

    def _best_scored(self, text: str) -> list[tuple | None]:
        score, back = [0.0] + [_UNREACHED] * len(text), [None] * (len(text) + 1)
        for last, found in self._automaton.iter(text):
            total = score[last + 1 - found[0]] + found[2]
            if total > score[last + 1]:
                score[last + 1], back[last + 1] = total, found
        return self._best_with_bytes(text) if _UNREACHED in score else back

    def _best_with_bytes(self, text: str) -> list[tuple | None]:
        # The same pass, but a place that no piece reaches is reached by the bytes of the
        # character before it; None marks these characters.
        score, back = [0.0] + [_UNREACHED] * len(text), [None] * (len(text) + 1)
        settled = 0
        for last, found in [*self._automaton.iter(text), (len(text), None)]:
            while settled < last:
                settled += 1
                if score[settled] == _UNREACHED:
                    score[settled] = score[settled - 1] + self._last_resort
            if found:
                total = score[last + 1 - found[0]] + found[2]
                if total > score[last + 1]:
                    score[last + 1], back[last + 1] = total, found
        return back

    def __missing__(self, part: str) -> bytes:
        # A text's own BLANK characters are written as bytes, so that they come back as they are.
        first, *others = part.split(BLANK)
        ids = self.best(first.replace(" ", BLANK))
        for piece in others:
            ids += [self._bytes[x] for x in BLANK.encode()]
            ids += self.best(piece.replace(" ", BLANK))
        packed = array("i", ids).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(part) < 100:
            self[part] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text. As the models do, it puts a blank before the first word."""
        if not text:
            return np.zeros(0, np.int32)
        return np.frombuffer(b"".join(map(self.__getitem__, self._parts.findall(" " + text))), np.int32)


@lru_cache(maxsize=1)
def kept_encoder(vocabulary: Vocabulary) -> Encoder:
    """The encoder of a process, so that a task finds what those before it have remembered."""
    return Encoder(vocabulary)


class Decoder:
    """Turns piece ids back into the text they encode."""

    def __init__(self, vocabulary: Vocabulary):
        self._texts = {piece: text.replace(BLANK, " ").encode()
                       for text, piece, _ in vocabulary.pieces}
        self._texts |= {piece: bytes([i]) for i, piece in enumerate(vocabulary.byte_ids)}

    def decode(self, ids: np.ndarray) -> str:
        """The text; ids without a text of their own, such as control pieces, add nothing, and
        bytes that form no character become U+FFFD."""
        return b"".join([self._texts.get(i, b"") for i in ids.tolist()])[1:].decode(
            "utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The id under its own name, ``n_pieces``, ``pieces`` (ids) and ``restored`` (whether the
    pieces decode to the very same text) of every row. Null and empty texts have no pieces;
    repeated rows each give a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = kept_encoder(vocabulary), Decoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                texts = part.column(1).to_pylist()
                ids = [encoder.encode(x) for x in texts]
                same = [decoder.decode(x) == text for x, text in zip(ids, texts, strict=True)]
                sizes = np.array([len(x) for x in ids], np.int64)
                pieces = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), np.concatenate(ids))
                yield pa.record_batch([part.column(0), pa.array(sizes), pieces, pa.array(same)],
                                      names=[id_col, "n_pieces", "pieces", "restored"])

    kind = docs.schema[id_col].dataType.simpleString()
    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_pieces long, pieces array<int>, restored boolean")


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary, pieces_col: str = "pieces",
                 text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its pieces as ``text_col``. No pieces, or null, give an
    empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids = part.column(part.schema.get_field_index(pieces_col))
                texts = [decoder.decode(x.values.to_numpy()) if x.is_valid else "" for x in ids]
                kept = [i for i, name in enumerate(part.schema.names) if name != text_col]
                yield pa.record_batch([*[part.column(i) for i in kept], pa.array(texts, pa.string())],
                                      names=[*[part.schema.names[i] for i in kept], text_col])

    columns = [f for f in encoded.schema.fields if f.name != text_col]
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in columns],
                        f"`{text_col}` string"])
    return encoded.mapInArrow(run, schema)
