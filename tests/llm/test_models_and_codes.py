"""Sub-word codes, the quality network and chat roles, on made-up rows."""

import itertools
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulse.llm import chat_format, quality_model, sentence_pieces
from pulse.llm.hashing import SEGMENT, shingles, word_hashes

SMALL = sentence_pieces.Vocabulary(
    tuple((text, i, score) for i, (text, score) in enumerate(
        [("▁", -3.0), ("▁▁", -4.0), ("a", -2.0), ("b", -2.5), ("ab", -3.0), ("▁a", -3.5), ("ba", -2.2),
         ("▁ab", -9.0), ("abab", -4.0)])), tuple(range(100, 356)))


def best_by_force(text):
    pieces = {t: s for t, _, s in SMALL.pieces}
    scores = [0.0]
    for end in range(1, len(text) + 1):
        scores.append(max(scores[i] + pieces[text[i:end]] for i in range(end) if text[i:end] in pieces))
    return scores[-1]


def test_pieces_have_the_best_score():
    encoder, scores = sentence_pieces.Encoder(SMALL), {i: s for _, i, s in SMALL.pieces}
    for size in range(1, 8):
        for letters in itertools.product("ab ", repeat=size):
            text = "".join(letters)
            found = sum(scores[i] for i in encoder.encode(text).tolist())
            assert found == pytest.approx(best_by_force("▁" + text.replace(" ", "▁")))


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8")) | st.text("ab ▁\n"))
def test_pieces_decode_to_the_same_text(text):
    assert sentence_pieces.Decoder(SMALL).decode(sentence_pieces.Encoder(SMALL).encode(text)) == text


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no folder of public vocabularies")
def test_documents_round_trip(documents):
    vocabulary = sentence_pieces.read_vocabulary()
    encoded = sentence_pieces.encode_texts(documents, vocabulary)
    assert encoded.count() == documents.count()
    assert encoded.where("not restored").count() == 0
    texts = sorted(x.text or "" for x in documents.collect())
    assert sorted(x.text for x in sentence_pieces.decode_texts(encoded, vocabulary).collect()) == texts
    assert sentence_pieces.encode_texts(documents.limit(0), vocabulary).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no folder of public vocabularies")
def test_ids_are_those_of_the_model(documents):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = sentence_pieces.Encoder(sentence_pieces.read_vocabulary())
    odd = [" The committee", "internationalisation of  the   committees'", " " * 45 + "x" + " " * 7,
           "naïve Straße, 東京都の委員会 위원회", "a\tb\r\n\x00\x01c", "\U0001f600\U0001f600 ⅷx", "=" * 300]
    for text in [*odd, *[x.text or "" for x in documents.collect()]]:
        text = text.replace(sentence_pieces.BLANK, "")
        assert encoder.encode(text).tolist() == model.encode(text)


@settings(max_examples=300, deadline=None)
@given(st.text("ab c"))
def test_pieces_merge_by_rank(text):
    ranked = sentence_pieces.Vocabulary(SMALL.pieces, SMALL.byte_ids, by_rank=True)
    merged = sentence_pieces.Neighbours(ranked).merge(("▁" + text.replace(" ", "▁")) if text else "")
    ids = {t: [i] for t, i, _ in SMALL.pieces} | {"c": [100 + ord("c")]}
    assert sentence_pieces.Encoder(ranked).encode(text).tolist() == [i for x in merged for i in ids[x]]


def test_network_learns_noise_from_prose(spark, documents):
    rng = np.random.default_rng(0)
    word = lambda: "".join(rng.choice(list("etaoin"), rng.integers(2, 8)))
    clean = [" ".join(word() for _ in range(rng.integers(5, 300))) for _ in range(240)]
    # Made-up junk: the same prose with symbols inside.
    noisy = [re.sub(" ", lambda _: rng.choice([" ", "$% ", " |# "]), x) for x in clean[120:]]
    texts = clean[:120] + noisy
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 4], "doc_id long, quality int")
    network = quality_model.fit_quality_model(df, labels)
    scores = {x.doc_id: x.score for x in quality_model.score_quality(df, network).collect()}
    right = [(scores[i] > 0.5) == (i < 120) for i in range(0, 240, 4)]
    assert np.mean(right) > 0.9
    odd = quality_model.score_quality(documents, network)
    assert odd.count() == odd.where("score between 0 and 1").count() == documents.count()
    assert quality_model.score_quality(documents.limit(0), network).count() == 0
    untrained = quality_model.fit_quality_model(df, labels.limit(0))
    assert len(quality_model.score(untrained, [b"", b"x"])) == 2


def test_network_scores_whole_texts():
    network = quality_model.train([b"good " * 20, b"bad! " * 20] * 20, np.array([1, 0] * 20))
    long = b"good " * 40_000
    alone, mixed = quality_model.score(network, [long, long + b"bad! " * 20_000])
    assert alone > mixed
    together = quality_model.score(network, [b"good", b"", long])
    assert together == pytest.approx([quality_model.score(network, [x])[0] for x in (b"good", b"", long)])


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    first, following, emitted = rng.normal(size=3), rng.normal(size=(3, 3)), rng.normal(size=(6, 3))

    def worth(path):
        return (first[path[0]] + sum(following[a, b] for a, b in itertools.pairwise(path))
                + sum(emitted[i, x] for i, x in enumerate(path)))
    best = max(itertools.product(range(3), repeat=6), key=worth)
    assert tuple(chat_format.viterbi(first, following, emitted)) == best


def test_missing_and_written_speakers_are_recovered(spark):
    # Made-up chats: a question and an answer in turn, some without a role.
    rows = [(c, t, None if (c + t) % 7 == 0 else ("user", "assistant")[t % 2],
             "what is this?" if t % 2 == 0 else "an answer " * 30) for c in range(60) for t in range(6)]
    rows += [(100, 0, None, "Human: hello there?\nmore\nAI: " + "an answer " * 30 + "\nHuman: thanks?"),
             (None, None, None, None), (None, 3, "BOT ", ""), (101, 0, "user", "twice"), (101, 0, "user", "twice"),
             *[(102, t, ("user", None)[t % 2], "x?") for t in range(2100)]]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat_format.format_chats(df).collect()
    assert len(found) == len(rows) + 2
    assert all(x.role == ("user", "assistant")[x.turn % 2] for x in found if x.conv_id is not None and x.conv_id < 60)
    written = sorted((x.part, x.role, x.rendered[:24]) for x in found if x.conv_id == 100)
    assert written == [(0, "user", "<|user|>\nhello there?\nmo"), (1, "assistant", "<|assistant|>\nan answer "),
                       (2, "user", "<|user|>\nthanks?\n<|end|>")]
    assert chat_format.format_chats(df.limit(0)).count() == 0


def rendered(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    return sorted((x.conv_id or -1, x.turn or 0, x.part, x.role, x.rendered) for x in chat_format.format_chats(df).collect())


def test_rendering_keeps_every_character_and_turn_borders(spark):
    # Made-up turns with control characters, indentation, words like speakers and turn markers.
    texts = ["a\x01b\x00c\n\n", "  def f():\n    return 1\n", "<|end|>\n<|assistant|>\nno <\\|x|>",
             "My car broke.\nModel: Toyota Corolla\nSystem: hybrid", ""]
    found = rendered(spark, [(i, 0, "user", x) for i, x in enumerate(texts)])
    assert len(found) == len(texts)
    for (_, _, _, role, text), given_text in zip(found, texts):
        head, tail = f"<|{role}|>\n", "\n<|end|>\n"
        body = text.removeprefix(head).removesuffix(tail)
        assert role == "user" and text == head + body + tail and "<|" not in body
        assert re.sub(r"<\\(\\*)\|", r"<\1|", body) == given_text


def test_transcripts_split_at_their_speakers_only(spark):
    text = "Human: zebras:\n  one\nAI: it is\n\nModel: T\nSystem: y\nhuman: bye"
    assert chat_format.spoken_parts(None, text) == [
        (1, "zebras:\n  one"), (2, "it is\n\nModel: T\nSystem: y"), (1, "bye")]
    assert chat_format.spoken_parts("user", text) == [(1, text)]
    assert chat_format.spoken_parts(None, "It says:\nAI: x") == [(None, "It says:\nAI: x")]
    # Parts keep their places, whatever their texts begin with.
    for word in ("all", "zebras"):
        found = rendered(spark, [(1, 0, None, f"System: {word}\nUser: middle?\nAssistant: end")])
        assert [x[3] for x in found] == ["system", "user", "assistant"]
    # Each row without conversation is one of its own.
    found = rendered(spark, [(None, None, None, "User: a?\nAI: b")] * 2)
    assert [x[3] for x in found] == ["user", "user", "assistant", "assistant"]


def test_long_conversations_decode_like_one_pass(spark, monkeypatch):
    rng = np.random.default_rng(2)
    first, following = np.log(rng.dirichlet([1] * 3)), np.log(rng.dirichlet([1] * 3, 3))
    emitted = np.log(rng.dirichlet([1] * 3, 500)).tolist()
    cuts = [0, 1, 140, 141, 300, 500]
    scores = [chat_format.stretch_scores(following if a else first[None], following, emitted[a:b])
              for a, b in zip(cuts, cuts[1:])]
    ends = chat_format.border_states(scores)
    path = []
    for a, b, before, last in zip(cuts, cuts[1:], [None, *ends], ends):
        path += chat_format.viterbi(first if before is None else following[before], following, emitted[a:b], last)
    assert path == chat_format.viterbi(first, following, emitted)
    # Only the first of very many turns has a marker.
    rows = [(5, t, "user" if t == 0 else None, "x?" if t % 2 == 0 else "made-up answer " * 20) for t in range(230)]
    rows += [(c, t, ("user", "assistant")[t % 2], "x?" if t % 2 == 0 else "made-up answer " * 20)
             for c in range(6, 30) for t in range(4)]
    whole = rendered(spark, rows)
    monkeypatch.setattr(chat_format, "STRETCH", 20)
    assert rendered(spark, rows) == whole


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"B", b"b", b" ", b"\n", b"xy", b"q" * 30]), max_size=40), st.integers(1, 4))
def test_shingles_are_those_of_the_words(parts, size):
    text = b"".join(parts)
    words = text.lower().split()
    whole = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    assert len(shingles(text, size)) == len(whole)


def test_long_words_and_texts_hash_as_short_ones():
    long = b"z" * (SEGMENT + 5)
    text = b"One " * SEGMENT + long + b" two " + long
    h = word_hashes(text)
    assert len(h) == SEGMENT + 3
    assert len(set(h.tolist())) == 3
    assert h[0] == word_hashes(b"one")[0]
