"""Word and shingle hashes of whole texts, vectorised over the bytes of a text."""

from __future__ import annotations

import hashlib

import numpy as np

# Bytes hashed at once; a longer word is hashed on its own.
SEGMENT = 1 << 15

_rng = np.random.default_rng(20)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# A random number for each byte, the same for the two cases of A-Z.
_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_POWER = np.cumprod(np.full(SEGMENT + 1, _BASE, np.uint64), dtype=np.uint64)
_INVERSE = np.cumprod(np.full(SEGMENT + 1, pow(_BASE, -1, 1 << 64), np.uint64), dtype=np.uint64)
# Odd factors for the places of a shingle; a whole short text uses the first few.
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers in which every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _segment_hashes(raw: np.ndarray) -> np.ndarray:
    space = np.empty(len(raw) + 2, bool)
    space[0] = space[-1] = True
    np.take(_SPACE, raw, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUE[raw] * _POWER[:len(raw)], out=total[1:])
    return (total[ends] - total[starts]) * _INVERSE[starts]


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of ``text`` in order. Words are runs of bytes other than ASCII white
    space; A-Z count as a-z."""
    raw, parts, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(raw):
        end = at + SEGMENT
        if end < len(raw):
            gaps = np.flatnonzero(_SPACE[raw[at:end + 1]])
            if len(gaps):
                end = at + gaps[-1]
            else:
                gap = next((i + int(g[0]) for i in range(end, len(raw), SEGMENT)
                            if len(g := np.flatnonzero(_SPACE[raw[i:i + SEGMENT]]))), len(raw))
                word = hashlib.blake2b(text[at:gap].lower(), digest_size=8).digest()
                parts.append(np.frombuffer(word, np.uint64))
                at = gap
                continue
        if end > at:
            parts.append(_segment_hashes(raw[at:end]))
        at = max(end, at + 1)
    return mix(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def shingles(text: bytes, words: int) -> np.ndarray:
    """The sorted distinct hashes of the runs of ``words`` words; a text with fewer words has
    one run, the whole of it, and a text without words none."""
    w = word_hashes(text)
    if not len(w):
        return w
    size = min(words, len(w))
    runs = np.zeros(len(w) - size + 1, np.uint64)
    for i in range(size):
        runs += w[i:len(w) - size + 1 + i] * _PLACE[i]
    return np.unique(mix(runs))
