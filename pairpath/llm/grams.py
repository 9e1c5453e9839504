"""Hashed word grams of texts as arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE = 1 << 20
# Runs of one word that count as a gram of their own.
RUNS = (3, 6, 12)
SPACES = b" \t\n\x0b\x0c\r"

_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)[_LOWER]
_PLACES = np.random.default_rng(12).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def pieces(text: bytes) -> Iterator[bytes]:
    """A text cut after white space into pieces of about a megabyte at most, which bounds the arrays."""
    at = 0
    while len(text) - at > PIECE:
        cut = max(text.rfind(s, at, at + PIECE) for s in (b" ", b"\n")) + 1 or at + PIECE
        yield text[at:cut]
        at = cut
    yield text[at:]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word of the text, ASCII letters taken as lower case."""
    data = np.frombuffer(text, np.uint8)
    blank = _SPACE[data]
    first = ~blank
    first[1:] &= blank[:-1]
    starts = np.nonzero(first)[0]
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data))
    place[starts[0]:] -= np.repeat(starts, np.diff(starts, append=len(data)))
    value = _VALUES[data] * _PLACES[place & 255]
    value ^= value >> np.uint64(31)
    value[blank] = 0
    return np.add.reduceat(value, starts)


def gram_buckets(text: bytes, bits: int) -> np.ndarray:
    """Distinct buckets of the text's words and pairs of neighbouring words.

    A run of one word adds a gram for each length in ``RUNS`` it reaches, the
    same for all words, since long repetition marks junk whatever it repeats,
    while good texts too may say a word three times.
    """
    found = []
    for piece in pieces(text):
        words = word_hashes(piece)
        changes = np.nonzero(words[:-1] != words[1:])[0] + 1
        longest = np.diff(changes, prepend=0, append=len(words)).max()
        stuck = np.array([run for run in RUNS if run <= longest], np.uint64)
        grams = np.concatenate((words, ((words[:-1] * _MIX) ^ words[1:]) + np.uint64(1), stuck)) * _MIX
        grams ^= grams >> np.uint64(32)
        found.append((grams * _MIX >> np.uint64(64 - bits)).astype(np.int32))
    return np.unique(np.concatenate(found))
