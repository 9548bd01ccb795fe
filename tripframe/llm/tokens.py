"""Hashing the words of whole texts with array arithmetic.

A text is read as UTF-8 bytes. The polynomial hash of every word comes from
one running sum over the bytes, so the cost per byte is constant however many
words there are. Long texts are read in pieces that end between words, which
bounds memory. A word longer than a piece gets its hash from those of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(PIECE, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(PIECE, pow(_BASE, -1, 1 << 64), np.uint64))

_codes = np.arange(256)
_LETTER = ((_codes >= 0x80) | ((_codes >= 48) & (_codes <= 57))
           | ((_codes >= 65) & (_codes <= 90)) | ((_codes >= 97) & (_codes <= 122)))
_SPACE = (_codes == 32) | ((_codes >= 9) & (_codes <= 13))
_LOWERED = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint64)
_SAME = _codes.astype(np.uint64)
# Kinds of byte: 0 ends a token; neighbours of different kinds belong to different tokens.
_WORDS_ONLY = _LETTER.astype(np.int8)
_WORDS_AND_MARKS = np.where(_SPACE, 0, np.where(_LETTER, 1, 2)).astype(np.int8)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _pieces(data: np.ndarray, kinds: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
    """The text in pieces, each with whether its last word goes on in the next.
    That happens only where one word fills the whole piece."""
    start = 0
    while len(data) - start > PIECE:
        kind = kinds[data[start:start + PIECE + 1]]
        turns = np.flatnonzero(kind[1:] != kind[:-1])
        end = start + (int(turns[-1]) + 1 if len(turns) else PIECE)
        yield data[start:end], not len(turns) and bool(kind[0])
        start = end
    yield data[start:], False


def word_hashes(text: str | None, marks: bool = False, stem: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the text's words in order, one pair of arrays per piece.

    By default words are runs of letters and digits (all non-ASCII characters
    count as letters) with A-Z lower-cased. ``marks`` keeps case and makes
    runs of punctuation tokens too. The second array hashes only the first
    ``stem`` bytes of each word. A null or empty text gives nothing.
    """
    kinds, values = (_WORDS_AND_MARKS, _SAME) if marks else (_WORDS_ONLY, _LOWERED)
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    begun, begun_stem, begun_size = 0, 0, 0  # of a word that fills the pieces before
    for piece, goes_on in _pieces(data, kinds):
        kind = np.zeros(len(piece) + 2, np.int8)
        kind[1:-1] = kinds[piece]
        turns = kind[1:] != kind[:-1]
        starts = np.flatnonzero(turns & (kind[1:] != 0))
        if not len(starts):
            continue
        ends = np.flatnonzero(turns & (kind[:-1] != 0))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((values[piece] + np.uint64(1)) * _POWERS[:len(piece)], out=sums[1:])
        back = _INVERSES[starts]
        words = (sums[ends] - sums[starts]) * back
        stems = (sums[np.minimum(ends, starts + stem)] - sums[starts]) * back if stem else words
        if begun_size:
            whole = (begun + int(words[0]) * pow(_BASE, begun_size, 1 << 64)) % (1 << 64)
            words[0], stems[0] = whole, begun_stem if stem else whole
        if goes_on:
            begun, begun_stem, begun_size = int(words[0]), int(stems[0]), begun_size + len(piece)
            continue
        begun_size = 0
        words = mix(words)
        yield words, mix(stems) if stem else words
