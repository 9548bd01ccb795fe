"""Byte-pair encoding of whole texts and its inverse.

A text is cut at ASCII white space, which no token crosses. Each distinct
piece is encoded once per worker: an Aho-Corasick automaton finds the longest
token at every position, and a backtracking walk keeps the tokens of which
each neighbouring pair could have come out of the merges side by side. That
gives exactly the merges' result in time linear in the piece. Decoding copies
every token's text out of one string at the offsets that a table holds.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_CACHED = 1 << 18
_LONGEST_CACHED = 64
_NONE = -1
# In texts without these characters, Python's white space, small letters and normal forms are those of the tokenizers library.
_SPECIAL = re.compile("[^\x00-\x1b\x20-\u024f]")
_ROWS_AT_ONCE = 500
_WORD_END = 256


def gather(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Concatenate the stretches ``values[offsets[i]:offsets[i + 1]]`` for all ``i`` in ``picks``."""
    starts = offsets[picks]
    sizes = offsets[picks + 1] - starts
    ends = np.cumsum(sizes)
    shift = np.repeat(starts - ends + sizes, sizes)
    return values[shift + np.arange(len(shift))]


class MergeTable:
    """Tokens numbered in the order in which merges form them, characters first.

    ``pieces`` gives each token as the pair it is merged from, a character as
    ``None``. ``spelling`` gives its characters; the last character of a word
    differs from the same character inside a word.
    """

    def __init__(self, spelling: list[str], pieces: list[tuple[int, int] | None]):
        self._pieces = pieces
        self._merged = {pair: token for token, pair in enumerate(pieces) if pair}
        self._sizes = [len(chars) for chars in spelling]
        usable = {spelling[token]: token for token, pair in enumerate(pieces)
                  if pair is None or self.compatible(*pair, below=token)}
        self._shorter = [next((usable[chars[:n]] for n in range(len(chars) - 1, 0, -1) if chars[:n] in usable), _NONE)
                         for chars in spelling]
        self._whole = usable
        self._together = lru_cache(maxsize=1 << 17)(self.compatible)
        self._ends = ahocorasick.Automaton()
        for chars, token in usable.items():
            self._ends.add_word(chars[::-1], token)
        self._ends.make_automaton()

    def compatible(self, left: int, right: int, below: float = float("inf")) -> bool:
        """Whether the merges can leave ``left`` and ``right`` side by side.

        They cannot if some merge across the border comes before the merges
        that finish the two tokens. ``below`` ignores merges from that number on.
        """
        while True:
            if self._merged.get((left, right), below) < below:
                return False
            last_left = left > right
            pair = self._pieces[left if last_left else right]
            if pair is None:
                return True
            if last_left:
                below, left = left, pair[1]
            else:
                below, right = right + 1, pair[0]

    def encode(self, word: str) -> list[int]:
        """The tokens of one word."""
        whole = self._whole.get(word)
        if whole is not None:
            return [whole]
        sizes, shorter, together, last = self._sizes, self._shorter, self._together, len(word) - 1
        matches = list(self._ends.iter(word[::-1]))
        matches.reverse()  # of the tokens from one place, the longest is now the last, and stays
        longest = dict(matches)
        tokens: list[int] = []
        dead_ends = set()
        at, token = 0, longest[last]
        while True:
            after = at + sizes[token]
            if after not in dead_ends and (not tokens or together(tokens[-1], token)):
                tokens.append(token)
                if after > last:
                    return tokens
                at, token = after, longest[last - after]
                continue
            while shorter[token] == _NONE:
                dead_ends.add(at)
                token = tokens.pop()
                at -= sizes[token]
            token = shorter[token]


def _byte_letters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable
    Latin-1 characters for themselves, further ones from U+0100 for the other bytes in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + at): byte for at, byte in enumerate(others)}


class Codec:
    """Encodes and decodes with one tokenizer file, given as its JSON text."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback"):
            raise ValueError("only byte-pair vocabularies over byte-level characters are supported")
        if not model.get("end_of_word_suffix"):
            raise ValueError("this vocabulary has tokens that cross white space")
        vocabulary = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        formed = {left + right for left, right in merges}
        if len(formed) < len(merges):
            raise ValueError("two merges form the same token")
        characters = [text for text in vocabulary if text not in formed]
        number = {text: at for at, text in enumerate([*characters, *map("".join, merges)])}
        self._byte = _byte_letters()
        spelling = [chr(self._byte[text[0]] + _WORD_END * (text != text[0])) for text in characters]
        for left, right in merges:
            spelling.append(spelling[number[left]] + spelling[number[right]])
        self._table = MergeTable(spelling, [None] * len(characters) + [(number[a], number[b]) for a, b in merges])
        self._ids = [vocabulary[text] for text in number]
        self._library = Tokenizer.from_str(definition)
        self._pattern = _plain_pattern(settings)
        added = {token.content: at for at, token in self._library.get_added_tokens_decoder().items()}
        self._added = added
        self._added_small = [text.lower() for text in added]
        self._at_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._forget()
        texts = {at: text for text, at in (vocabulary | added).items()}
        tokens = [(texts.get(at, "") + " ").encode() for at in range(max(texts) + 1)]
        self._letters = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = np.concatenate(([0], np.cumsum([len(token) for token in tokens])))

    def _forget(self) -> None:
        self._words: dict[str, tuple[int, ...]] = {}
        self._known: dict[str, int] = {}
        self._stored, self._stored_at = array("i"), array("q", [0])

    def _parted(self, text: str) -> list[str]:
        """The words of a text in normal form, with one character per byte."""
        normal = self._library.normalizer.normalize_str(text) if self._library.normalizer else text
        return ["".join(chr(self._byte[letter]) for letter in word) for word, _ in self._library.pre_tokenizer.pre_tokenize_str(normal)]

    def _word_ids(self, word: str) -> tuple[int, ...]:
        ids = self._words.get(word)
        if ids is None:
            ids = [self._ids[token] for token in self._table.encode(word[:-1] + chr(ord(word[-1]) + _WORD_END))]
            if len(word) <= _LONGEST_CACHED:
                self._words[word] = tuple(ids)
        return ids

    def _piece_ids(self, piece: str) -> list[int]:
        """Ids of a text without ASCII white space."""
        ids: list[int] = []
        for part in self._at_added.split(piece) if self._at_added and self._at_added.search(piece) else [piece]:
            if part in self._added:
                ids.append(self._added[part])
            elif part:
                for word in self._parted(part):
                    ids += self._word_ids(word)
        return ids

    def _store(self, piece: str, plain: bool) -> int:
        if not plain:
            self._stored.extend(self._piece_ids(piece))
        else:
            for word in [piece] if piece.isalpha() else self._pattern.findall(piece):
                self._stored.extend(self._word_ids(word if word.isascii() else word.encode().decode("latin-1")))
        self._stored_at.append(len(self._stored))
        at = len(self._stored_at) - 2
        if len(piece) <= _LONGEST_CACHED:
            self._known[piece] = at
        return at

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for a null or empty one."""
        text = text or ""
        plain = self._pattern is not None and not _SPECIAL.search(text)
        small = text.lower() if plain else ""
        plain = plain and not any(added in small for added in self._added_small)
        pieces = small.split() if plain else [piece.decode() for piece in text.encode("utf-8", "replace").split()]
        known, store = self._known.get, self._store
        picks = np.fromiter((at if (at := known(piece)) is not None else store(piece, plain) for piece in pieces),
                            np.int64, len(pieces))
        ids = gather(np.frombuffer(self._stored, np.int32) if self._stored else np.empty(0, np.int32),
                     np.frombuffer(self._stored_at, np.int64), picks)
        if max(len(self._stored_at), len(self._words)) > _CACHED:
            self._forget()
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts joined by one space."""
        return gather(self._letters, self._offsets, np.asarray(ids, np.int64)).tobytes()[:-1].decode()


def _plain_pattern(settings: dict) -> regex.Pattern | None:
    """The pattern of words, if a tokenizer brings text into composed small letters and then takes the matches of a pattern."""
    steps = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [])
    normal = [step["type"] for step in (settings.get("normalizer") or {}).get("normalizers", [])]
    if normal == ["NFC", "Replace", "Lowercase"] and [step["type"] for step in steps] == ["Split", "ByteLevel"] and steps[0]["invert"]:
        return regex.compile(steps[0]["pattern"]["Regex"])
    return None


@lru_cache(maxsize=2)
def _codec(definition: str) -> Codec:
    return Codec(definition)


class TokenColumns:
    """Column functions for one tokenizer file, which is read here and sent to the tasks."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            self._definition = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids (array of int) of whole texts; empty for null and empty texts.

        Special tokens are not added, but recognised where a text holds them.
        """
        definition = self._definition

        @F.pandas_udf("array<int>")
        def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(definition.value)
            for texts in batches:
                yield pd.Series([codec.encode(text) for text in texts], dtype=object)

        return ids(text)

    def round_trip(self, text: Column) -> Column:
        """``ids`` of whole texts as from :meth:`encode` and their ``decoded`` text, in one pass."""
        definition = self._definition

        @F.pandas_udf("ids array<int>, decoded string")
        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            codec = _codec(definition.value)
            for texts in (rows[at:at + _ROWS_AT_ONCE] for rows in batches for at in range(0, len(rows), _ROWS_AT_ONCE)):
                ids = [codec.encode(text) for text in texts]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(codec.decode, ids), dtype=object)})

        return both(text)

    def decode(self, ids: Column) -> Column:
        """Text of token ids with special tokens kept; empty for null or no ids."""
        definition = self._definition

        @F.pandas_udf("string")
        def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(definition.value)
            for rows in batches:
                yield pd.Series([codec.decode(row) if row is not None else "" for row in rows], dtype=object)

        return texts(ids)
