"""Tokenize whole texts through their segments.

A tokenizer whose pre-tokenizer never joins a word with the white space after it gives
the same tokens for a text and for its segments, cut before white space that follows
another character.  Words repeat, so each task encodes only segments that it has not
met, in batches, and remembers what they gave.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: A batch for the tokenizer holds about so many characters, whatever its number of segments.
BATCH_CHARACTERS = 1 << 18
#: Segments, and characters in them, remembered by a Python worker; beyond either it starts afresh.
REMEMBERED = 1_000_000
REMEMBERED_CHARACTERS = 1 << 24
#: New words of letters that are encoded as one line.
LINE_WORDS = 100

_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")


def segments(text: str, spaces_count: bool = True) -> list[str]:
    """Cut a text before each space or line feed that follows a character other than white space.

    Where ``spaces_count`` is false, white space gives no tokens and may be left out.
    """
    words = text.split()
    if " ".join(words) == text.replace("\n", " "):  # single white space only
        if not spaces_count:
            return words
        if "\0" not in text:
            return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
    return _BOUNDARY.split(text)


class SegmentEncoder:
    """Encodes texts by segments; ``value`` makes what is kept of a segment's token ids (a uint32 array)."""

    def __init__(self, path: str, value: Callable[[np.ndarray], object]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer, self.value, self.known = Tokenizer.from_file(path), value, {}
        self.characters = 0
        self.spaces_count = bool(self._ids(["a b"])[0].size != 2 or self._ids([" \n"])[0].size)
        # Tokens that end a word tell the words of a line apart.
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _line(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of words made of letters, encoded as one line where white space doesn't count."""
        ids = self._ids([" ".join(words)])[0]
        stops = np.flatnonzero(self.ends[ids]) + 1
        if len(stops) != len(words):  # the tokenizer takes a character for something other than a letter
            return self._ids(words)
        return [ids[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]

    def encode(self, texts: list[str]) -> list[list]:
        """For each text, the values of its segments in order."""
        parts = [segments(text, self.spaces_count) for text in texts]
        new = list(set().union(*parts).difference(self.known))
        self.characters += sum(map(len, new))
        if len(new) + len(self.known) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            self.known = {}
            new = list(set().union(*parts))
            self.characters = sum(map(len, new))
        if not self.spaces_count:
            plain = [segment for segment in new if segment.isalpha()]
            new = [segment for segment in new if not segment.isalpha()]
            for first in range(0, len(plain), LINE_WORDS):
                words = plain[first:first + LINE_WORDS]
                self.known.update(zip(words, map(self.value, self._line(words)), strict=True))
        first, size = 0, 0
        for last, segment in enumerate(new, 1):
            size += len(segment)
            if size >= BATCH_CHARACTERS or last == len(new):
                batch = new[first:last]
                self.known.update(zip(batch, map(self.value, self._ids(batch)), strict=True))
                first, size = last, 0
        return [list(map(self.known.__getitem__, part)) for part in parts]


@lru_cache(4)
def encoder(path: str, value: Callable[[np.ndarray], object]) -> SegmentEncoder:
    """The encoder that tasks of one Python worker share."""
    return SegmentEncoder(path, value)


def text_batches(texts: list[str], most: int = 1 << 20) -> list[slice]:
    """Slices of about ``most`` characters each, whole texts."""
    out, first, size = [], 0, 0
    for last, text in enumerate(texts, 1):
        size += len(text)
        if size >= most or last == len(texts):
            out.append(slice(first, last))
            first, size = last, 0
    return out
