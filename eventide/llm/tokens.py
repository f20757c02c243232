"""Token ids of whole texts with a cache of words, from a ``tokenizers`` file.

Byte-pair merging never crosses the pieces into which a tokenizer splits a
text, and frequent words make up most of a corpus.  So a text is cut at places
where the split surely cuts too, and the ids of each part are remembered.  A
text for which the cuts aren't certain is encoded in one go.  The ids are those
of ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np

#: Remembered parts for one Python worker; about 60 MB.
CACHED = 400_000
#: A word of Latin letters, and marks that a split never joins to letters.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|#$%&*<>()-]*)")


def _byte_letters() -> dict[int, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


_LETTERS = _byte_letters()


class _Unsure(Exception):
    """White space stands where the split may cut elsewhere."""


class WordCache(dict):
    """From a part of a text to its ids, as little-endian bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec.get("added_tokens", ())]
        self.width = np.dtype(np.uint32 if len(spec["model"]["vocab"]) + len(self.special) > 1 << 16 else np.uint16)
        #: Vocabularies with word ends drop white space and case.
        self.ends = bool(spec["model"].get("end_of_word_suffix"))
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, part: str) -> bytes:
        plain = _PLAIN.fullmatch(part)
        if plain and plain[2]:
            ids = self[plain[1]] + self._marks(plain[2])
        elif plain:
            ids = self._merged(part)
        elif part != "\n" and part[part[:1] == " " :].strip() != part[part[:1] == " " :] or part in ("", " "):
            raise _Unsure
        else:
            ids = self._pack(self.whole(part))
        if len(self) < CACHED:
            self[part] = ids
        return ids

    def _marks(self, marks: str) -> bytes:
        """Ids of marks that follow a word; kept under a key that no part has."""
        key = "\n" + marks
        if key not in self:
            self[key] = self._merged(marks)
        return self[key]

    def _merged(self, piece: str) -> bytes:
        """Ids of a piece that the split leaves whole."""
        if self.ends:
            piece = piece.lower()
        if not piece.isascii() or " " in piece:
            piece = piece.encode().decode("latin-1").translate(_LETTERS)
        return self._pack([t.id for t in self.merge(piece)])

    def _pack(self, ids: list[int]) -> bytes:
        return array("I" if self.width == np.uint32 else "H", ids).tobytes()

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of ``text``; none for null."""
        if not text:
            return np.empty(0, np.uint32)
        if any(s in text for s in (*self.special, "\x1c", "\x1d", "\x1e", "\x1f", "\0")):
            return np.array(self.whole(text), np.uint32)
        if self.ends:
            parts = text.split()
        else:
            parts = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        try:
            return np.frombuffer(b"".join(map(self.__getitem__, parts)), self.width).astype(np.uint32)
        except _Unsure:
            return np.array(self.whole(text), np.uint32)


@lru_cache(maxsize=2)
def word_cache(path: str) -> WordCache:
    """One cache for each file and Python worker."""
    return WordCache(path)
