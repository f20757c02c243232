"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Works on the UTF-8 bytes of an Arrow column, so no Python object is made for
a word.  Equal words have equal hashes; two different words share one with a
chance of about 2**-64.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words of this many bytes and more are hashed one by one.
LONGEST = 1 << 16
#: Bytes hashed at once, which bounds the working memory.
PIECE = 1 << 19
_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


def _classes(keep_marks: bool) -> np.ndarray:
    """Byte to value: 0 separates words, A-Z read as a-z."""
    table = np.arange(256, dtype=np.uint64) + 1
    table[list(_SPACES)] = 0
    if not keep_marks:
        marks = [b for b in range(128) if not chr(b).isalnum()]
        table[marks] = 0
    table[65:91] = table[97:123]
    return table


#: Words between white space, and words of letters and digits only.
WHITE, ALNUM = _classes(True), _classes(False)


def _powers() -> np.ndarray:
    out = np.full(LONGEST, 0x9E3779B97F4A7C15, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def give_back() -> None:
    """Return freed memory to the system, which Arrow and the C library keep in reserve.

    A Python worker lives on through stages that need the memory elsewhere.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(text: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text, at least one row each.

    After the last one, unused memory is given back.
    """
    lengths = np.asarray(pc.fill_null(pc.binary_length(text), 0)).astype(np.int64)
    block = np.concatenate([[0], np.cumsum(lengths)[:-1]]) // size if len(lengths) else lengths
    cuts = np.flatnonzero(np.diff(block)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(lengths)]):
        if b > a:
            yield int(a), int(b)
    give_back()


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets where each begins (null: empty)."""
    text = pc.fill_null(text.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(text: pa.Array, classes: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words begin."""
    data, offsets = text_bytes(text)
    inside = (classes > 0)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    last[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data), PIECE))
    for a, b in zip(cuts, [*cuts[1:], len(starts)]):
        if b > a:
            piece = slice(starts[a], stops[b - 1])
            hashes[a:b] = _hashed(classes[data[piece]][inside[piece]], stops[a:b] - starts[a:b])
    return hashes, np.searchsorted(starts, offsets)


def _hashed(letters: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hashes of words that follow each other without separators."""
    at = np.cumsum(length) - length
    place = np.arange(len(letters)) - np.repeat(at, length)
    hashes = mix(np.add.reduceat(letters * _POWERS[place % LONGEST], at) + length.astype(np.uint64))
    for i in np.flatnonzero(length >= LONGEST):
        word = letters[at[i] : at[i] + length[i]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every ``k`` successive words of one text, in order.

    A shorter text is one shingle of all its words; no words give none.
    """
    if not len(words):
        return words
    k = min(k, len(words))
    h = np.full(len(words) - k + 1, k, np.uint64)
    for i in range(k):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - k + 1 + i]
    return mix(h)
