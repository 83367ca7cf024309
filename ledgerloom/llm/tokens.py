"""Words and word shingles of whole Arrow text columns as 64-bit hashes, without a Python loop per word.

A word is a run of bytes other than the space and the control characters tab to carriage
return; A-Z count as a-z where asked.  Equal words have equal hashes in every process.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SEGMENT = 1 << 18  # bytes hashed at a time; only a longer single word raises it
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_LETTER_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, base & (2**64 - 1), np.uint64))])


class WordHasher:
    """Hashes the words of text columns; keeps its power tables between batches."""

    def __init__(self, lower: bool = True, spaces: bool = True, signs: bool = True):
        """``spaces=False``: hash white space too, for ``runs``.  ``signs=False``: ASCII punctuation parts words like a space."""
        codes = _LETTER_CODES.copy()
        if lower:
            codes[65:91] = codes[97:123]
        self.breaks = _SPACE.copy()
        if not signs:
            self.breaks[[i for i in range(33, 127) if not chr(i).isalnum()]] = True
        if spaces:
            codes[self.breaks] = 0
        self.codes = codes
        self._grow(_SEGMENT)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(n, _BASE), _powers(n, pow(_BASE, -1, 2**64))

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(hash of every word in order, offsets): text i has words ``offsets[i]:offsets[i + 1]``.  Null is an empty text."""
        raw, offsets = text_bytes(texts)
        starts = word_starts(raw, offsets, self.breaks)
        return self.runs(raw, starts), np.searchsorted(starts, offsets)

    def runs(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The hash of the bytes from each start to the next."""
        hashes = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(starts, starts[i] + _SEGMENT, "right")) - 1)
            end = int(starts[j]) if j < len(starts) else len(raw)
            if j == len(starts) - 1 and len(raw) - starts[i] <= _SEGMENT:
                j, end = len(starts), len(raw)
            lo = int(starts[i])
            if end - lo > len(self.up):
                self._grow(end - lo)
            at = starts[i:j] - lo
            hashes[i:j] = np.add.reduceat(self.codes[raw[lo:end]] * self.up[: end - lo], at) * self.down[at]
            i = j
        return mix(hashes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_starts(raw: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> np.ndarray:
    """Byte positions at which words begin; a text's first letter begins one whatever precedes it."""
    space = breaks[raw]
    begins = ~space
    begins[1:] &= space[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = ~space[firsts]
    return np.flatnonzero(begins)


def shingles(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every run of ``n`` words inside a text, offsets).  A text with fewer words, but at
    least one, has its whole sequence as its only shingle; an empty text has none."""
    lengths = np.diff(offsets)
    counts = np.where(lengths == 0, 0, np.maximum(lengths - n + 1, 1))
    out = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], counts)
    left = np.repeat(offsets[1:], counts) - at  # words from here to the end of the text
    hashes = np.zeros(len(at), np.uint64)
    for k in range(n):
        if len(words):
            there = left > k
            hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + np.where(there, words[np.minimum(at + k, len(words) - 1)], np.uint64(k + 1))
    return mix(hashes), out


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text, ascending, with new offsets."""
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts, dtype=np.uint16 if texts < 1 << 16 else np.int64), np.diff(offsets))
    order = np.argsort(values)
    order = order[np.argsort(owner[order], kind="stable")]  # a radix sort for 16-bit owners
    values, owner = values[order], owner[order]
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[first], np.concatenate([[0], np.cumsum(np.bincount(owner[first], minlength=texts))])
