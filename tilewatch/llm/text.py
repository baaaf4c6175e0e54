"""Hashes of words and word spans over Arrow text columns, many texts at a time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
BLANKS = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(20).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_ALL = np.arange(256, dtype=np.uint8)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_BLANK = np.isin(_ALL, np.frombuffer(BLANKS, np.uint8))
_IS_PUNCTUATION = (_ALL < 128) & ~np.array([chr(b).isalnum() for b in range(256)])

#: How a text is read as words: (hash symbol of each byte, whether the byte separates words).
AS_WRITTEN = (_SYMBOLS, _IS_BLANK)
LOWER_CASE = (_SYMBOLS[_LOWER], _IS_BLANK)
LETTERS = (_SYMBOLS[_LOWER], _IS_PUNCTUATION)
#: Lines in place of words; empty lines don't count.
LINES = (_SYMBOLS, _ALL == ord("\n"))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, np.uint64(b))], dtype=np.uint64)
                 for b in (_BASE, pow(_BASE, -1, 2**64)))


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(2 * BLOCK, 1 << size.bit_length()))


def word_hashes(texts: pa.Array, reading: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word: those of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``. A null text has no words."""
    symbols, separates = reading
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ended = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, offsets, data = ended.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[: offsets[-1]] if data else np.empty(0, np.uint8)
    hashes, begins, start = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while start < len(data):
        stop = min(start + BLOCK, len(data))
        while not separates[data[stop - 1]]:  # a word is never cut
            ahead = separates[data[stop: stop + BLOCK]]
            stop += int(ahead.argmax()) + 1 if ahead.any() else len(ahead)
        part = data[start:stop]
        inside = ~separates[part]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if inside[0]:
            edges = np.r_[0, edges]
        begin, end = edges[::2], edges[1::2]
        powers, inverses = _tables(len(part))
        sums = np.cumsum(symbols[part] * powers[: len(part)], dtype=np.uint64)
        before = np.where(begin > 0, sums[begin - 1], np.uint64(0))
        hashes.append(mixed((sums[end - 1] - before) * inverses[begin]))
        begins.append(begin + start)
        start = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


class Spans:
    """Hashes of any spans of a sequence of word hashes, each in constant time."""

    def __init__(self, words: np.ndarray):
        powers, self._inverses = _tables(len(words))
        self._sums = np.r_[np.uint64(0), np.cumsum(words * powers[: len(words)], dtype=np.uint64)]

    def hashes(self, begin: np.ndarray, length) -> np.ndarray:
        span = (self._sums[begin + length] - self._sums[begin]) * self._inverses[begin]
        return mixed(span + np.asarray(length).astype(np.uint64))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    return np.unique(Spans(words).hashes(np.arange(len(words) - size + 1), size))
