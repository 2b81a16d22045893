"""Word layout of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a longest run of bytes other than space and the controls 9 to 13. Texts are handled in
chunks of a few hundred kilobytes (a longer text is a chunk of its own), so memory follows the
longest text and not the Arrow batch, and no Python loop runs over words.

Hashes are polynomials modulo 2**64 with an odd base, read off running totals, so the hash of any
span costs one subtraction and one multiplication; a final mix spreads the bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93

def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64."""

    def row(factor: int, size: int) -> np.ndarray:
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return np.multiply.outer(row(pow(base, 1024, 1 << 64), n // 1024 + 1), row(base, 1024)).ravel()[:n]


def inverse_powers(base: int, n: int) -> np.ndarray:
    return powers(pow(base, -1, 1 << 64), n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def totals(values: np.ndarray) -> np.ndarray:
    """Running totals with a leading zero, in the dtype of the values (int64 for bools and bytes)."""
    dtype = np.uint64 if values.dtype == np.uint64 else np.int64
    out = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, out=out[1:], dtype=dtype)
    return out


class Words:
    """The words of consecutive texts that share one byte buffer.

    ``start`` and ``end`` are byte positions of each word; ``first[i]:first[i + 1]`` are the words of
    text i; ``bounds`` are the byte limits of the texts.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.bounds = bounds
        ink = ~_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        before = np.zeros(len(data), bool)
        after = np.zeros(len(data), bool)
        before[1:], after[:-1] = ink[:-1], ink[1:]
        self.ink = ink
        self.start = np.flatnonzero(ink & (~before | cut[:-1]))
        self.end = np.flatnonzero(ink & (~after | cut[1:])) + 1
        self.first = np.searchsorted(self.start, bounds)
        self._hash: np.ndarray | None = None
        self._total: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def joined(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The texts with one space after each word, and where each word starts and ends in them."""
        follows = np.zeros(len(self.data), bool)
        follows[self.end[self.end < len(self.data)]] = True
        kept = self.ink | follows
        place = totals(kept)
        return np.where(self.ink, self.data, 32).astype(np.uint8)[kept].tobytes(), place[self.start], place[self.end]

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte spans."""
        if self._total is None:
            self._total = totals((self.data.astype(np.uint64) + np.uint64(1)) * powers(_BYTE_BASE, len(self.data)))
            self._down = inverse_powers(_BYTE_BASE, len(self.data) + 1)
        return mix((self._total[end] - self._total[start]) * self._down[start])

    @property
    def hash(self) -> np.ndarray:
        if self._hash is None:
            self._hash = self.span_hash(self.start, self.end)
        return self._hash

    @staticmethod
    def gram_hash(hashes: np.ndarray) -> np.ndarray:
        """The hash that ``grams`` gives to each row of word hashes."""
        return mix((hashes * powers(_WORD_BASE, hashes.shape[1])).sum(axis=1, dtype=np.uint64))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First-word positions and hashes of every run of n words inside one text."""
        at = np.arange(max(0, len(self.start) - n + 1))
        last = np.repeat(self.first[1:], self.counts)
        at = at[at + n <= last[: len(at)]]
        total = totals(self.hash * powers(_WORD_BASE, len(self.hash)))
        return at, mix((total[at + n] - total[at]) * inverse_powers(_WORD_BASE, len(self.hash) + 1)[at])


def chunks(texts: pa.Array, lower: bool = False, size: int = CHUNK_BYTES) -> Iterator[tuple[int, Words]]:
    """(number of the first text, words) for consecutive texts of about ``size`` bytes; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("" if not pa.types.is_binary(texts.type) and not pa.types.is_large_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, values = texts.buffers()
    limits = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    limits = limits.astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(limits, limits[at] + size, "right")) - 1)
        yield at, Words(data[limits[at] : limits[to]], limits[at : to + 1] - limits[at], lower)
        at = to
