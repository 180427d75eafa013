"""Vectorised word splitting and hashing of whole text columns.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r`` in the UTF-8 text.
All texts of an Arrow batch lie in one byte buffer, so one pass of array operations finds and
hashes every word of the batch; no Python object is made per word.  Batches are cut into blocks
of bounded size, and a text longer than a block makes a block of its own.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x *= MIX_1
    x ^= x >> np.uint64(27)
    x *= MIX_2
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_CODES_LOWER = _CODES[_LOWER]
_CODES_PLAIN = np.where(np.isin(_LOWER, np.frombuffer(string.punctuation.encode(), np.uint8)), np.uint64(0), _CODES_LOWER)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        _powers = (made[0], made[1])
    return _powers


@dataclass
class Words:
    """The words of a block of texts, in order: ``row`` r holds words ``first[r]:first[r + 1]``."""

    data: np.ndarray  # the block's bytes
    start: np.ndarray  # first byte of each word in data
    end: np.ndarray  # byte after each word
    first: np.ndarray  # number of words before each text, and of all at the end
    text_start: np.ndarray  # first byte of each text, and the byte after the last text

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False, plain: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` ignores the case of A-Z, ``plain`` also ASCII
        punctuation at the word's end."""
        codes = _CODES_PLAIN if plain else _CODES_LOWER if lower else _CODES
        n = len(self.data)
        power, inverse = _powers_up_to(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[self.data] * power[:n], out=total[1:])
        return mix((total[self.end] - total[self.start]) * inverse[self.start])


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks: first row, row after the last, the bytes and the offsets
    of the texts in them.  A null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if n == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def split_words(data: np.ndarray, offsets: np.ndarray, inner: np.ndarray | None = None) -> Words:
    """Find the words of a block of texts.  ``inner`` says which bytes are in words, if not all but white space."""
    inner = ~_SPACE[data] if inner is None else inner
    begins = inner.copy()
    begins[1:] &= ~inner[:-1]
    ends = inner.copy()
    ends[:-1] &= ~inner[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inner[edges]
    ends[edges - 1] = inner[edges - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets), offsets)


def word_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """The words of a string column, block by block: first row, row after the last, words."""
    for at, to, data, offsets in text_blocks(column, block_bytes):
        yield at, to, split_words(data, offsets)


def sorted_distinct(*places: np.ndarray) -> np.ndarray:
    """The distinct values of some arrays, in ascending order.

    Sorting takes a fraction of the time of ``np.unique``, which hashes, for places that are nearly in order."""
    merged = np.sort(np.concatenate(places), kind="stable")
    keep = np.ones(len(merged), bool)
    np.not_equal(merged[1:], merged[:-1], out=keep[1:])
    return merged[keep]


def windows(words: Words, hashes: np.ndarray, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text.

    Returns the hashes, each run's first word, and the number of runs before each text (with the
    total at the end).  With ``short``, a text of fewer words gives one run of all its words.
    """
    counts = words.counts
    runs = np.maximum(counts - size + 1, 0)
    if short:
        runs = np.where((counts > 0) & (runs == 0), 1, runs)
    first = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    factor = np.uint64(_BASE)
    if not short:
        out = hashes[at]
        for k in range(1, size):
            out = out * factor + hashes[at + k]
        return mix(out), at, first
    last = np.repeat(words.first[1:], runs)
    out = hashes[at]
    for k in range(1, size):
        there = at + k < last
        out = np.where(there, out * factor + hashes[np.minimum(at + k, len(hashes) - 1)], out * factor)
    return mix(out), at, first
