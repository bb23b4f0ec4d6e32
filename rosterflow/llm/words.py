"""Hashes of all words of a batch of texts at once, straight from Arrow's buffers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed in one go; a longer document is split between words.
BLOCK = 1 << 20


@dataclass
class Words:
    """Words in order: the row of the batch, the bytes it covers in the row's text, and its hash (A-Z in lower case)."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    if not _powers or len(_powers[0]) < n:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        _powers[:] = [np.cumprod(np.full(max(n, BLOCK) + 1, b, np.uint64)) for b in (BASE, inverse)]
    return _powers[0], _powers[1]


def split_words(texts: pa.StringArray, apart: np.ndarray = SPACE) -> Iterator[Words]:
    """Words of all texts (separated by the bytes marked in ``apart``, at first ASCII white space) in blocks; no row is in two blocks unless it fills one alone."""
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(int(np.searchsorted(offsets, offsets[first] + BLOCK, side="right")) - 1, first + 1)
        low, high = offsets[first], offsets[last]
        parts = []
        while low < high:
            cut = high
            if high - low > 2 * BLOCK:  # one long text
                cut = low + BLOCK
                while cut < high and not apart[data[cut]]:
                    cut += 1
            parts.append(_hashed(data[low:cut], low, offsets[first : last + 1], apart))
            low = cut
        if parts:
            row, start, end, hashes = (np.concatenate(x) for x in zip(*parts))
            yield Words(row + first, start - offsets[first + row], end - offsets[first + row], hashes)
        first = last


def _hashed(data: np.ndarray, at: int, offsets: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, ...]:
    inside = np.concatenate([[False], ~apart[data], [False]])
    borders = offsets[(offsets > at) & (offsets < at + len(data))] - at
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    starts[borders] = inside[borders + 1]
    ends[borders - 1] = inside[borders]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = powers(len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up[: len(data)])])
    hashes = mix((total[end] - total[start]) * down[start])
    return np.searchsorted(offsets, start + at, side="right") - 1, start + at, end + at, hashes


def shingles(words: Words, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``gram`` words in one text: the index of its first word, and its hash."""
    n = len(words.hash) - gram + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for j in range(gram):
        h = h * BASE + words.hash[j : j + n]
    same = np.flatnonzero(words.row[:n] == words.row[gram - 1 :])
    return same, mix(h[same])


class HashSet:
    """A sorted set of hashes behind a small table that rejects most others at once."""

    def __init__(self, hashes: np.ndarray):
        self.sorted = np.unique(hashes)
        self.table = np.zeros(1 << 20, bool)
        self.table[(self.sorted >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Indexes of the hashes that are in the set."""
        maybe = np.flatnonzero(self.table[(hashes >> np.uint64(44)).astype(np.int64)])
        if not len(maybe) or not len(self.sorted):
            return maybe[:0]
        at = np.minimum(np.searchsorted(self.sorted, hashes[maybe]), len(self.sorted) - 1)
        return maybe[self.sorted[at] == hashes[maybe]]
