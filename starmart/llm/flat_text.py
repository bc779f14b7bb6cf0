"""Words, lines and shingles of many texts at once, as hashes in flat numpy arrays.

A word is a run of characters other than ASCII white space. Texts lie one after another in
one byte buffer; a 64-bit polynomial hash of any stretch of bytes is the difference of two
prefix sums, so no Python string is made for a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# An odd base and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
PLACES = np.random.default_rng(7919).integers(1, 2**63, 64, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of the base and of its inverse, as many as the longest buffer has needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 1 << 20)
            for name, base in (("up", BASE), ("down", INVERSE)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up[:n], self.down[:n]


_powers = _Powers()


class FlatTexts:
    """The texts of one Arrow column; NULL counts as empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        self.n = len(column)
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + self.n + 1] if self.n else np.zeros(1, np.int64)
        first, last = int(offsets[0]), int(offsets[-1])
        self.bytes = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
        self.offsets = offsets - first
        self._values = LOWER_VALUES if lower else BYTE_VALUES

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """The sum of one value per byte over each text."""
        return np.diff(np.r_[0, np.cumsum(marks)][self.offsets])

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and text numbers of the runs of marked bytes; no run reaches over two texts."""
        n = len(inside)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        cut = np.zeros(n + 1, bool)
        cut[self.offsets] = True
        before, after = np.r_[False, inside], np.r_[inside, False]
        starts = np.flatnonzero(after & (~before | cut))
        ends = np.flatnonzero(before & (~after | cut))
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each start to its end, alike wherever they stand."""
        up, down = _powers(len(self.bytes) + 1)
        sums = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum(self._values[self.bytes] * up[:-1], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash and the text number of every word, in order."""
        starts, ends, text = self.spans(~SPACE[self.bytes])
        return self.hashes(starts, ends), text


def windows(words: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words within a text, and the place of its first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words[:n] * PLACES[0]
    for i in range(1, width):
        total += words[i : n + i] * PLACES[i]
    at = np.flatnonzero(text[:n] == text[width - 1 :])
    return mixed(total[at]), at


def shingles(words: np.ndarray, text: np.ndarray, n_texts: int, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Every text's shingles with its number; a text of fewer words is one shingle of all of them."""
    found, at = windows(words, text, width)
    counts = np.bincount(text, minlength=n_texts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if not len(short):
        return found, text[at]
    firsts = np.searchsorted(text, short)
    total = mixed(counts[short].astype(np.uint64))
    for i in range(width - 1):
        has = counts[short] > i
        total[has] += words[firsts[has] + i] * PLACES[i + width]
    numbers = np.r_[text[at], short]
    order = np.argsort(numbers, kind="stable")
    return np.r_[found, mixed(total)][order], numbers[order]
