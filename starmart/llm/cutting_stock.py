"""The cutting-stock problem over a histogram of lengths, by column generation.

The number of lengths is bounded, so the linear program stays small however many pieces
the histogram counts.
"""

from __future__ import annotations

import numpy as np


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable pattern that fits ``capacity``, by dynamic programming over the space used."""
    worth, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for space in range(int(sizes[0]), capacity + 1):
        n = np.searchsorted(sizes, space, "right")
        values = prices[:n] + worth[space - sizes[:n]]
        best = int(np.argmax(values))
        worth[space] = worth[space - 1]
        if values[best] > worth[space]:
            worth[space], taken[space] = values[best], best
    pattern, space = np.zeros(len(sizes), np.int64), capacity
    while space > 0:
        if taken[space] < 0:
            space -= 1
        else:
            pattern[taken[space]] += 1
            space -= int(sizes[taken[space]])
    return pattern, float(worth[capacity])


def first_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> np.ndarray:
    """One pattern per size (as columns) that together cover ``counts`` well, to start from.

    Each is filled from the largest size that is left, and used until one of its sizes runs
    out. Later patterns lack that size, so the columns are independent.
    """
    left, patterns = counts.astype(float), np.zeros((len(sizes), len(sizes)), np.int64)
    alive = np.ones(len(sizes), bool)
    while alive.any():
        pattern, space = np.zeros(len(sizes), np.int64), capacity
        for i in np.flatnonzero(alive)[::-1]:
            pattern[i] = min(space // sizes[i], max(1, int(left[i])))
            space -= int(pattern[i] * sizes[i])
        held = np.flatnonzero(pattern)
        times = left[held] / pattern[held]
        out = held[int(np.argmin(times))]
        left[held] -= times.min() * pattern[held]
        patterns[:, out], alive[out], left[out] = pattern, False, 0
    return patterns


def inverse_of(matrix: np.ndarray) -> np.ndarray:
    """The inverse by row elimination.

    Threaded linear algebra can hang in a process that also holds a Spark driver, so the
    solver keeps to element-wise operations.
    """
    n = len(matrix)
    work = np.concatenate([matrix.astype(float), np.eye(n)], axis=1)
    for i in range(n):
        best = i + int(np.argmax(np.abs(work[i:, i])))
        work[[i, best]] = work[[best, i]]
        work[i] /= work[i, i]
        factors = work[:, i].copy()
        factors[i] = 0
        rows = np.flatnonzero(factors)
        work[rows] -= factors[rows, None] * work[i]
    return work[:, n:]


def solve_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row) and how often to use each, as a fraction, to cover ``counts``.

    Each round a knapsack under the current prices finds the pattern that most improves the
    program, and a lower bound of the bins that any solution needs. It ends when no
    solution can save a whole bin, or after ``rounds``: any state is a valid covering.
    """
    demand = counts.astype(float)
    patterns = first_patterns(sizes, counts, capacity)
    inverse = inverse_of(patterns)
    least = float((sizes * counts).sum() / capacity)
    for i in range(rounds):
        uses = (inverse * demand).sum(axis=1)
        if uses.sum() <= np.ceil(least - 1e-6) + 1e-6:
            break
        pattern, worth = best_pattern(inverse.sum(axis=0), sizes, capacity)
        least = max(least, uses.sum() / worth)
        if worth <= 1 + 1e-9:
            break
        held = np.flatnonzero(pattern)
        enters = (inverse[:, held] * pattern[held]).sum(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            leaves = int(np.argmin(np.where(enters > 1e-9, uses / enters, np.inf)))
        patterns[:, leaves] = pattern
        if i % 200 == 199:
            inverse = inverse_of(patterns)
        else:
            row = inverse[leaves] / enters[leaves]
            inverse -= np.outer(enters, row)
            inverse[leaves] = row
    return patterns.T, np.maximum((inverse * demand).sum(axis=1), 0)


def pack_histogram(sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 3000) -> list[tuple[int, np.ndarray]]:
    """Bins as (number of equal bins, pieces of each size in one); every piece lies in exactly one.

    ``sizes`` ascend, each at most ``capacity``. The fractional uses of the patterns are
    rounded down; the few pieces left over go, longest first, into the fullest bin with room.
    """
    if not len(sizes):
        return []
    left, bins = counts.astype(np.int64).copy(), []
    patterns, uses = solve_patterns(sizes, counts, capacity, rounds)
    for pattern, use in zip(patterns, uses):
        held = pattern > 0
        times = int(min(use + 1e-9, (left[held] // pattern[held]).min())) if held.any() else 0
        if times:
            left -= times * pattern
            bins.append((times, pattern))
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rest: list[np.ndarray] = []
    for i in range(len(sizes) - 1, -1, -1):
        for _ in range(int(left[i])):
            space = next((s for s in range(int(sizes[i]), capacity + 1) if room[s]), None)
            if space is None:
                rest.append(np.zeros(len(sizes), np.int64))
                at, space = len(rest) - 1, capacity
            else:
                at = room[space].pop()
            rest[at][i] += 1
            room[space - int(sizes[i])].append(at)
    return bins + [(1, pattern) for pattern in rest]
