"""Cutting stock by column generation: fewest bins for a histogram of item sizes."""

from __future__ import annotations

import numpy as np

MAX_ROUNDS = 4000
#: The search ends when at most this share of bins could still be saved.
GAP = 0.001


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of one bin, any size used any number of times (knapsack)."""
    best = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(sizes, room, "right")
        best[room] = best[room - 1]
        if fitting:
            worth = values[:fitting] + best[room - sizes[:fitting]]
            k = int(worth.argmax())
            if worth[k] > best[room] + 1e-12:
                best[room], chosen[room] = worth[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return best[capacity], pattern


def solve_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows: how many of each size) and how often to use each, possibly fractional.

    The linear program starts from bins of one size each. The dual values of its
    basis price new patterns; the pattern worth most enters until none is worth
    more than the bin it costs. Every basis on the way covers the histogram, so
    stopping early costs bins, never items; a best pattern worth w proves that at
    most the share 1 - 1 / w of them could be saved.
    """
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1.0 / np.diag(basis))
    used = inverse @ counts
    for _ in range(MAX_ROUNDS):
        worth, pattern = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if worth <= 1 + GAP:
            break
        column = inverse @ pattern
        ratio = np.where(column > 1e-9, used / np.where(column > 1e-9, column, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        used = np.maximum(used - step * column, 0)
        used[out] = step
        pivot = inverse[out] / column[out]
        inverse -= np.outer(column, pivot)
        inverse[out] = pivot
        basis[:, out] = pattern
    return basis.T, used


def pack_histogram(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Whole bins for all items: (how many such bins, {size: items in each}).

    Pattern uses are rounded down; the few items this leaves, less than a bin for
    each size, are placed largest first where they fit most tightly.
    """
    if not len(sizes):
        return []
    patterns, used = solve_patterns(sizes, counts, capacity)
    times = np.floor(used + 1e-6).astype(int)
    while (patterns.T @ times > counts).any():
        times[np.flatnonzero(patterns[:, np.argmax(patterns.T @ times - counts)] * times)[0]] -= 1
    bins = [(int(t), {int(s): int(n) for s, n in zip(sizes, p) if n}) for t, p in zip(times, patterns) if t]
    rest = counts - patterns.T @ times
    open_: list[tuple[int, dict[int, int]]] = []
    for size, n in sorted(zip(sizes.tolist(), rest.astype(int).tolist()), reverse=True):
        for _ in range(n):
            fits = [i for i, (room, _) in enumerate(open_) if room >= size]
            if fits:
                i = min(fits, key=lambda i: open_[i][0])
                room, items = open_[i]
            else:
                i, room, items = len(open_), capacity, {}
                open_.append((room, items))
            items[size] = items.get(size, 0) + 1
            open_[i] = (room - size, items)
    return bins + [(1, items) for _, items in open_]
