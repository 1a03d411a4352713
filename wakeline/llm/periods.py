"""Runs of repeated words: stretches that repeat with a period, found by seed and extension.

A run of period q and at least max(12, 2 q) words equals itself q words on for at least
max(q, 12 - q) words, so both places begin with the same k words, for k = 6 below a period
of 12 and for k = 12, 24, 48, ... up to twice that. For each k, places with the same k words
are paired within that distance and extended word by word.
"""

from __future__ import annotations

import numpy as np

LEAST_WORDS = 12


def _names(names: np.ndarray, shift: int) -> np.ndarray:
    """Names of what two earlier names ``shift`` apart cover, or -1 where it occurs only once."""
    there = np.flatnonzero((names[: len(names) - shift] >= 0) & (names[shift:] >= 0)) if shift < len(names) else np.zeros(0, np.int64)
    out = np.full(len(names), -1, np.int64)
    key = names[there] * (names.max(initial=0) + 1) + names[there + shift]
    _, which, count = np.unique(key, return_inverse=True, return_counts=True)
    again = count[which] > 1
    out[there[again]] = which[again]
    return out


def _between(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``low`` up to but not including ``high``, each with the row it is for."""
    length = np.maximum(high - low, 0)
    row = np.repeat(np.arange(len(low)), length)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length) + low[row]


def _seeds(names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags below 2 k at which the same k words stand again.

    Places at most k / 2 apart form a chain: all between its ends has that period, which
    only its first pair needs to tell. A run of another period begins where a chain does,
    on one of its two sides, so pairs of two later members of chains are left out. That
    keeps the number of pairs in step with the number of words.
    """
    place = np.flatnonzero(names >= 0)
    place = place[np.argsort(names[place], kind="stable")]
    name, far = names[place], 4 * len(names) + 4 * k
    key = name * far + place
    step = np.diff(key, prepend=-far)
    first = np.flatnonzero(step > k // 2)
    next_chain = np.append(first[1:], len(place))
    after, partner = _between(next_chain, np.searchsorted(key, key[first] + 2 * k))
    before, earlier = _between(np.searchsorted(key, key[first] - 2 * k, "right"), first)
    near = first[next_chain > first + 1]
    i = np.concatenate([place[first[after]], place[earlier], place[near]])
    lag = np.concatenate([place[partner], place[first[before]], place[near + 1]]) - i
    wanted = lag >= (k if k >= LEAST_WORDS else 1)
    return i[wanted], lag[wanted]


def _same(words: np.ndarray, i: int, j: int) -> int:
    """How many words from ``i`` on equal those from ``j`` on, for i < j."""
    done, step = 0, 32
    while j + done < len(words):
        end = min(step, len(words) - j - done)
        other = words[i + done : i + done + end] != words[j + done : j + done + end]
        if other.any():
            return done + int(other.argmax())
        done += end
        step *= 2
    return done


def runs(code: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of each run, by start and period.

    ``code`` has a number for each word and ``text`` the number of its text, in order. No
    run goes beyond its text; places count over all texts.
    """
    if len(code) < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    words = text.astype(np.int64) * (int(code.max()) + 1) + code
    pair = _names(np.unique(words, return_inverse=True)[1], 1)
    four = _names(pair, 2)
    names, k = _names(four, 2), 6
    found: dict[tuple[int, int], int] = {}
    while (names >= 0).any():
        i, lag = _seeds(names, k)
        order = np.lexsort((i, lag))
        i, lag = i[order], lag[order]
        fresh = np.ones(len(i), bool)
        fresh[1:] = (lag[1:] != lag[:-1]) | (i[1:] > i[:-1] + k)
        covered: dict[int, int] = {}
        for start, period in zip(i[fresh].tolist(), lag[fresh].tolist()):
            if start < covered.get(period, 0):
                continue
            same = k + _same(words, start + k, start + period + k)
            covered[period] = start + same
            if same >= max(period, LEAST_WORDS - period):
                span = (start, same + period)
                found[span] = min(period, found.get(span, period))
        names, k = _names(names, k), 2 * k
    rows = sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))
    return np.array(rows, np.int64).reshape(-1, 3)
