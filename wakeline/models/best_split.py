"""The exact best split of weighted rows by one feature, found by narrowing intervals.

The class weights left of a split decide its quality: the weighted Gini impurity falls as
``gain`` rises. Values are first counted in intervals, which tells the gain at every
interval's end. ``gain`` is convex in the class weights, so inside an interval no split
exceeds the best corner of the box between its two ends. Intervals that cannot beat the
best end found so far are dropped, the others are counted more finely, until none is left.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np

#: Differences of gain that count as a tie, as sums of weights are rounded.
TIE = 1e-13


@dataclass
class Intervals:
    """Rows counted in intervals of a feature's values, one array element each.

    The values reach from ``low`` to ``high``, both of which occur. ``within`` numbers the
    wider interval that an interval is part of; those of one are in order of their values.
    """

    within: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mass: np.ndarray
    rows: np.ndarray

    def where(self, chosen: np.ndarray) -> Intervals:
        return Intervals(*[values[chosen] for values in vars(self).values()])


def gain(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Sum over both sides of squared class weights by the side's weight; the last axis has the classes."""
    out = 0.0
    for side in (left, total - left):
        weight = side.sum(axis=-1)
        out = out + np.divide((side**2).sum(axis=-1), weight, out=np.zeros_like(weight), where=weight > 0)
    return out


def _bounds(before: np.ndarray, mass: np.ndarray, total: np.ndarray) -> np.ndarray:
    """What no split inside each interval exceeds."""
    k = len(total)
    if k > 10:
        return np.full(len(mass), np.inf)  # too many corners: look inside
    return np.max([gain(before + np.array(corner) * mass, total) for corner in product((0.0, 1.0), repeat=k)], axis=0)


def best_split(found: Intervals, total: np.ndarray, finer: Callable[[Intervals], Intervals]):
    """(feature, threshold, class weights up to it) of the best split, or None if no feature has two values.

    ``found`` has all rows, with the feature as ``within``. ``finer`` counts the rows of the
    given intervals in smaller ones. Of equally good splits the first feature's least
    threshold counts.
    """
    best = None
    start = np.zeros((int(found.within.max(initial=-1)) + 1, len(total)))
    while len(found.rows):
        # Summed for each wider interval alone, so that a class without rows stays at exactly 0.
        cuts = np.flatnonzero(np.diff(found.within)) + 1
        firsts = np.append(0, cuts)
        steps = [np.cumsum(np.vstack([start[found.within[at]], part]), axis=0) for at, part in zip(firsts, np.split(found.mass, cuts))]
        before, upto = np.concatenate([s[:-1] for s in steps]), np.concatenate([s[1:] for s in steps])
        ends = np.flatnonzero(((total - upto).sum(axis=1) > TIE) & (upto.sum(axis=1) > 0))
        if len(ends):
            gains = gain(upto[ends], total)
            ends, gains = ends[gains >= gains.max() - TIE], gains[gains >= gains.max() - TIE]
            at = np.lexsort((found.high[ends], found.feature[ends]))[0]
            end = ends[at]
            new = (float(gains.max()), int(found.feature[end]), float(found.high[end]), upto[end])
            if best is None or new[0] > best[0] + TIE or (new[0] > best[0] - TIE and new[1:3] < best[1:3]):
                best = new
        least = -np.inf if best is None else best[0] - TIE
        open_ = found.low < found.high
        open_[open_] = _bounds(before[open_], found.mass[open_], total) > least
        if not open_.any():
            break
        start, found = before[open_], finer(found.where(open_))
    return best and best[1:]
