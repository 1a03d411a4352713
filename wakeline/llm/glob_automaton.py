"""Many glob patterns matched at once: a bit-parallel automaton (Shift-And) in NumPy.

Each pattern character is one bit of a row of 64-bit words, and the patterns lie
side by side. One step moves the bits of all patterns, for all texts of a batch.
``*`` stands for any characters but ``/``, ``**`` for any characters.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np


class GlobAutomaton:
    def __init__(self, patterns: Sequence[str]):
        parsed = [re.findall(rb"\*\*|.", p.encode(), re.DOTALL) for p in patterns]
        sizes = [1 + sum(x[:1] != b"*" for x in p) for p in parsed]
        words = -(-max(1, sum(sizes)) // 64)
        #: Per byte: bits entered from the bit before, and bits that stay.
        self.enter, self.stay = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
        self.start = np.zeros(words, np.uint64)
        self.last = np.cumsum(sizes) - 1
        for pattern, end, size in zip(parsed, self.last, sizes):
            bit = end - size + 1
            self.start[bit // 64] |= np.uint64(1) << np.uint64(bit % 64)
            for part in pattern:
                bit += part[:1] != b"*"
                mask = np.uint64(1) << np.uint64(bit % 64)
                if part == b"**":
                    self.stay[:, bit // 64] |= mask
                elif part == b"*":
                    self.stay[np.arange(256) != ord("/"), bit // 64] |= mask
                else:
                    self.enter[part[0], bit // 64] |= mask

    def match(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which pattern (column) matches which whole text (row) of consecutive texts."""
        order = np.argsort(-np.diff(bounds), kind="stable")
        begin, size = bounds[:-1][order], np.diff(bounds)[order]
        state = np.tile(self.start, (len(order), 1))
        one, top = np.uint64(1), np.uint64(63)
        open_ = len(order)
        for step in range(int(size[0]) if len(size) else 0):
            open_ = int(np.searchsorted(-size[:open_], -step, "left"))
            byte, now = data[begin[:open_] + step], state[:open_]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:open_] = (moved & self.enter[byte]) | (now & self.stay[byte])
        found = np.empty((len(order), len(self.last)), bool)
        found[order] = (state[:, self.last // 64] >> (self.last % 64).astype(np.uint64)) & one
        return found
