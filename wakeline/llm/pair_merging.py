"""Byte pair merging of many words at once, each over a segment tree of its adjacent pairs.

A leaf holds the rank of the pair that begins at its symbol, and the place to settle
ties, so that the root names the leftmost pair of lowest rank. A merge changes three
leaves and what stands above them; a word is done when its root is empty.
"""

from __future__ import annotations

import numpy as np

NONE = np.iinfo(np.int64).max
#: Leaves that are worked on together.
LEAVES = 1_000_000


class PairMerger:
    """Merges by ``pairs``, rows of (left id, right id, merged id) from the lowest rank up."""

    def __init__(self, pairs: np.ndarray):
        key = pairs[:, 0].astype(np.int64) << 32 | pairs[:, 1]
        order = np.argsort(key, kind="stable")
        self.key, self.rank, self.merged = np.append(key[order], NONE), np.append(order, 0), pairs[:, 2]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of adjacent symbols; -1 where they do not merge or there is none."""
        key = left.astype(np.int64) << 32 | right
        place = np.searchsorted(self.key[:-1], key)
        return np.where((self.key[place] == key) & (left >= 0) & (right >= 0), self.rank[place], -1)

    def merge(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive words after all merges, and their boundaries; ``ends`` has those of the symbols."""
        length = np.diff(ends)
        size = np.left_shift(1, np.ceil(np.log2(np.maximum(length, 1))).astype(np.int64))
        merged = np.full(len(symbols), -1, np.int64)
        for width in np.unique(size).tolist():
            alike = np.flatnonzero(size == width)
            step = max(1, LEAVES // width)
            for words in (alike[i : i + step] for i in range(0, len(alike), step)):
                row = np.repeat(np.arange(len(words)), length[words])
                column = np.arange(len(row)) - np.repeat(np.cumsum(length[words]) - length[words], length[words])
                from_place = ends[words][row] + column
                table = np.full((len(words), width + 1), -1, np.int64)
                table[row, column] = symbols[from_place]
                self._merge_alike(table, width)
                merged[from_place] = table[row, column]
        kept = merged >= 0
        return merged[kept], np.concatenate([[0], np.cumsum(kept)])[ends]

    def _merge_alike(self, symbols: np.ndarray, width: int) -> None:
        """Merges words of at most ``width`` symbols, a power of two; what a merge swallows becomes -1."""
        words = np.arange(len(symbols))
        places = np.arange(width)
        after = np.tile(places + 1, (len(symbols), 1))
        before = np.tile(np.arange(width + 1) - 1, (len(symbols), 1))
        tree = np.full((len(symbols), 2 * width), NONE)
        rank = self._rank(symbols[:, :-1], symbols[:, 1:])
        tree[:, width:] = np.where(rank < 0, NONE, rank * width + places)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        while len(words := words[tree[words, 1] < NONE]):
            rank, place = np.divmod(tree[words, 1], width)
            swallowed = after[words, place]
            following = after[words, swallowed]
            previous = before[words, place]
            symbols[words, place] = self.merged[rank]
            symbols[words, swallowed] = -1
            after[words, place] = following
            before[words, following] = place
            rank = self._rank(symbols[words, place], symbols[words, following])
            tree[words, width + swallowed] = NONE
            tree[words, width + place] = np.where(rank < 0, NONE, rank * width + place)
            has = previous >= 0
            rank = self._rank(symbols[words[has], previous[has]], symbols[words[has], place[has]])
            tree[words[has], width + previous[has]] = np.where(rank < 0, NONE, rank * width + previous[has])
            changed = width + np.stack([place, swallowed, np.where(has, previous, place)])
            while changed[0, 0] > 1:
                changed //= 2
                tree[words, changed] = np.minimum(tree[words, 2 * changed], tree[words, 2 * changed + 1])
