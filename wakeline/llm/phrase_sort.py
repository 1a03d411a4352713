"""Word windows of texts, and their counts by a multikey three-way quicksort.

A window holds up to four successive words as small integers, padded with -1 where
its piece of text ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

DEPTH = 4
#: Partitions of at most this many windows are finished by one plain sort.
SMALL = 50_000

_WORD_GAP = np.zeros(256, bool)
_WORD_GAP[[9, 32]] = True
_PIECE_END = np.zeros(256, bool)
_PIECE_END[[10, 11, 12, 13, *b".,;:!?"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Coded:
    """Words of texts as places in ``names``; ``piece`` grows from one piece of text to the next."""

    names: pa.Array
    code: np.ndarray
    piece: np.ndarray


def coded_words(data: np.ndarray, bounds: np.ndarray) -> Coded:
    """Words of consecutive texts, A to Z in lower case; text i has the bytes from ``bounds[i]`` on."""
    ends = _PIECE_END[data]
    inside = ~(ends | _WORD_GAP[data])
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    ends[edges] = True  # counted at a text's first byte, before any of its words is placed
    piece = np.cumsum(ends, dtype=np.int32)[starts]
    letters = _LOWER[data[inside]]
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    named = words.dictionary_encode()
    return Coded(named.dictionary, named.indices.to_numpy(), piece)


def windows(words: Coded) -> np.ndarray:
    """For each word, itself and the next three of its piece: an array with a row for each depth."""
    out = np.full((DEPTH, len(words.code)), -1, np.int32)
    for d in range(min(DEPTH, len(words.code))):
        n = len(words.code) - d
        out[d, :n] = np.where(words.piece[d:] == words.piece[:n], words.code[d:], -1)
    return out


def quicksort(columns: np.ndarray, weight: np.ndarray, least: int = 1) -> np.ndarray:
    """An order in which windows that begin alike stand together, down to the last column.

    Each step parts windows into smaller, equal and greater ones by one word; only the
    equal ones go on to the next word. Parts whose weights sum to less than ``least``
    are abandoned: no beginning in them can reach it.
    """
    done = [np.zeros(0, np.int64)]
    open_parts = [(np.arange(columns.shape[1]), 0)]
    while open_parts:
        rows, depth = open_parts.pop()
        if weight[rows].sum() < least:
            continue
        if depth == len(columns):
            done.append(rows)
        elif len(rows) <= SMALL:
            done.append(rows[np.lexsort(columns[depth:, rows][::-1])])
        else:
            word = columns[depth, rows]
            pivot = np.partition(word[:: len(word) // 99], 50)[50]
            open_parts += [(rows[word > pivot], depth), (rows[word == pivot], depth + 1), (rows[word < pivot], depth)]
    return np.concatenate(done)


def counts_by_depth(columns: np.ndarray, weight: np.ndarray, least: int, depths: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of ``depths``, all beginnings of so many words with a weight of ``least`` or more, and their weights."""
    order = quicksort(columns, weight, least)
    columns, weight = columns[:, order], weight[order]
    new = np.zeros(len(order), bool)
    new[:1] = True
    found = []
    for depth, column in enumerate(columns, 1):
        new[1:] |= column[1:] != column[:-1]
        if depth in depths:
            starts = np.flatnonzero(new)
            total = np.add.reduceat(weight, starts) if len(starts) else weight[:0]
            keep = (total >= least) & (column[starts] >= 0)
            found.append((columns[:depth, starts[keep]], total[keep]))
    return found
