"""Words and shingles of Arrow text batches, hashed with NumPy.

Words are runs of characters other than U+0020 and U+0009 to U+000D. A batch is
worked on in slices of a few megabytes, so memory does not follow batch size;
one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
SHINGLE_WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection that spreads all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _stream(n: int, seed: int) -> np.ndarray:
    step = np.uint64(0x9E3779B97F4A7C15)
    return mix(np.arange(1, n + 1, dtype=np.uint64) * step + np.uint64(seed))


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space, digits and ASCII punctuation: what lies between words of letters.
NO_LETTER = np.arange(256) < 128
NO_LETTER[[*range(65, 91), *range(97, 123)]] = False
_PLAIN = _stream(256, 7)
_FOLDED = _PLAIN.copy()
_FOLDED[65:91] = _PLAIN[97:123]
_PLACE = _stream(SHINGLE_WORDS, 99) | np.uint64(1)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, row boundaries in them); null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


@dataclass
class Words:
    """Hashes of the words of consecutive texts: text i has ``hashes[ends[i]:ends[i + 1]]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def hash_words(
    data: np.ndarray, bounds: np.ndarray, fold: bool = True, gaps: np.ndarray = SPACE, parts: np.ndarray | None = None
) -> Words:
    """64-bit word hashes; ``fold`` takes A-Z as a-z, ``gaps`` marks the bytes between words.

    ``starts`` is the byte where each word begins; ``parts`` marks places in ``data``
    where a new one begins without a gap.
    """
    inside = ~gaps[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    if parts is not None:
        first |= parts & inside
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    ends = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends)
    lengths = np.diff(starts, append=len(data))
    offset = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    weights = _stream(int(lengths.max()), 3) | np.uint64(1)
    letters = np.where(gaps, 0, _FOLDED if fold else _PLAIN)[data[starts[0] :]] * weights[offset]
    return Words(mix(np.add.reduceat(letters, starts - starts[0])), starts, ends)


def hash_shingles(words: Words) -> Iterator[np.ndarray]:
    """Per text, its sorted distinct 5-word shingles as positive 63-bit hashes.

    A text of one to four words has its whole word sequence as one shingle; a
    text without words has none.
    """
    h, n = words.hashes, SHINGLE_WORDS
    windows = np.zeros(max(0, len(h) - n + 1), np.uint64)
    for j in range(n):
        windows += h[j : j + len(windows)] * _PLACE[j]
    windows = mix(windows) >> np.uint64(1)
    for a, b in zip(words.ends[:-1], words.ends[1:]):
        if b - a >= n:
            yield np.unique(windows[a : b - n + 1])
        elif b > a:
            short = (h[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([short])) >> np.uint64(1)
        else:
            yield np.zeros(0, np.uint64)
