"""Multiple-instance learning of sentence scores from labels of whole texts, in NumPy.

A sentence is a bag of hashed words with a logistic score. A text is positive
unless all of its sentences are negative (noisy-or), so labels of texts alone
teach which sentences make them positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wakeline.llm.word_hashing import NO_LETTER, hash_words, mix

BUCKETS = 1 << 18
#: Sentences end with . ! ? or a new line.
SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
#: Besides itself, a word stands for its first so many bytes, as endings vary.
STEMS = (4, 6, 8)
#: A feature is learned from if so many positive texts have it, and so many times as many as chance gives.
LEAST_TEXTS = 3
LEAST_LIFT = 4
STEPS = 300
RATE = 2.0
MOMENTUM = 0.9
PENALTY = 0.0002


@dataclass
class Sentences:
    """Words and stems of consecutive texts: feature ``words[i]`` stands in sentence ``of[i]``."""

    words: np.ndarray
    of: np.ndarray
    first: np.ndarray  # first sentence of each text, and the number of all sentences
    starts: np.ndarray  # byte where each sentence begins


def to_sentences(data: np.ndarray, bounds: np.ndarray) -> Sentences:
    """Cuts consecutive texts into sentences; an empty text is one sentence without words."""
    ends = np.flatnonzero(SENTENCE_END[data]) + 1
    starts = np.sort(np.concatenate([bounds[:-1], np.setdiff1d(ends, bounds)]))
    # An empty text shares its start with the next text, yet has a sentence of its own.
    own = np.arange(len(bounds) - 1) - np.searchsorted(bounds[:-1], bounds[:-1])
    first = np.append(np.searchsorted(starts, bounds[:-1]) + own, len(starts))
    words = hash_words(data, bounds, gaps=NO_LETTER)
    of = np.searchsorted(starts, words.starts, "right") - 1
    features = [words.hashes, *_stems(data, words.starts)]
    found = (np.concatenate(features) % np.uint64(BUCKETS)).astype(np.int32)
    return Sentences(found, np.tile(of, len(features)), first, starts)


def _stems(data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the first bytes of each word, of the whole word if it is shorter."""
    stem, inside = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    padded = np.append(data, np.zeros(max(STEMS), np.uint8))
    for k in range(max(STEMS)):
        byte = padded[starts + k]
        inside &= ~NO_LETTER[byte]
        small = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        stem = np.where(inside, stem * np.uint64(257) + small, stem)
        if k + 1 in STEMS:
            yield mix(stem + np.uint64(k))


def sentence_scores(weights: np.ndarray, bias: float, words: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    z = np.bincount(of, weights[words], n) + bias
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def text_scores(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Noisy-or of the sentence scores of each text."""
    return -np.expm1(np.add.reduceat(np.log1p(-np.minimum(scores, 1 - 1e-12)), first[:-1]))


def telling_words(words: np.ndarray, text: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Marks features that speak for a positive text by how many texts of either kind have them."""
    pairs = np.unique(text.astype(np.int64) * BUCKETS + words)
    found, sign = pairs % BUCKETS, positive[pairs // BUCKETS]
    yes, no = np.bincount(found[sign], minlength=BUCKETS), np.bincount(found[~sign], minlength=BUCKETS)
    expected = (no + 1) * positive.sum() / max(1, (~positive).sum())
    return (yes >= LEAST_TEXTS) & (yes > LEAST_LIFT * expected)


def fit(words: np.ndarray, of: np.ndarray, first: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of hashed words and the bias, by proximal descent on the likelihood of the texts' labels."""
    n, text = int(first[-1]), np.repeat(np.arange(len(positive)), np.diff(first))
    kept = telling_words(words, text[of], positive)[words]
    words, of = words[kept], of[kept]
    # Many sentences to a text must not make it positive from the start: there would be no slope to follow.
    weights, bias = np.zeros(BUCKETS), -max(4.0, 1.0 + np.log(n / len(positive)))
    speed, bias_speed = np.zeros(BUCKETS), 0.0
    for _ in range(STEPS):
        p = sentence_scores(weights, bias, words, of, n)
        whole = np.clip(text_scores(p, first), 1e-9, 1 - 1e-9)
        slope = np.where(positive[text], -(1 - whole[text]) / whole[text], 1.0) * p / len(positive)
        speed = MOMENTUM * speed - RATE * np.bincount(words, slope[of], BUCKETS)
        bias_speed = MOMENTUM * bias_speed - slope.sum()
        bias += bias_speed
        moved = weights + speed
        weights = np.sign(moved) * np.maximum(np.abs(moved) - RATE * PENALTY, 0)
    return weights.astype(np.float32), float(bias)
