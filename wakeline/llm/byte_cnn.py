"""A small convolutional network over bytes, in NumPy.

Bytes are embedded, filters of several widths slide over fixed-length windows,
each filter's maximum over the window is kept, and a softmax layer names the
class. All widths are rows of one weight matrix, as wide as the widest filter,
so a batch of windows takes a single matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 12  # of each width
EMBEDDING = 8
BATCH = 64


@dataclass
class ByteCnn:
    embedding: np.ndarray  # 256 x EMBEDDING
    filters: np.ndarray  # (widest * EMBEDDING) x all filters
    bias: np.ndarray
    output: np.ndarray  # all filters x classes
    output_bias: np.ndarray

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The patches of each window and every filter's response to them."""
        x = self.embedding[windows]
        n, length, depth = x.shape
        wide = self.filters.shape[0] // depth
        patches = np.lib.stride_tricks.as_strided(
            x, (n, length - wide + 1, wide * depth), (x.strides[0], x.strides[1], x.strides[2])
        ).reshape(-1, wide * depth)
        return patches, (patches @ self.filters).reshape(n, length - wide + 1, -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Class probabilities of each window (rows of WINDOW bytes)."""
        out = np.empty((len(windows), len(self.output_bias)), np.float32)
        for i in range(0, len(windows), BATCH):
            top = self._pooled(windows[i : i + BATCH])[1].max(axis=1)
            out[i : i + BATCH] = softmax(np.maximum(top + self.bias, 0) @ self.output + self.output_bias)
        return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def to_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of consecutive texts as windows, and the first window of each text.

    A text's last window is filled up with zeros. A-Z are lower-cased.
    """
    lengths = np.diff(bounds)
    counts = -(-lengths // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    flat = np.zeros(first[-1] * WINDOW, np.uint8)
    shift = np.repeat(first[:-1] * WINDOW - bounds[:-1], lengths)
    flat[np.arange(len(data)) + shift] = data
    flat[(flat >= 65) & (flat <= 90)] += 32
    return flat.reshape(-1, WINDOW), first


def fit(windows: np.ndarray, classes: np.ndarray, n_classes: int, epochs: int = 6, seed: int = 11) -> ByteCnn:
    """Trains the network with Adam on windows and their class numbers."""
    rng = np.random.default_rng(seed)
    wide, n_filters = max(WIDTHS), FILTERS * len(WIDTHS)
    mask = np.zeros((wide * EMBEDDING, n_filters), np.float32)
    for k, width in enumerate(WIDTHS):
        mask[: width * EMBEDDING, k * FILTERS : (k + 1) * FILTERS] = 1
    net = ByteCnn(
        rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        (rng.normal(0, 0.3, mask.shape) * mask).astype(np.float32),
        np.zeros(n_filters, np.float32),
        rng.normal(0, 0.1, (n_filters, n_classes)).astype(np.float32),
        np.zeros(n_classes, np.float32),
    )
    params = [net.embedding, net.filters, net.bias, net.output, net.output_bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), BATCH):
            rows = order[i : i + BATCH]
            step += 1
            for p, g, (m, v) in zip(params, _gradients(net, windows[rows], classes[rows], mask), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def _gradients(net: ByteCnn, x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> list[np.ndarray]:
    patches, response = net._pooled(x)
    n, places, n_filters = response.shape
    where = response.argmax(axis=1)
    hidden = np.maximum(np.take_along_axis(response, where[:, None], 1)[:, 0] + net.bias, 0)
    wrong = softmax(hidden @ net.output + net.output_bias)
    wrong[np.arange(n), y] -= 1
    wrong /= n
    back = (wrong @ net.output.T) * (hidden > 0)
    # Only the patch with a filter's maximum has a gradient.
    row = where + np.arange(n)[:, None] * places
    best = patches[row]
    filters = np.einsum("nfd,nf->df", best, back) * mask
    to_patch = back[:, :, None] * net.filters.T[None]
    embedding = np.zeros_like(net.embedding)
    depth = embedding.shape[1]
    for j in range(net.filters.shape[0] // depth):
        byte = np.take_along_axis(x, where + j, 1)
        np.add.at(embedding, byte.ravel(), to_patch[:, :, j * depth : (j + 1) * depth].reshape(-1, depth))
    return [embedding, filters, back.sum(0), hidden.T @ wrong, wrong.sum(0)]
