"""A small convolutional classifier over byte windows, trained and applied in numpy.

Each filter of width w holds one weight per (offset, byte value), so a convolution over one-hot
bytes is w table lookups and additions. Filters of several widths run side by side, each keeps its
largest response in the window (max pooling), and a dense layer with softmax gives the classes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Windows scored together; their filter responses then stay in the processor's cache.
CHUNK = 256


class ByteConvNet:
    """Multi-width byte filters, max pooling and softmax. Byte 0 stands for padding."""

    def __init__(self, classes: int, widths: tuple[int, ...] = (2, 3, 4), filters: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.widths = widths
        self.tables = [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in widths]
        for table in self.tables:
            table[:, 0] = 0
        self.bias = np.zeros(filters * len(widths), np.float32)
        self.dense = rng.normal(0, 0.1, (filters * len(widths), classes)).astype(np.float32)
        self.offset = np.zeros(classes, np.float32)

    def _pool(self, windows: np.ndarray, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        pooled, places = [], []
        for table in self.tables:
            steps = windows.shape[1] - len(table) + 1
            total = table[0].take(windows[:, :steps], axis=0)
            for k in range(1, len(table)):
                total += table[k].take(windows[:, k : k + steps], axis=0)
            if where:
                places.append(total.argmax(axis=1))
                pooled.append(np.take_along_axis(total, places[-1][:, None], axis=1)[:, 0])
            else:
                pooled.append(total.max(axis=1))
        return np.concatenate(pooled, axis=1), places

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Class scores before softmax, one row per window."""
        out = np.empty((len(windows), len(self.offset)), np.float32)
        for i in range(0, len(windows), CHUNK):
            pooled, _ = self._pool(windows[i : i + CHUNK])
            out[i : i + CHUNK] = np.maximum(pooled + self.bias, 0) @ self.dense + self.offset
        return out

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64,
            rate: float = 0.01, seed: int = 7) -> ByteConvNet:
        """Minimise cross-entropy with Adam, each class weighing the same in total."""
        rng, learn = np.random.default_rng(seed), self.learner(rate)
        counts = np.bincount(labels, minlength=len(self.offset))
        weight = (len(labels) / np.maximum(counts, 1) / max(1, (counts > 0).sum())).astype(np.float32)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for i in range(0, len(order), batch):
                part = order[i : i + batch]
                learn(windows[part], labels[part], weight)
        return self

    def params(self) -> list[np.ndarray]:
        return [*self.tables, self.bias, self.dense, self.offset]

    def learner(self, rate: float) -> Callable[[np.ndarray, np.ndarray, np.ndarray], None]:
        """A function that changes the weights by one step of Adam for given windows, labels and weights of the classes."""
        params = self.params()
        first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
        filters, step = self.tables[0].shape[2], 0

        def learn(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> None:
            nonlocal step
            rows = np.arange(len(y))
            pooled, places = self._pool(x, where=True)
            hidden = np.maximum(pooled + self.bias, 0)
            error = softmax(hidden @ self.dense + self.offset)
            error[rows, y] -= 1
            error *= weight[y][:, None] / len(y)
            back = (error @ self.dense.T) * (hidden > 0)
            grads = []
            for n, (table, place) in enumerate(zip(self.tables, places)):
                grad, part = np.zeros_like(table), back[:, n * filters : (n + 1) * filters]
                for k in range(len(table)):
                    # Max pooling passes the error to the bytes under the largest response only.
                    np.add.at(grad[k], (x[rows[:, None], place + k], np.arange(filters)), part)
                grad[:, 0] = 0
                grads.append(grad)
            grads += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)

        return learn


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def byte_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut the byte ranges ``starts..ends`` of ``data`` into windows of ``length`` bytes.

    Windows of a range lie side by side and cover it whole; the last is padded with zeros.
    Returns each window's start in ``data`` and the index of its range.
    """
    counts = -(-(ends - starts) // length)
    owner = np.repeat(np.arange(len(starts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[owner] + number * length, owner


def gather_windows(data: np.ndarray, at: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """The bytes of windows that start at ``at``, zero from ``ends`` on."""
    where = at[:, None] + np.arange(length)
    inside = where < ends[:, None]
    return np.where(inside, data[np.where(inside, where, 0)], 0).astype(np.uint8)
