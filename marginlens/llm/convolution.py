"""A small convolutional classifier of symbol sequences, in numpy.

Embeddings, filters of several widths, the largest response of every filter
over the whole sequence, and one logistic output.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Symbols 0 and 1 stand for padding and for an empty sequence.
RESERVED = 2


def packed(sequences: Sequence[np.ndarray], gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All sequences in one array with `gap` pads after each, and their starts and ends."""
    lengths = np.array([max(1, len(s)) for s in sequences], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + gap)[:-1]]).astype(np.int64)
    flat = np.zeros(int((lengths + gap).sum()), np.int64)
    for s, start in zip(sequences, starts, strict=True):
        flat[start : start + max(1, len(s))] = s if len(s) else 1
    return flat, starts, starts + lengths


class ConvolutionalClassifier:
    def __init__(self, symbols: int, widths: Sequence[int] = (1, 2, 3), size: int = 16, filters: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.widths, self.filters = tuple(widths), filters
        # Symbols that training never touches keep an embedding near zero and so move no score.
        self.embedding = draw(0, 0.01, (symbols, size)).astype(np.float32)
        self.embedding[0] = 0
        self.kernels = [draw(0, 0.3, (w, size, filters)).astype(np.float32) for w in widths]
        self.biases = [np.zeros(filters, np.float32) for _ in widths]
        self.output = draw(0, 0.1, len(self.widths) * filters).astype(np.float32)
        self.bias = np.zeros(1, np.float32)
        self._responses = None

    @property
    def gap(self) -> int:
        return max(self.widths) - 1

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.kernels, *self.biases, self.output, self.bias]

    def new_squares(self) -> list[np.ndarray]:
        """What AdaGrad keeps for each parameter, before any training."""
        return [np.full_like(p, 1e-6) for p in self.parameters]

    def train(
        self, sequences: Sequence[np.ndarray], labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.15, drop: float = 0.6,
        squares: list[np.ndarray] | None = None, seed: int | Sequence[int] = 11,
    ) -> None:
        """Fit to 0/1 labels by AdaGrad on the logistic loss, hiding a share `drop` of all symbols each time.

        Goes on from earlier training when given its `squares`, which are updated.
        """
        self._responses = None
        parameters, squares = self.parameters, squares or self.new_squares()
        draw = np.random.default_rng(seed)
        for _ in range(epochs):
            shuffled = draw.permutation(len(sequences))
            for low in range(0, len(shuffled), batch):
                at = shuffled[low : low + batch]
                seen = [np.where(draw.random(len(sequences[i])) < drop, 1, sequences[i]) for i in at]
                gradients = self._gradients(seen, labels[at])
                for p, g, s in zip(parameters, gradients, squares, strict=True):
                    used = np.flatnonzero(g.any(tuple(range(1, g.ndim))))  # most symbols are in none of these sequences
                    s[used] += g[used] * g[used]
                    p[used] -= rate * g[used] / np.sqrt(s[used])
        self.embedding[0] = 0

    def _gradients(self, sequences: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        flat, starts, ends = packed(sequences, self.gap)
        vectors, largest, peaks = self.embedding[flat], [], []
        for width, kernel, bias in zip(self.widths, self.kernels, self.biases, strict=True):
            n = len(flat) - width + 1
            response = sum(vectors[j : n + j] @ kernel[j] for j in range(width)) + bias
            peak = np.stack([s + response[s:e].argmax(0) for s, e in zip(starts, ends, strict=True)])
            peaks.append(peak)
            largest.append(np.take_along_axis(response, peak, 0))
        features = np.maximum(np.concatenate(largest, 1), 0)
        error = (1 / (1 + np.exp(-(features @ self.output + self.bias))) - labels).astype(np.float32) / len(labels)
        d_embedding, d_kernels, d_biases = np.zeros_like(self.embedding), [], []
        for k, (width, kernel) in enumerate(zip(self.widths, self.kernels, strict=True)):
            part = slice(k * self.filters, (k + 1) * self.filters)
            down = error[:, None] * self.output[part] * (features[:, part] > 0)
            d_kernel = np.empty_like(kernel)
            for j in range(width):
                symbols = flat[peaks[k] + j]
                d_kernel[j] = np.einsum("bf,bfd->df", down, self.embedding[symbols])
                np.add.at(d_embedding, symbols, down[:, :, None] * kernel[j].T)
            d_kernels.append(d_kernel)
            d_biases.append(down.sum(0))
        d_embedding[0] = 0
        return [d_embedding, *d_kernels, *d_biases, features.T @ error, error.sum(keepdims=True)]

    def logits(self, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Logits of packed sequences."""
        if self._responses is None:  # what each symbol adds to each filter at each place
            self._responses = [[self.embedding @ k[j] for j in range(len(k))] for k in self.kernels]
        features, pairs = [], np.stack([starts, ends], 1).ravel()
        for width, tables, bias in zip(self.widths, self._responses, self.biases, strict=True):
            n = len(flat) - self.gap
            response = tables[0][flat[:n]]
            for j in range(1, width):
                response += tables[j][flat[j : n + j]]
            response = np.concatenate([response, np.zeros((1, self.filters), np.float32)])
            features.append(np.maximum.reduceat(response, pairs)[::2] + bias)
        return np.maximum(np.concatenate(features, 1), 0) @ self.output + self.bias[0]


# Pieces that parameters are cut into, so that no task averages all of them.
_PIECES = 64


def train_in_parts(
    network: ConvolutionalClassifier, examples: DataFrame, read: Callable[[pd.DataFrame], tuple[list[np.ndarray], np.ndarray]], passes: int, epochs: int
) -> None:
    """Train on every row of `examples`, whose column `part` deals them into parts that fit in memory.

    In each pass every part trains a copy of the network for some epochs, and the copies
    are averaged. Copies that never met a parameter, such as an absent word's, don't count
    for it, so rare words are learned as fast as common ones. `read` gives the symbol
    sequences and labels of a part's rows.
    """
    context = examples.sparkSession.sparkContext
    squares = network.new_squares()
    for number in range(passes):
        shared = context.broadcast((network, squares))

        def train(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
            own, own_squares = pickle.loads(pickle.dumps(shared.value))
            before = _flat(own.parameters + own_squares)
            own.train(*read(rows), epochs=epochs, squares=own_squares, seed=(11, number, int(key[0])))
            after = _flat(own.parameters + own_squares)
            after[after == before] = np.nan
            pieces = [piece.tobytes() for piece in np.array_split(after, _PIECES)]
            return pd.DataFrame({"part": key[0], "piece": range(_PIECES), "numbers": pieces})

        trained = examples.groupBy("part").applyInPandas(train, "part long, piece int, numbers binary")
        means = trained.groupBy("piece").applyInPandas(_mean, "piece int, numbers binary").toPandas().sort_values("piece")
        shared.unpersist()
        if len(means):
            new, at = np.frombuffer(b"".join(means["numbers"]), np.float32), 0
            for old in network.parameters + squares:
                own = new[at : at + old.size].reshape(old.shape)
                np.copyto(old, own, where=~np.isnan(own))
                at += old.size
    network._responses = None


def _flat(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def _mean(rows: pd.DataFrame) -> pd.DataFrame:
    """The mean of one piece over the parts that changed it; not a number where none did."""
    total = changed = 0
    for numbers in rows.sort_values("part")["numbers"]:
        x = np.frombuffer(numbers, np.float32).astype(float)
        total, changed = total + np.nan_to_num(x), changed + ~np.isnan(x)
    mean = np.where(changed > 0, total / np.maximum(changed, 1), np.nan).astype(np.float32)
    return pd.DataFrame({"piece": rows["piece"].iloc[:1], "numbers": [mean.tobytes()]})
