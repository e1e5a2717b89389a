"""Follow-the-regularised-leader training for sparse linear models."""

from __future__ import annotations

import numpy as np


class FtrlProximal:
    """Softmax regression over sparse rows, trained one row at a time.

    Every coordinate has its own learning rate, from the squares of its past
    gradients. The elastic-net penalty (``l1``, ``l2``) is part of the closed-form
    weight, so coordinates without enough evidence are exactly 0. Feature
    ``n_features`` is the bias and isn't penalised.
    """

    def __init__(self, n_features: int, n_classes: int, alpha: float, l1: float, l2: float):
        self.alpha, self.l2 = alpha, l2
        self.l1 = np.full((n_features + 1, 1), l1)
        self.l1[n_features] = 0
        self.pull = np.zeros((n_features + 1, n_classes))
        self.squares = np.zeros((n_features + 1, n_classes))
        self.bias = n_features

    def weights(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull, squares = self.pull[rows], self.squares[rows]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - self.l1[rows], 0)
        return -shrunk / ((1 + np.sqrt(squares)) / self.alpha + self.l2)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        features, values = np.append(features, self.bias), np.append(values, 1.0)
        weights = self.weights(features)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = values[:, None] * error
        squares = self.squares[features]
        grown = squares + gradient**2
        self.pull[features] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / self.alpha * weights
        self.squares[features] = grown

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int) -> FtrlProximal:
        """``rows`` are (features, values, label); their order is the same on each run."""
        for epoch in range(epochs):
            for i in np.random.default_rng(epoch).permutation(len(rows)):
                self.learn(*rows[i])
        return self


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes their probabilities fit ``labels`` best."""

    def loss(t: float) -> float:
        return -np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean()

    return float(min(np.geomspace(0.05, 20, 200), key=loss)) if len(labels) else 1.0
