"""Numerical routines shared by the text classifiers."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates one weight array in place."""

    def __init__(
        self, weights: np.ndarray, learning_rate: float, epsilon: float = 1e-8
    ) -> None:
        self.weights = weights
        self.rate = learning_rate
        self.floor = epsilon
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)
        self.steps = 0

    def step(self, gradient: np.ndarray, lr_scale: float = 1.0) -> None:
        """Apply one gradient update, with the learning rate multiplied by ``lr_scale``."""
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient * gradient - self.square)
        denominator = np.sqrt(self.square / (1 - 0.999**self.steps)) + self.floor
        self.weights -= (
            lr_scale * self.rate / (1 - 0.9**self.steps) * self.mean / denominator
        )
