"""Sparse multinomial logistic regression trained with FTRL, calibrated by temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from chatterloom.llm.arrays import counts_to_segment_ids

# A sparse feature vector: (feature indices, feature values).
Example = tuple[np.ndarray, np.ndarray]

_TEMPERATURES = np.geomspace(1 / 16, 16, 161)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Mini-batch FTRL-Proximal optimiser (McMahan et al., 2013) with elastic-net regularisation.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. A weight
    is exactly zero while the magnitude of its accumulated gradient is at most `l1`.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 3
    batch_size: int = 32

    def fit(
        self,
        examples: Sequence[Example],
        labels: np.ndarray,
        n_features: int,
        n_classes: int,
    ) -> np.ndarray:
        """Train on the examples and return weights of shape `(n_features, n_classes)`."""
        z = np.zeros((n_features, n_classes), np.float32)
        grad_sq_sums = np.zeros((n_features, n_classes), np.float32)
        rng = np.random.default_rng(0)
        order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(self.epochs)]
        )
        for start in range(0, len(order), self.batch_size):
            batch = order[start : start + self.batch_size]
            active, inputs = _to_dense_batch([examples[i] for i in batch])
            old_sums = grad_sq_sums[active]
            weights = self._weights(z[active], old_sums)
            errors = softmax(inputs @ weights)
            errors[np.arange(len(batch)), labels[batch]] -= 1
            gradient = inputs.T @ errors
            grad_sq_sums[active] = new_sums = old_sums + gradient**2
            z[active] += (
                gradient
                - (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha * weights
            )
        return self._weights(z, grad_sq_sums)

    def _weights(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits, or 1 if there are none.

    As in Platt scaling, the targets are smoothed to allow for one unseen error, so a perfectly
    classified sample does not produce overconfident probabilities.
    """
    n_examples, n_classes = logits.shape
    if not n_examples or n_classes < 2:
        return 1.0
    smoothing = 1 / (n_examples + 2)
    targets = np.full(logits.shape, smoothing / (n_classes - 1))
    targets[np.arange(n_examples), labels] = 1 - smoothing

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(_TEMPERATURES, key=log_loss))


def _to_dense_batch(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's active feature indices and a dense matrix over those features."""
    features, values = zip(*examples)
    active, columns = np.unique(np.concatenate(features), return_inverse=True)
    matrix = np.zeros((len(examples), len(active)), np.float32)
    matrix[counts_to_segment_ids(list(map(len, features))), columns] = np.concatenate(
        values
    )
    return active, matrix
