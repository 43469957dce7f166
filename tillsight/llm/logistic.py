"""Multinomial logistic regression on a bounded list of sparse examples."""

from collections.abc import Sequence

import numpy as np

# (distinct feature indices, feature values, class label)
type Example = tuple[np.ndarray, np.ndarray, int]

_LEARNING_RATE = 1.0
_RATE_SMOOTHING = 0.1
_TEMPERATURES = np.geomspace(0.05, 20, 400)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_ftrl(
    examples: Sequence[Example],
    num_features: int,
    num_classes: int,
    *,
    l1: float,
    l2: float,
    epochs: int = 3,
) -> np.ndarray:
    """Fit weights with FTRL-Proximal (follow-the-regularised-leader; McMahan et al., 2013).

    Each weight is the closed-form minimiser of its linearised past losses under an elastic net
    penalty, with a per-coordinate learning rate. A weight is exactly 0 while its accumulated
    gradient stays within ``l1``.
    """
    grad_sums = np.zeros((num_features, num_classes), np.float32)
    grad_norms = np.zeros((num_features, num_classes), np.float32)

    def compute_weights(grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (grad_sum.clip(-l1, l1) - grad_sum) / (
            (_RATE_SMOOTHING + grad_norm) / _LEARNING_RATE + l2
        )

    for _ in range(epochs):
        for indices, values, label in examples:
            grad_sum, grad_norm = grad_sums.take(indices, axis=0), grad_norms.take(
                indices, axis=0
            )
            weights = compute_weights(grad_sum, grad_norm)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            new_norm = np.sqrt(grad_norm * grad_norm + gradient * gradient)
            grad_sums[indices] = (
                grad_sum + gradient - (new_norm - grad_norm) / _LEARNING_RATE * weights
            )
            grad_norms[indices] = new_norm
    return compute_weights(grad_sums, grad_norms)


def fit_temperature(weights: np.ndarray, held_out: Sequence[Example]) -> float:
    """Return the softmax temperature that minimises log loss on held-out examples.

    As in Platt scaling, the targets are smoothed to allow for one more error than was observed;
    otherwise a perfectly classified set would drive the temperature to 0. Returns 1 if there are
    no examples.
    """
    if not held_out:
        return 1.0
    logits = np.array(
        [values @ weights[indices] for indices, values, _ in held_out], float
    )
    num_classes = weights.shape[1]
    smoothing = 1 / (len(held_out) + 2)
    targets = (
        np.eye(num_classes)[[label for _, _, label in held_out]] * (1 - smoothing)
        + smoothing / num_classes
    )

    def log_loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return (
            np.logaddexp.reduce(scaled_logits, axis=1).sum()
            - (targets * scaled_logits).sum()
        )

    return float(min(_TEMPERATURES, key=log_loss))
