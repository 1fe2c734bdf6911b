"""Regularized logistic regression on an in-memory table of distinct feature vectors."""

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 0.0,
    steps: int = 1500,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss plus L1 and L2 penalties.

    Each row represents `counts` examples, of which the fraction `targets` is positive. The solver
    is accelerated proximal gradient descent, so the lasso penalty produces exact zeros.
    """
    sample_weights = counts / counts.sum()
    means = sample_weights @ features
    design = np.column_stack([np.ones(len(features)), features - means]).astype(
        np.float32
    )
    lipschitz = (
        np.linalg.eigvalsh((design.T * sample_weights.astype(np.float32)) @ design)[-1]
        / 4
        + ridge
    )
    penalty_mask = np.arange(design.shape[1]) > 0
    weights = lookahead = np.zeros(design.shape[1])
    for step in range(steps):
        residuals = sample_weights * (
            sigmoid(design @ lookahead.astype(np.float32)) - targets
        )
        new_weights = (
            lookahead
            - (residuals.astype(np.float32) @ design + ridge * penalty_mask * lookahead)
            / lipschitz
        )
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - penalty_mask * lasso / lipschitz, 0
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]
