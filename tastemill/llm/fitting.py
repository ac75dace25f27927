"""Numerical routines for fitting small models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-np.clip(log_odds, -60, 60)))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its intercept and weights."""
    design = np.column_stack([np.ones(len(labels)), features])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = design @ weights
        loss = (
            np.logaddexp(0, scores).sum()
            - scores @ labels
            + penalty * weights @ weights / 2
        )
        return loss, (sigmoid(scores) - labels) @ design + penalty * weights

    return minimise(objective, np.zeros(design.shape[1]), max_steps=200)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS, starting at ``x0``, and return the solution.

    ``objective`` must return the function's value and gradient.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x

        for _ in range(30):
            new_value, new_gradient = objective(x + direction)
            if new_value <= value + 1e-4 * gradient @ direction:
                break
            direction /= 2
        if value - new_value <= 1e-9 * max(abs(value), 1):
            break
        history.append((direction, new_gradient - gradient))
        x = x + direction
        value = new_value
        gradient = new_gradient
    return x
