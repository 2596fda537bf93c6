"""Logistic regression on a bounded training sample, with soft labels and multiple outputs."""

from collections import deque
from collections.abc import Callable

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    matvec: LinearOperator,
    rmatvec: LinearOperator,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: np.ndarray | float,
    iterations: int = 40,
) -> np.ndarray:
    """Minimise weighted cross-entropy plus the L2 term ``sum(penalty * coefficients**2) / 2``.

    ``matvec`` multiplies by the feature matrix and ``rmatvec`` by its transpose, so the matrix
    may be stored in any format. Uses L-BFGS with a backtracking line search.
    """

    def evaluate(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        margins = matvec(coefficients)
        loss = np.sum(sample_weights * (np.logaddexp(0, margins) - targets * margins))
        gradient = rmatvec(sample_weights * (sigmoid(margins) - targets))
        return (
            loss + np.sum(penalty * coefficients**2) / 2,
            gradient + penalty * coefficients,
        )

    coefficients = np.zeros(rmatvec(targets).shape)
    loss, gradient = evaluate(coefficients)
    history = deque(maxlen=8)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while (expected_decrease := -np.vdot(gradient, step)) > 1e-6 * max(loss, 1):
            new_loss, new_gradient = evaluate(coefficients + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step /= 2
        else:
            break
        history.append((step, new_gradient - gradient))
        coefficients, loss, gradient = coefficients + step, new_loss, new_gradient
    return coefficients


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction
