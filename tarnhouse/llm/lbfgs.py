"""Limited-memory BFGS (L-BFGS) optimiser for the small convex models in this package."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 8
TOLERANCE = 1e-7
# Weights are log odds, so an unbounded step could cause overflow.
MAX_STEP_SIZE = 2.0


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``a @ b`` on one thread. At this size, BLAS threads only contend with the JVM."""
    left, right = "ij"[-a.ndim :], "jk"[: b.ndim]
    return np.einsum(f"{left},{right}", a, b)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hessian_diag: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Return the parameters that minimise ``objective``, starting from zero.

    ``objective`` returns the loss and its gradient. ``hessian_diag`` is a rough per-axis curvature
    estimate, used as a preconditioner so that rare and frequent features converge at similar rates.
    """
    params = np.zeros(len(hessian_diag))
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, hessian_diag, history)
        if -dot(gradient, step) <= TOLERANCE * (1 + abs(loss)):
            break
        step /= max(1.0, np.abs(step).max() / MAX_STEP_SIZE)
        while True:
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * dot(gradient, step):
                break
            step /= 2
        if dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray,
    hessian_diag: np.ndarray,
    history: deque[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over past steps and their gradient differences."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(dot(step, direction) / dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    direction /= hessian_diag
    if history:
        step, grad_diff = history[-1]
        direction *= dot(step, grad_diff) / dot(grad_diff, grad_diff / hessian_diag)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - dot(grad_diff, direction) / dot(step, grad_diff)) * step
    return direction
