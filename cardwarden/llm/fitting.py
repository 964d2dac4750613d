"""Minimise the smooth loss of a small model using L-BFGS (Liu and Nocedal, 1989)."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MAX_HALVINGS = 30


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int,
    tolerance: float,
) -> np.ndarray:
    """Return the optimised parameters, stopping early once the relative loss decrease is at most ``tolerance``.

    ``objective`` returns the loss and its gradient.
    """
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(_MAX_HALVINGS):
            with np.errstate(all="ignore"):
                new_loss, new_gradient = objective(params + step)
            if np.isfinite(new_loss) and new_loss <= loss + _SUFFICIENT_DECREASE * (
                gradient @ step
            ):
                break
            step /= 2
        else:
            return params
        if step @ (gradient_delta := new_gradient - gradient) > 0:
            history.append((step, gradient_delta))
        else:
            history.clear()
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history``, using the two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
