"""Gradient-based optimizers for small models trained on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_LBFGS_HISTORY_SIZE = 60


def minimize_adam(
    params: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    learning_rates: Sequence[float | np.ndarray],
    steps: int,
) -> None:
    """Update ``params`` in place with Adam (Kingma and Ba, 2015), using ``grad_fn`` gradients."""
    exp_avgs = [np.zeros_like(param) for param in params]
    exp_avg_sqs = [np.zeros_like(param) for param in params]
    for step in range(1, steps + 1):
        grads = grad_fn()
        for param, grad, lr, m, v in zip(
            params, grads, learning_rates, exp_avgs, exp_avg_sqs
        ):
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad**2 - v)
            scale = np.sqrt(v / (1 - _SQUARE_DECAY**step)) + 1e-9
            param -= lr * m / (1 - _MEAN_DECAY**step) / scale


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    hess_diag: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Return the minimizer of a convex ``objective`` using L-BFGS, starting from zero.

    ``objective`` returns the loss and its gradient. ``hess_diag`` is a rough estimate of the
    Hessian diagonal, up to a constant factor.
    """
    params = np.zeros(len(hess_diag))
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        update, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ update / (param_delta @ grad_delta))
            update -= alphas[-1] * grad_delta
        update /= hess_diag
        if history:
            param_delta, grad_delta = history[-1]
            update *= param_delta @ grad_delta / (grad_delta @ (grad_delta / hess_diag))
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            update += (
                alpha - grad_delta @ update / (param_delta @ grad_delta)
            ) * param_delta

        while (trial := objective(params + update))[0] > loss + 1e-4 * grad @ update:
            update /= 2
        if update @ (trial[1] - grad) < 1e-9:
            break
        history.append((update, trial[1] - grad))
        params, (loss, grad) = params + update, trial
    return params
