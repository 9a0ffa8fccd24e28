"""L-BFGS solver that minimizes a smooth loss over a parameter vector of bounded size in few loss evaluations."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LBFGS_HISTORY_SIZE = 30
SUFFICIENT_DECREASE = 1e-4
# Relative tolerance for rounding error in losses summed over many rows.
ROUNDING_TOLERANCE = 1e-13


class Loss(NamedTuple):
    """Loss and gradient at a point. ``curvature``, the exact or approximate Hessian diagonal, speeds up convergence."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray | float = 1.0


class OptimizationResult(NamedTuple):
    """The final parameter vector and whether the solver converged."""

    point: np.ndarray
    converged: bool


def minimize(
    loss_fn: Callable[[np.ndarray], Loss],
    initial_point: np.ndarray,
    tolerance: float,
    max_evaluations: int,
) -> OptimizationResult:
    """Run L-BFGS until no entry of ``gradient / curvature`` exceeds ``tolerance`` in absolute value."""
    point = initial_point
    loss = loss_fn(initial_point)
    step_size = 1.0
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_evaluations):
        if np.all(np.abs(loss.gradient) <= tolerance * loss.curvature):
            return OptimizationResult(point, True)
        step = step_size * _search_direction(loss, history)
        trial_loss = loss_fn(point + step)
        armijo_bound = (
            loss.value
            + SUFFICIENT_DECREASE * (loss.gradient @ step)
            + ROUNDING_TOLERANCE * abs(loss.value)
        )
        if trial_loss.value <= armijo_bound:
            grad_diff = trial_loss.gradient - loss.gradient
            if grad_diff @ step > 0:
                history.append((step, grad_diff))
            point = point + step
            loss = trial_loss
            step_size = 1.0
        else:
            step_size /= 2
    return OptimizationResult(point, False)


def _search_direction(
    loss: Loss, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the quasi-Newton direction from past steps and gradient differences (L-BFGS two-loop recursion)."""
    direction, alphas = -loss.gradient, []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction / loss.curvature
    if history:
        step, grad_diff = history[-1]
        direction *= (step @ grad_diff) / (grad_diff @ (grad_diff / loss.curvature))
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction = (
            direction + (alpha - (grad_diff @ direction) / (step @ grad_diff)) * step
        )
    return direction
