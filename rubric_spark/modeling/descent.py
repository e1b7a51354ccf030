"""L-BFGS optimizers that keep loss evaluations to a minimum, since each one runs a Spark job."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import TypeVar

import numpy as np

Point = TypeVar("Point")

HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_ROUNDING_TOLERANCE = 1e-13


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    tolerance: float,
    max_iter: int,
) -> tuple[np.ndarray, int]:
    """Minimize a convex loss with L-BFGS (Nocedal, 1980) and return the solution and the iteration count.

    ``objective`` returns the loss and its gradient, with an infinite loss for infeasible points. The search stops
    once the relative decrease in loss over the last ``HISTORY_SIZE`` iterations is within ``tolerance``.
    """
    loss, gradient = objective(point)
    corrections = deque(maxlen=HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=HISTORY_SIZE)
    for iteration in range(max_iter):
        if recent_losses[0] - loss <= tolerance * loss:
            return point, iteration
        recent_losses.append(loss)
        step = -_compute_lbfgs_step(gradient, corrections)
        while True:
            if -(gradient @ step) <= _ROUNDING_TOLERANCE * loss:
                return point, iteration
            new_loss, new_gradient = objective(point + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 4
        if step @ (new_gradient - gradient) > 0:
            corrections.append((step, new_gradient - gradient))
        point = point + step
        loss = new_loss
        gradient = new_gradient
    return point, max_iter


def minimize_vector_free(
    apply_step: Callable[[Point, np.ndarray], tuple[Point, float, np.ndarray]],
    point: Point,
    tolerance: float,
    max_iter: int,
) -> tuple[Point, int]:
    """Run :func:`minimize` on externally stored vectors, using only their dot products (vector-free L-BFGS).

    A point's basis is its gradient followed by the last ``HISTORY_SIZE`` pairs of step and gradient change, oldest
    first. ``apply_step`` takes a step expressed as coefficients in that basis and returns the new point, its loss and
    the Gram matrix of its basis. The initial point has an empty basis.
    """
    point, loss, gram = apply_step(point, np.zeros(0))
    recent_losses = deque([np.inf], maxlen=HISTORY_SIZE)
    for iteration in range(max_iter):
        if recent_losses[0] - loss <= tolerance * loss:
            return point, iteration
        recent_losses.append(loss)
        gradient, *history = np.eye(len(gram))
        corrections = [
            pair
            for pair in zip(history[::2], history[1::2])
            if pair[0] @ gram @ pair[1] > 0
        ]
        step = -_compute_lbfgs_step(
            gradient, corrections, lambda left, right: left @ gram @ right
        )
        while True:
            slope = gradient @ gram @ step
            if -slope <= _ROUNDING_TOLERANCE * max(loss, 1):
                return point, iteration
            new_point, new_loss, new_gram = apply_step(point, step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * slope:
                break
            step /= 4
        point, loss, gram = new_point, new_loss, new_gram
    return point, max_iter


def _compute_lbfgs_step(
    gradient: np.ndarray,
    corrections: Sequence[tuple[np.ndarray, np.ndarray]],
    dot: Callable[[np.ndarray, np.ndarray], float] = np.matmul,
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(corrections):
        alphas.append(dot(step, direction) / dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    if corrections:
        step, grad_diff = corrections[-1]
        direction *= dot(step, grad_diff) / dot(grad_diff, grad_diff)
    for step, grad_diff in corrections:
        direction += (
            alphas.pop() - dot(grad_diff, direction) / dot(step, grad_diff)
        ) * step
    return direction
