"""Newton's method for the dual prices of cash and beta neutrality under position limits.

Given the two prices, a security's net alpha is alpha - cash_price - beta_price * beta. Its weight is
net alpha times scaled precision (precision / gamma), clipped to the limit. The optimal prices
minimise a convex, piecewise quadratic function whose negative gradient is the portfolio's net weight
and net beta. Each step needs only seven sums over the securities, which can come from NumPy or Spark.

Every array has one row per independent problem.
"""

import numpy as np

# State layout: the trial prices; the line search's origin, direction and step size; the (step size,
# objective, slope) at the origin and at both ends of the bracket around the minimum; and the number
# of line searches so far.
_STATE_FIELD_OFFSETS = (2, 4, 6, 7, 10, 13, 16)
INITIAL_STATE = (0.0,) * 17

# Tolerances on net weight and net beta, relative to those of a random portfolio. The first normally
# applies; it is relaxed up to the second where very small risks amplify rounding error in the prices.
_TOLERANCES = (1e-10, 1e-6)
_DAMPING = 1e-8
_NOISE_TOLERANCE = 1e-14


def terms(
    weight, net_alpha, beta, scaled_precision, free_curvature, bound_curvature
) -> list:
    """Return the per-security terms to sum for one step. Accepts NumPy arrays or Spark columns.

    `free_curvature` is the curvature contributed by a position within the limit. A position at the
    limit contributes none; `bound_curvature` is that of a quadratic upper bound on its objective
    term, and a small multiple of it keeps the step finite when too few positions are free.
    """
    objective = weight * net_alpha - weight * weight / (2 * scaled_precision)
    curvature = free_curvature + _DAMPING * bound_curvature
    hessian_terms = [curvature, curvature * beta, curvature * beta * beta]
    return [objective, weight, weight * beta, 1 + beta * beta, *hessian_terms]


def step(
    state: np.ndarray, sums: np.ndarray, limit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next states and convergence flags, given the sums at the current trial prices."""
    prices, origin, direction, step_size, initial, low, high, n_searches = np.hsplit(
        state, _STATE_FIELD_OFFSETS
    )
    objective, residuals, squared_norm, hessian = np.hsplit(sums, (1, 3, 4))

    rounding_error = _NOISE_TOLERANCE * _max_abs(hessian) * _max_abs(prices)
    tolerance = np.clip(
        rounding_error, *(rtol * limit * np.sqrt(squared_norm) for rtol in _TOLERANCES)
    )
    converged = _max_abs(residuals) <= tolerance

    newton_step = _newton_step(hessian, residuals)
    ones = np.ones_like(step_size)
    start = np.hstack(
        [0 * ones, objective, _directional_derivative(residuals, newton_step)]
    )
    new_search = [
        prices + newton_step,
        prices,
        newton_step,
        ones,
        start,
        start,
        0 * start,
        n_searches + 1,
    ]

    slope = _directional_derivative(residuals, direction)
    current = np.hstack([step_size, objective, slope])
    low = np.where(slope < 0, current, low)
    high = np.where(slope < 0, high, current)
    step_size = _tangent_intersection(low, high, otherwise=4 * step_size)
    trial = origin + step_size * direction
    continued_search = [
        trial,
        origin,
        direction,
        step_size,
        initial,
        low,
        high,
        n_searches,
    ]

    # Tighten the curvature condition with each line search to avoid zigzagging across a sharp kink.
    curvature_ok = np.abs(slope) <= 0.5**n_searches * np.abs(initial[:, [2]])
    decrease_ok = (slope <= 0) | (
        objective <= initial[:, [1]] * (1 + _NOISE_TOLERANCE * np.sqrt(squared_norm))
    )
    line_search_done = (curvature_ok & decrease_ok) | (_max_abs(trial - prices) == 0)
    next_state = np.where(
        line_search_done, np.hstack(new_search), np.hstack(continued_search)
    )
    return np.where(converged, state, next_state), converged.ravel()


def _max_abs(values: np.ndarray) -> np.ndarray:
    return np.abs(values).max(axis=1, keepdims=True)


def _directional_derivative(residuals: np.ndarray, direction: np.ndarray) -> np.ndarray:
    return -(residuals * direction).sum(axis=1, keepdims=True)


def _newton_step(hessian: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    h_cash, h_cross, h_beta = hessian.T
    ridge = _NOISE_TOLERANCE * (h_cash + h_beta)
    h_cash, h_beta = h_cash + ridge, h_beta + ridge
    adjugate = np.array([[h_beta, -h_cross], [-h_cross, h_cash]])
    return (
        np.einsum("ijg,gj->gi", adjugate, residuals)
        / (h_cash * h_beta - h_cross * h_cross)[:, None]
    )


def _tangent_intersection(
    low_point: np.ndarray, high_point: np.ndarray, otherwise: np.ndarray
) -> np.ndarray:
    """Intersect the tangents at the bracket ends, which finds even a sharp kink in a step or two."""
    low, low_value, low_slope = np.hsplit(low_point, 3)
    high, high_value, high_slope = np.hsplit(high_point, 3)
    bracketed = high_slope > 0
    tangent_gap = high_slope * (high - low) - (high_value - low_value)
    intersection = low + tangent_gap / np.where(bracketed, high_slope - low_slope, 1.0)
    intersection = np.where(
        (low < intersection) & (intersection < high), intersection, (low + high) / 2
    )
    return np.where(bracketed, intersection, otherwise)
