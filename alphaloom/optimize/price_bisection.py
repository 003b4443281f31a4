"""Nested bisection for the dual prices of cash and beta neutrality: slow, but always terminates.

Net weight decreases in the cash price. With the cash price chosen to make net weight zero, net beta
decreases in the beta price. Two nested bracketing searches therefore find both prices. A nearly
riskless security may jump from one limit to the other between adjacent floats, so each search
returns a convex combination of the portfolios at the two ends of its bracket.

Every array has one entry per date.
"""

from collections.abc import Callable

import numpy as np

# Maps cash prices and beta prices to the net weight and net beta of the resulting portfolios.
ResidualFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Stopping criteria: the residual relative to the limit, or the bracket relative to its initial size.
_TOLERANCE = 1e-13
_RESOLUTION = 2.0**-70


def bisect_dual_prices(
    residual_fn: ResidualFn, max_abs_alpha: np.ndarray, limit: float
) -> np.ndarray:
    """Return (cash price, beta price, coefficient) for four portfolios that combine into the optimum.

    Betas must lie within [-1, 1].
    """

    def bracket_cash_price(
        beta_price: np.ndarray,
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        return _bracket_root(
            lambda cash_price: residual_fn(cash_price, beta_price),
            max_abs_alpha + np.abs(beta_price),
            limit,
        )

    def net_beta(beta_price: np.ndarray) -> np.ndarray:
        return sum(
            coef * residuals[1:]
            for _, coef, residuals in bracket_cash_price(beta_price)
        )

    radius, tolerance = max_abs_alpha, _TOLERANCE * limit
    while (
        unbracketed := np.maximum(net_beta(radius), -net_beta(-radius))[0] > tolerance
    ).any():
        radius = np.where(unbracketed, 16 * radius, radius)
    corners = [
        (cash_price, beta_price, outer_coef * inner_coef)
        for beta_price, outer_coef, _ in _bracket_root(net_beta, radius, limit)
        for cash_price, inner_coef, _ in bracket_cash_price(beta_price)
    ]
    return np.array(corners)


def _bracket_root(
    residual_fn: Callable[[np.ndarray], np.ndarray], radius: np.ndarray, limit: float
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bracket a root in [-radius, radius] and return both ends as (point, coefficient, residuals).

    The first residual must be decreasing; the coefficients interpolate it to 0. Secant steps, which
    are exact on a linear segment, alternate with bisection steps, which bound the iteration count.
    """
    low, high, use_bisection = -radius, radius, True
    f_low = residual_fn(low)
    f_high = residual_fn(high)
    while True:
        decrease = f_low[0] - f_high[0]
        coef = np.clip(f_low[0] / np.where(decrease > 0, decrease, np.inf), 0, 1)
        midpoint = (low + high) / 2
        secant = low + coef * (high - low)
        can_shrink = (
            (low < midpoint) & (midpoint < high) & (high - low > _RESOLUTION * radius)
        )
        is_pending = can_shrink & (
            np.minimum(f_low[0], -f_high[0]) > _TOLERANCE * limit
        )
        if not is_pending.any():
            return [(low, 1 - coef, f_low), (high, coef, f_high)]
        trial = midpoint if use_bisection else secant
        f_trial = residual_fn(trial)
        update_low = is_pending & (f_trial[0] > 0)
        update_high = is_pending & ~update_low
        low = np.where(update_low, trial, low)
        f_low = np.where(update_low, f_trial, f_low)
        high = np.where(update_high, trial, high)
        f_high = np.where(update_high, f_trial, f_high)
        use_bisection = not use_bisection
