"""Outlier-robust factor loadings using Huber regression (Huber 1964).

The loss is quadratic for small residuals and linear for large ones, so a bad tick has no more
influence on the fit than a return just beyond the threshold. Each task holds complete security
histories, whose size is bounded by the calendar, so the iterative fit needs only one shuffle.
"""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from alphaloom.conventions import FIVE_FACTORS, PANEL_KEY, Columns
from alphaloom.operators.panel import drop_missing
from alphaloom.operators.regression import INTERCEPT, attach_factors
from alphaloom.plans.batches import extended, map_groups, schema_with, spans
from alphaloom.sources.tables import LONG, double_types, nullify_non_finite

# The threshold in median absolute deviations (MAD): Huber's constant for 95% efficiency, times the
# factor that scales a MAD to a normal standard deviation. Its floor is expressed as a daily return.
THRESHOLD_DEVIATIONS = 1.345 * 1.4826
MIN_THRESHOLD = 0.001

# Outliers add no curvature to the loss. This weight keeps the Hessian invertible with few inliers.
_OUTLIER_WEIGHT = 1e-12

_TOLERANCE = 1e-14
_COLLINEARITY_TOLERANCE = 1e-6


def robust_regression(
    returns: DataFrame,
    factors: DataFrame,
    factor_cols: Columns = FIVE_FACTORS,
    min_obs: int = 60,
) -> DataFrame:
    """Fit a Huber regression for each security with at least `min_obs` observations.

    Returns `n_obs`, the `threshold`, the coefficients and the minimised `loss`. Decimal returns in
    excess of `rf` are fitted on the dates where all factors are present. If the regressors are
    collinear, the coefficients and the loss are null.
    """
    result_cols = ["threshold", INTERCEPT, *factor_cols, "loss"]
    observations = drop_missing(
        attach_factors(returns, factors), "return", "rf", *factor_cols
    )
    observations = observations.select(
        *PANEL_KEY, (col("return") - col("rf")).alias("excess"), *factor_cols
    )

    def fit_batch(table: pa.Table, starts: np.ndarray) -> pa.Table:
        design = np.column_stack(
            [np.ones(len(table)), *(table[name] for name in factor_cols)]
        )
        excess = np.asarray(table["excess"])
        n_obs = np.diff(starts, append=len(table))
        eligible_spans = (
            span
            for span in spans(starts, len(table))
            if span.stop - span.start >= min_obs
        )
        fits = np.array(
            [_figures(design[span], excess[span]) for span in eligible_spans]
        )
        results = dict(zip(result_cols, fits.reshape(-1, len(result_cols)).T))
        securities = extended(table.select(["barrid"]).take(starts), n_obs=n_obs)
        return extended(securities.filter(n_obs >= min_obs), **results)

    schema = schema_with(
        observations, ["barrid"], n_obs=LONG, **double_types(*result_cols)
    )
    return nullify_non_finite(
        map_groups(observations, ["barrid"], fit_batch, schema, order=["date"])
    )


def _figures(design: np.ndarray, target: np.ndarray) -> list[float]:
    median = np.median(target)
    threshold = max(
        MIN_THRESHOLD, THRESHOLD_DEVIATIONS * np.median(np.abs(target - median))
    )
    q, r = np.linalg.qr(design)
    col_norms = np.linalg.norm(design, axis=0)
    if (
        len(target) < len(col_norms)
        or (np.abs(np.diag(r)) <= _COLLINEARITY_TOLERANCE * col_norms).any()
    ):
        return [threshold, *[np.nan] * (len(col_norms) + 1)]
    coefficients = np.linalg.solve(r, huber_fit(q, target - median, threshold))
    coefficients[0] += median
    residuals = target - design @ coefficients
    clipped = residuals.clip(-threshold, threshold)
    return [threshold, *coefficients, clipped @ (residuals - clipped / 2)]


def huber_fit(basis: np.ndarray, target: np.ndarray, threshold: float) -> np.ndarray:
    """Fit Huber coefficients on an orthonormal basis by iteratively reweighted least squares.

    Each step uses an exact line search, so the fit reaches the exact optimum in a few iterations
    (Madsen and Nielsen 1990).
    """
    coefficients = np.zeros(basis.shape[1])
    while True:
        residuals = target - basis @ coefficients
        gradient = residuals.clip(-threshold, threshold) @ basis
        tolerance = _TOLERANCE * (len(target) * threshold + np.abs(coefficients).max())
        if not np.abs(gradient).max() > tolerance:
            return coefficients
        weights = np.where(
            np.abs(residuals) <= threshold + tolerance, 1, _OUTLIER_WEIGHT
        )
        step = np.linalg.solve(weights * basis.T @ basis, gradient)
        coefficients = (
            coefficients + _exact_line_search(residuals, basis @ step, threshold) * step
        )


def _exact_line_search(
    residuals: np.ndarray, direction: np.ndarray, threshold: float
) -> float:
    """Return the step size that minimises the loss, whose derivative is piecewise linear."""

    def slope(step_size: float) -> float:
        return -direction @ (residuals - step_size * direction).clip(
            -threshold, threshold
        )

    with np.errstate(all="ignore"):
        breakpoints = (residuals + [[-threshold], [threshold]]) / direction
        breakpoints = np.append(
            0, np.sort(breakpoints[(breakpoints > 0) & np.isfinite(breakpoints)])
        )
        index = bisect_left(breakpoints, 0, 1, len(breakpoints) - 1, key=slope)
        lower, upper = breakpoints[index - 1 : index + 1]
        return lower + (upper - lower) * slope(lower) / (slope(lower) - slope(upper))
