"""Ordinary least squares per group, and factor regressions of daily returns.

Spark reduces each group to its means and covariances in one aggregation, regardless of its size.
Only these sufficient statistics are passed to NumPy, which solves a batch of groups at a time.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from alphaloom.conventions import FIVE_FACTORS, TRADING_DAYS, Columns
from alphaloom.functions.numeric import sum_columns, as_column, finite_or_null
from alphaloom.operators.panel import drop_missing
from alphaloom.plans.batches import VECTOR, map_rows, to_matrix, to_vectors
from alphaloom.sources.tables import BOOLEAN, DOUBLE

INTERCEPT = "intercept"

# Relative variances or magnitudes below this are treated as floating-point noise.
_NOISE_TOLERANCE = 1e-13
# An eigenvalue of the feature correlation matrix below this indicates collinearity.
_COLLINEARITY_TOLERANCE = 1e-12


def least_squares(
    df: DataFrame, target: str, features: Columns, by: Columns = ()
) -> DataFrame:
    """Regress `target` on an intercept and `features` in each group. Inputs must not be null.

    Returns `n_obs`, `coefficients` and their classical `std_errors` (intercept first), `unique`,
    `residual_variance`, `r_squared` and the `determinant` of the feature correlation matrix. If the
    terms are collinear, `unique` is false and the coefficients are one of many solutions, which
    all give the same fitted values.
    """
    variables = [*features, target]
    pairs = combinations_with_replacement(variables, 2)
    moments = df.groupBy(*by).agg(
        count("*").alias("n_obs"),
        array(*map(avg, variables)).alias("means"),
        array(*(covar_pop(left, right) for left, right in pairs)).alias("covariances"),
    )
    fits = map_rows(
        moments.filter(col("n_obs") > 0),
        [*by, "n_obs"],
        _solve_normal_equations,
        unique=BOOLEAN,
        coefficients=VECTOR,
        std_errors=VECTOR,
        residual_variance=DOUBLE,
        r_squared=DOUBLE,
        determinant=DOUBLE,
    )
    return fits.withColumns(
        {name: finite_or_null(name) for name in ("residual_variance", "r_squared")}
    )


def _solve_normal_equations(moments: pa.RecordBatch) -> dict:
    """Solve the normal equations for a batch of groups. The target is the last variable."""
    means = to_matrix(moments["means"])
    upper_triangles = to_matrix(moments["covariances"])
    n_obs = np.asarray(moments["n_obs"])
    n_vars = means.shape[1]
    row_idx, col_idx = np.triu_indices(n_vars)
    covariance = np.zeros((len(n_obs), n_vars, n_vars))
    covariance[:, row_idx, col_idx] = covariance[:, col_idx, row_idx] = upper_triangles
    covariance[~np.isfinite(upper_triangles).all(axis=1)] = 0.0

    # Scale to correlations so that the collinearity check does not depend on units.
    std = np.sqrt(np.diagonal(covariance, axis1=1, axis2=2))
    std = np.where(std > _NOISE_TOLERANCE * np.abs(means), std, np.inf)
    scale = 1 / (std[:, :-1, None] * std[:, None, :-1])
    eigenvalues, eigenvectors = np.linalg.eigh(covariance[:, :-1, :-1] * scale)
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
    scaled_eigenvectors = (
        eigenvectors / np.where(is_nonzero, eigenvalues, np.inf)[:, None, :]
    )
    inverse = scaled_eigenvectors @ eigenvectors.transpose(0, 2, 1) * scale

    x_mean = means[:, :-1]
    xy_cov = covariance[:, :-1, -1]
    slopes = np.einsum("gij,gj->gi", inverse, xy_cov)
    intercept = means[:, -1] - (slopes * x_mean).sum(axis=1)

    y_var = np.where(np.isfinite(std[:, -1]), covariance[:, -1, -1], np.nan)
    unexplained_var = y_var - (slopes * xy_cov).sum(axis=1)
    unexplained_var = np.where(
        unexplained_var > _NOISE_TOLERANCE * y_var, unexplained_var, 0.0
    )
    residual_variance = (
        n_obs * unexplained_var / np.where(n_obs > n_vars, n_obs - n_vars, np.nan)
    )
    variance_multipliers = np.column_stack(
        [
            1 + np.einsum("gi,gij,gj->g", x_mean, inverse, x_mean),
            np.einsum("gii->gi", inverse),
        ]
    )
    return {
        "unique": is_nonzero.all(axis=1) & (n_obs >= n_vars),
        "coefficients": to_vectors(np.column_stack([intercept, slopes])),
        "std_errors": to_vectors(
            np.sqrt(variance_multipliers * (residual_variance / n_obs)[:, None])
        ),
        "residual_variance": residual_variance,
        "r_squared": 1 - unexplained_var / y_var,
        "determinant": eigenvalues.prod(axis=1),
    }


def fitted_value(coefficients: Column | str, features: Columns) -> Column:
    """Return the prediction from an array column of `least_squares` coefficients."""
    weights = as_column(coefficients)
    return weights[0] + sum_columns(
        weights[i] * col(name) for i, name in enumerate(features, 1)
    )


def attach_factors(series: DataFrame, factors: DataFrame) -> DataFrame:
    """Join the published factor returns on date, dropping unmatched dates.

    The factor table has one row per date, so it is small enough to broadcast.
    """
    return series.join(broadcast(factors), "date")


def factor_regression(
    returns: DataFrame,
    factors: DataFrame,
    factor_cols: Columns = FIVE_FACTORS,
    subtract_rf: bool | Column = False,
    by: Columns = (),
) -> DataFrame:
    """Regress each daily `return` series on factor returns, giving one row per series and term.

    `subtract_rf` may be a boolean column selecting the series to subtract the risk-free rate from.
    All statistics except `n_obs` are null if the terms are collinear or there are no residual
    degrees of freedom.
    """
    fits = _fit_factors(returns, factors, factor_cols, subtract_rf, by)
    terms = lit([INTERCEPT, *factor_cols])
    is_valid_fit = col("unique") & col("residual_variance").isNotNull()
    coefficient = when(is_valid_fit, col("coefficients")[col("position")])
    std_error = when(is_valid_fit, col("std_errors")[col("position")])
    return fits.select("*", posexplode(terms).alias("position", "term")).select(
        *by,
        "term",
        coefficient.alias("coefficient"),
        std_error.alias("std_error"),
        try_divide(coefficient, std_error).alias("t_stat"),
        when(is_valid_fit, col("r_squared")).alias("r_squared"),
        "n_obs",
    )


def annualize_coefficients(
    result: DataFrame,
    periods: int = TRADING_DAYS,
    terms: Columns | None = None,
    output_col: str = "annual_coefficient",
) -> DataFrame:
    """Add the coefficients multiplied by `periods`, scaling all terms or only those in `terms`.

    Only the intercept is a daily return, so pass `terms=["intercept"]` to keep loadings unscaled.
    """
    scaled = col("coefficient") * periods
    if terms is not None:
        scaled = when(col("term").isin(*terms), scaled).otherwise(col("coefficient"))
    return result.withColumn(output_col, scaled)


def asset_factor_loadings(
    returns: DataFrame,
    factors: DataFrame,
    factor_cols: Columns = FIVE_FACTORS,
    min_obs: int = 60,
) -> DataFrame:
    """Estimate factor loadings, annualized residual volatility and R-squared per security.

    Securities with fewer than `min_obs` observations are dropped.
    """
    fits = _fit_factors(returns, factors, factor_cols, subtract_rf=True, by=["barrid"])
    metrics = {
        **{
            term: col("coefficients")[i]
            for i, term in enumerate([INTERCEPT, *factor_cols])
        },
        "residual_vol": sqrt(TRADING_DAYS * col("residual_variance")),
        "r_squared": col("r_squared"),
    }
    return fits.filter(col("n_obs") >= min_obs).select(
        "barrid",
        "n_obs",
        *(when(col("unique"), value).alias(name) for name, value in metrics.items()),
    )


def _fit_factors(
    returns: DataFrame,
    factors: DataFrame,
    factor_cols: Columns,
    subtract_rf: bool | Column,
    by: Columns,
) -> DataFrame:
    observations = drop_missing(
        attach_factors(returns, factors), "return", *factor_cols
    )
    if subtract_rf is not False:
        excess_return = col("return") - when(lit(subtract_rf), col("rf")).otherwise(0.0)
        observations = drop_missing(observations, "rf").withColumn(
            "return", excess_return
        )
    return least_squares(observations, "return", factor_cols, by)
