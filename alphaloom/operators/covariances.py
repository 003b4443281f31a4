"""Stressing and repairing factor covariances. A task holds the matrix of one model date.

Published covariances have gaps, and a scenario overwrites some correlations. Either can leave a
matrix that is not positive definite, under which some portfolios have negative variance and an
optimiser has no unique answer.
"""

import math
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from alphaloom.conventions import PANEL_KEY
from alphaloom.errors import InputError, SettingError
from alphaloom.operators.exposures import INDUSTRY_PREFIX, MARKET_FACTOR
from alphaloom.plans.batches import codes, schema_with
from alphaloom.plans.groups import join_group_stats, deduplicate
from alphaloom.plans.workspace import materialize
from alphaloom.sources.tables import FACTOR_COV, double_types

MIN_EIGENVALUE = 0.001
CRISIS_CORRELATION = 0.6

# Takes the factors' names and their correlation matrix, and returns the scenario's correlations.
Scenario = Callable[[list[str], np.ndarray], np.ndarray]

_TOLERANCE = 1e-13


def as_delivered(factors: list[str], correlations: np.ndarray) -> np.ndarray:
    """The scenario in which nothing changes."""
    return correlations


def crisis(
    factors: list[str], correlations: np.ndarray, level: float = CRISIS_CORRELATION
) -> np.ndarray:
    """The scenario in which every industry moves with the market, at a correlation of `level`."""
    is_market = [name == MARKET_FACTOR for name in factors]
    pairs = np.outer(is_market, [name.startswith(INDUSTRY_PREFIX) for name in factors])
    return np.where(pairs | pairs.T, level, correlations)


def repaired_covariances(
    factor_cov: DataFrame,
    scenario: Scenario = as_delivered,
    min_eigenvalue: float = MIN_EIGENVALUE,
) -> DataFrame:
    """Every model date's covariances under a scenario, with that date's `repair_distance`.

    The variances stay, and the correlations become their `nearest_correlation`; the distance is how
    far that is. Null and missing entries count as 0, and all those of a factor without a positive
    variance become 0.
    """
    if not 0 < min_eigenvalue < 1:
        raise SettingError(
            f"min_eigenvalue must lie between 0 and 1, not {min_eigenvalue}"
        )

    def repair(entries: pa.Table) -> pa.Table:
        factors, matrix = _to_symmetric_matrix(entries)
        is_kept = np.diag(matrix) > 0
        kept = np.ix_(is_kept, is_kept)
        repaired = np.zeros_like(matrix)
        distance = 0.0
        if is_kept.any():
            deviations = np.sqrt(np.diag(matrix)[is_kept])
            scales = np.outer(deviations, deviations)
            given = matrix[kept] / scales
            np.fill_diagonal(given, 1)
            stressed = scenario(factors.filter(is_kept).to_pylist(), given.copy())
            nearest = nearest_correlation(stressed, min_eigenvalue)
            repaired[kept] = np.where(nearest == given, matrix[kept], nearest * scales)
            distance = np.linalg.norm(nearest - stressed)
        pairs = np.triu_indices(len(factors))
        cells = _to_covariance_rows(entries, factors, pairs, covariance=repaired[pairs])
        return cells.append_column("repair_distance", pa.repeat(distance, len(cells)))

    schema = schema_with(
        factor_cov, FACTOR_COV.key, **double_types("covariance", "repair_distance")
    )
    return factor_cov.groupBy("date").applyInArrow(repair, schema)


def nearest_correlation(
    matrix: np.ndarray, min_eigenvalue: float = MIN_EIGENVALUE
) -> np.ndarray:
    """The closest matrix, in least squares, with a unit diagonal and no smaller eigenvalue.

    These are Higham's (2002) alternating projections. Only the diagonal's correction has to be
    carried along, and it is accelerated until that overshoots (O'Donoghue and Candes 2015).
    """
    if not np.isfinite(matrix).all():
        raise InputError("a factor's variance is too small for its covariances")
    spectrum = np.linalg.eigvalsh(matrix)
    if spectrum[0] >= min_eigenvalue:
        return matrix
    correction = ahead = np.zeros(len(matrix))
    since_restart = count()
    while True:
        values, vectors = np.linalg.eigh(matrix + np.diag(ahead))
        lifted = vectors * values.clip(min_eigenvalue) @ vectors.T
        shortfall = 1 - np.diag(lifted)
        if np.abs(shortfall).max() <= _TOLERANCE * math.hypot(*spectrum):
            np.fill_diagonal(lifted, 1)
            return (lifted + lifted.T) / 2
        moved = ahead + shortfall - correction
        correction = ahead + shortfall
        if moved @ shortfall < 0:
            since_restart = count()
        ahead = correction + (1 - 3 / (next(since_restart) + 3)) * moved


def uncorrelated_exposures(exposures: DataFrame, factor_cov: DataFrame) -> DataFrame:
    """Exposures that give the same risks if the factors are uncorrelated and of unit variance.

    They are the old ones times the square root of their date's matrix, less its negative part.
    """

    def square_root(entries: pa.Table) -> pa.Table:
        factors, matrix = _to_symmetric_matrix(entries)
        values, vectors = np.linalg.eigh(matrix)
        root = vectors * np.sqrt(values.clip(0)) @ vectors.T
        return _to_covariance_rows(
            entries, factors, root.nonzero(), root=root[root.nonzero()]
        )

    schema = schema_with(factor_cov, FACTOR_COV.key, **double_types("root"))
    roots = materialize(
        factor_cov.groupBy("date").applyInArrow(square_root, schema), "roots"
    )
    roots = roots.withColumnRenamed("factor_1", "factor")
    return (
        join_group_stats(
            deduplicate(exposures, PANEL_KEY), roots, ["date", "factor"], "inner"
        )
        .groupBy(*PANEL_KEY, "factor_2")
        .agg(F.sum(col("exposure") * col("root")).alias("exposure"))
        .withColumnRenamed("factor_2", "factor")
    )


def _to_symmetric_matrix(entries: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """One date's sorted factors, and their symmetric matrix from the upper triangle; gaps are 0."""
    sides = pa.chunked_array([*entries["factor_1"].chunks, *entries["factor_2"].chunks])
    places, factors = codes(sides)
    matrix = np.zeros((len(factors), len(factors)))
    matrix[*places.reshape(2, -1)] = entries["covariance"].fill_null(0)
    return factors, np.triu(matrix) + np.triu(matrix, 1).T


def _to_covariance_rows(
    entries: pa.Table, factors: pa.Array, places: tuple, **values: np.ndarray
) -> pa.Table:
    """Rows in the layout of a date's `entries`, for some places in its matrix."""
    first, second = map(factors.take, places)
    dates = pa.repeat(entries["date"][0], len(first))
    return pa.table({"date": dates, "factor_1": first, "factor_2": second, **values})
