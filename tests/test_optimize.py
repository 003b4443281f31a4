"""Test the optimisers against dense, per-date reference solutions."""

from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from alphaloom.conventions import NEUTRALITY_CONSTRAINTS, ZERO_BETA, ZERO_INVESTMENT
from alphaloom.operators.risk import portfolio_risk_forecast
from alphaloom.optimize.position_limits import position_limited_weights
from alphaloom.optimize.problem import unconverged_dates
from alphaloom.plans.workspace import materialize
from alphaloom.queries import backtests
from alphaloom.sources.tables import ASSETS, EXPOSURES, FACTOR_COV, SIGNALS
from tests.support import assert_same_rows, read_clean_table, day, make_df, write_table

KEY = ["signal_name", "date", "barrid"]
PROBLEM_SCHEMA = "date date, barrid string, alpha double, specific_risk double, predicted_beta double"


class DenseModel:
    """Reference risk model that builds a full covariance matrix for each date."""

    def __init__(self, input_dir):
        self.signals = read_clean_table(input_dir, SIGNALS)
        self.exposures = read_clean_table(input_dir, EXPOSURES)
        self.factor_cov = read_clean_table(input_dir, FACTOR_COV)

    def dates(self, constraints=NEUTRALITY_CONSTRAINTS):
        required_cols = (
            ["alpha", "predicted_beta"] if ZERO_BETA in constraints else ["alpha"]
        )
        valid_rows = self.signals[self.signals.specific_risk > 0].dropna(
            subset=required_cols
        )
        return [rows for _, rows in valid_rows.groupby(KEY[:2])]

    def covariance(self, rows):
        specific_cov = np.diag(rows.specific_risk**2)
        cov_history = self.factor_cov[self.factor_cov.date <= rows.date.iloc[0]]
        if cov_history.empty:
            return specific_cov
        latest_cov = cov_history[cov_history.date == cov_history.date.max()]
        factor_names = sorted({*latest_cov.factor_1, *latest_cov.factor_2})
        factor_cov = pd.DataFrame(0.0, factor_names, factor_names)
        for _, factor_1, factor_2, value in latest_cov.dropna().itertuples(index=False):
            if factor_1 <= factor_2:
                factor_cov.loc[factor_1, factor_2] = factor_cov.loc[
                    factor_2, factor_1
                ] = value
        exposures = self.exposures[self.exposures.date == cov_history.date.max()]
        loadings = exposures.pivot(index="barrid", columns="factor", values="exposure")
        loadings = (
            loadings.reindex(index=rows.barrid, columns=factor_names)
            .fillna(0)
            .to_numpy(float)
        )
        return loadings @ factor_cov.to_numpy() @ loadings.T + specific_cov


def solve_constrained(linear_term, hessian, rows, constraints=NEUTRALITY_CONSTRAINTS):
    """Maximise linear_term @ w - w @ hessian @ w / 2 in the null space of the constraints."""
    normals = [np.ones(len(rows)) * (ZERO_INVESTMENT in constraints)]
    if ZERO_BETA in constraints:
        # Subtracting a multiple of the first normal leaves the null space unchanged and
        # preserves precision when the betas are nearly equal.
        betas = rows.predicted_beta - rows.predicted_beta.iloc[0] * normals[0]
        normals.append(betas / (betas.abs().max() or 1))
    _, singular_values, vh = np.linalg.svd(np.array(normals))
    null_basis = vh[(singular_values > 1e-12).sum() :].T
    return null_basis @ np.linalg.solve(
        null_basis.T @ hessian @ null_basis, null_basis.T @ linear_term
    )


def solve_with_position_limits(rows, gamma, limit):
    """Enumerate all active sets of position limits and return the best feasible weights."""
    alpha = rows.alpha.to_numpy()
    hessian_diag = gamma * rows.specific_risk.to_numpy() ** 2
    _, singular_values, vh = np.linalg.svd(
        [np.ones(len(rows)), rows.predicted_beta], full_matrices=False
    )
    normals = vh[singular_values > 1e-12]
    candidates = []
    for bound_signs in product((-1.0, 0.0, 1.0), repeat=len(rows)):
        inv_hessian = np.where(np.array(bound_signs) == 0, 1 / hessian_diag, 0.0)
        raw_weights = limit * np.array(bound_signs) + inv_hessian * alpha
        multipliers = np.linalg.lstsq(
            normals * inv_hessian @ normals.T, normals @ raw_weights, rcond=1e-12
        )[0]
        weights = raw_weights - inv_hessian * (multipliers @ normals)
        if (
            np.abs(normals @ weights).max() < 1e-12
            and np.abs(weights).max() <= limit + 1e-12
        ):
            candidates.append(weights)
    return max(
        candidates, key=lambda weights: alpha @ weights - hessian_diag @ weights**2 / 2
    )


def assert_weights(actual, expected, columns=("weight",), key=KEY, tolerance=1e-10):
    actual, expected = (
        pdf.sort_values(key) for pdf in (actual.toPandas(), pd.concat(expected))
    )
    assert actual[key].to_numpy().tolist() == expected[key].to_numpy().tolist()
    np.testing.assert_allclose(
        actual[[*columns]], expected[[*columns]], rtol=0, atol=tolerance
    )


@pytest.fixture(scope="module")
def dense(awkward_dir):
    return DenseModel(awkward_dir)


def test_factor_risk_matches_dense_solution(session, awkward_dir, dense):
    expected = [
        rows.assign(
            weight=solve_constrained(rows.alpha, 50 * dense.covariance(rows), rows)
        )
        for rows in dense.dates()
    ]
    assert_weights(backtests.mvo_factor_risk(session, awkward_dir), expected)


@pytest.mark.parametrize("newton_steps", [200, 0])
def test_position_limits_match_exhaustive_search(spark, newton_steps):
    rng = np.random.default_rng(3)
    rows = []
    for day_index in range(120):
        alpha_std = rng.choice([0.001, 0.02, 0.5])
        for i in range(1 + day_index % 6):
            beta = [1.0, 0.0, rng.choice([0.9, 0.901]), *rng.normal(1, 0.4, 4)][
                day_index % 7
            ]
            alpha = round(rng.normal(0, alpha_std), 3)
            rows.append((day(day_index), f"S{i}", alpha, rng.uniform(0.05, 0.8), beta))
    signal_df = make_df(spark, PROBLEM_SCHEMA, rows)
    by_date = signal_df.toPandas().groupby("date")
    expected = [
        rows.assign(weight=solve_with_position_limits(rows, 50, 0.003))
        for _, rows in by_date
    ]
    weights_df = position_limited_weights(signal_df, newton_steps=newton_steps)
    assert_weights(weights_df, expected, key=KEY[1:], tolerance=1e-8)
    assert unconverged_dates(weights_df).isEmpty()


def test_position_limits_converge_with_near_zero_specific_risk(spark):
    rng = np.random.default_rng(5)
    risks = [1e-7, 1e-6, 1e-4, 1e-3, *np.linspace(0.1, 0.8, 8)]
    rows = [
        (
            day(day_index),
            f"S{i}",
            rng.normal(0, 0.02),
            rng.choice(risks),
            rng.normal(1, 0.4),
        )
        for day_index in range(4000)
        for i in range(1 + day_index % 9)
    ]
    signal_df = make_df(spark, PROBLEM_SCHEMA, rows)
    rows = position_limited_weights(signal_df).join(signal_df, KEY[1:]).toPandas()
    exposures = rows.assign(beta=rows.weight * rows.predicted_beta).groupby("date")[
        ["weight", "beta"]
    ]
    assert rows.converged.all() and exposures.sum().abs().max(axis=None) < 1e-7


def test_position_limits_hold_on_edge_case_data(spark, awkward_dir):
    weights_df = backtests.mvo_position_limits(spark, awkward_dir)
    rows = weights_df.join(SIGNALS.load(spark, awkward_dir), KEY).toPandas()
    assert len(rows) == backtests.mvo_neutral(spark, awkward_dir).count()
    assert rows.weight.abs().max() == 0.003
    exposures = rows.assign(beta=rows.weight * rows.predicted_beta).groupby(KEY[:2])[
        ["weight", "beta"]
    ]
    assert exposures.sum().abs().max(axis=None) < 1e-11


def test_multi_pass_solver_matches_default_on_large_cross_sections(spark, cramped):
    rng = np.random.default_rng(4)
    rows = [
        (
            day(day_index),
            f"S{i}",
            rng.normal(0, 0.02),
            rng.uniform(0.1, 0.6),
            rng.normal(1, 0.3),
        )
        for day_index, n_securities in enumerate([3, 200, 400])
        for i in range(n_securities)
    ]
    multi_pass_df = position_limited_weights(make_df(cramped, PROBLEM_SCHEMA, rows))
    assert_same_rows(
        multi_pass_df, position_limited_weights(make_df(spark, PROBLEM_SCHEMA, rows))
    )


def test_large_cross_section_is_solved_without_newton_steps(spark, cramped):
    rows = [(day(0), f"S{i}", 0.001 * (i % 7), 0.4, 1 + i / 20) for i in range(20)]
    multi_pass_df = position_limited_weights(
        make_df(cramped, PROBLEM_SCHEMA, rows), newton_steps=0
    )
    assert_same_rows(
        multi_pass_df, position_limited_weights(make_df(spark, PROBLEM_SCHEMA, rows))
    )


def test_only_dates_with_numeric_overflow_are_reported_unconverged(spark):
    rows = [(day(0), f"S{i}", 0.01 * i * i, 0.2, 1 + i / 10) for i in range(5)]
    rows += [(day(1), f"S{i}", 0.01 * i * i, 1e-200, 1 + i / 10) for i in range(3)]
    failed_df = unconverged_dates(
        position_limited_weights(make_df(spark, PROBLEM_SCHEMA, rows), newton_steps=2)
    )
    assert [(row.date, row.n_securities) for row in failed_df.collect()] == [
        (day(1), 3)
    ]


def solve_sequentially(model, returns, gamma, trade_aversion):
    """Solve each date in order, drifting the weights by realised returns between dates."""
    results, signal_name = [], None
    for rows in model.dates():
        if signal_name != rows.signal_name.iloc[0]:
            signal_name = rows.signal_name.iloc[0]
            positions = pd.Series(dtype=float)
        held = positions.reindex(rows.barrid).fillna(0).to_numpy()
        covariance = model.covariance(rows)
        linear_term = rows.alpha + trade_aversion * covariance @ held
        weight = solve_constrained(
            linear_term, (gamma + trade_aversion) * covariance, rows
        )
        results.append(rows[KEY].assign(held=held, weight=weight))
        for barrid, exited_weight in positions.drop(
            rows.barrid, errors="ignore"
        ).items():
            results.append(
                rows[KEY][:1].assign(barrid=barrid, held=exited_weight, weight=0.0)
            )
        asset_returns = np.array(
            [max(returns.get(key, 0.0), -1) for key in zip(rows.date, rows.barrid)]
        )
        capital = 1 + weight @ asset_returns
        positions = pd.Series(
            weight * (1 + asset_returns) / capital * (capital > 0), rows.barrid
        )
    return [result.assign(trade=result.weight - result.held) for result in results]


def test_rebalancing_matches_sequential_backtest(session, awkward_dir, dense):
    assets = read_clean_table(awkward_dir, ASSETS).set_index(["date", "barrid"])
    expected = solve_sequentially(
        dense, (assets["return"].dropna() / 100).to_dict(), 50, 50
    )
    actual = backtests.mvo_constrained_with_costs(session, awkward_dir)
    assert_weights(actual, expected, ("held", "weight", "trade"))
