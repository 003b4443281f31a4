"""Test the proportional-cost backtest against optimality conditions and a dense reference solver."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from alphaloom.conventions import NEUTRALITY_CONSTRAINTS, ZERO_BETA, ZERO_INVESTMENT
from alphaloom.errors import SettingError
from alphaloom.jobs.backtest import run_costed_backtest
from alphaloom.optimize.price_paths import PositionPanel, advance_price_paths
from alphaloom.queries import backtests
from alphaloom.sources.tables import EXPOSURES, FACTOR_COV, SIGNALS
from tests import awkward
from tests.support import day
from tests.test_optimize import KEY, DenseModel


def solve_dense_admm(rows, hessian, held, cost, limit, constraints) -> np.ndarray:
    """Solve one date by the alternating direction method of multipliers on the full covariance."""
    normals = [np.ones(len(rows)) * (ZERO_INVESTMENT in constraints)]
    normals.append(rows.predicted_beta.fillna(0) * (ZERO_BETA in constraints))
    _, singular_values, vh = np.linalg.svd(np.array(normals))
    null_basis = vh[(singular_values > 1e-10).sum() :].T
    rho = np.median(np.linalg.eigvalsh(hessian))
    prox_matrix = null_basis @ np.linalg.inv(
        null_basis.T @ hessian @ null_basis + rho * np.eye(null_basis.shape[1])
    )
    prox_matrix = prox_matrix @ null_basis.T
    alpha = rows.alpha.to_numpy()
    weight = held
    dual = 0 * held
    for _ in range(500_000):
        neutral_weight = prox_matrix @ (alpha + rho * (weight - dual))
        no_trade_band = (
            neutral_weight + dual - cost / rho,
            neutral_weight + dual + cost / rho,
        )
        prev_weight = weight
        weight = held.clip(*no_trade_band).clip(-limit, limit)
        dual = dual + neutral_weight - weight
        if np.abs([neutral_weight - weight, weight - prev_weight]).max() < 1e-13:
            return weight
    raise AssertionError("the dense solver did not converge")


def assert_optimal(
    weights_df,
    input_dir,
    cost=0.001,
    limit=0.003,
    constraints=NEUTRALITY_CONSTRAINTS,
    stride=1,
) -> None:
    """Assert that holdings carry forward and every `stride`th date matches the dense optimum."""
    actual = weights_df.toPandas().sort_values(KEY)
    model = DenseModel(input_dir)
    rows_by_key = {
        tuple(rows.iloc[0][KEY[:2]]): rows for rows in model.dates(constraints)
    }
    assert actual.trade.to_numpy() == approx(actual.weight - actual.held)
    for signal_name, group in actual.groupby("signal_name"):
        dates = sorted(
            d
            for n, d in rows_by_key
            if n == signal_name and group.date.min() <= d <= group.date.max()
        )
        assert list(group.date.unique()) == dates
        positions = pd.Series(dtype=float)
        for day_index, (date, portfolio) in enumerate(
            group.set_index("barrid").groupby("date")
        ):
            rows = rows_by_key[signal_name, date]
            assert list(portfolio.index) == sorted({*rows.barrid, *positions.index})
            assert portfolio.held.to_numpy() == approx(
                positions.reindex(portfolio.index).fillna(0)
            )
            positions = portfolio.weight[portfolio.weight != 0]
            assert set(positions.index) <= set(rows.barrid)
            if day_index % stride == 0:
                held = portfolio.held[rows.barrid].to_numpy()
                hessian = 50 * model.covariance(rows)
                optimum = solve_dense_admm(
                    rows, hessian, held, cost, limit, constraints
                )
                assert portfolio.weight[rows.barrid].to_numpy() == approx(
                    optimum, abs=1e-9
                )


def test_weights_are_optimal_on_edge_case_data(spark, awkward_dir):
    weights_df = backtests.mvo_proportional_costs(spark, awkward_dir)
    assert weights_df.select("signal_name", "date").distinct().count() == len(
        DenseModel(awkward_dir).dates()
    )
    assert_optimal(weights_df, awkward_dir, stride=3)


def test_sample_weights_are_optimal_and_include_zero_trades(spark, data_dir):
    weights_df = backtests.mvo_proportional_costs(spark, data_dir).where(
        "signal_name = 'house_blend'"
    )
    assert_optimal(weights_df, data_dir, stride=25)
    assert (
        weights_df.where("trade = 0 AND abs(weight) < 0.003").count()
        > weights_df.count() / 100
    )


def test_large_panel_converges_within_ten_iterations():
    rng = np.random.default_rng(0)
    n_days = 30
    n_securities = 2_000
    alphas = 0.015 * rng.normal(size=n_securities) + rng.normal(
        0, 0.002, (n_days, n_securities)
    )
    loadings = np.column_stack(
        [rng.normal(size=(n_securities, 6)), np.ones(n_securities)]
    )
    days, securities = np.nonzero(rng.random(alphas.shape) < 0.98)
    inv_hessian = rng.uniform(0.1, 0.5, len(days))
    initial_weights = np.zeros(n_securities)
    panel = PositionPanel(
        days,
        securities,
        alphas[days, securities],
        inv_hessian,
        loadings[securities],
        initial_weights,
        0.001,
        0.003,
    )
    trial_paths = np.zeros((1, n_days, 7))
    for _ in range(10):
        trial_paths, n_converged = advance_price_paths(
            trial_paths, panel.sums(trial_paths), 5
        )
    assert n_converged == n_days
    assert np.bincount(days, panel.replay(trial_paths[0])[1]) == approx(0, abs=1e-10)


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize("absurd_reach", [1e6, 1e12, np.inf])
def test_near_zero_risk_never_converges_to_non_neutral_weights(absurd_reach):
    rng, n = np.random.default_rng(1), 9
    inv_hessian = np.append(rng.uniform(0.1, 0.5, n - 1), absurd_reach)
    loadings = np.ones((n, 1))
    inputs = rng.normal(0, 0.02, n), inv_hessian, loadings, np.zeros(n)
    panel = PositionPanel(np.zeros(n, int), np.arange(n), *inputs, 0.001, 0.003)
    trial_paths = np.zeros((1, 1, 1))
    for _ in range(100):
        trial_paths, n_converged = advance_price_paths(
            trial_paths, panel.sums(trial_paths), 0
        )
    assert n_converged or absurd_reach > 1e6
    assert not n_converged or panel.replay(trial_paths[0])[1].sum() == approx(
        0, abs=1e-10
    )


def test_unconverged_dates_are_reported_and_not_persisted(spark, awkward_dir, tmp_path):
    paths = [table.path_in(awkward_dir) for table in (SIGNALS, EXPOSURES, FACTOR_COV)]
    tables = run_costed_backtest(spark, *paths, f"{tmp_path}/out", max_steps=4)
    assert not tables["unconverged"].isEmpty() and not tables["weights"].isEmpty()
    assert (
        tables["weights"]
        .join(tables["unconverged"], KEY[:2])
        .where("weight != 0")
        .isEmpty()
    )
    with pytest.raises(SettingError, match="not empty"):
        run_costed_backtest(spark, *paths, f"{tmp_path}/out")
    with pytest.raises(SettingError, match="cost"):
        run_costed_backtest(spark, *paths, f"{tmp_path}/other", cost=-1)


def test_returns_no_weights_without_valid_rows(spark, tmp_path):
    awkward.write_null_tables(tmp_path)
    assert backtests.mvo_proportional_costs(spark, str(tmp_path)).collect() == []
