"""Tests that long-only portfolios satisfy the KKT conditions of the dense problem."""

import numpy as np
import pandas as pd
from pytest import approx

from alphaloom.jobs.backtest import run_active_backtest
from alphaloom.queries.backtests import active_backtest
from alphaloom.sources.tables import ASSET_DETAILS, EXPOSURES, FACTOR_COV, SIGNALS
from tests.support import read_clean_table, day
from tests.test_optimize import KEY, DenseModel


def distance_from_optimum(
    portfolio: pd.DataFrame, covariance: np.ndarray, gamma: float = 50
) -> float:
    """Return the max absolute weight error against a dense KKT solve with the same active set.

    Also asserts dual feasibility: no zero-weight security would improve the objective.
    """
    benchmark = portfolio.benchmark_weight.to_numpy()
    is_held = portfolio.weight.to_numpy() > 0
    constraints = np.array([np.ones(len(portfolio)), portfolio.predicted_beta])
    kkt_matrix = np.block(
        [[gamma * covariance, constraints.T], [constraints, np.zeros((2, 2))]]
    )
    rhs = np.concatenate(
        [portfolio.alpha + gamma * covariance @ benchmark, constraints @ benchmark]
    )
    is_free = np.append(is_held, [True, True])
    solution = np.zeros(len(rhs))
    solution[is_free] = np.linalg.lstsq(
        kkt_matrix[np.ix_(is_free, is_free)], rhs[is_free]
    )[0]
    assert ((rhs - kkt_matrix @ solution)[~is_free] < 1e-9).all()
    return np.abs(solution[:-2] - portfolio.weight).max()


def test_weights_are_optimal_on_all_dates_with_market_caps(spark, awkward_dir):
    dense_model = DenseModel(awkward_dir)
    market_caps = read_clean_table(awkward_dir, ASSET_DETAILS)
    market_caps = market_caps[market_caps.market_cap > 0]
    eligible = pd.concat(dense_model.dates()).merge(
        market_caps, on="barrid", suffixes=("", "_cap")
    )
    cap_age_days = (
        pd.to_datetime(eligible.date) - pd.to_datetime(eligible.date_cap)
    ).dt.days
    eligible = (
        eligible[cap_age_days.between(1, 10)]
        .sort_values("date_cap")
        .drop_duplicates(KEY, keep="last")
    )

    result = (
        active_backtest(spark, awkward_dir).toPandas().merge(eligible, "outer", KEY)
    )
    assert (
        len(result) == len(eligible)
        and (result.weight >= 0).all()
        and (result.weight == 0).any()
    )
    assert result.active_weight.to_numpy() == approx(
        result.weight - result.benchmark_weight
    )
    for _, portfolio in result.groupby(KEY[:2]):
        assert portfolio.benchmark_weight.to_numpy() == approx(
            portfolio.market_cap / portfolio.market_cap.sum()
        )
        assert (
            distance_from_optimum(portfolio, dense_model.covariance(portfolio)) < 1e-8
        )
        assert portfolio.alpha.nunique() > 1 or not portfolio.active_weight.any()


def test_unconverged_dates_are_reported_and_excluded_from_weights(
    spark, awkward_dir, tmp_path
):
    inputs = (SIGNALS, ASSET_DETAILS, EXPOSURES, FACTOR_COV)
    paths = [table.path_in(awkward_dir) for table in inputs]
    tables = run_active_backtest(spark, *paths, str(tmp_path), max_steps=1)
    assert tables["unconverged"].count() > 100 and not tables["weights"].isEmpty()
    assert tables["weights"].join(tables["unconverged"], KEY[:2]).isEmpty()
    assert {path.name for path in tmp_path.glob("weights/year=*")} == {
        "year=2017",
        "year=2018",
    }
