"""Tests of significance, changepoint detection and robust regression against NumPy references."""

import math
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from alphaloom.conventions import FIVE_FACTORS
from alphaloom.operators import breaks, robust, significance
from alphaloom.queries import (
    information,
    information_sql,
    models,
    quantiles,
    quantiles_sql,
)
from alphaloom.sources.tables import ASSETS, FACTORS
from tests import awkward
from tests.support import assert_same_rows, read_clean_table, day, make_df, run_sql

QUINTILES = [f"p_{number}" for number in range(1, 6)]


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def daily_ics(folder: str) -> pd.DataFrame:
    """Return rank ICs pivoted to one row per date and one column per signal."""
    ics = run_sql(information_sql.RANK_IC, folder).to_pandas().dropna()
    return ics.pivot(index="date", columns="signal_name", values="ic")


def make_ic_df(spark, series: dict[str, np.ndarray]):
    rows = [
        (name, day(n), ic)
        for name, ics in series.items()
        for n, ic in enumerate(ics.tolist())
    ]
    return make_df(spark, "signal_name string, date date, ic double", rows)


def test_adjusted_p_values_match_reference_bootstrap(spark, folder):
    ics = daily_ics(folder)
    ics = ics.loc[:, (ics.count() >= 60) & (ics.max() > ics.min())].dropna(how="all")
    std_errors = ics.std() / np.sqrt(ics.count())
    t = (ics.mean() / std_errors).to_numpy()
    contributions = (
        ((ics - ics.mean()) / (ics.count() * std_errors)).fillna(0).to_numpy()
    )
    starts = np.random.default_rng(9).integers(
        len(ics), size=(20_000, -(-len(ics) // 10), 1)
    )
    resamples = ((starts + np.arange(10)) % len(ics)).reshape(len(starts), -1)[
        :, : len(ics)
    ]
    bootstrap_t = np.array(
        [contributions[indices].sum(axis=0) for indices in resamples]
    )
    p = np.array(
        [(bootstrap_t[:, t <= t_stat].max(axis=1) >= t_stat).mean() for t_stat in t]
    )
    q = np.array([p[t >= t_stat].max() for t_stat in t])

    actual = (
        information.signal_significance(spark, folder)
        .toPandas()
        .sort_values("signal_name")
    )
    assert list(actual.signal_name) == list(ics) and list(actual.n_dates) == list(
        ics.count()
    )
    assert actual[["mean_ic", "t_stat"]].to_numpy() == approx(
        np.column_stack([ics.mean(), t])
    )
    assert (np.abs(actual.adjusted_p - q) <= 0.001 + 0.05 * np.sqrt(q * (1 - q))).all()
    assert list(actual.significant) == list(actual.adjusted_p <= 0.05)


def test_familywise_error_rate_is_near_nominal_level():
    rng, n_rejected = np.random.default_rng(1), 0
    for seed in range(300):
        ics = rng.normal(size=(8, 200)) + rng.normal(size=200)
        scaled = ics / (ics.std(axis=1, ddof=1, keepdims=True) * math.sqrt(200))
        bootstrap_t = [
            significance.block_bootstrap_sums(x - x.mean(), 10, 300, seed)
            for x in scaled
        ]
        n_rejected += (
            np.max(bootstrap_t, axis=0) >= scaled.sum(axis=1).max()
        ).mean() <= 0.05
    assert 0.02 <= n_rejected / 300 <= 0.09


def test_true_signal_is_significant_and_spurious_signal_is_not(spark):
    noise = np.random.default_rng(2).normal(0, 0.1, (30, 300))
    series = {f"noise {n}": values - values.mean() for n, values in enumerate(noise)}
    # The t statistics are about 5 and 2, so both would pass without multiple-testing correction.
    series |= {
        "planted": series.pop("noise 0") + 0.029,
        "lucky": series.pop("noise 1") + 0.012,
    }
    series |= {
        "twin": series["lucky"],
        "flat": np.full(300, 0.5),
        "short": noise[0, :59] + 1,
    }
    ics = make_ic_df(spark, series)
    result = significance.signal_significance(ics)
    actual = {row.signal_name: row for row in result.collect()}
    assert len(actual) == 31 and [
        name for name in actual if actual[name].significant
    ] == ["planted"]
    assert actual["lucky"].t_stat > 1.9 and actual["lucky"][1:] == actual["twin"][1:]
    assert_same_rows(
        significance.signal_significance(ics.repartition(5)), result, tolerance=0
    )


def segmentation_cost(values: np.ndarray, boundaries, penalty: float) -> float:
    return sum(values[a:b].var() * (b - a) + penalty for a, b in pairwise(boundaries))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-3, 3), min_size=1, max_size=11),
    st.integers(1, 4),
    st.floats(0.01, 9),
)
def test_pruned_changepoint_search_matches_brute_force(numbers, min_length, penalty):
    values, n = np.array(numbers, float), len(numbers)
    splits = [
        [0, *inner, n] for size in range(n) for inner in combinations(range(1, n), size)
    ]
    feasible = [
        bounds
        for bounds in splits
        if len(bounds) == 2 or np.diff(bounds).min() >= min_length
    ]
    bounds = breaks.find_changepoints(values, penalty, min_length).tolist()
    min_cost = min(
        segmentation_cost(values, candidate, penalty) for candidate in feasible
    )
    assert bounds in feasible and segmentation_cost(values, bounds, penalty) == approx(
        min_cost
    )


def test_ic_breaks_match_cost_of_unpruned_search(spark, folder):
    ics = daily_ics(folder)
    actual = information.ic_breaks(spark, folder).toPandas()
    assert len(actual.groupby(["signal_name", "level"])) == 2 * len(ics.columns)
    for (name, level), segments in actual.sort_values("segment").groupby(
        ["signal_name", "level"]
    ):
        series, bounds = ics[name].dropna(), np.append(0, segments.n_dates.cumsum())
        values, n = series.to_numpy(), len(series)
        assert bounds[-1] == n and list(segments.segment) == list(range(1, len(bounds)))
        assert list(segments.start_date) == list(series.index[bounds[:-1]])
        assert list(segments.end_date) == list(series.index[bounds[1:] - 1])
        assert list(segments.mean_ic) == approx(
            [values[a:b].mean() for a, b in pairwise(bounds)]
        )
        assert segments.n_dates.min() >= min(n, 21)
        if n >= 42:
            penalty = (
                {"strict": 2, "sensitive": 0.5}[level] * series.var() * math.log(n)
            )
            min_costs = [0] + [math.inf] * 20
            for stop in range(21, n + 1):
                rev_prefix = values[:stop][::-1]
                sse = np.cumsum(rev_prefix**2) - np.cumsum(
                    rev_prefix
                ) ** 2 / np.arange(1, stop + 1)
                min_costs.append(min(sse[20:][::-1] + min_costs[: stop - 20]) + penalty)
            assert segmentation_cost(values, bounds, penalty) == approx(
                min_costs[n], abs=1e-10
            )


def test_detects_mean_shift_dates_regardless_of_sign(spark):
    shifted = np.random.default_rng(3).normal(
        np.repeat([0.2, 0, 0.1], [60, 90, 50]), 0.02
    )
    ics = make_ic_df(
        spark, {"up": shifted, "down": -shifted, "flat": np.full(200, 0.1)}
    )
    actual = (
        breaks.detect_ic_breaks(ics, by=["signal_name"])
        .where("level = 'strict'")
        .toPandas()
    )
    starts = actual.groupby("signal_name").start_date.agg(sorted).to_dict()
    assert starts["up"] == starts["down"] == [day(0), day(60), day(150)]
    assert starts["flat"] == [day(0)]


@pytest.mark.parametrize("degrees", [1, 2, 7, 400, 7_000])
@pytest.mark.parametrize("value", [0, 1e-3, 0.5, 1.4, 3, 40])
def test_f_survival_function_matches_numerical_integration(value, degrees):
    def integrate_tail(angle: float) -> float:
        nodes, weights = np.polynomial.legendre.leggauss(400)
        angles = angle + (math.pi / 2 - angle) * (nodes + 1) / 2
        density = np.sin(angles) ** 4 * np.cos(angles) ** (degrees - 1)
        return (math.pi / 2 - angle) * weights @ density

    expected = integrate_tail(
        math.atan(math.sqrt(5 * value / degrees))
    ) / integrate_tail(0)
    assert significance.f_survival_function(value, 5, degrees) == approx(
        expected, abs=1e-10
    )


def test_joint_test_matches_grs_formula(spark, folder):
    quantile_returns = run_sql(quantiles_sql.QUANTILE_PORTFOLIOS, folder).to_pandas()
    joined = quantile_returns.merge(read_clean_table(folder, FACTORS)).dropna()
    actual = {
        row[0]: row[1:]
        for row in quantiles.quantile_joint_test(spark, folder).collect()
    }
    assert set(actual) == set(joined.signal_name) and any(
        row[1] for row in actual.values()
    )
    for name, group in joined.groupby("signal_name"):
        n = len(group)
        factors = group[list(FIVE_FACTORS)].to_numpy()
        if n <= 10:
            assert actual[name] == (n, None, None)
            continue
        excess = group[QUINTILES].sub(group.rf, axis=0).to_numpy()
        design = np.column_stack([np.ones(n), factors])
        means = factors.mean(axis=0)
        coef = np.linalg.lstsq(design, excess)[0]
        alpha_term = coef[0] @ np.linalg.solve(
            np.cov((excess - design @ coef).T, ddof=0), coef[0]
        )
        factor_sharpe_sq = means @ np.linalg.solve(np.cov(factors.T, ddof=0), means)
        statistic = (n - 10) / 5 * alpha_term / (1 + factor_sharpe_sq)
        expected = n, statistic, significance.f_survival_function(statistic, 5, n - 10)
        assert actual[name] == approx(expected, abs=1e-9)


def test_joint_test_returns_null_for_constant_or_collinear_quintiles(spark):
    values = np.random.default_rng(4).normal(0, 0.01, (40, 10)).tolist()
    factors = make_df(
        spark, FACTORS.schema(), [(day(n), *v[5:], 1e-4) for n, v in enumerate(values)]
    )
    rows = [
        (name, day(n), *v[:4], p_5)
        for n, v in enumerate(values)
        for name, p_5 in {
            "sound": v[4],
            "constant": 0.1,
            "collinear": v[0] - v[9],
        }.items()
    ]
    quintile_ddl = ", ".join(f"{name} double" for name in QUINTILES)
    quantile_returns = make_df(spark, f"name string, date date, {quintile_ddl}", rows)
    actual = significance.quantile_joint_test(
        quantile_returns, factors, by=["name"]
    ).collect()
    assert len(actual) == 3 and [
        row.name for row in actual if row.p_value is not None
    ] == ["sound"]


def test_robust_regression_matches_reference_irls(spark, folder):
    returns = read_clean_table(folder, ASSETS)[["date", "barrid", "return"]]
    histories = (
        returns.merge(read_clean_table(folder, FACTORS)).dropna().groupby("barrid")
    )
    actual = {
        row[0]: row[1:] for row in models.robust_regression(spark, folder).collect()
    }
    assert actual and set(actual) == {
        barrid for barrid, group in histories if len(group) >= 60
    }
    for barrid, estimates in actual.items():
        group = histories.get_group(barrid)
        y = (group["return"] / 100 - group.rf).to_numpy()
        x = np.column_stack([np.ones(len(y)), group[list(FIVE_FACTORS)]])
        coef = np.zeros(6)
        delta = max(0.001, 1.345 * 1.4826 * np.median(np.abs(y - np.median(y))))
        for _ in range(300):
            weighted = (
                x.T * delta / np.maximum(abs_resid := np.abs(y - x @ coef), delta)
            )
            coef = np.linalg.solve(weighted @ x, weighted @ y)
        loss = np.where(
            abs_resid <= delta, abs_resid**2 / 2, delta * (abs_resid - delta / 2)
        ).sum()
        assert estimates == approx((len(y), delta, *coef, loss), abs=1e-8)


def test_robust_regression_is_insensitive_to_extreme_outliers(spark):
    rng = np.random.default_rng(5)
    factors = np.column_stack([rng.normal(0, 0.01, (200, 5)), np.zeros(200)])
    factors[:70, 1] = 2 * factors[:70, 0]
    clean = 1.2 * factors[:, 0] + rng.normal(0, 0.002, 200)
    is_outlier = np.arange(200) % 40 == 7
    histories = {
        "bad": clean + 5 * is_outlier,
        "worse": clean + 1e250 * is_outlier,
        "stale": 0.3 * is_outlier,
    }
    histories |= {"collinear": clean[:70], "short": clean[:59]}
    rows = [
        (day(n), name, r)
        for name, returns in histories.items()
        for n, r in enumerate(returns)
    ]
    fits = robust.robust_regression(
        make_df(spark, "date date, barrid string, return double", rows),
        make_df(
            spark,
            FACTORS.schema(),
            [(day(n), *row) for n, row in enumerate(factors.tolist())],
        ),
    )
    actual = {row.barrid: row for row in fits.collect()}
    assert actual["bad"][3:9] == approx(actual["worse"][3:9], abs=1e-9)
    assert (
        actual["bad"].mkt_rf == approx(1.2, abs=0.1)
        and actual["stale"].threshold == 0.001
    )
    assert actual["collinear"][3:] == (None,) * 7 and "short" not in actual


@pytest.mark.parametrize("seed", range(20))
def test_huber_fit_converges_when_outliers_determine_a_coefficient(seed):
    rng = np.random.default_rng(seed)
    design = rng.normal(0, 0.01, (60, 4))
    target = rng.normal(0, 0.02, 60)
    design[2:, 3], target[:2], target[40:] = 0, [5, 9e3], 1e4 * (seed % 2)
    basis, _ = np.linalg.qr(design)
    residuals = target - basis @ robust.huber_fit(basis, target, 0.03)
    assert residuals.clip(-0.03, 0.03) @ basis == approx(0, abs=1e-9)


def test_null_tables_produce_empty_results(spark, tmp_path):
    awkward.write_null_tables(tmp_path)
    queries = [information.signal_significance, information.ic_breaks]
    for query in [*queries, quantiles.quantile_joint_test, models.robust_regression]:
        assert query(spark, str(tmp_path)).collect() == []
