"""Tests of covariance repair, stress tests, VaR and attribution against dense NumPy references."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from alphaloom.conventions import HISTORY_END, HISTORY_START
from alphaloom.jobs.risk import run_stress_test
from alphaloom.operators import covariances, tail_risk
from alphaloom.operators.covariances import nearest_correlation, repaired_covariances
from alphaloom.queries import portfolios, portfolios_sql
from alphaloom.sources.tables import (
    ASSET_DETAILS,
    ASSETS,
    EXPOSURES,
    FACTOR_COV,
    WEIGHTS,
)
from tests import awkward
from tests.support import assert_same_rows, read_clean_table, day, make_df, run_sql
from tests.test_worked_cases import table


def dykstra_projection(matrix: np.ndarray, floor: float = 0.001) -> np.ndarray:
    """Compute a reference nearest correlation matrix with Dykstra's alternating projections."""
    correction = np.zeros_like(matrix)
    for _ in range(1_500):
        eigvals, eigvecs = np.linalg.eigh(matrix - correction)
        psd = eigvecs @ np.diag(eigvals.clip(floor)) @ eigvecs.T
        correction = psd - matrix + correction
        matrix = psd - np.diag(np.diag(psd) - 1)
    return matrix


def to_dense_matrix(entries: pd.DataFrame) -> pd.DataFrame:
    factors = sorted({*entries.factor_1, *entries.factor_2})
    pivoted = entries.pivot(index="factor_1", columns="factor_2", values="covariance")
    upper = np.triu(pivoted.reindex(index=factors, columns=factors).fillna(0))
    return pd.DataFrame(upper + np.triu(upper, 1).T, factors, factors)


def model(spark, **entries: float | None):
    return make_df(
        spark, FACTOR_COV.schema(), [(day(0), *pair, v) for pair, v in entries.items()]
    )


def test_nearest_correlation_matches_known_solution():
    matrix = np.array([[1.0, 1, 0], [1, 1, 1], [0, 1, 1]])
    assert nearest_correlation(matrix, 1e-9)[0] == approx([1, 0.7607, 0.1573], abs=1e-4)


@pytest.mark.parametrize("scale", [0.3, 2, 1e4])
def test_nearest_correlation_is_feasible_and_optimal(scale):
    noise = np.triu(np.random.default_rng(0).normal(0, scale, (12, 12)), 1)
    matrix = noise + noise.T + np.eye(12)
    nearest = nearest_correlation(matrix)
    slack = nearest - 0.001 * np.eye(12)
    assert np.linalg.eigvalsh(slack)[0] > -1e-7 and (np.diag(nearest) == 1).all()
    # KKT conditions: up to a diagonal shift, the adjustment must be positive semidefinite and
    # orthogonal to the slack.
    dual = (nearest - matrix) / scale
    dual -= np.diag(np.diag(dual @ slack) / 0.999)
    assert dual @ slack == approx(0, abs=1e-7) and np.linalg.eigvalsh(dual)[0] > -1e-7


def test_repair_preserves_valid_model_and_zeroes_factors_without_variance(spark):
    cov_df = model(
        spark, aa=0.04, ab=0.013, bb=0.07, ba=9.0, ac=0.5, cc=-1.0, ad=0.1, dd=None
    )
    rows = repaired_covariances(cov_df).collect()
    nonzero = {
        row.factor_1 + row.factor_2: row.covariance for row in rows if row.covariance
    }
    assert nonzero == {"aa": 0.04, "ab": 0.013, "bb": 0.07}
    assert len(rows) == 10 and {row.repair_distance for row in rows} == {0}


def test_uncorrelated_exposures_preserve_asset_covariance(spark):
    rows = [
        (day(0), "A", "a", 1.0),
        (day(0), "A", "b", -2.0),
        (day(0), "B", "b", 1.0),
    ] * 2
    exposures = make_df(spark, EXPOSURES.schema(), rows)
    cov_df = model(spark, aa=4.0, ab=1.0, bb=2.0)
    rotated = covariances.uncorrelated_exposures(exposures, cov_df).toPandas()
    loadings = rotated.pivot(
        index="barrid", columns="factor", values="exposure"
    ).to_numpy()
    assert loadings @ loadings.T == approx(np.array([[8, -3], [-3, 2]]))


@pytest.mark.parametrize("data", ["data_dir", "awkward_dir"])
def test_stress_test_writes_scenario_models_and_forecasts_from_them(
    request, spark, tmp_path, data
):
    folder = request.getfixturevalue(data)
    tables = (WEIGHTS, ASSETS, EXPOSURES, FACTOR_COV)
    result = run_stress_test(
        spark, *(spec.path_in(folder) for spec in tables), f"{tmp_path}/out"
    )
    for scenario in ("vendor", "crisis"):
        cov_path = f"{tmp_path}/out/factor_cov_{scenario}.parquet"
        scenario_dir = tmp_path / scenario
        scenario_dir.mkdir()
        for spec in tables:
            source = cov_path if spec is FACTOR_COV else spec.path_in(folder)
            (scenario_dir / f"{spec.name}.parquet").symlink_to(source)
        scenario_df = result.where(result.scenario == scenario)
        expected = run_sql(portfolios_sql.PORTFOLIO_RISK_FORECAST, scenario_dir)
        expected = expected.drop("specific_variance")
        assert_same_rows(scenario_df.select(expected.column_names), expected)

        repaired, distances = (
            read_clean_table(str(scenario_dir), FACTOR_COV).groupby("date"),
            {},
        )
        for date, entries in read_clean_table(folder, FACTOR_COV).groupby("date"):
            matrix = to_dense_matrix(entries)
            factors = matrix.index[np.diag(matrix) > 0]
            scales = np.outer(*[np.sqrt(np.diag(matrix.loc[factors, factors]))] * 2)
            stressed = matrix.loc[factors, factors] / scales
            if scenario == "crisis" and "market" in factors:
                industries = factors[factors.str.startswith("ind_")]
                stressed.loc["market", industries] = stressed.loc[
                    industries, "market"
                ] = 0.6
            nearest = dykstra_projection(stressed.to_numpy())
            actual = (
                to_dense_matrix(repaired.get_group(date))
                .loc[factors, factors]
                .to_numpy()
            )
            assert actual == approx(nearest * scales, abs=1e-10)
            distances[date] = np.linalg.norm(nearest - stressed)
        for row in scenario_df.collect():
            as_of_date = max(
                (date for date in distances if date <= row.date), default=None
            )
            assert row.repair_distance == approx(distances.get(as_of_date, 0), abs=1e-9)
            assert row.factor_variance >= 0


def test_value_at_risk_applies_current_weights_to_prior_returns_only(spark):
    # With weight 2 in A, the losses on the four days before day 5 are 0.2, 0.2, 0 and -0.6.
    # The realized loss on day 5 is 0.8.
    daily_returns = [-0.9, -0.1, -0.1, None, 0.3, -0.4, -0.9]
    returns = table(
        spark, "return", *((n, "A", ret) for n, ret in enumerate(daily_returns))
    )
    weights = table(
        spark, "weight", (3, "A", 1.0), (5, "A", 2.0), (5, "B", 1.0), (9, "A", None)
    )
    actual = (
        tail_risk.value_at_risk(weights, returns, scenarios=4, tail=3)
        .orderBy("date")
        .collect()
    )
    assert actual == [(day(5), 0, approx(0.4 / 3), 0.8, True), (day(9), 0, 0, 0, False)]


def test_attribution_matches_dense_constrained_regression(session, awkward_dir):
    assets = read_clean_table(awkward_dir, ASSETS)
    exposures = read_clean_table(awkward_dir, EXPOSURES)
    caps = (
        read_clean_table(awkward_dir, ASSET_DETAILS)
        .query("market_cap > 0")
        .sort_values("date")
    )
    factors = sorted(set(exposures.factor))
    records = []
    for date, positions in read_clean_table(awkward_dir, WEIGHTS).groupby("date"):
        panel = assets[assets.date == date].set_index("barrid")
        exposure_date = max(exposures.date[exposures.date < date], default=None)
        prior_exposures = exposures[exposures.date == exposure_date]
        loadings = prior_exposures.pivot(
            index="barrid", columns="factor", values="exposure"
        )
        loadings = (
            loadings.reindex(index=panel.index, columns=factors).astype(float).fillna(0)
        )
        recent_caps = caps[
            (caps.date < date) & (caps.date >= date - timedelta(days=10))
        ]
        in_universe = panel.in_universe.eq(True) & (
            HISTORY_START <= date <= HISTORY_END
        )
        cap = (
            recent_caps.groupby("barrid")
            .market_cap.last()
            .reindex(panel.index)
            .fillna(0)
            * in_universe
        )
        weighted = loadings.T * np.sqrt(cap) * panel["return"].notna()
        _, singular_values, vt = np.linalg.svd(
            [cap @ loadings * loadings.columns.str.startswith("ind_")]
        )
        null_space = vt[(singular_values > 0).sum() :].T
        target = (panel["return"] / 100).clip(-0.2, 0.2).fillna(0)
        gram = null_space.T @ (weighted @ loadings).to_numpy() @ null_space + np.eye(
            null_space.shape[1]
        )
        factor_returns = null_space @ np.linalg.solve(
            gram, null_space.T @ (weighted @ target).to_numpy()
        )
        for name, group in positions.groupby("signal_name"):
            weight = group.set_index("barrid").weight.reindex(panel.index).fillna(0)
            contributions = (
                (weight * panel["return"].notna()) @ loadings * factor_returns
            )
            total_return = weight @ panel["return"].fillna(0) / 100
            records.append(
                [name, date.year, *contributions, total_return - contributions.sum()]
            )

    sources = [*(f"factor:{name}" for name in factors), "specific"]
    rows = portfolios.return_attribution(session, awkward_dir).collect()
    actual = {row[:3]: row[3:] for row in rows}
    by_year = pd.DataFrame(records, columns=["name", "year", *sources]).groupby(
        ["name", "year"]
    )
    assert len(actual) == len(by_year) * len(sources)
    for key, group in by_year:
        total_return = group[sources].sum(axis=1)
        for source in sources:
            share = (
                group[source].cov(total_return) / total_return.var()
                if total_return.var() > 1e-30
                else None
            )
            assert actual[*key, source] == approx(
                (group[source].sum(), share), abs=1e-8
            )


def test_null_tables_produce_zero_risk(spark, tmp_path):
    awkward.write_null_tables(tmp_path)
    stress_rows = portfolios.risk_stress_test(spark, str(tmp_path)).collect()
    assert sorted(row[2:] for row in stress_rows) == [
        ("crisis", 0, 0, 0),
        ("vendor", 0, 0, 0),
    ]
    attribution = portfolios.return_attribution(spark, str(tmp_path)).collect()
    assert sorted(row[2:] for row in attribution) == [
        ("factor:x", 0, None),
        ("specific", 0, None),
    ]
