"""Tests of fitted models against NumPy references, known ground truth and held-out data."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, isnan, randn, signum, sin
from pytest import approx
from alphaloom.jobs.training import train_forecaster
from alphaloom.models.forecasters import FEATURES, LinearForecaster, TreeForecaster
from alphaloom.models.principal_components import statistical_risk_factors
from alphaloom.models.risk_model import fit_risk_model
from alphaloom.operators.regression import (
    annualize_coefficients,
    factor_regression,
    least_squares,
)
from alphaloom.queries import models
from alphaloom.sources.assets import load_assets
from alphaloom.sources.tables import ASSETS, EXPOSURES
from tests.support import assert_same_rows, column, day, make_df

RETURNS_SCHEMA = "date date, barrid string, return double"


def test_least_squares_matches_numpy_on_ill_conditioned_input(spark):
    rng = np.random.default_rng(0)
    x = rng.normal([1e4, 0], [1, 1e-5], (50, 2))
    y = x @ [2, 1e5] + rng.normal(size=50)
    df = make_df(
        spark, "a double, b double, y double", np.column_stack([x, y]).tolist()
    )
    fit = least_squares(df.repartition(4), "y", ["a", "b"]).first()

    pseudoinverse = np.linalg.pinv(np.column_stack([np.ones(50), x]))
    coefficients = pseudoinverse @ y
    rss = ((y - coefficients[0] - x @ coefficients[1:]) ** 2).sum()
    assert fit.coefficients == approx(coefficients)
    assert fit.std_errors == approx(np.sqrt((pseudoinverse**2).sum(axis=1) * rss / 47))
    assert fit.r_squared == approx(1 - rss / (50 * y.var()))


def test_exact_linear_coefficients_are_recovered_and_annualized(spark):
    factors = make_df(
        spark, "date date, mkt_rf double", [(day(i), i / 100) for i in range(5)]
    )
    returns = factors.select("date", (0.001 + 2 * col("mkt_rf")).alias("return"))
    result = annualize_coefficients(factor_regression(returns, factors, ["mkt_rf"]))
    assert column(result, "annual_coefficient", "term") == approx([0.252, 504])
    assert column(result, "std_error", "term") == [0, 0]


@pytest.mark.parametrize(
    ("days", "second"), [(9, "3 * a + 1"), (9, "0.1d"), (3, "a * a")]
)
def test_collinear_or_saturated_fits_return_nulls(spark, days, second):
    factors = make_df(
        spark, "date date, a double", [(day(i), i / 7) for i in range(days)]
    )
    returns = factors.select("date", sin("a").alias("return"))
    result = factor_regression(
        returns, factors.withColumn("b", expr(second)), ["a", "b"]
    )
    assert {row[1:] for row in result.collect()} == {(None, None, None, None, days)}


def test_tree_outperforms_linear_model_on_feature_interaction(spark, tmp_path):
    def make_examples(seed):
        features = (
            randn(seed + 100 * i).alias(name) for i, name in enumerate(FEATURES)
        )
        ground_truth = signum("last_day") * signum("last_year")
        features_df = spark.range(0, 20_000, 1, 4).select(*features)
        return features_df.withColumn("target", ground_truth + randn(seed + 500))

    def compute_holdout_mse(model):
        return (
            make_examples(1000)
            .agg(avg(F.pow(col("target") - model.forecast(), 2)))
            .first()[0]
        )

    tree_model = TreeForecaster.fit(make_examples(0))
    linear_model = LinearForecaster.fit(make_examples(0))
    assert compute_holdout_mse(tree_model) == approx(1, abs=0.1)
    assert compute_holdout_mse(linear_model) == approx(2, abs=0.1)
    for model in (tree_model, linear_model):
        model.save(spark, str(tmp_path / "model"))
        assert type(model).load(spark, str(tmp_path / "model")) == model


def test_tree_does_not_overfit_market_noise(spark, data_dir, tmp_path):
    scored_df = train_forecaster(spark, ASSETS.path_in(data_dir), str(tmp_path), "tree")
    metrics = pd.read_parquet(tmp_path / "quality").set_index("sample")
    assert metrics.n_examples.min() >= 5000
    assert metrics.mse["in"] < metrics.base_mse["in"]
    assert metrics.mse["out"] < 1.01 * metrics.base_mse["out"]
    assert metrics.mean_ic["in"] > 0
    assert_same_rows(
        models.nonlinear_alpha_model(spark, data_dir), scored_df, tolerance=1e-15
    )


def test_both_forecasters_score_same_edge_case_rows(spark, awkward_dir):
    tree_forecasts = models.nonlinear_alpha_model(spark, awkward_dir)
    assert tree_forecasts.where(col("forecast").isNull() | isnan("forecast")).isEmpty()
    out_of_sample_df = tree_forecasts.where("sample = 'out'").drop("sample", "forecast")
    assert_same_rows(
        out_of_sample_df, models.linear_alpha_model(spark, awkward_dir).drop("forecast")
    )


def test_empty_training_set_produces_null_forecasts(spark, awkward_dir, tmp_path):
    scored_df = train_forecaster(
        spark, ASSETS.path_in(awkward_dir), str(tmp_path), "tree", day(-200)
    )
    assert [
        row.forecast for row in scored_df.select("forecast").distinct().collect()
    ] == [None]


def test_training_writes_forecasts_without_leaking_checkpoints(
    spark, awkward_dir, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("alphaloom/*"))
    scored_df = train_forecaster(spark, ASSETS.path_in(awkward_dir), str(tmp_path))
    assert scored_df.count() == len(pd.read_parquet(tmp_path / "forecasts")) > 0
    assert set(checkpoint_dir.glob("alphaloom/*")) == checkpoints_before


def test_pca_has_small_eigenvector_residuals_on_long_white_noise_series(spark):
    noise = np.random.default_rng(0).normal(0, 1, (1_100, 60))
    rows = [(day(t), f"S{i:02d}", value) for (t, i), value in np.ndenumerate(noise)]
    result = statistical_risk_factors(
        make_df(spark, RETURNS_SCHEMA, rows), block_cells=44_000
    ).toPandas()
    returns = (noise - noise.mean(axis=0)) / 100
    assert sorted(set(result.component)) == [1, 2, 3]
    for _, rows in result.sort_values("barrid").groupby("component"):
        eigenvalue = rows.singular_value.iloc[0] ** 2
        loadings = rows.loading.to_numpy()
        assert (
            np.linalg.norm(returns.T @ returns @ loadings / eigenvalue - loadings)
            < 1e-3
        )


@pytest.mark.parametrize("block_cells", [2**20, 3500])
def test_pca_matches_dense_svd(spark, awkward_dir, block_cells):
    assets = load_assets(spark, ASSETS.path_in(awkward_dir))
    returns = assets.toPandas().pivot(index="date", columns="barrid", values="return")
    returns = (returns.dropna(axis=1, how="all") / 100).clip(-0.2, 0.2)
    _, singular_values, axes = np.linalg.svd(
        (returns - returns.mean()).fillna(0), full_matrices=False
    )

    result = statistical_risk_factors(assets, block_cells=block_cells).toPandas()
    assert len(result) == 3 * returns.shape[1]
    for component, rows in result.groupby("component"):
        singular_value = singular_values[component - 1]
        axis = axes[component - 1]
        loadings = rows.set_index("barrid").loading[returns.columns].to_numpy()
        assert loadings == approx(axis * np.sign(axis[np.abs(axis).argmax()]), abs=1e-5)
        assert rows.singular_value.to_numpy() == approx(singular_value, rel=1e-9)
        assert rows.variance_share.to_numpy() == approx(
            singular_value**2 / (singular_values**2).sum(), rel=1e-9
        )


@pytest.mark.parametrize(("slopes", "rank"), [((1, -2), 1), ((0, 0), 0), ((), 0)])
def test_pca_component_count_is_capped_at_matrix_rank(spark, slopes, rank):
    rows = [
        (day(t), f"S{i}", 0.7 + t * slope)
        for i, slope in enumerate(slopes)
        for t in range(7)
    ]
    result = statistical_risk_factors(make_df(spark, RETURNS_SCHEMA, rows))
    assert result.count() == rank * len(slopes)


def test_risk_model_estimates_are_valid_on_edge_cases(session, awkward_dir):
    estimates = models.fit_risk_model(session, awkward_dir).toPandas()
    measures = dict(list(estimates.groupby("measure")))
    assert set(measures) == {
        "factor_return",
        "covariance",
        "specific_risk",
        "predicted_beta",
    }
    assert np.isfinite(estimates.value).all()
    assert not estimates.duplicated(["measure", "date", "subject", "other"]).any()
    assert measures["specific_risk"].value.between(0.1, 1).all()
    assert measures["predicted_beta"].groupby("date").value.mean().to_numpy() == approx(
        1
    )
