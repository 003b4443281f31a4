"""Queries that fit return forecasting models and risk models to the asset panel."""

from pyspark.sql import DataFrame, SparkSession

from alphaloom.jobs import training
from alphaloom.models import principal_components
from alphaloom.models.risk_model import FittedRiskModel
from alphaloom.operators import regression, robust
from alphaloom.operators.panel import percent_to_decimal, sample_split
from alphaloom.plans.workspace import scratch_path
from alphaloom.queries.inputs import load_tradable_panel
from alphaloom.sources.tables import ASSETS, EXPOSURES, FACTORS


def linear_alpha_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model on past returns; return out-of-sample relative returns and forecasts."""
    output_dir = scratch_path(spark, "linear-model")
    predictions = training.train_forecaster(
        spark, ASSETS.path_in(data_dir), output_dir, "linear", report_quality=False
    )
    return sample_split(predictions, "out").drop("sample")


def nonlinear_alpha_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree model in sample; return relative returns and forecasts for both samples."""
    output_dir = scratch_path(spark, "tree-model")
    return training.train_forecaster(
        spark, ASSETS.path_in(data_dir), output_dir, "tree"
    )


def asset_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each security's loadings on the five published factors and residual volatility."""
    returns = percent_to_decimal(
        ASSETS.load(spark, data_dir, "return", cluster_by=["barrid"])
    )
    return regression.asset_factor_loadings(returns, FACTORS.load(spark, data_dir))


def robust_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-factor regression per security, using Huber loss for robustness to outliers."""
    returns = percent_to_decimal(ASSETS.load(spark, data_dir, "return"))
    return robust.robust_regression(returns, FACTORS.load(spark, data_dir))


def statistical_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of returns and each security's loadings."""
    return principal_components.statistical_risk_factors(
        load_tradable_panel(spark, data_dir, "return")
    )


def fit_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an in-house risk model; union its factor returns, covariances, specific risks and betas."""
    output_dir = scratch_path(spark, "risk-model")
    tables = training.run_fit_risk_model(
        spark, ASSETS.path_in(data_dir), EXPOSURES.path_in(data_dir), output_dir
    )
    return FittedRiskModel(**tables).estimates()
