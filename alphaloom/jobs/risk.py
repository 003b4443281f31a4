"""Risk jobs for stored portfolios: correlation stress tests and historical value at risk."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import SIGNAL_KEY
from alphaloom.errors import SettingError
from alphaloom.operators import covariances, tail_risk
from alphaloom.operators.risk import scenario_risk_forecasts
from alphaloom.plans.workspace import compact, materialize, save, temporary_tables
from alphaloom.sources.assets import load_asset_values
from alphaloom.sources.folders import require_empty_folder
from alphaloom.sources.tables import EXPOSURES, FACTOR_COV
from alphaloom.sources.weight_store import read_weights


@temporary_tables()
def run_stress_test(
    spark: SparkSession,
    weights_path: str,
    assets_path: str,
    exposures_path: str,
    factor_cov_path: str,
    out_dir: str,
    crisis_correlation: float = covariances.CRISIS_CORRELATION,
    min_eigenvalue: float = covariances.MIN_EIGENVALUE,
) -> DataFrame:
    """Forecast each portfolio's risk under the vendor model and a crisis scenario.

    In the crisis scenario, every industry is correlated with the market. The covariance matrices of
    both scenarios are repaired before use. Writes `forecasts` to a new folder, along with each
    scenario's covariances as `factor_cov_<scenario>.parquet`, which the backtests can read.
    """
    if not -1 <= crisis_correlation <= 1:
        raise SettingError(
            f"crisis_correlation must be from -1 to 1, not {crisis_correlation}"
        )
    out_path = require_empty_folder(spark, out_dir).path
    factor_cov = FACTOR_COV.read(spark, factor_cov_path)
    weights = read_weights(spark, weights_path)
    exposures = EXPOSURES.read(spark, exposures_path)
    specific_risks = load_asset_values(spark, assets_path, "specific_risk")
    crisis = partial(covariances.crisis, level=crisis_correlation)
    models = {}
    for name, scenario in {
        "vendor": covariances.as_delivered,
        "crisis": crisis,
    }.items():
        repaired_cov = covariances.repaired_covariances(
            factor_cov, scenario, min_eigenvalue
        )
        models[name] = materialize(compact(repaired_cov), "repaired-covariances")
        save(
            models[name].select(*FACTOR_COV.types),
            f"{out_path}/factor_cov_{name}.parquet",
        )
    forecasts = scenario_risk_forecasts(
        weights, specific_risks, exposures, models, SIGNAL_KEY
    )
    return save(compact(forecasts), f"{out_path}/forecasts")


def run_value_at_risk(
    spark: SparkSession,
    weights_path: str,
    assets_path: str,
    out_path: str,
    scenarios: int = tail_risk.SCENARIOS,
    tail: int = tail_risk.TAIL_SCENARIOS,
) -> DataFrame:
    """Write each portfolio's daily value at risk, expected shortfall and breaches to a new table."""
    out_folder = require_empty_folder(spark, out_path)
    weights = read_weights(spark, weights_path)
    returns = load_asset_values(spark, assets_path, "return")
    risk_metrics = tail_risk.value_at_risk(
        weights, returns, scenarios, tail, by=SIGNAL_KEY
    )
    return save(compact(risk_metrics), out_folder.path)
