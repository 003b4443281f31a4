"""Jobs that fit models on in-sample data, save them and apply them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import PANEL_KEY, IN_SAMPLE_END
from alphaloom.errors import SettingError
from alphaloom.models.forecasters import (
    LinearForecaster,
    TreeForecaster,
    evaluate_forecasts,
    build_training_examples,
)
from alphaloom.models.risk_model import fit_risk_model
from alphaloom.operators.information import signal_ic_weights
from alphaloom.operators.panel import sample_split
from alphaloom.operators.scores import composite_signal
from alphaloom.plans.workspace import save, save_all, temporary_tables
from alphaloom.sources.assets import load_assets
from alphaloom.sources.signal_store import read_signal
from alphaloom.sources.tables import EXPOSURES

FORECASTERS = {"linear": LinearForecaster, "tree": TreeForecaster}


@temporary_tables()
def train_forecaster(
    spark: SparkSession,
    assets_path: str,
    out_dir: str,
    kind: str = "linear",
    cutoff: date = IN_SAMPLE_END,
    report_quality: bool = True,
) -> DataFrame:
    """Fit a return forecaster on data up to the cutoff and return forecasts for all examples.

    Writes `model` and `forecasts`. If `report_quality` is set, also writes in-sample and
    out-of-sample evaluation metrics to `quality`.
    """
    if kind not in FORECASTERS:
        raise SettingError(
            f"kind must be one of {', '.join(FORECASTERS)}, not {kind!r}"
        )
    examples = build_training_examples(
        load_assets(spark, assets_path, columns=["return"]), cutoff
    )
    model = FORECASTERS[kind].fit(sample_split(examples, "in", cutoff))
    model.save(spark, f"{out_dir}/model")
    forecasts = examples.select(
        *PANEL_KEY, "sample", "target", model.forecast().alias("forecast")
    )
    forecasts = save(forecasts, f"{out_dir}/forecasts")
    if report_quality:
        save(evaluate_forecasts(forecasts), f"{out_dir}/quality")
    return forecasts


def blend_signals_by_trust(
    spark: SparkSession, signal_path: str, out_dir: str, cutoff: date = IN_SAMPLE_END
) -> DataFrame:
    """Write the in-sample IC weights to `trust` and return the out-of-sample composite signal."""
    ic_weights = signal_ic_weights(
        read_signal(spark, signal_path, ["alpha", "return"]), cutoff
    )
    ic_weights = save(ic_weights, f"{out_dir}/trust")
    out_of_sample_df = sample_split(
        read_signal(spark, signal_path, ["signal"]), "out", cutoff
    )
    return composite_signal(out_of_sample_df, ic_weights)


@temporary_tables()
def run_fit_risk_model(
    spark: SparkSession, assets_path: str, exposures_path: str, out_dir: str
) -> dict[str, DataFrame]:
    """Estimate a factor risk model from returns and exposures.

    Writes `factor_returns`, `security_risk`, and `factor_cov` in the format the optimiser expects.
    """
    assets = load_assets(spark, assets_path, columns=["return"], cluster_by=())
    model = fit_risk_model(assets, EXPOSURES.read(spark, exposures_path))
    return save_all(vars(model), out_dir)
