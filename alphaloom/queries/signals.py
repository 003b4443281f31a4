"""Queries that create, refresh, standardise and blend signals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from alphaloom.conventions import SIGNAL_KEY, PANEL_KEY
from alphaloom.jobs import maintenance, refresh, signal_creation, training, tuning
from alphaloom.operators import characteristics, scores, signals
from alphaloom.operators.panel import percent_to_decimal
from alphaloom.plans.groups import disable_broadcast, merge_summaries, union_by_name
from alphaloom.plans.workspace import run_concurrently, materialize, scratch_path
from alphaloom.queries.inputs import (
    scan_raw_exposures,
    load_panel_values,
    scan_raw_signals,
    load_signals_by_date,
    load_signals_by_security,
    load_tradable_panel,
)
from alphaloom.queries.panel import log_returns
from alphaloom.sources.assets import load_assets
from alphaloom.sources.tables import ASSET_DETAILS, ASSET_UPDATES, ASSETS, SIGNALS

_CHARACTERISTICS = {
    "size": characteristics.size,
    "value": characteristics.value,
    "illiquidity": characteristics.illiquidity,
}
_DETAIL_COLUMNS = ("market_cap", "book_equity", "volume")
_FIRST_RUN_DATE = date(2019, 2, 28)


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each security's log returns over a rolling window of 230 tradable rows."""
    summed_df = signals.rolling_sum(
        log_returns(spark, data_dir), "log_return", name="rolling_sum"
    )
    return summed_df.select(*PANEL_KEY, "rolling_sum")


def lag_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag each stored signal by 22 rows per security."""
    return signals.lag_signal(
        load_signals_by_security(spark, data_dir, "signal"), by=SIGNAL_KEY
    )


def trailing_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw trailing return for every tradable row, before filtering or scoring."""
    returns_df = percent_to_decimal(load_tradable_panel(spark, data_dir, "return"))
    return signals.trailing_return(returns_df).select(*PANEL_KEY, "signal")


def create_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of trailing-return signals, scores and alphas."""
    return signal_creation.run_create_signal(
        spark, ASSETS.path_in(data_dir), scratch_path(spark, "signal")
    )


def signal_write_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trailing-return signal and return the data quality metrics logged by the write."""
    output_dir = scratch_path(spark, "signal")
    paths = (ASSETS.path_in(data_dir), f"{output_dir}/table")
    log_path = f"{output_dir}/quality_log"
    signal_creation.run_create_signal(spark, *paths, quality_log=log_path)
    return spark.read.parquet(log_path).drop("signal_name", "written_at")


def custom_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return two custom signals: short-term reversal and low volatility."""
    transforms = {
        "reversal": signals.reversal,
        "low_volatility": signals.low_volatility,
    }
    signals_df = signal_creation.run_create_signals(
        spark, ASSETS.path_in(data_dir), scratch_path(spark, "signals"), transforms
    )
    return signals_df.select(*SIGNALS.key, "return", "signal", "score", "alpha")


def characteristic_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the size, value and illiquidity signals, which use asset detail columns."""
    signals_df = signal_creation.run_create_signals(
        spark,
        ASSETS.path_in(data_dir),
        scratch_path(spark, "signals"),
        _CHARACTERISTICS,
        columns=_DETAIL_COLUMNS,
        details_path=ASSET_DETAILS.path_in(data_dir),
    )
    return signals_df.select(*SIGNALS.key, "signal", "score", "alpha")


def tune_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ICs by sample for nine trailing-return window/skip pairs, marking the selected one."""
    return tuning.tune_signal(
        spark, ASSETS.path_in(data_dir), scratch_path(spark, "tuning")
    )


def refresh_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored signal with vendor updates and join each row to its previous alpha."""
    assets_path = ASSETS.path_in(data_dir)
    signal_path = scratch_path(spark, "signal")
    old_df = maintenance.build_signal(spark, assets_path, signal_path)
    old_df = materialize(
        old_df.select(*PANEL_KEY, col("alpha").alias("old_alpha")), "old-alphas"
    )
    new_df = maintenance.refresh_signal(
        spark, assets_path, ASSET_UPDATES.path_in(data_dir), signal_path
    )
    new_df = new_df.select(*PANEL_KEY, "signal", "alpha")
    return new_df.join(disable_broadcast(old_df), list(PANEL_KEY), "left")


def refresh_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alphas and weights of three stored signals before and after a refresh.

    The initial run uses asset details through February 2019. The refresh applies vendor updates
    and late-arriving details.
    """
    assets_path = ASSETS.path_in(data_dir)
    updates_path = ASSET_UPDATES.path_in(data_dir)

    def union_alphas_and_weights(tables: dict[str, DataFrame]) -> DataFrame:
        return union_by_name(list(tables.values())).select(
            *SIGNALS.key, "alpha", "weight"
        )

    def build_and_refresh(name: str) -> DataFrame:
        output_dir = scratch_path(spark, "workflow")
        signal_args = (
            _CHARACTERISTICS[name],
            _DETAIL_COLUMNS,
            ASSET_DETAILS.path_in(data_dir),
        )
        initial = refresh.build_workflow(
            spark, assets_path, output_dir, *signal_args, _FIRST_RUN_DATE, name
        )
        initial = union_alphas_and_weights(initial).toDF(
            *SIGNALS.key, "old_alpha", "old_weight"
        )
        initial = materialize(initial, "first-run")
        since = _FIRST_RUN_DATE + timedelta(days=1)
        refreshed = refresh.refresh_workflow(
            spark, assets_path, updates_path, output_dir, *signal_args, since
        )
        return union_by_name([union_alphas_and_weights(refreshed), initial])

    return merge_summaries(
        run_concurrently(spark, build_and_refresh, _CHARACTERISTICS), SIGNALS.key
    )


def signal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the securities left after each step of the trailing-return pipeline, per date."""
    columns = ["price", "return", "specific_risk", "predicted_beta", "in_universe"]
    assets_df = load_assets(
        spark, ASSETS.path_in(data_dir), in_universe=False, columns=columns
    )
    return signals.signal_funnel(assets_df)


def cross_sectional_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each signal value's cross-sectional z-score, computed per signal and date."""
    return scores.cross_sectional_zscore(
        load_signals_by_date(spark, data_dir, "signal"), by=SIGNAL_KEY
    )


def scale_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal value with its specific risk, z-score and resulting alpha."""
    signals_df = load_signals_by_date(spark, data_dir, "signal", "specific_risk")
    return scores.scale_alpha(scores.cross_sectional_zscore(signals_df, by=SIGNAL_KEY))


def score_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each row's z-score and alpha with standard scaling, ignoring the stored alpha."""
    scaled_df = scale_alpha(spark, data_dir)
    return scaled_df.select(*SIGNALS.key, "score", col("alpha").alias("scaled_alpha"))


def winsorized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores before and after five winsorization passes at 3 standard deviations."""
    signals_df = load_signals_by_date(spark, data_dir, "signal")
    return scores.winsorized_scores(signals_df, by=SIGNAL_KEY).drop("signal")


def industry_neutral_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores within each security's point-in-time industry."""
    signals_df = SIGNALS.load(spark, data_dir, "signal", cluster_by=["barrid"])
    exposures_df = scan_raw_exposures(spark, data_dir)
    return scores.industry_neutral_scores(signals_df, exposures_df, SIGNAL_KEY).drop(
        "signal"
    )


def factor_neutral_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residualise alphas against beta, size and value on each date."""
    signals_df = scan_raw_signals(spark, data_dir, "alpha", "predicted_beta")
    exposures_df = scan_raw_exposures(spark, data_dir)
    neutral_df = scores.factor_neutral_alpha(signals_df, exposures_df, by=SIGNAL_KEY)
    return neutral_df.select(*SIGNALS.key, "neutral_alpha")


def composite_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend all signals with equal weights and scale to an alpha by the panel's specific risk."""
    composite_df = scores.composite_signal(
        load_signals_by_date(spark, data_dir, "signal")
    )
    risk_df = load_panel_values(spark, data_dir, "specific_risk")
    joined_df = composite_df.join(risk_df, list(PANEL_KEY), "left")
    return scores.scale_alpha(joined_df, score="composite").drop("specific_risk")


def ic_weighted_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the signals out of sample, weighting each by its mean in-sample IC."""
    return training.blend_signals_by_trust(
        spark, SIGNALS.path_in(data_dir), scratch_path(spark, "blend")
    )
