"""Queries that compute portfolio weights from signals and store them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from alphaloom.conventions import (
    SIGNAL_KEY,
    NEUTRALITY_CONSTRAINTS,
    PANEL_KEY,
    IN_SAMPLE_END,
    ZERO_BETA,
    ZERO_INVESTMENT,
    Columns,
)
from alphaloom.jobs import backtest
from alphaloom.operators import configs
from alphaloom.optimize import mean_variance
from alphaloom.optimize.factor_risk import RiskModel
from alphaloom.optimize.problem import input_columns
from alphaloom.optimize.rebalancing import rebalanced_weights
from alphaloom.optimize.trading_costs import no_trade_band_weights
from alphaloom.plans.workspace import scratch_path
from alphaloom.queries.inputs import (
    load_panel_values,
    scan_raw_signals,
    load_signals_by_date,
    load_signals_by_security,
)
from alphaloom.sources import weight_store
from alphaloom.sources.tables import (
    ASSET_DETAILS,
    BACKTEST_CONFIGS,
    EXPOSURES,
    FACTOR_COV,
    SIGNALS,
    WEIGHT_RERUNS,
    WEIGHTS,
)

log = logging.getLogger(__name__)


def mvo_unconstrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unconstrained mean-variance weights, the backtest default."""
    return _optimise(spark, data_dir, ())


def mvo_zero_investment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean-variance weights that sum to zero on every date."""
    return _optimise(spark, data_dir, [ZERO_INVESTMENT])


def mvo_zero_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean-variance weights with zero predicted beta on every date."""
    return _optimise(spark, data_dir, [ZERO_BETA])


def mvo_neutral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean-variance weights that are both cash-neutral and beta-neutral."""
    return _optimise(spark, data_dir, NEUTRALITY_CONSTRAINTS)


def mvo_factor_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neutral mean-variance weights under the vendor's factor risk model."""
    signals = scan_raw_signals(spark, data_dir, *input_columns(NEUTRALITY_CONSTRAINTS))
    risk = _read_vendor_risk_model(spark, data_dir)
    return mean_variance.optimal_weights(
        signals, constraints=NEUTRALITY_CONSTRAINTS, risk=risk, by=SIGNAL_KEY
    )


def mvo_position_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neutral mean-variance weights with each position capped at 0.3% of capital."""
    output_dir = scratch_path(spark, "limited-backtest")
    weights = backtest.run_limited_backtest(
        spark, SIGNALS.path_in(data_dir), output_dir
    )["weights"]
    return weights.select(*WEIGHTS.types)


def active_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only weights tilted from a cap-weighted benchmark and store them by year."""
    paths = (
        table.path_in(data_dir)
        for table in (SIGNALS, ASSET_DETAILS, EXPOSURES, FACTOR_COV)
    )
    tables = backtest.run_active_backtest(
        spark, *paths, scratch_path(spark, "active-backtest")
    )
    return tables["weights"].drop("year")


def mvo_trading_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unconstrained weights and trades with a trading cost of 10 basis points."""
    return no_trade_band_weights(
        load_signals_by_security(spark, data_dir, *input_columns()), by=SIGNAL_KEY
    )


def mvo_proportional_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neutral, position-limited weights and trades under factor risk and 10 bps costs."""
    paths = (table.path_in(data_dir) for table in (SIGNALS, EXPOSURES, FACTOR_COV))
    tables = backtest.run_costed_backtest(
        spark, *paths, scratch_path(spark, "costed-backtest")
    )
    return tables["weights"].drop("year")


def mvo_constrained_with_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drifted holdings, trades and neutral weights under factor risk and market impact."""
    return rebalanced_weights(
        scan_raw_signals(spark, data_dir, *input_columns(NEUTRALITY_CONSTRAINTS)),
        load_panel_values(spark, data_dir, "return"),
        _read_vendor_risk_model(spark, data_dir),
        by=SIGNAL_KEY,
    )


def backtest_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each signal across three risk aversion levels and all four constraint sets."""
    signals = load_signals_by_date(
        spark, data_dir, "return", *input_columns(NEUTRALITY_CONSTRAINTS)
    )
    return mean_variance.backtest_setting_sweep(signals, by=SIGNAL_KEY)


def run_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neutral weights for every signal and store them partitioned by calendar year."""
    output_dir = scratch_path(spark, "weights")
    return backtest.run_backtest(
        spark, SIGNALS.path_in(data_dir), output_dir, constraints=NEUTRALITY_CONSTRAINTS
    )


def resume_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backtest through the year before the in-sample cutoff, then resume it to completion."""
    signal_path = SIGNALS.path_in(data_dir)
    output_dir = scratch_path(spark, "weights")
    last_year = IN_SAMPLE_END.year - 1
    backtest.resume_backtest(
        spark,
        signal_path,
        output_dir,
        constraints=NEUTRALITY_CONSTRAINTS,
        last_year=last_year,
    )
    return backtest.resume_backtest(
        spark, signal_path, output_dir, constraints=NEUTRALITY_CONSTRAINTS
    )


def check_backtest_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the user-supplied backtest configurations and add a validation status to each."""
    signals = SIGNALS.scan(spark, SIGNALS.path_in(data_dir), [])
    return configs.check_backtest_configs(
        BACKTEST_CONFIGS.load(spark, data_dir), signals
    )


def configured_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every valid backtest configuration and return the stored weights."""
    tables = backtest.run_configured_backtests(
        spark,
        BACKTEST_CONFIGS.path_in(data_dir),
        SIGNALS.path_in(data_dir),
        scratch_path(spark, "configured-backtests"),
    )
    return tables["weights"].select("config_id", *PANEL_KEY, "weight")


def write_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source weights by year and portfolio, and return the stored table."""
    return weight_store.write_weights(
        read_weights(spark, data_dir), scratch_path(spark, "weights")
    )


def read_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source weights, deduplicating rows and replacing NaN and infinities with null."""
    return weight_store.read_weights(spark, WEIGHTS.path_in(data_dir))


def read_weight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-year rerun files into one table, logging any folder that has none."""
    root = scratch_path(spark, "weight-folders")
    weight_store.write_weight_files(WEIGHT_RERUNS.load(spark, data_dir), root)
    weights, incomplete_dirs = weight_store.read_weight_files(spark, root)
    if incomplete_dirs:
        log.warning(
            "no year file in these folders of %s: %s", root, ", ".join(incomplete_dirs)
        )
    return weights


def replace_weight_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite stored years with completed reruns and return the weights with their `origin`."""
    output_dir = scratch_path(spark, "weights")
    source_weights = WEIGHTS.load(spark, data_dir).withColumn("origin", lit("stored"))
    weight_store.write_weights(source_weights, output_dir)
    reruns = WEIGHT_RERUNS.load(spark, data_dir).withColumn("origin", lit("rerun"))
    return backtest.replace_weight_years(reruns, output_dir).select(
        *WEIGHTS.types, "year", "origin"
    )


def _read_vendor_risk_model(spark: SparkSession, data_dir: str) -> RiskModel:
    return RiskModel.read(
        spark, EXPOSURES.path_in(data_dir), FACTOR_COV.path_in(data_dir)
    )


def _optimise(spark: SparkSession, data_dir: str, constraints: Columns) -> DataFrame:
    signals = load_signals_by_date(spark, data_dir, *input_columns(constraints))
    return mean_variance.optimal_weights(
        signals, constraints=constraints, by=SIGNAL_KEY
    )
