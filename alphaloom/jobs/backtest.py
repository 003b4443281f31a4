"""Workflow step 3: compute and write daily portfolio weights from stored signals."""

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from alphaloom.conventions import (
    SIGNAL_KEY,
    CROSS_SECTION_KEY,
    GAMMA,
    NEUTRALITY_CONSTRAINTS,
    POSITION_LIMIT,
    TRADING_COST,
    Columns,
)
from alphaloom.errors import SettingError
from alphaloom.operators.benchmark import with_lagged_market_cap
from alphaloom.operators.configs import STATUS_OK, check_backtest_configs
from alphaloom.optimize.factor_risk import RiskModel
from alphaloom.optimize.long_only import MAX_STEPS, long_only_weights
from alphaloom.optimize.mean_variance import configured_weights, optimal_weights
from alphaloom.optimize.position_limits import position_limited_weights
from alphaloom.optimize.problem import (
    validate_settings,
    input_columns,
    filter_optimisable_rows,
    unconverged_dates,
)
from alphaloom.optimize.proportional_costs import cost_aware_weights
from alphaloom.optimize.rebalancing import TRADE_AVERSION, rebalanced_weights
from alphaloom.plans.groups import deduplicate
from alphaloom.plans.workspace import (
    run_concurrently,
    materialize,
    save,
    temporary_tables,
)
from alphaloom.sources import weight_store
from alphaloom.sources.assets import load_asset_values, load_market_caps
from alphaloom.sources.folders import Folder, require_empty_folder
from alphaloom.sources.signal_store import read_signal, scan_signal
from alphaloom.sources.tables import BACKTEST_CONFIGS

log = logging.getLogger(__name__)


@temporary_tables()
def run_backtest(
    spark: SparkSession,
    signal_path: str,
    weights_dir: str,
    gamma: float = GAMMA,
    constraints: Columns = (),
    signal_name: str | None = None,
    exposures_path: str | None = None,
    factor_cov_path: str | None = None,
    keep_others: bool = True,
) -> DataFrame:
    """Optimise every signal in a table, or only `signal_name`, and write the weights.

    Risks are treated as independent unless both factor model paths are given. The output folder is
    created if needed. A rerun overwrites the years it covers, or all years if `keep_others` is
    false. Fails on unknown constraints, a missing signal or a missing column.
    """
    validate_settings(gamma, constraints)
    if (exposures_path is None) != (factor_cov_path is None):
        raise SettingError(
            "a factor model needs both its exposures and its factor covariances"
        )
    load_signal = scan_signal if exposures_path else read_signal
    signal = load_signal(spark, signal_path, input_columns(constraints), signal_name)
    risk_model = (
        RiskModel.read(spark, exposures_path, factor_cov_path)
        if exposures_path
        else None
    )
    weights = optimal_weights(signal, gamma, constraints, risk_model, SIGNAL_KEY)
    return weight_store.write_weights(weights, weights_dir, keep_others)


@temporary_tables()
def run_rebalancing_backtest(
    spark: SparkSession,
    signal_path: str,
    assets_path: str,
    exposures_path: str,
    factor_cov_path: str,
    weights_dir: str,
    gamma: float = GAMMA,
    trade_aversion: float = TRADE_AVERSION,
    constraints: Columns = NEUTRALITY_CONSTRAINTS,
) -> DataFrame:
    """Rebalance from drifted holdings with market impact costs, and write weights and trades."""
    weights = rebalanced_weights(
        scan_signal(spark, signal_path, input_columns(constraints)),
        load_asset_values(spark, assets_path, "return"),
        RiskModel.read(spark, exposures_path, factor_cov_path),
        gamma,
        trade_aversion,
        constraints,
        SIGNAL_KEY,
    )
    return weight_store.write_weights(weights, weights_dir)


@temporary_tables()
def resume_backtest(
    spark: SparkSession,
    signal_path: str,
    weights_dir: str,
    gamma: float = GAMMA,
    constraints: Columns = (),
    signal_name: str | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Run a resumable backtest with one job per calendar year.

    Committed years are skipped and partially written years are recomputed. Each row records the
    `attempt` that wrote it. Years after `last_year` are not processed. Returns `backtest_progress`
    for the output folder.
    """
    validate_settings(gamma, constraints)
    signal = scan_signal(spark, signal_path, input_columns(constraints), signal_name)
    folder = Folder(spark, weights_dir)
    run_log = folder / weight_store.RUN_LOG
    settings = {
        "gamma": float(gamma),
        "constraints": sorted(set(constraints)),
        "name": signal_name,
    }
    previous_runs = [run_log.read_text(name) for name in run_log.names()]
    if not previous_runs and weight_store.list_stored_years(folder):
        raise SettingError(
            f"{weights_dir} holds the weights of another job; choose another folder"
        )
    if conflicts := [
        text for text in previous_runs if text and json.loads(text) != settings
    ]:
        raise SettingError(
            f"{weights_dir} was begun with other settings: {conflicts[0]}"
        )

    years = (
        filter_optimisable_rows(signal, constraints)
        .select(F.year("date"))
        .distinct()
        .collect()
    )
    pending_years = sorted(
        {year for (year,) in years} - set(weight_store.list_finished_years(folder))
    )
    if not pending_years:
        return backtest_progress(spark, weights_dir)
    attempt = len(previous_runs) + 1
    run_log.write_text(f"attempt-{attempt:04d}.json", json.dumps(settings))

    def process_year(year: int) -> None:
        year_df = signal.filter(
            col("date").between(date(year, 1, 1), date(year, 12, 31))
        )
        year_df = deduplicate(year_df, CROSS_SECTION_KEY)
        weights = optimal_weights(year_df, gamma, constraints, by=SIGNAL_KEY)
        weight_store.commit_year(
            weights.withColumn("attempt", lit(attempt)), folder, year
        )

    years_to_run = [
        year for year in pending_years if last_year is None or year <= last_year
    ]
    run_concurrently(spark, process_year, years_to_run)
    return backtest_progress(spark, weights_dir)


def backtest_progress(spark: SparkSession, weights_dir: str) -> DataFrame:
    """Summarise the output of `resume_backtest` per portfolio and committed year.

    Reports row and date counts, gross weight, and the attempt that wrote the year.
    """
    return (
        weight_store.scan_years(Folder(spark, weights_dir), attempt="integer")
        .groupBy(*SIGNAL_KEY, "year")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("date").alias("n_dates"),
            F.sum(F.abs("weight")).alias("gross_weight"),
            F.max("attempt").alias("attempt"),
        )
    )


@temporary_tables()
def run_configured_backtests(
    spark: SparkSession, configs_path: str, signal_path: str, out_dir: str
) -> dict[str, DataFrame]:
    """Run all valid backtest configs in one job, skipping invalid ones.

    Writes `configs`, with each config's status, and `weights`, partitioned by config_id and year.
    """
    signals = scan_signal(spark, signal_path, input_columns(NEUTRALITY_CONSTRAINTS))
    checked_configs = check_backtest_configs(
        BACKTEST_CONFIGS.read(spark, configs_path), signals
    )
    checked_configs = save(checked_configs, f"{out_dir}/configs")
    valid_configs = checked_configs.filter(col("status") == STATUS_OK)
    weights = configured_weights(deduplicate(signals, CROSS_SECTION_KEY), valid_configs)
    weights = weights.withColumn("year", F.year("date"))
    partition_cols = ["config_id", "year"]
    saved_weights = weight_store.write_partitions(
        weights, f"{out_dir}/weights", partition_cols
    )
    return {"configs": checked_configs, "weights": saved_weights}


@temporary_tables()
def run_limited_backtest(
    spark: SparkSession,
    signal_path: str,
    out_dir: str,
    gamma: float = GAMMA,
    limit: float = POSITION_LIMIT,
) -> dict[str, DataFrame]:
    """Run a dollar- and beta-neutral backtest with position limits.

    Writes `weights` partitioned by year. Dates that do not converge have no weights and are listed
    in `unconverged`.
    """
    signal = read_signal(spark, signal_path, input_columns(NEUTRALITY_CONSTRAINTS))
    return _write_backtest_results(
        position_limited_weights(signal, gamma, limit, by=SIGNAL_KEY), out_dir
    )


@temporary_tables()
def run_active_backtest(
    spark: SparkSession,
    signal_path: str,
    details_path: str,
    exposures_path: str,
    factor_cov_path: str,
    out_dir: str,
    gamma: float = GAMMA,
    max_steps: int = MAX_STEPS,
) -> dict[str, DataFrame]:
    """Run a long-only backtest that tilts a cap-weighted benchmark towards each signal.

    The benchmark consists of the securities in the signal. Writes `weights` partitioned by year.
    Dates that do not converge have no weights and are listed in `unconverged`.
    """
    signal = deduplicate(
        scan_signal(spark, signal_path, input_columns(NEUTRALITY_CONSTRAINTS)),
        ["barrid"],
    )
    signal_with_caps = materialize(
        with_lagged_market_cap(signal, load_market_caps(spark, details_path)),
        "capitalised",
    )
    risk_model = RiskModel.read(spark, exposures_path, factor_cov_path)
    return _write_backtest_results(
        long_only_weights(signal_with_caps, risk_model, gamma, max_steps, SIGNAL_KEY),
        out_dir,
    )


@temporary_tables()
def run_costed_backtest(
    spark: SparkSession,
    signal_path: str,
    exposures_path: str,
    factor_cov_path: str,
    out_dir: str,
    gamma: float = GAMMA,
    cost: float = TRADING_COST,
    limit: float = POSITION_LIMIT,
    constraints: Columns = NEUTRALITY_CONSTRAINTS,
    max_steps: int = MAX_STEPS,
) -> dict[str, DataFrame]:
    """Run a backtest with proportional trading costs, position limits and a factor risk model.

    Writes `weights`, including trades and partitioned by year, to a new folder. Dates that do not
    converge have no weights and are listed in `unconverged`.
    """
    out_folder = require_empty_folder(spark, out_dir)
    signal = scan_signal(spark, signal_path, input_columns(constraints))
    risk_model = RiskModel.read(spark, exposures_path, factor_cov_path)
    weights = cost_aware_weights(
        signal, risk_model, gamma, cost, limit, constraints, max_steps, SIGNAL_KEY
    )
    return _write_backtest_results(weights, out_folder.path, gathered=True)


def _write_backtest_results(
    solver_output: DataFrame, out_dir: str, gathered: bool = False
) -> dict[str, DataFrame]:
    def save_unconverged(df: DataFrame) -> DataFrame:
        return save(unconverged_dates(df, SIGNAL_KEY), f"{out_dir}/unconverged")

    weights_dir = f"{out_dir}/weights"
    weights, unconverged = weight_store.write_converged_weights(
        solver_output, weights_dir, save_unconverged, gathered
    )
    if not unconverged.isEmpty():
        log.warning(
            "some dates did not converge; they are listed in %s/unconverged", out_dir
        )
    return {"weights": weights, "unconverged": unconverged}


def replace_weight_years(rerun_weights: DataFrame, weights_dir: str) -> DataFrame:
    """Overwrite the year partitions present in `rerun_weights` and return all stored weights.

    Rows are ignored unless their `file_name` is the year file for their date.
    """
    valid_weights = rerun_weights.filter(weight_store.date_matches_year_file()).drop(
        "file_name"
    )
    return weight_store.write_weights(valid_weights, weights_dir)
