"""Jobs for exploratory signal research and the end-to-end four-step workflow."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from alphaloom.conventions import (
    ASSUMED_IC,
    DEFAULT_SIGNAL_NAME,
    GAMMA,
    HISTORY_END,
    HISTORY_START,
    MIN_PRICE,
    NEUTRALITY_CONSTRAINTS,
    NUM_BINS,
    PANEL_KEY,
    IN_SAMPLE_END,
    Columns,
)
from alphaloom.errors import SettingError
from alphaloom.jobs.backtest import run_backtest
from alphaloom.jobs.portfolio_report import run_portfolio_report
from alphaloom.jobs.quantile_report import REQUIRED_COLUMNS, run_quantile_report
from alphaloom.jobs.signal_creation import run_create_signal
from alphaloom.operators import profile, quantiles
from alphaloom.operators.signals import SignalStep, create_signal, trailing_return
from alphaloom.plans.groups import merge_summaries
from alphaloom.plans.workspace import (
    compact,
    materialize,
    save,
    save_all,
    temporary_tables,
)
from alphaloom.sources.assets import load_signal_inputs
from alphaloom.sources.folders import Folder
from alphaloom.sources.tables import FACTORS

STEPS = ("signal", "quantile_report", "backtest", "portfolio_report")

_PORTFOLIO_METRICS_SCHEMA = (
    "n_days long, annual_return double, annual_vol double, annual_sharpe double, "
    "total_return double, max_drawdown double, mean_leverage double, mean_turnover double, "
    "mean_ic double, icir double"
)


@temporary_tables()
def run_decile_research(
    spark: SparkSession,
    assets_path: str,
    factors_path: str,
    out_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    signal: SignalStep = trailing_return,
    columns: Columns = (),
    details_path: str | None = None,
    min_price: float = MIN_PRICE,
    ic: float = ASSUMED_IC,
) -> dict[str, DataFrame]:
    """Compute a signal from the raw asset panel and analyse its decile returns.

    Writes `decile_returns` (including dates with missing values), `signal_stats`, `histogram` and
    `regression`.
    """
    assets = load_signal_inputs(spark, assets_path, start, end, columns, details_path)
    signal_df = create_signal(assets, signal, min_price, ic)
    signal_df = materialize(signal_df.select(*PANEL_KEY, *REQUIRED_COLUMNS), "signal")
    deciles = save(
        compact(quantiles.quantile_portfolios(signal_df, 10)),
        f"{out_dir}/decile_returns",
    )
    factors = FACTORS.read(spark, factors_path)
    diagnostics = {
        **profile.signal_profile(signal_df),
        "regression": quantiles.quantile_factor_regression(deciles, factors),
    }
    return {"decile_returns": deciles, **save_all(diagnostics, out_dir)}


def run_workflow(
    spark: SparkSession,
    assets_path: str,
    out_dir: str,
    factors_path: str | None = None,
    signal: SignalStep = trailing_return,
    num_bins: int = NUM_BINS,
    gamma: float = GAMMA,
    constraints: Columns = NEUTRALITY_CONSTRAINTS,
    steps: Columns = STEPS,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    columns: Columns = (),
    details_path: str | None = None,
    min_price: float = MIN_PRICE,
    ic: float = ASSUMED_IC,
    sample: str = "full",
    cutoff: date = IN_SAMPLE_END,
) -> DataFrame:
    """Run the workflow from the raw panel to the portfolio report and return summary metrics.

    Each step writes to a subfolder named after it and depends on other steps only through their
    subfolders, so an interrupted run can be resumed by passing the remaining `steps`. A step raises
    if its input is missing, and the workflow exits early if a step produces no rows. The signal and
    weights cover all dates from `start` through `end`; the two reports cover only `sample`.
    """
    if unknown := [step for step in steps if step not in STEPS]:
        raise SettingError(f"unknown steps {unknown}; choose from {', '.join(STEPS)}")
    signal_path, quantile_dir, weights_dir, portfolio_dir = (
        f"{out_dir}/{step}" for step in STEPS
    )

    if "signal" in steps:
        output_df = run_create_signal(
            spark,
            assets_path,
            signal_path,
            start,
            end,
            signal,
            signal_name=DEFAULT_SIGNAL_NAME,
            columns=columns,
            details_path=details_path,
            min_price=min_price,
            ic=ic,
        )
        if output_df.isEmpty():
            return workflow_summary(spark, out_dir, STEPS[:1])
    if "quantile_report" in steps:
        paths = (signal_path, quantile_dir, factors_path)
        run_quantile_report(spark, *paths, num_bins, sample, cutoff)
    if "backtest" in steps:
        output_df = run_backtest(
            spark, signal_path, weights_dir, gamma, constraints, keep_others=False
        )
        if output_df.isEmpty():
            return workflow_summary(spark, out_dir, STEPS[:2])
    if "portfolio_report" in steps:
        paths = (weights_dir, signal_path, portfolio_dir, assets_path, factors_path)
        run_portfolio_report(spark, *paths, sample, cutoff)
    return workflow_summary(spark, out_dir)


def workflow_summary(
    spark: SparkSession, out_dir: str, steps: Columns = STEPS
) -> DataFrame:
    """Summarise the outputs of `steps` in one row. Metrics of missing tables are 0 or null."""

    def read_or_empty(name: str, schema: str) -> DataFrame:
        folder = Folder(spark, f"{out_dir}/{name}")
        should_read = name.split("/")[0] in steps and folder.exists()
        return spark.read.schema(schema).parquet(
            *([folder.path] if should_read else [])
        )

    metrics = read_or_empty(
        "quantile_report/metrics",
        "quantile string, annual_return double, sharpe_ratio double",
    )
    summaries = [
        read_or_empty("signal", "date date").agg(count("*").alias("n_signal_rows")),
        read_or_empty("backtest", "date date").agg(count("*").alias("n_weight_rows")),
        quantiles.select_series(metrics, [quantiles.SPREAD]).select(
            col("annual_return").alias("spread_annual_return"),
            col("sharpe_ratio").alias("spread_sharpe"),
        ),
        read_or_empty("portfolio_report/summary", _PORTFOLIO_METRICS_SCHEMA),
    ]
    return merge_summaries(summaries, []).fillna(0, ["n_days"])
