"""Workflow step 2: evaluate signals using equal-weight quantile portfolios."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import (
    SIGNAL_KEY,
    CROSS_SECTION_KEY,
    NUM_BINS,
    PANEL_KEY,
    IN_SAMPLE_END,
    Columns,
)
from alphaloom.operators import information, profile, quantiles
from alphaloom.operators.panel import drop_missing, sample_split
from alphaloom.plans.groups import deduplicate
from alphaloom.plans.workspace import (
    compact,
    run_concurrently,
    materialize,
    save_all,
    temporary_tables,
)
from alphaloom.sources.signal_store import scan_signal
from alphaloom.sources.tables import FACTORS, require_non_empty

REQUIRED_COLUMNS = ("signal", "alpha", "return")


def evaluation_tables(
    signal: DataFrame, num_bins: int = NUM_BINS, by: Columns = ()
) -> dict[str, DataFrame]:
    """Build the evaluation tables by ranking alphas once and aggregating to one row per date."""
    return_cols = [
        *quantiles.portfolio_names(num_bins),
        quantiles.SPREAD,
        quantiles.BENCHMARK,
    ]
    daily_metrics = materialize(
        compact(quantiles.daily_evaluation(signal, num_bins, by)), "daily-figures"
    )
    wide_returns = quantiles.drop_incomplete_dates(
        daily_metrics.select(*by, "date", *return_cols)
    )
    long_returns = quantiles.unpivot_portfolios(wide_returns, by)
    metrics = quantiles.performance_metrics(long_returns, by=by)
    return {
        "coverage": profile.date_coverage(daily_metrics, by),
        "daily_returns": wide_returns,
        "cumulative_returns": quantiles.quantile_cumulative_returns(long_returns, by),
        "metrics": metrics,
        "scorecard": quantiles.signal_scorecard(
            metrics, information.ic_summary(daily_metrics, by), by
        ),
    }


def quantile_report(
    signal: DataFrame,
    factors: DataFrame | None = None,
    num_bins: int = NUM_BINS,
    sample: str = "full",
    cutoff: date = IN_SAMPLE_END,
    by: Columns = (),
) -> dict[str, DataFrame]:
    """Build the report tables, keyed by name. The regression is included if `factors` is given."""
    sample_df = sample_split(drop_missing(signal, "alpha"), sample, cutoff)
    sample_df = materialize(
        sample_df.select(*by, *PANEL_KEY, *REQUIRED_COLUMNS), "signal"
    )
    tasks = [
        partial(profile.signal_profile, sample_df, by=by),
        partial(evaluation_tables, sample_df, num_bins, by),
    ]
    distribution, evaluation = run_concurrently(
        sample_df.sparkSession, lambda task: task(), tasks
    )
    tables = distribution | evaluation
    if factors is not None:
        wide_returns = tables["daily_returns"]
        tables["regression"] = quantiles.quantile_factor_regression(
            wide_returns, factors, by=by
        )
    return tables


@temporary_tables()
def run_quantile_report(
    spark: SparkSession,
    signal_path: str,
    report_dir: str,
    factors_path: str | None = None,
    num_bins: int = NUM_BINS,
    sample: str = "full",
    cutoff: date = IN_SAMPLE_END,
) -> dict[str, DataFrame]:
    """Evaluate every signal in a table using quantile portfolios, and write the report tables.

    Fails if a required column is missing or no row has a valid alpha.
    """
    valid_df = drop_missing(scan_signal(spark, signal_path, REQUIRED_COLUMNS), "alpha")
    signal = deduplicate(
        require_non_empty(valid_df, f"the alpha column at {signal_path}"),
        CROSS_SECTION_KEY,
    )
    factors = FACTORS.read(spark, factors_path) if factors_path else None
    return save_all(
        quantile_report(signal, factors, num_bins, sample, cutoff, SIGNAL_KEY),
        report_dir,
    )
