"""Workflow step 4: report the performance of the optimised portfolios."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import (
    SIGNAL_KEY,
    CROSS_SECTION_KEY,
    HOLDING_KEY,
    IN_SAMPLE_END,
    Columns,
)
from alphaloom.operators import holdings, information, performance, profile, regression
from alphaloom.operators.panel import sample_split
from alphaloom.plans.groups import join_group_stats, deduplicate, merge_summaries
from alphaloom.plans.workspace import (
    compact,
    run_concurrently,
    materialize,
    save_all,
    temporary_tables,
)
from alphaloom.sources.assets import load_asset_values
from alphaloom.sources.signal_store import scan_signal
from alphaloom.sources.tables import FACTORS, require_non_empty
from alphaloom.sources.weight_store import scan_weights

REQUIRED_SIGNAL_COLUMNS = ("alpha", "return")


def portfolio_report(
    weights: DataFrame,
    signal: DataFrame,
    factors: DataFrame | None = None,
    returns: DataFrame | None = None,
    sample: str = "full",
    cutoff: date = IN_SAMPLE_END,
    by: Columns = (),
) -> dict[str, DataFrame]:
    """Build the report tables, keyed by name. `summary` contains each portfolio's key metrics.

    `returns` contains decimal returns by date and security, and defaults to the returns in
    `signal`. The regression is included if `factors` is given. Weights and signal are each
    aggregated once to one row per date, and all tables are derived from those aggregates.
    """
    weights = sample_split(weights, sample, cutoff)
    signal = sample_split(signal, sample, cutoff)
    returns = signal if returns is None else sample_split(returns, sample, cutoff)
    daily_metrics, daily_ic = run_concurrently(
        weights.sparkSession,
        lambda df: materialize(compact(df), "daily-figures"),
        [
            holdings.daily_portfolio_metrics(weights, returns, by),
            information.rank_ic(signal, by=by),
        ],
    )
    daily_returns = daily_metrics.select(*by, "date", "return")
    turnover = daily_metrics.select(*by, "date", "two_sided_turnover")
    drawdowns = performance.drawdown(daily_returns, by)
    tables = {
        "coverage": profile.date_coverage(daily_metrics, by),
        "daily_returns": drawdowns,
        "returns_summary": performance.returns_summary(daily_returns, by=by),
        "drawdown_summary": performance.drawdown_summary(drawdowns, by),
        "daily_leverage": daily_metrics.drop("return", "two_sided_turnover"),
        "leverage_summary": holdings.leverage_summary(daily_metrics, by),
        "daily_turnover": holdings.rolling_turnover(turnover, by=by),
        "turnover_summary": holdings.turnover_summary(turnover, by=by),
        "daily_ic": information.cumulative_ic(daily_ic, by),
    }
    summaries = [
        tables["returns_summary"],
        tables["drawdown_summary"].select(*by, "max_drawdown"),
        tables["leverage_summary"].select(*by, "mean_leverage"),
        tables["turnover_summary"].select(*by, "mean_turnover"),
    ]
    ic_stats = information.ic_summary(daily_ic, by).drop("n_dates")
    tables["summary"] = join_group_stats(merge_summaries(summaries, by), ic_stats, by)
    if factors is not None:
        coefficients = regression.factor_regression(daily_returns, factors, by=by)
        tables["regression"] = regression.annualize_coefficients(coefficients)
    return tables


@temporary_tables()
def run_portfolio_report(
    spark: SparkSession,
    weights_path: str,
    signal_path: str,
    report_dir: str,
    assets_path: str | None = None,
    factors_path: str | None = None,
    sample: str = "full",
    cutoff: date = IN_SAMPLE_END,
    signal_name: str | None = None,
) -> dict[str, DataFrame]:
    """Report returns, drawdown, leverage, turnover and IC for stored portfolios.

    Covers all portfolios, or only `signal_name`. Each portfolio is matched to the signal with the
    same name. Returns are read from the asset panel if `assets_path` is given. Fails on empty
    weights, an empty signal table or a missing column.
    """
    weights = scan_weights(spark, weights_path, signal_name)
    require_non_empty(weights, f"the weight table at {weights_path}")
    signal = scan_signal(spark, signal_path, REQUIRED_SIGNAL_COLUMNS, signal_name)
    require_non_empty(signal, f"the signal table at {signal_path}")
    portfolios = materialize(weights.select(*SIGNAL_KEY).distinct(), "portfolios")
    tables = portfolio_report(
        deduplicate(weights, HOLDING_KEY),
        join_group_stats(
            deduplicate(signal, CROSS_SECTION_KEY), portfolios, SIGNAL_KEY, "left_semi"
        ),
        FACTORS.read(spark, factors_path) if factors_path else None,
        load_asset_values(spark, assets_path, "return") if assets_path else None,
        sample,
        cutoff,
        SIGNAL_KEY,
    )
    return save_all(tables, report_dir)
