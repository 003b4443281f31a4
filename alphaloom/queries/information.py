"""Queries for how well alphas predict returns: information coefficient (IC) and related metrics."""

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import SIGNAL_KEY
from alphaloom.operators import breaks, information, premiums, significance
from alphaloom.plans.groups import union_by_name
from alphaloom.queries.inputs import (
    scan_raw_exposures,
    load_panel_values,
    scan_raw_signals,
    load_signals_by_security,
)
from alphaloom.queries.quantiles import load_alphas_and_returns


def daily_ics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's rank IC for every date with at least one alpha-return pair."""
    return information.rank_ic(load_alphas_and_returns(spark, data_dir), by=SIGNAL_KEY)


def align_alpha_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each security's previous alpha to the current date's return from the asset panel."""
    returns = load_panel_values(spark, data_dir, "return")
    alphas = load_signals_by_security(spark, data_dir, "alpha")
    return information.align_alpha_returns(alphas, returns, lag=1, by=SIGNAL_KEY)


def rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's daily rank IC and its cumulative sum."""
    return information.cumulative_ic(daily_ics(spark, data_dir), SIGNAL_KEY)


def cumulative_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative IC with each alpha lagged by one row."""
    signals = load_signals_by_security(spark, data_dir, "alpha", "return")
    ics = information.rank_ic(signals, lag=1, by=SIGNAL_KEY)
    return information.cumulative_ic(ics, SIGNAL_KEY)


def ic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's mean IC and ICIR."""
    return information.ic_summary(daily_ics(spark, data_dir), SIGNAL_KEY)


def signal_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank signals by in-sample ICIR, with out-of-sample metrics. Signals with no IC are kept."""
    signal_names = scan_raw_signals(spark, data_dir).select(*SIGNAL_KEY).distinct()
    return information.signal_leaderboard(
        union_by_name([daily_ics(spark, data_dir), signal_names])
    )


def ic_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's IC decay for alpha lags of up to one quarter."""
    alphas = load_signals_by_security(spark, data_dir, "alpha")
    return information.ic_decay(
        alphas, load_panel_values(spark, data_dir, "return"), by=SIGNAL_KEY
    )


def ic_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the mean IC of each signal with at least 30 dates."""
    return information.ic_bootstrap_interval(daily_ics(spark, data_dir), by=SIGNAL_KEY)


def signal_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each signal for a significantly positive mean IC, correcting for multiple testing."""
    return significance.signal_significance(daily_ics(spark, data_dir))


def ic_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each signal's IC series at mean change points, at strict and sensitive levels."""
    return breaks.detect_ic_breaks(daily_ics(spark, data_dir), by=SIGNAL_KEY)


def walk_forward_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the return per unit of alpha each month on prior data and test it on that month."""
    return information.walk_forward_calibration(
        load_alphas_and_returns(spark, data_dir), SIGNAL_KEY
    )


def cross_sectional_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the return premium on each signal's alpha, controlling for beta, size and value."""
    signals = scan_raw_signals(spark, data_dir, "alpha", "return", "predicted_beta")
    exposures = scan_raw_exposures(spark, data_dir)
    return premiums.cross_sectional_premiums(signals, exposures, by=SIGNAL_KEY)
