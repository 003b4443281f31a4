"""Streaming queries that each run until all available source files are processed."""

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import PANEL_KEY
from alphaloom.plans.workspace import scratch_path
from alphaloom.sources.tables import ASSET_UPDATES, ASSETS, SIGNALS, WEIGHTS
from alphaloom.streaming.feed import LiveAssets, LiveFeedHealth
from alphaloom.streaming.portfolios import LivePortfolioMonitor, LiveTurnover
from alphaloom.streaming.signals import LiveSignal, LiveSignalHealth, LiveWeights


def stream_asset_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each security and date in the vendor feed."""
    stream = LiveAssets(spark, scratch_path(spark, "live-assets"))
    return stream.catch_up(ASSET_UPDATES.path_in(data_dir))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly feed metrics: volume, invalid messages, deletes and late data."""
    stream = LiveFeedHealth(spark, scratch_path(spark, "live-feed-health"))
    return stream.catch_up(ASSET_UPDATES.path_in(data_dir))


def stream_create_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the trailing-return signal from the asset panel stream."""
    stream = LiveSignal(spark, scratch_path(spark, "live-signal"))
    return stream.catch_up(ASSETS.path_in(data_dir)).select(
        *PANEL_KEY, "signal", "score", "alpha"
    )


def stream_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute neutral target weights from the signal stream."""
    stream = LiveWeights(spark, scratch_path(spark, "live-weights"))
    return stream.catch_up(SIGNALS.path_in(data_dir))


def stream_signal_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily coverage, alpha dispersion and rank IC per signal from the signal stream."""
    stream = LiveSignalHealth(spark, scratch_path(spark, "live-signal-health"))
    return stream.catch_up(SIGNALS.path_in(data_dir))


def stream_portfolio_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return, leverage and drawdown per portfolio from the holdings stream."""
    scratch_dir = scratch_path(spark, "live-portfolios")
    stream = LivePortfolioMonitor(spark, scratch_dir, ASSETS.path_in(data_dir))
    return stream.catch_up(WEIGHTS.path_in(data_dir))


def stream_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily two-sided turnover per portfolio from the holdings stream."""
    stream = LiveTurnover(spark, scratch_path(spark, "live-turnover"))
    return stream.catch_up(WEIGHTS.path_in(data_dir))
