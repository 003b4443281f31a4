"""Entry points for running streams by name."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import ASSUMED_IC, HISTORY_START, MIN_PRICE
from alphaloom.errors import SettingError
from alphaloom.operators.signals import SignalStep, trailing_return
from alphaloom.streaming.feed import LiveAssets, LiveFeedHealth
from alphaloom.streaming.portfolios import LivePortfolioMonitor, LiveTurnover
from alphaloom.streaming.signals import LiveSignal, LiveSignalHealth, LiveWeights

STREAMS = {
    "assets": LiveAssets,
    "feed-health": LiveFeedHealth,
    "signal": LiveSignal,
    "signal-health": LiveSignalHealth,
    "weights": LiveWeights,
    "portfolios": LivePortfolioMonitor,
    "turnover": LiveTurnover,
}


def run_stream(
    spark: SparkSession,
    stream: str,
    source_path: str,
    out_dir: str,
    assets_path: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run the named stream on a folder of incoming files, resuming from its checkpoint.

    Without an interval, it stops after processing the available files. The 'portfolios' stream
    requires the path of the asset panel used to price its holdings.
    """
    if stream not in STREAMS:
        raise SettingError(
            f"stream must be one of {', '.join(STREAMS)}, not {stream!r}"
        )
    if (stream == "portfolios") != (assets_path is not None):
        raise SettingError(
            "an assets path is needed by the 'portfolios' stream, and by no other"
        )
    live_table = STREAMS[stream](
        spark, out_dir, *([assets_path] if assets_path else [])
    )
    live_table.start(source_path, files_per_batch, interval).awaitTermination()
    return live_table.read()


def run_live_signal(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    signal: SignalStep = trailing_return,
    lookback: int | None = None,
    start: date = HISTORY_START,
    end: date = date.max,
    further_columns: str | None = None,
    min_price: float = MIN_PRICE,
    ic: float = ASSUMED_IC,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run the 'signal' stream on incoming asset panel files with custom settings.

    There is no end date by default. Use the same settings when resuming the stream.
    """
    live_table = LiveSignal(
        spark, out_dir, signal, lookback, start, end, further_columns, min_price, ic
    )
    live_table.start(source_path, files_per_batch, interval).awaitTermination()
    return live_table.read()
