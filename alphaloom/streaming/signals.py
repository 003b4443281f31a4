"""Streams that compute signals, monitor their health and optimise portfolio weights."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from alphaloom.conventions import (
    ASSUMED_IC,
    SIGNAL_KEY,
    GAMMA,
    HISTORY_END,
    HISTORY_START,
    MIN_PRICE,
    NEUTRALITY_CONSTRAINTS,
    TRAILING_SKIP,
    TRAILING_WINDOW,
    Columns,
)
from alphaloom.jobs.maintenance import MaintainedSignal
from alphaloom.operators.information import daily_signal_health
from alphaloom.operators.signals import SignalStep, trailing_return
from alphaloom.operators.updates import earliest_changes
from alphaloom.optimize.mean_variance import optimal_weights
from alphaloom.optimize.problem import validate_settings, input_columns
from alphaloom.plans.groups import deduplicate
from alphaloom.sources.assets import MARKET_COLUMNS, is_tradable
from alphaloom.sources.tables import ASSETS, SIGNALS, WEIGHTS
from alphaloom.streaming.histories import load_recent_histories
from alphaloom.streaming.live_table import CrossSectionStream, LiveTable


class LiveSignal(LiveTable):
    """Maintain the signal table for a streaming asset panel in the subfolder `signal`.

    A late row changes its security's later signals, and therefore all scores on those dates. Each
    batch recomputes the securities it contains and the dates on which they changed. `lookback` is
    the number of preceding rows that the signal step needs; without it, full histories are used.
    The source files may not exist yet, so `further_columns` is a DDL string that includes the
    types, such as "volume long".
    """

    source = ASSETS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        signal: SignalStep = trailing_return,
        lookback: int | None = None,
        start: date = HISTORY_START,
        end: date = HISTORY_END,
        further_columns: str | None = None,
        min_price: float = MIN_PRICE,
        ic: float = ASSUMED_IC,
    ):
        super().__init__(spark, folder)
        if lookback is None and signal is trailing_return:
            lookback = TRAILING_WINDOW + TRAILING_SKIP - 1
        # The minimum-price filter uses the previous row's price, so one extra row is needed.
        self._lead_in = None if lookback is None else lookback + 1
        self._tradable = is_tradable(start, end)
        self._min_price = min_price
        extra_schema = (
            StructType.fromDDL(further_columns) if further_columns else StructType()
        )
        self.source = ASSETS.extended(extra_schema)
        arrivals_schema = self.source.schema([*MARKET_COLUMNS, *extra_schema.names])
        self._arrivals = self.table("arrivals", arrivals_schema)
        self._signal = MaintainedSignal(
            spark, f"{folder}/signal", signal, min_price, ic
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.filter(self._tradable).writeStream

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._arrivals.append(batch_df)
        changed_securities = earliest_changes(batch_df, ["barrid"])
        above_min_price = col("price") > self._min_price
        histories = load_recent_histories(
            self._arrivals, changed_securities, self._lead_in, above_min_price
        )
        self._signal.restate(changed_securities, deduplicate(histories, ["barrid"]))

    def read(self) -> DataFrame:
        return self._signal.read()


class LiveWeights(CrossSectionStream):
    """Maintain `optimal_weights` for incoming signals, recomputing any date that gets new rows."""

    source = SIGNALS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gamma: float = GAMMA,
        constraints: Columns = NEUTRALITY_CONSTRAINTS,
    ):
        validate_settings(gamma, constraints)
        self.columns = input_columns(constraints)
        super().__init__(spark, folder)
        self._gamma = gamma
        self._constraints = constraints
        self._weights = self.table("weights.parquet", WEIGHTS.schema())

    def restate(self, signal_dates: DataFrame, df: DataFrame) -> None:
        weights = optimal_weights(df, self._gamma, self._constraints, by=SIGNAL_KEY)
        self._weights.replace(signal_dates, weights)

    def read(self) -> DataFrame:
        return self._weights.read()


class LiveSignalHealth(CrossSectionStream):
    """Maintain `daily_signal_health` metrics for incoming signals."""

    source = SIGNALS
    columns = ("alpha", "return")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._daily = self.table(
            "daily",
            "signal_name string, date date, n_rows long, n_alphas long, mean_alpha double, "
            "std_alpha double, ic double",
        )

    def restate(self, signal_dates: DataFrame, df: DataFrame) -> None:
        self._daily.replace(signal_dates, daily_signal_health(df, SIGNAL_KEY))

    def read(self) -> DataFrame:
        return self._daily.read()
