"""Streams that update portfolio metrics as holdings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lag, lit

from alphaloom.conventions import SIGNAL_KEY, CROSS_SECTION_KEY, HOLDING_KEY
from alphaloom.functions.windows import history, so_far
from alphaloom.operators.holdings import (
    daily_portfolio_metrics,
    turnover_from_changes,
    weight_changes,
)
from alphaloom.operators.performance import drawdown
from alphaloom.operators.updates import earliest_changes
from alphaloom.plans.groups import union_by_name
from alphaloom.plans.workspace import materialize
from alphaloom.sources.assets import load_asset_values
from alphaloom.sources.tables import WEIGHTS
from alphaloom.streaming.histories import load_recent_histories
from alphaloom.streaming.live_table import CrossSectionStream, LiveTable


class LivePortfolioMonitor(CrossSectionStream):
    """Maintain each portfolio's daily return, leverage and drawdown using a stored asset panel.

    Only the dates present in a batch are re-aggregated. Drawdowns for later dates are recomputed
    from the stored daily returns.
    """

    source = WEIGHTS

    def __init__(self, spark: SparkSession, folder: str, assets_path: str):
        super().__init__(spark, folder)
        self._assets_path = assets_path
        self._daily = self.table(
            "daily",
            "signal_name string, date date, return double, leverage double, drawdown double",
        )

    def restate(self, signal_dates: DataFrame, df: DataFrame) -> None:
        self._daily.recover()
        min_date, max_date = signal_dates.agg(F.min("date"), F.max("date")).first()
        returns = load_asset_values(self.spark, self._assets_path, "return")
        metrics = daily_portfolio_metrics(
            df, returns.filter(col("date").between(min_date, max_date)), SIGNAL_KEY
        )
        updated_df = metrics.select(
            *CROSS_SECTION_KEY, "return", "leverage", lit(True).alias("fresh")
        )
        unchanged_df = (
            self._daily.read()
            .drop("drawdown")
            .join(signal_dates, signal_dates.columns, "left_anti")
        )
        affected_df = (
            drawdown(union_by_name([updated_df, unchanged_df]), SIGNAL_KEY)
            .withColumn("affected", bool_or("fresh").over(so_far(SIGNAL_KEY)))
            .filter("affected")
        )
        affected_df = materialize(affected_df, "daily-figures")
        self._daily.replace(affected_df.select(*CROSS_SECTION_KEY), affected_df)

    def read(self) -> DataFrame:
        return self._daily.read()


class LiveTurnover(LiveTable):
    """Maintain each portfolio's daily two-sided turnover.

    Every holding is stored with its weight change. An incoming row affects its own change and that
    of the next row, and only the dates of those rows are re-aggregated.
    """

    source = WEIGHTS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._changes = self.table("changes", WEIGHTS.schema().add("diff", "double"))
        self._daily = self.table(
            "daily", "signal_name string, date date, two_sided_turnover double"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._changes.recover()
        histories = load_recent_histories(
            self._changes, earliest_changes(batch_df, HOLDING_KEY), lead_in=1
        )
        holdings = (
            union_by_name(
                [histories.drop("diff"), batch_df.withColumn("arrived", lit(True))]
            )
            .groupBy(*WEIGHTS.types)
            .agg(bool_or("arrived").alias("arrived"))
        )
        is_affected = col("arrived") | lag("arrived").over(history(SIGNAL_KEY))
        changes = (
            weight_changes(holdings, SIGNAL_KEY)
            .withColumn("affected", is_affected)
            .filter("affected")
        )
        changes = materialize(changes.select(*self._changes.schema.names), "changes")
        self._changes.replace(changes.select(*WEIGHTS.key), changes)

        signal_dates = materialize(
            changes.select(*CROSS_SECTION_KEY).distinct(), "dates"
        )
        self._daily.replace(
            signal_dates,
            turnover_from_changes(self._changes.matching(signal_dates), SIGNAL_KEY),
        )

    def read(self) -> DataFrame:
        return self._daily.read()
