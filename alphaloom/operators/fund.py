"""Capital allocation and position netting for a fund made up of several portfolios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, stddev_samp, struct, when

from alphaloom.conventions import SIGNAL_KEY, PANEL_KEY, Columns
from alphaloom.errors import SettingError
from alphaloom.functions.aggregates import total
from alphaloom.functions.windows import group_window, time_series_window
from alphaloom.operators.holdings import daily_traded_weight
from alphaloom.plans.groups import join_group_stats, broadcast_if_small, merge_summaries

VOL_WINDOW_DAYS = 63

# Daily volatility at or below this threshold is treated as zero.
_MIN_VOLATILITY = 1e-9


def inverse_volatility_allocations(
    daily_returns: DataFrame, window: int = VOL_WINDOW_DAYS, by: Columns = SIGNAL_KEY
) -> DataFrame:
    """Compute each eligible portfolio's daily `share` of capital from `portfolio_returns`.

    Shares sum to 1 and are inversely proportional to `vol`, the standard deviation of the previous
    `window` returns. A portfolio is eligible if it has a full window and non-zero volatility.
    """
    if window < 2:
        raise SettingError("a deviation needs a window of at least 2 dates")
    lookback = time_series_window(by).rowsBetween(-window, -1)
    vol = when(
        count("*").over(lookback) == window, stddev_samp("return").over(lookback)
    )
    inverse_vol = 1 / col("vol")
    eligible_df = daily_returns.withColumn("vol", vol).filter(
        col("vol") > _MIN_VOLATILITY
    )
    return eligible_df.withColumn(
        "share", inverse_vol / F.sum(inverse_vol).over(group_window(["date"]))
    )


def scale_weights_by_allocation(
    weights: DataFrame, allocations: DataFrame, by: Columns = SIGNAL_KEY
) -> DataFrame:
    """Scale weights to fractions of fund capital, dropping portfolios without an allocation."""
    keys = [*by, "date"]
    allocations = broadcast_if_small(
        allocations.select(*keys, "share"), allocations, keys, 1
    )
    scaled_weight = (col("share") * col("weight")).alias("weight")
    return join_group_stats(weights, allocations, keys, "inner").select(
        *keys, "barrid", scaled_weight
    )


def netted_weights(positions: DataFrame) -> DataFrame:
    """Sum positions into the fund's net `weight` per date and security."""
    return positions.groupBy(*PANEL_KEY).agg(total("weight").alias("weight"))


def daily_fund_metrics(
    allocations: DataFrame,
    positions: DataFrame,
    netted: DataFrame,
    by: Columns = SIGNAL_KEY,
) -> DataFrame:
    """Compute the fund's daily `return`, and leverage and traded weight before and after netting.

    Traded weight includes entries and exits since the fund's previous date. On the first date,
    every position counts as an entry.
    """

    def aggregate_leverage_and_trades(weights: DataFrame) -> DataFrame:
        return daily_traded_weight(
            weights.withColumn("leverage", F.abs("weight")), (), ["leverage"]
        )

    fund_returns = allocations.groupBy("date").agg(
        count("*").alias("n_portfolios"),
        F.sum(col("share") * col("return")).alias("return"),
    )
    # Without netting, the same security in two portfolios counts as two holdings.
    unnetted = aggregate_leverage_and_trades(
        positions.withColumn("barrid", struct("barrid", *by))
    )
    unnetted = unnetted.toDF("date", "unnetted_leverage", "unnetted_traded")
    return merge_summaries(
        [fund_returns, unnetted, aggregate_leverage_and_trades(netted)], ["date"]
    ).select(
        *fund_returns.columns,
        "unnetted_leverage",
        "leverage",
        "unnetted_traded",
        "traded"
    )
