"""Estimate portfolio capacity: the fund size at which trades exceed available market liquidity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    stack,
    try_divide,
    when,
)

from alphaloom.conventions import PANEL_KEY, Columns
from alphaloom.functions.numeric import sum_columns, split_for_exact_sum, or_zero
from alphaloom.functions.windows import time_series_window, prior_days_window, history
from alphaloom.plans.groups import join_group_stats, broadcast_if_small, union_by_name

FUND_SIZES_MILLIONS = (1, 10, 100, 1000)

# Tradable share of a security's average daily traded value, and the lookback in calendar days.
PARTICIPATION_RATE = 0.1
LIQUIDITY_DAYS = 30


def compute_trades(weights: DataFrame, by: Columns = ()) -> DataFrame:
    """Compute each security's absolute `trade` since the portfolio's prior date, exits included."""
    keys = [*by, "date"]
    weight = or_zero("weight")
    security_window = history(by)
    adjacent_dates = {"_before": lag("date"), "_after": lead("date")}
    calendar = weights.select(*keys).distinct()
    calendar = calendar.withColumns(
        {
            name: expr.over(time_series_window(by))
            for name, expr in adjacent_dates.items()
        }
    )
    prev_weight = when(
        lag("date").over(security_window) == col("_before"),
        lag(weight).over(security_window),
    )
    is_exit = ~lead("date").over(security_window).eqNullSafe(col("_after"))
    trade_sizes = {
        "_change": F.abs(weight - or_zero(prev_weight)),
        "_exit": when(is_exit, F.abs(weight)),
    }
    stacked_trades = stack(lit(2), "date", "_change", "_after", "_exit").alias(
        "date", "trade"
    )
    joined = join_group_stats(
        weights, broadcast_if_small(calendar, weights, keys, len(adjacent_dates)), keys
    )
    return (
        joined.withColumns(trade_sizes)
        .select(*by, "barrid", stacked_trades)
        .dropna(subset="trade")
    )


def with_liquidity(
    df: DataFrame, market: DataFrame, days: int = LIQUIDITY_DAYS
) -> DataFrame:
    """Add `liquidity`: the mean of price times volume over the prior `days` calendar days, or 0.

    Rows and market data are unioned into one time series per security. The mean uses differences
    of exact running totals, so its cost is independent of `days` and the number of portfolios.
    """
    is_valid = (col("price") > 0) & (col("volume") >= 0)
    traded_value = (col("price") * col("volume")).alias("_traded")
    combined = union_by_name(
        [df, market.filter(is_valid).select(*PANEL_KEY, traded_value)]
    )

    def rolling_total(aggregate: Column) -> Column:
        return aggregate.over(prior_days_window()) - or_zero(
            aggregate.over(prior_days_window(days + 1))
        )

    total_value = sum_columns(
        rolling_total(F.sum(part)) for part in split_for_exact_sum(col("_traded"))
    )
    liquidity = or_zero(try_divide(total_value, rolling_total(count("_traded"))))
    return (
        combined.withColumn("liquidity", liquidity)
        .filter(isnull("_traded"))
        .drop("_traded")
    )


def portfolio_capacity(
    weights: DataFrame,
    market: DataFrame,
    fund_millions: Sequence[int] = FUND_SIZES_MILLIONS,
    participation: float = PARTICIPATION_RATE,
    by: Columns = (),
) -> DataFrame:
    """Compute the total `traded` weight, the `unfilled` weight and its share per fund size.

    `market` holds price and volume by date and security. Unfilled trades do not carry over, and
    portfolios do not compete for volume.
    """
    fillable = participation * col("liquidity") / (col("fund_millions") * 1e6)
    unfilled = greatest(col("trade") - fillable, lit(0.0))
    return (
        with_liquidity(compute_trades(weights, by), market)
        .withColumn("fund_millions", explode(lit(list(fund_millions))))
        .groupBy(*by, "fund_millions")
        .agg(F.sum("trade").alias("traded"), F.sum(unfilled).alias("unfilled"))
        .withColumn("unfilled_share", try_divide("unfilled", "traded"))
    )
