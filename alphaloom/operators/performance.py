"""Performance metrics for daily return series, with one decimal `return` per series and date.

A return of -100% or worse is a total loss: from that date on, the cumulative log return is null
and the drawdown is -1. The total return of any period that contains that date is also -1.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expm1,
    lead,
    log1p,
    max_by,
    regr_slope,
    stddev_samp,
    try_divide,
    when,
)

from alphaloom.conventions import TRADING_DAYS, Columns
from alphaloom.functions.aggregates import (
    active_return_metrics,
    annualized_mean,
    annualized_std,
    differs_beyond_tolerance,
    compound_return,
    differ,
    mean_over_std,
)
from alphaloom.functions.calendar import month_label, year_label
from alphaloom.functions.numeric import or_zero
from alphaloom.functions.windows import time_series_window, so_far, trailing
from alphaloom.operators.panel import drop_missing
from alphaloom.plans.groups import join_group_stats

# Absolute tolerance for comparing drawdowns with each other and with zero.
_ZERO_TOLERANCE = 1e-12


def cumulative_returns(returns: DataFrame, by: Columns = ()) -> DataFrame:
    """Add `cum_return`, the cumulative log return in percent. It is null where `return` is null."""
    is_solvent = F.min("return").over(so_far(by)) > -1
    cum_return = 100 * F.sum(log1p("return")).over(so_far(by))
    return returns.withColumn(
        "cum_return", when(is_solvent & col("return").isNotNull(), cum_return)
    )


def drawdown(returns: DataFrame, by: Columns = ()) -> DataFrame:
    """Add `cum_return` and `drawdown`, the loss from the running peak.

    The first close is the initial peak.
    """
    log_drawdown = (col("cum_return") - F.max("cum_return").over(so_far(by))) / 100
    has_total_loss = F.min("return").over(so_far(by)) <= -1
    drawdown_col = when(has_total_loss, -1.0).otherwise(expm1(log_drawdown))
    return cumulative_returns(returns, by).withColumn("drawdown", drawdown_col)


def returns_summary(
    returns: DataFrame, periods: int = TRADING_DAYS, by: Columns = ()
) -> DataFrame:
    """Compute the day count, annualized return, volatility and Sharpe ratio, and total return."""
    return returns.groupBy(*by).agg(
        count("return").alias("n_days"),
        annualized_mean("return", periods).alias("annual_return"),
        annualized_std("return", periods).alias("annual_vol"),
        (mean_over_std("return") * math.sqrt(periods)).alias("annual_sharpe"),
        compound_return("return").alias("total_return"),
    )


def drawdown_summary(drawdowns: DataFrame, by: Columns = ()) -> DataFrame:
    """Compute the day count, the mean, maximum and latest drawdown, and the longest duration."""
    day_index = col("_day")
    last_peak_day = F.max(when(col("drawdown") >= -_ZERO_TOLERANCE, day_index)).over(
        so_far(by)
    )
    return (
        drop_missing(drawdowns, "drawdown")
        .withColumn("_day", count("*").over(so_far(by)))
        .withColumn("_days_below", day_index - or_zero(last_peak_day))
        .groupBy(*by)
        .agg(
            count("*").alias("n_days"),
            avg("drawdown").alias("mean_drawdown"),
            F.min("drawdown").alias("max_drawdown"),
            max_by("drawdown", "date").alias("latest_drawdown"),
            F.max("_days_below").alias("longest_days"),
        )
    )


def drawdown_episodes(drawdowns: DataFrame, by: Columns = ()) -> DataFrame:
    """Return the start, trough, recovery (if any), duration and depth of each drawdown episode."""
    in_drawdown = col("drawdown") < -_ZERO_TOLERANCE
    at_trough = col("drawdown") <= col("depth") + _ZERO_TOLERANCE
    return (
        drop_missing(drawdowns, "drawdown")
        .withColumn("_peaks", count_if(~in_drawdown).over(so_far(by)))
        .withColumn("_next_date", lead("date").over(time_series_window(by)))
        .filter(in_drawdown)
        .withColumn("depth", F.min("drawdown").over(Window.partitionBy(*by, "_peaks")))
        .groupBy(*by, "_peaks")
        .agg(
            F.min("date").alias("start_date"),
            F.min(when(at_trough, col("date"))).alias("trough_date"),
            max_by("_next_date", "date").alias("recovery_date"),
            count("*").alias("n_days"),
            F.min("depth").alias("depth"),
        )
        .drop("_peaks")
    )


def calendar_returns(returns: DataFrame, by: Columns = ()) -> DataFrame:
    """Compute the compounded return and annualized volatility per calendar month and year."""
    return (
        returns.withColumn("period", explode(array(month_label(), year_label())))
        .groupBy(*by, "period")
        .agg(
            count("return").alias("n_days"),
            compound_return("return").alias("total_return"),
            annualized_std("return").alias("annual_vol"),
        )
    )


def rolling_performance(
    returns: DataFrame, window: int = TRADING_DAYS, by: Columns = ()
) -> DataFrame:
    """Compute annualized return, volatility and Sharpe ratio over full `window`-day windows."""
    window_spec = trailing(window, by)
    metrics = returns.select(
        *by,
        "date",
        (avg("return").over(window_spec) * TRADING_DAYS).alias("annual_return"),
        (stddev_samp("return").over(window_spec) * math.sqrt(TRADING_DAYS)).alias(
            "annual_vol"
        ),
        differs_beyond_tolerance(
            F.min("return").over(window_spec), F.max("return").over(window_spec)
        ).alias("_varies"),
        (count("return").over(window_spec) == window).alias("_full"),
    )
    sharpe = when(col("_varies"), try_divide("annual_return", "annual_vol"))
    return (
        metrics.filter("_full")
        .withColumn("annual_sharpe", sharpe)
        .drop("_varies", "_full")
    )


def active_performance(
    returns: DataFrame, benchmark: DataFrame, by: Columns = ()
) -> DataFrame:
    """Compute active return, tracking error, information ratio and beta vs. daily `bmk_return`."""
    joined = join_group_stats(
        returns, drop_missing(benchmark, "bmk_return"), ["date"], "inner"
    )
    return joined.groupBy(*by).agg(
        count("return").alias("n_days"),
        *active_return_metrics(col("return") - col("bmk_return")),
        when(differ("bmk_return"), regr_slope("return", "bmk_return")).alias("beta"),
    )
