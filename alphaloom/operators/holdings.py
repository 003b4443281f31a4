"""Daily return, leverage and turnover computed from portfolio weights.

A weight is the fraction of capital that earns the same date's return. All daily sums treat null
or missing terms as 0.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    row_number,
    stddev_samp,
    when,
    year,
)

from alphaloom.conventions import (
    PANEL_KEY,
    IN_SAMPLE_END,
    TRADING_COST,
    TRADING_DAYS,
    Columns,
)
from alphaloom.functions.aggregates import total
from alphaloom.functions.calendar import explode_sample_labels, sample_label
from alphaloom.functions.numeric import or_zero
from alphaloom.functions.windows import time_series_window, history, trailing
from alphaloom.operators.panel import drop_missing
from alphaloom.operators.signals import lag_signal


def align_weight_returns(
    weights: DataFrame, returns: DataFrame, lag: int = 0, by: Columns = ()
) -> DataFrame:
    """Lag weights by `lag` rows and join each holding's decimal `return`, null if unmatched.

    Any `by` columns present in `returns` are added to the join key, so each portfolio is matched
    with its own returns.
    """
    join_keys = [name for name in [*by, *PANEL_KEY] if name in returns.columns]
    joined_df = lag_signal(weights, "weight", lag, by).join(
        returns.select(*join_keys, "return"), join_keys, "left"
    )
    return joined_df.select(*weights.columns, "return")


def portfolio_returns(
    weights: DataFrame, returns: DataFrame, lag: int = 0, by: Columns = ()
) -> DataFrame:
    """Compute the portfolio's `return` for each date."""
    holdings = align_weight_returns(weights, returns, lag, by)
    return holdings.groupBy(*by, "date").agg(
        _weighted_return_agg("weight").alias("return")
    )


def execution_returns(
    weights: DataFrame, returns: DataFrame, by: Columns = ()
) -> DataFrame:
    """Compute daily `return`, `lagged_return` with a one-row execution delay, and holding counts.

    `n_unmatched` counts the holdings that have no return.
    """
    lagged_df = weights.withColumn("_late", F.lag("weight").over(history(by)))
    return (
        align_weight_returns(lagged_df, returns, by=by)
        .groupBy(*by, "date")
        .agg(
            _weighted_return_agg("weight").alias("return"),
            _weighted_return_agg("_late").alias("lagged_return"),
            count("*").alias("n_holdings"),
            count_if(col("return").isNull()).alias("n_unmatched"),
        )
    )


def daily_portfolio_metrics(
    weights: DataFrame, returns: DataFrame, by: Columns = ()
) -> DataFrame:
    """Compute daily return, `leverage` and `daily_turnover` in one pass over the weights."""
    return (
        align_weight_returns(weight_changes(weights, by), returns, by=by)
        .groupBy(*by, "date")
        .agg(
            _weighted_return_agg("weight").alias("return"),
            *_exposure_aggs(),
            _turnover_agg(),
        )
    )


def leverage(weights: DataFrame, by: Columns = ()) -> DataFrame:
    """Compute daily `leverage` (gross exposure) and the long and short weights and counts."""
    return weights.groupBy(*by, "date").agg(*_exposure_aggs())


def leverage_summary(daily_df: DataFrame, by: Columns = ()) -> DataFrame:
    """Compute the day count, mean, standard deviation, min and max of daily `leverage`."""
    return daily_df.groupBy(*by).agg(
        count("*").alias("n_days"),
        avg("leverage").alias("mean_leverage"),
        stddev_samp("leverage").alias("std_leverage"),
        F.min("leverage").alias("min_leverage"),
        F.max("leverage").alias("max_leverage"),
    )


def weight_changes(weights: DataFrame, by: Columns = ()) -> DataFrame:
    """Add `previous_date` and the weight `diff` from the holding's previous row, however old."""
    return weights.withColumns(
        {
            "previous_date": F.lag("date").over(history(by)),
            "diff": col("weight") - F.lag("weight").over(history(by)),
        }
    )


def turnover_from_changes(changes: DataFrame, by: Columns = ()) -> DataFrame:
    """Compute daily `two_sided_turnover`: the sum of absolute `weight_changes`, not halved."""
    return changes.groupBy(*by, "date").agg(_turnover_agg())


def daily_turnover(weights: DataFrame, by: Columns = ()) -> DataFrame:
    """Compute daily turnover of continuing holdings.

    Use `daily_traded_weight` to include entries and exits.
    """
    return turnover_from_changes(weight_changes(weights, by), by)


def rolling_turnover(
    daily_df: DataFrame, window: int = TRADING_DAYS, by: Columns = ()
) -> DataFrame:
    """Add the rolling mean of `daily_turnover` over `window` dates; null until the window fills."""
    window_spec = trailing(window, by)
    mean = when(
        count("*").over(window_spec) == window,
        avg("two_sided_turnover").over(window_spec),
    )
    return daily_df.withColumn("rolling_turnover", mean)


def turnover_summary(
    daily_df: DataFrame, window: int = TRADING_DAYS, by: Columns = ()
) -> DataFrame:
    """Compute the mean, min and max of `daily_turnover` and of its rolling mean."""
    metric_cols = {"turnover": "two_sided_turnover", "rolling": "rolling_turnover"}
    aggs = [
        agg_func(column).alias(f"{stat}_{label}")
        for label, column in metric_cols.items()
        for stat, agg_func in (("mean", avg), ("min", F.min), ("max", F.max))
    ]
    rolling_df = rolling_turnover(daily_df, window, by)
    return rolling_df.groupBy(*by).agg(count("*").alias("n_days"), *aggs)


def turnover_by_sample(
    weights: DataFrame, cutoff: date = IN_SAMPLE_END, by: Columns = ()
) -> DataFrame:
    """Compute `daily_turnover` separately for each `sample`.

    Weight changes that span the cutoff count only towards the 'full' sample.
    """
    is_same_sample = sample_label(cutoff) == sample_label(cutoff, "previous_date")
    same_sample_turnover = total(when(is_same_sample, F.abs("diff")))
    turnover = when(col("sample") == "full", col("two_sided_turnover"))
    return (
        weight_changes(weights, by)
        .groupBy(*by, "date")
        .agg(_turnover_agg(), same_sample_turnover.alias("_within"))
        .withColumn("sample", explode_sample_labels(cutoff))
        .withColumn("two_sided_turnover", turnover.otherwise(col("_within")))
        .drop("_within")
    )


def daily_traded_weight(
    weights: DataFrame, by: Columns = (), also_summed: Columns = ()
) -> DataFrame:
    """Compute daily `traded`: the total weight bought and sold since the portfolio's previous date.

    This is the previous gross exposure plus the current one, minus the offsetting trades in
    continuing positions, which avoids both explicit exit rows and a self-join. The columns in
    `also_summed` are summed per date in the same pass.
    """
    extra_aggs = [total(name).alias(name) for name in also_summed]
    weight = col("weight")
    prev_weight = col("held")
    gross = col("gross")
    date_window = time_series_window(by)
    is_continuing = col("held_on") == F.lag("date").over(date_window)
    offsetting = when(is_continuing, col("cancelled")).otherwise(0.0)
    traded = greatest(
        or_zero(F.lag(gross).over(date_window)) + gross - offsetting, lit(0.0)
    )
    return (
        weights.withColumn("weight", or_zero(weight))
        .withColumn("held", F.lag(weight).over(history(by)))
        .withColumn("held_on", F.lag("date").over(history(by)))
        .groupBy(*by, "date", "held_on")
        .agg(
            F.sum(F.abs(weight)).alias("gross"),
            F.sum(
                F.abs(weight) + F.abs(prev_weight) - F.abs(weight - prev_weight)
            ).alias("cancelled"),
            *extra_aggs,
        )
        .groupBy(*by, "date")
        .agg(
            F.sum(gross).alias("gross"),
            F.max("held_on").alias("held_on"),
            max_by("cancelled", "held_on").alias("cancelled"),
            *extra_aggs,
        )
        .select(*by, "date", *also_summed, traded.alias("traded"))
    )


def net_returns(
    weights: DataFrame, returns: DataFrame, cost: float = TRADING_COST, by: Columns = ()
) -> DataFrame:
    """Compute daily `gross_return`, `traded`, and `net_return` after `cost` per unit traded."""
    holdings = align_weight_returns(weights, returns, by=by)
    contributions = holdings.withColumn("gross_return", col("weight") * col("return"))
    daily_df = daily_traded_weight(contributions, by, also_summed=["gross_return"])
    return daily_df.withColumn("net_return", col("gross_return") - cost * col("traded"))


def constraint_audit(
    weights: DataFrame, betas: DataFrame, tolerance: float = 0.001, by: Columns = ()
) -> DataFrame:
    """Compute daily net weight and net beta, and check each is within `tolerance` * leverage of 0."""
    weight = col("weight")
    beta = col("predicted_beta")
    threshold = tolerance * col("leverage")
    return (
        weights.join(betas.select(*PANEL_KEY, beta), list(PANEL_KEY), "left")
        .groupBy(*by, "date")
        .agg(
            total(F.abs(weight)).alias("leverage"),
            total(weight).alias("net_weight"),
            total(weight * beta).alias("net_beta"),
            count_if((weight != 0) & beta.isNull()).alias("n_without_beta"),
        )
        .withColumn("zero_investment", F.abs("net_weight") <= threshold)
        .withColumn("zero_beta", F.abs("net_beta") <= threshold)
    )


def top_contributors(
    weights: DataFrame, returns: DataFrame, n: int = 10, by: Columns = ()
) -> DataFrame:
    """Return each year's top (side 'best') and bottom (side 'worst') `n` return contributors."""
    # Round to 12 decimals so that floating-point summation error cannot break a tie.
    contribution = F.round("contribution", 12)
    sort_key = when(col("side") == "best", -contribution).otherwise(contribution)
    rank_window = Window.partitionBy(*by, "year", "side").orderBy(sort_key, "barrid")
    return (
        drop_missing(align_weight_returns(weights, returns, by=by), "weight", "return")
        .groupBy(*by, year("date").alias("year"), "barrid")
        .agg(
            _weighted_return_agg("weight").alias("contribution"),
            count("*").alias("n_days"),
        )
        .withColumn("side", explode(lit(["best", "worst"])))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n)
        .select(*by, "year", "side", "place", "barrid", "contribution", "n_days")
    )


def _weighted_return_agg(weight_col: str) -> Column:
    return total(col(weight_col) * col("return"))


def _turnover_agg() -> Column:
    return total(F.abs("diff")).alias("two_sided_turnover")


def _exposure_aggs() -> list[Column]:
    weight = col("weight")
    return [
        total(F.abs(weight)).alias("leverage"),
        total(when(weight > 0, weight)).alias("long_weight"),
        total(when(weight < 0, weight)).alias("short_weight"),
        count_if(weight > 0).alias("n_long"),
        count_if(weight < 0).alias("n_short"),
    ]
