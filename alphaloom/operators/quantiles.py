"""Equal-weight quantile portfolios, used to test whether higher alphas predict higher returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    ceil,
    col,
    count_if,
    expr,
    first,
    greatest,
    inline,
    lag,
    lit,
    percentile_approx,
    struct,
    unix_date,
    when,
)

from alphaloom.conventions import FIVE_FACTORS, NUM_BINS, TRADING_DAYS, Columns
from alphaloom.errors import SettingError
from alphaloom.functions.aggregates import (
    active_return_metrics,
    annualized_mean,
    annualized_std,
    compound_return,
    mean_over_std,
)
from alphaloom.functions.numeric import sum_columns
from alphaloom.functions.windows import group_window, history
from alphaloom.operators.information import PAIRED_COLS, ic_aggs, with_paired_columns
from alphaloom.operators.panel import drop_missing
from alphaloom.operators.performance import cumulative_returns
from alphaloom.operators.regression import factor_regression
from alphaloom.plans.groups import join_group_stats, broadcast_if_small, merge_summaries
from alphaloom.plans.ranking import with_ranks
from alphaloom.plans.workspace import materialize

SPREAD = "spread"
BENCHMARK = "bmk_return"
BIN_CHOICES = range(2, 11)


def portfolio_names(num_bins: int) -> list[str]:
    """Return the portfolio column names, from p_1 (lowest alphas) to p_N."""
    if num_bins not in BIN_CHOICES:
        raise SettingError(
            f"num_bins must be from {BIN_CHOICES[0]} to {BIN_CHOICES[-1]}"
        )
    return [f"p_{bucket}" for bucket in range(1, num_bins + 1)]


def quantile_buckets(
    df: DataFrame, num_bins: int = NUM_BINS, signal_col: str = "alpha", by: Columns = ()
) -> DataFrame:
    """Add per-date ranks and a `bucket` from 1 to `num_bins`, dropping rows with a null signal.

    Bucket boundaries are linearly interpolated quantiles. Ties share a bucket, so buckets can be
    unequal in size or empty.
    """
    ranked = with_ranks(drop_missing(df, signal_col), [*by, "date"], [signal_col])
    return ranked.withColumn("bucket", _bucket_index(signal_col, num_bins))


def quantile_portfolios(
    df: DataFrame, num_bins: int = NUM_BINS, signal_col: str = "alpha", by: Columns = ()
) -> DataFrame:
    """Compute each date's mean return per bucket, long-short spread and equal-weight benchmark."""
    return_aggs = _portfolio_return_aggs(num_bins)
    bucketed = quantile_buckets(df, num_bins, signal_col, by)
    wide_df = long_short_spread(
        bucketed.groupBy(*by, "date").agg(*return_aggs), num_bins
    )
    return wide_df.select(*by, "date", *portfolio_names(num_bins), SPREAD, BENCHMARK)


def daily_evaluation(
    df: DataFrame, num_bins: int = NUM_BINS, by: Columns = ()
) -> DataFrame:
    """Compute the `quantile_portfolios` and `rank_ic` columns in one pass over the signal."""
    keys = [*by, "date"]
    return_aggs = _portfolio_return_aggs(num_bins)
    ranked = with_ranks(
        with_paired_columns(drop_missing(df, "alpha")), keys, ["alpha", *PAIRED_COLS]
    )
    bucketed = ranked.withColumn("bucket", _bucket_index("alpha", num_bins))
    return long_short_spread(
        bucketed.groupBy(*keys).agg(*return_aggs, *ic_aggs()), num_bins
    )


def long_short_spread(wide_df: DataFrame, num_bins: int = NUM_BINS) -> DataFrame:
    """Add the return from buying the highest bucket and shorting the lowest."""
    portfolio_cols = portfolio_names(num_bins)
    return wide_df.withColumn(SPREAD, col(portfolio_cols[-1]) - col(portfolio_cols[0]))


def attach_benchmark(wide_df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Replace the equal-weight benchmark with a published index (one `bmk_return` per date)."""
    other_cols = [name for name in wide_df.columns if name != BENCHMARK]
    joined = join_group_stats(
        wide_df.select(*other_cols), benchmark.select("date", BENCHMARK), ["date"]
    )
    return joined.select(*other_cols, BENCHMARK)


def drop_incomplete_dates(wide_df: DataFrame) -> DataFrame:
    """Drop dates on which any portfolio's return is missing, so that all cover the same dates."""
    return wide_df.dropna("any")


def unpivot_portfolios(wide_df: DataFrame, by: Columns = ()) -> DataFrame:
    """Unpivot the portfolio columns into (date, quantile, return) rows."""
    return wide_df.unpivot([*by, "date"], None, "quantile", "return")


def select_series(
    long_df: DataFrame, include: Columns | None = None, exclude: Columns | None = None
) -> DataFrame:
    """Filter to the quantiles in `include` (all by default) that are not in `exclude`."""
    if include is not None:
        long_df = long_df.filter(col("quantile").isin(*include))
    return long_df.filter(~col("quantile").isin(*exclude)) if exclude else long_df


def quantile_cumulative_returns(long_df: DataFrame, by: Columns = ()) -> DataFrame:
    """Add each quantile's cumulative log return, in percent."""
    return cumulative_returns(long_df, [*by, "quantile"])


def performance_metrics(
    long_df: DataFrame, periods: int = TRADING_DAYS, by: Columns = ()
) -> DataFrame:
    """Compute return and risk metrics for each quantile and the spread.

    The Sharpe ratio is daily, not annualized.
    """
    series = drop_missing(select_series(long_df, exclude=[BENCHMARK]), "return")
    return series.groupBy(*by, "quantile").agg(
        *_return_and_risk_aggs("return", periods),
        compound_return("return").alias("total_return"),
        F.count("*").alias("n_obs"),
    )


def signal_scorecard(
    metrics: DataFrame, ic_stats: DataFrame, by: Columns = ()
) -> DataFrame:
    """Select a signal's four headline metrics from its `performance_metrics` and `ic_summary`."""
    spread_metrics = select_series(metrics, [SPREAD]).select(
        *by,
        col("sharpe_ratio").alias("spread_sharpe"),
        col("annual_return").alias("spread_annual_return"),
    )
    return merge_summaries(
        [spread_metrics, ic_stats.select(*by, "mean_ic", "icir")], by
    )


def quantile_active_returns(wide_df: DataFrame, by: Columns = ()) -> DataFrame:
    """Compute each bucket's active return, tracking error and information ratio."""
    long_df = unpivot_portfolios(wide_df.drop(SPREAD), [*by, BENCHMARK])
    active_return = col("return") - col(BENCHMARK)
    return long_df.groupBy(*by, "quantile").agg(
        F.count(active_return).alias("n_obs"), *active_return_metrics(active_return)
    )


def quantile_factor_regression(
    wide_df: DataFrame,
    factors: DataFrame,
    factor_cols: Columns = FIVE_FACTORS,
    by: Columns = (),
) -> DataFrame:
    """Run `factor_regression` on each bucket's excess return and on the self-financing spread."""
    long_df = unpivot_portfolios(wide_df.drop(BENCHMARK), by)
    subtract_rf = col("quantile") != SPREAD
    return factor_regression(
        long_df, factors, factor_cols, subtract_rf, [*by, "quantile"]
    )


def quantile_count_sweep(
    df: DataFrame, choices: Sequence[int] = BIN_CHOICES, by: Columns = ()
) -> DataFrame:
    """Compute the spread's return and risk for each bucket count in `choices`, ranking only once.

    As in the report, a date is included for a bucket count only if all its buckets have a return.
    """
    keys = [*by, "date"]
    ranked = drop_missing(
        with_ranks(drop_missing(df, "alpha"), keys, ["alpha"]), "return"
    )

    def build_spread_agg(num_bins: int) -> Column:
        bucket_col = f"bucket_{num_bins}"
        non_empty_count = bit_count(bit_or(expr(f"shiftleft(1L, {bucket_col})")))
        spread = _bucket_mean_return(num_bins, bucket_col) - _bucket_mean_return(
            1, bucket_col
        )
        return struct(
            lit(num_bins).alias("num_bins"),
            when(non_empty_count == num_bins, spread).alias(SPREAD),
        )

    daily_spreads = (
        ranked.withColumns({f"bucket_{n}": _bucket_index("alpha", n) for n in choices})
        .groupBy(*keys)
        .agg(array(*map(build_spread_agg, choices)).alias("spreads"))
        .select(*by, inline("spreads"))
    )
    return (
        drop_missing(daily_spreads, SPREAD)
        .groupBy(*by, "num_bins")
        .agg(F.count("*").alias("n_obs"), *_return_and_risk_aggs(SPREAD))
    )


def quantile_transitions(
    df: DataFrame, num_bins: int = NUM_BINS, by: Columns = ()
) -> DataFrame:
    """Compute bucket transition counts and shares between consecutive dates of a signal."""
    transitions = (
        quantile_buckets(df, num_bins, by=by)
        .select(
            *by,
            "date",
            lag("date").over(history(by)).alias("from_date"),
            lag("bucket").over(history(by)).alias("from_bucket"),
            col("bucket").alias("to_bucket"),
        )
        .groupBy(*by, "date", "from_date", "from_bucket", "to_bucket")
        .count()
    )
    # Only transitions with a date's latest `from_date` can start on the previous date. Filtering
    # to those first leaves just a few rows per date in each signal's window partition.
    latest_from_date = F.max("from_date").over(group_window([*by, "date"]))
    prior_dates_window = (
        group_window(by)
        .orderBy(unix_date("date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    from_bucket_total = F.sum("n_moves").over(group_window([*by, "from_bucket"]))
    return (
        transitions.withColumn(
            "shortest", col("from_date").eqNullSafe(latest_from_date)
        )
        .filter("shortest")
        .withColumn(
            "consecutive", col("from_date") == F.max("date").over(prior_dates_window)
        )
        .filter("consecutive")
        .groupBy(*by, "from_bucket", "to_bucket")
        .agg(F.sum("count").alias("n_moves"))
        .withColumn("share", col("n_moves") / from_bucket_total)
    )


def approx_quantile_portfolios(
    df: DataFrame, num_bins: int = NUM_BINS, accuracy: int = 400, by: Columns = ()
) -> DataFrame:
    """Compute `upper_alpha`, security count and mean return per date and bucket, without sorting.

    Breakpoints come from a quantile sketch, with a rank error of at most 1 / accuracy of a date's
    rows. Given the breakpoints, all other values are exact.
    """
    keys = [*by, "date"]
    bucket_ids = range(1, len(portfolio_names(num_bins)) + 1)
    sketch = percentile_approx(
        "alpha", [bucket / num_bins for bucket in bucket_ids[:-1]], accuracy
    )
    breakpoints = [col("breakpoints")[i] for i in range(num_bins - 1)]
    above_breakpoint_flags = (
        (col("alpha") > upper).cast("int") for upper in breakpoints
    )
    upper_bounds = [*map(first, breakpoints), F.max("alpha")]
    bucket_aggs = (
        struct(
            lit(bucket).alias("bucket"),
            upper.alias("upper_alpha"),
            count_if(col("bucket") == bucket).alias("n_securities"),
            _bucket_mean_return(bucket).alias("mean_return"),
        )
        for bucket, upper in zip(bucket_ids, upper_bounds)
    )
    valid_df = drop_missing(df, "alpha")
    # Materialize, because a retried task could merge sketches in another order and get different
    # breakpoints.
    breakpoints_df = materialize(
        valid_df.groupBy(*keys).agg(sketch.alias("breakpoints")), "breakpoints"
    )
    return (
        join_group_stats(
            valid_df,
            broadcast_if_small(breakpoints_df, breakpoints_df, keys, num_bins),
            keys,
        )
        .withColumn("bucket", 1 + sum_columns(above_breakpoint_flags))
        .groupBy(*keys)
        .agg(array(*bucket_aggs).alias("buckets"))
        .select(*keys, inline("buckets"))
    )


def _bucket_index(column: str, num_bins: int) -> Column:
    rank = col(f"{column}_rank")
    count = col(f"{column}_count")
    raw_index = ceil((rank - 1) * num_bins / greatest(count - 1, lit(1)))
    return greatest(raw_index, lit(1)).cast("int")


def _bucket_mean_return(bucket: int, bucket_col: str = "bucket") -> Column:
    return avg(when(col(bucket_col) == bucket, col("return")))


def _portfolio_return_aggs(num_bins: int) -> list[Column]:
    indexed_names = enumerate(portfolio_names(num_bins), 1)
    bucket_aggs = [
        _bucket_mean_return(bucket).alias(name) for bucket, name in indexed_names
    ]
    return [*bucket_aggs, avg("return").alias(BENCHMARK)]


def _return_and_risk_aggs(column: str, periods: int = TRADING_DAYS) -> list[Column]:
    return [
        annualized_mean(column, periods).alias("annual_return"),
        annualized_std(column, periods).alias("annual_vol"),
        mean_over_std(column).alias("sharpe_ratio"),
    ]
