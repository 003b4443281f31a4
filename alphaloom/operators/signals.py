"""Build signal tables from the asset panel.

A signal step is a function that takes the screened panel, with decimal returns, and adds a
`signal` column. It is the only part that a researcher writes; `create_signal` does the rest.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag, lit, sqrt, when

from alphaloom.conventions import (
    ASSUMED_IC,
    MIN_PRICE,
    TRAILING_SKIP,
    TRAILING_WINDOW,
    Columns,
)
from alphaloom.errors import SchemaError, SettingError
from alphaloom.functions.numeric import (
    sum_columns,
    split_for_exact_sum,
    finite_or_null,
    or_zero,
    all_not_null,
)
from alphaloom.functions.windows import history, so_far
from alphaloom.operators.panel import (
    drop_missing,
    log_returns,
    percent_to_decimal,
    price_screen,
)
from alphaloom.operators.scores import cross_sectional_zscore, scale_alpha
from alphaloom.plans.groups import (
    materialize_for_aggregates,
    merge_summaries,
    union_by_name,
)

SignalStep = Callable[[DataFrame], DataFrame]

# Absolute and relative tolerance below which a sum of squared deviations is rounding error.
_NOISE_TOLERANCE = 1e-15

# Exceeds any realistic partition count, so coalescing to this number merges no partitions.
_ANY_NUMBER = 1_000_000


class RunningTotals:
    """Rolling sums over each security's trailing rows, for any number of windows.

    Spark recomputes a sliding frame for every row, whereas a difference of cumulative sums costs
    the same for any window size. The cumulative sums are exact, so values outside the window add
    no rounding error: windows with equal values give identical sums.

    A window is `window` rows that end `skip` rows before the current one.
    """

    def __init__(self, by: Columns = (), **values: Column):
        self._history = history(by)
        cumulative_window = so_far([*by, "barrid"])
        self._totals = {
            "_count": F.count(sum_columns(values.values())).over(cumulative_window)
        }
        self._parts = {}
        for name, value in values.items():
            parts = {
                f"_{name}_{i}": part
                for i, part in enumerate(split_for_exact_sum(value))
            }
            self._totals |= {
                alias: F.sum(part).over(cumulative_window)
                for alias, part in parts.items()
            }
            self._parts[name] = list(parts)

    def count(self, window: int, skip: int = 0) -> Column:
        """Count the rows in the window where all values are non-null."""
        return self._growth("_count", window, skip)

    def sum(self, name: str, window: int, skip: int = 0) -> Column:
        """Sum the non-null values of `name` in the window, even if the window is incomplete."""
        return sum_columns(
            self._growth(part, window, skip) for part in self._parts[name]
        )

    def full_sum(self, name: str, window: int, skip: int = 0) -> Column:
        """Return the sum, or null if the window is incomplete or any value in it is null."""
        return when(self.count(window, skip) == window, self.sum(name, window, skip))

    def with_columns(self, df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Add columns built from this instance's `count`, `sum` and `full_sum` expressions."""
        return df.withColumns(self._totals).withColumns(columns).drop(*self._totals)

    def _growth(self, total_col: str, window: int, skip: int) -> Column:
        if window < 1 or skip < 0:
            raise SettingError(
                "window must be positive, and skip must not look into the future"
            )
        end_total, start_total = (
            lag(total_col, offset).over(self._history)
            for offset in (skip, skip + window)
        )
        return end_total - or_zero(start_total)


def rolling_sum(
    df: DataFrame,
    col: str,
    window: int = TRAILING_WINDOW,
    name: str = "signal",
    by: Columns = (),
) -> DataFrame:
    """Add the sum of each security's last `window` values; null unless all of them are present."""
    totals = RunningTotals(by, value=F.col(col))
    return totals.with_columns(df, {name: totals.full_sum("value", window)})


def lag_signal(
    df: DataFrame, col: str = "signal", periods: int = TRAILING_SKIP, by: Columns = ()
) -> DataFrame:
    """Lag a column by `periods` rows within each security's history."""
    if periods < 0:
        raise SettingError("a negative lag would look into the future")
    return df.withColumn(col, lag(col, periods).over(history(by))) if periods else df


def trailing_return(
    df: DataFrame, window: int = TRAILING_WINDOW, skip: int = TRAILING_SKIP
) -> DataFrame:
    """Add momentum: the past year's log return bar the last month (Jegadeesh and Titman 1993)."""
    totals = RunningTotals(log_return=F.col("log_return"))
    signal = totals.full_sum("log_return", window, skip)
    return totals.with_columns(log_returns(df), {"signal": signal}).drop("log_return")


def reversal(df: DataFrame, window: int = 21) -> DataFrame:
    """Add the past month's negated log return as `signal`, since recent losers tend to rebound."""
    return trailing_return(df, window, skip=1).withColumn("signal", -F.col("signal"))


def low_volatility(df: DataFrame, window: int = 63) -> DataFrame:
    """Add the negated standard deviation of the past quarter's returns as `signal`.

    Low-volatility securities tend to earn higher risk-adjusted returns.
    """
    valid_return = when(F.col("return") > -1, F.col("return"))
    totals = RunningTotals(sum=valid_return, squares=valid_return * valid_return)
    sum_exprs = {
        f"_{name}": totals.full_sum(name, window, skip=1) for name in ("sum", "squares")
    }
    sums_df = totals.with_columns(df, sum_exprs)
    total = F.col("_sum")
    sum_squares = F.col("_squares")
    centred_squares = sum_squares - total * total / window
    variance = when(
        centred_squares <= _NOISE_TOLERANCE * (1 + sum_squares), 0.0
    ).otherwise(centred_squares / (window - 1))
    return sums_df.withColumn("signal", -sqrt(variance)).drop("_sum", "_squares")


def screened_panel(assets: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """Build a signal step's input: apply the price screen and convert percentages to decimals."""
    return percent_to_decimal(price_screen(assets, min_price).drop("previous_price"))


def raw_signal(
    assets: DataFrame,
    signal: SignalStep = trailing_return,
    min_price: float = MIN_PRICE,
) -> DataFrame:
    """Run the time-series stage of signal creation and keep the rows with a finite `signal`."""
    panel = screened_panel(assets, min_price)
    signal_df = signal(panel)
    if missing := [
        name for name in [*panel.columns, "signal"] if name not in signal_df.columns
    ]:
        raise SchemaError(
            f"the signal step's result has no column {', '.join(missing)}"
        )
    value = finite_or_null(F.col("signal").cast("double"))
    return drop_missing(
        signal_df.select(*panel.columns, value.alias("signal")), "signal"
    )


def with_alpha(
    raw_df: DataFrame, ic: float = ASSUMED_IC, by: Columns = ()
) -> DataFrame:
    """Run the cross-sectional stage of signal creation, adding `score` and `alpha`."""
    scored_df = scale_alpha(cross_sectional_zscore(raw_df, by=by), ic)
    return scored_df.select(*raw_df.columns, "score", "alpha")


def create_signal(
    assets: DataFrame,
    signal: SignalStep = trailing_return,
    min_price: float = MIN_PRICE,
    ic: float = ASSUMED_IC,
) -> DataFrame:
    """Build a signal table from a `load_assets` panel: its columns plus signal, score and alpha."""
    return create_signals(assets, [signal], min_price, ic)[0]


def create_signals(
    assets: DataFrame,
    signals: Sequence[SignalStep],
    min_price: float = MIN_PRICE,
    ic: float = ASSUMED_IC,
) -> list[DataFrame]:
    """Build one signal table per step. The steps run in one job and share the panel's shuffle."""
    raw_dfs = [
        raw_signal(assets, signal, min_price).withColumn("_step", lit(i))
        for i, signal in enumerate(signals)
    ]
    if len(raw_dfs) > 1:
        # Hide the co-partitioning from the planner, or each task would have to run every step.
        raw_dfs = [raw_df.coalesce(_ANY_NUMBER) for raw_df in raw_dfs]
    union_df = materialize_for_aggregates(
        union_by_name(raw_dfs), ["date"], "raw-signal"
    )
    step_dfs = (
        union_df.filter(F.col("_step") == i).drop("_step") for i in range(len(raw_dfs))
    )
    return [drop_missing(with_alpha(raw_df, ic), "alpha") for raw_df in step_dfs]


def signal_funnel(
    assets: DataFrame,
    signal: SignalStep = trailing_return,
    min_price: float = MIN_PRICE,
) -> DataFrame:
    """Count the securities remaining per date after each filter from listing to optimisation."""
    listed_counts = assets.groupBy("date").agg(
        F.count("*").alias("n_listed"), count_if("in_universe").alias("n_in_universe")
    )
    is_optimisable = all_not_null("signal", "predicted_beta") & (
        F.col("specific_risk") > 0
    )
    screened_counts = (
        signal(screened_panel(assets.filter("in_universe"), min_price))
        .groupBy("date")
        .agg(
            F.count("*").alias("n_screened"),
            F.count("signal").alias("n_with_signal"),
            count_if(is_optimisable).alias("n_optimisable"),
        )
    )
    return merge_summaries([listed_counts, screened_counts], ["date"]).fillna(0)
