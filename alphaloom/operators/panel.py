"""Projections, unit conversions and row filters on a panel."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    lag,
    lead,
    log1p,
    max_by,
    row_number,
    spark_partition_id,
    when,
)

from alphaloom.conventions import (
    MIN_PRICE,
    PANEL_KEY,
    PERCENT_COLUMNS,
    RETURN_LIMIT,
    IN_SAMPLE_END,
    Columns,
)
from alphaloom.errors import SettingError
from alphaloom.functions.calendar import SAMPLES
from alphaloom.functions.numeric import clip, all_not_null
from alphaloom.functions.windows import time_series_window, before, history
from alphaloom.plans.groups import join_group_stats, broadcast_if_small
from alphaloom.plans.ranking import with_previous
from alphaloom.plans.sizing import has_skewed_group
from alphaloom.plans.workspace import compact, materialize


def select_columns(
    df: DataFrame, keep: Columns | None = None, drop: Columns | None = None
) -> DataFrame:
    """Select the columns in `keep` (all by default), excluding those in `drop`."""
    return df.select(*(df.columns if keep is None else keep)).drop(*(drop or ()))


def percent_to_decimal(df: DataFrame, cols: Columns | None = None) -> DataFrame:
    """Divide `cols` by 100, keeping their names. Defaults to the asset panel's percent columns."""
    if cols is None:
        cols = [name for name in PERCENT_COLUMNS if name in df.columns]
    return df.withColumns({name: col(name) / 100 for name in cols})


def log_returns(df: DataFrame) -> DataFrame:
    """Add log_return = ln(1 + return). The result is null for a total loss, where it is undefined."""
    return df.withColumn("log_return", log1p("return"))


def clipped_returns(assets: DataFrame, limit: float = RETURN_LIMIT) -> DataFrame:
    """Convert non-null returns to decimals and clip to `limit`, so bad ticks cannot dominate a fit."""
    returns = percent_to_decimal(
        drop_missing(assets.select(*PANEL_KEY, "return"), "return")
    )
    return returns.withColumn("return", clip("return", limit))


def drop_missing(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of `cols`."""
    return df.filter(all_not_null(*cols))


def build_calendar(panel: DataFrame, by: Columns = ()) -> DataFrame:
    """Materialize each series' distinct dates with a zero-based `day` index and `next_date`."""
    dates = (
        panel.select(*by, "date")
        .distinct()
        .withColumn("day", count("*").over(before(by)))
    )
    dates = dates.withColumn("next_date", lead("date").over(time_series_window(by)))
    return materialize(compact(dates), "calendar")


def with_calendar(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join `day` and `next_date` from the output of `build_calendar` onto each row."""
    join_keys = calendar.drop("day", "next_date").columns
    return join_group_stats(
        panel, broadcast_if_small(calendar, calendar, join_keys, 2), join_keys
    )


def price_screen(
    df: DataFrame, min_price: float = MIN_PRICE, scope: str = "asset"
) -> DataFrame:
    """Keep rows whose `previous_price` exceeds `min_price`. Lagging avoids look-ahead bias.

    With scope 'asset' the lag is per security, so each security's first row is always dropped.
    With scope 'table' the lag runs over the whole panel, ordered by security and date, so a
    security's first row uses the last price of the preceding security; `borrowed` flags those rows.
    """
    if scope not in ("asset", "table"):
        raise SettingError(f"scope must be 'asset' or 'table', not {scope!r}")
    df = df.withColumn("previous_price", lag("price").over(history()))
    if scope == "table":
        last_prices = df.groupBy("barrid").agg(max_by("price", "date").alias("close"))
        prev_security_prices = with_previous(
            last_prices, "barrid", "close", "_handed_over"
        ).drop("close")
        prev_price = when(col("borrowed"), col("_handed_over")).otherwise(
            df.previous_price
        )
        df = (
            df.withColumn("borrowed", row_number().over(history()) == 1)
            .join(prev_security_prices, "barrid", "left")
            .withColumn("previous_price", prev_price)
            .select(*df.columns, "borrowed")
        )
    return df.filter(col("previous_price") > min_price)


def sample_split(
    df: DataFrame, mode: str = "full", cutoff: date = IN_SAMPLE_END
) -> DataFrame:
    """Filter to the 'in' sample (through the cutoff), the 'out' sample (after it) or the 'full' one.

    If there is a `year` column, it is filtered too to enable partition pruning.
    """
    if mode not in SAMPLES:
        raise SettingError(f"sample must be one of {', '.join(SAMPLES)}, not {mode!r}")
    if mode == "full":
        return df
    if "year" in df.columns:
        year = col("year")
        df = df.filter(year <= cutoff.year if mode == "in" else year >= cutoff.year)
    return df.filter(col("date") <= cutoff if mode == "in" else col("date") > cutoff)


def sort_rows(df: DataFrame, keys: Columns) -> DataFrame:
    """Sort ascending for display. No other operator relies on row order."""
    return df.orderBy(*keys)


def preview(
    df: DataFrame, n: int = 5, keys: Columns = ("barrid", "date"), by: Columns = ()
) -> DataFrame:
    """Return the first `n` rows of each series ordered by `keys`, numbered from 1 in `row_no`.

    Rows are deduplicated, so `df` may be a raw scan. Each partition selects its own first rows,
    and only those candidates are shuffled.
    """

    def top_n_per_group(input_df: DataFrame, partition_cols: Columns) -> DataFrame:
        rank = dense_rank().over(Window.partitionBy(*partition_cols).orderBy(*keys))
        return input_df.withColumn("row_no", rank).filter(col("row_no") <= n)

    if has_skewed_group(df, [*by, *keys]):
        df = df.distinct()
    partition_top_n = top_n_per_group(
        df.withColumn("_task", spark_partition_id()), [*by, "_task"]
    )
    candidates = partition_top_n.select(*df.columns).distinct()
    return top_n_per_group(
        candidates if by else sort_rows(candidates, keys).limit(n), by
    )
