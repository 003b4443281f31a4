"""Capitalisation-weighted benchmarks, built only from data available before each trading date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    last,
    row_number,
    struct,
    try_divide,
)

from alphaloom.conventions import PANEL_KEY, Columns
from alphaloom.functions.aggregates import total
from alphaloom.functions.windows import prior_days_window
from alphaloom.plans.groups import merge_summaries, union_by_name, with_aggregates

# Maximum number of calendar days a market capitalisation is carried forward.
MAX_CAP_AGE = 10


def with_lagged_market_cap(
    df: DataFrame, details: DataFrame, max_age: int = MAX_CAP_AGE
) -> DataFrame:
    """Add `cap`, the latest positive market_cap in the prior `max_age` days; drop rows without one.

    The same-day capitalisation is excluded because it already reflects that day's return. Rows and
    caps are unioned into one time series per security, which needs a shuffle by security, no join.
    """
    quote = struct("date", "market_cap").alias("_quote")
    quotes = details.filter(col("market_cap") > 0).select(*PANEL_KEY, quote)
    latest_quote = last("_quote", ignorenulls=True).over(prior_days_window())
    return (
        union_by_name([df, quotes])
        .withColumn("_latest", latest_quote)
        .filter(col("_quote").isNull() & (datediff("date", "_latest.date") <= max_age))
        .select(*df.columns, col("_latest.market_cap").alias("cap"))
    )


def with_cap_weight(
    df: DataFrame, keys: Columns = ("date",), output_col: str = "weight"
) -> DataFrame:
    """Add each row's share of its group's total `cap`."""
    with_totals = with_aggregates(df, keys, {"_total_cap": F.sum("cap")})
    return with_totals.withColumn(output_col, col("cap") / col("_total_cap")).drop(
        "_total_cap"
    )


def compute_benchmark_metrics(members: DataFrame) -> DataFrame:
    """Compute daily size, return and concentration from rows with a `cap` and a decimal return.

    Each task emits only its ten largest members per date, so no task has to collect a whole date.
    """
    cap, total_cap = col("cap"), F.sum("cap")
    overall = members.groupBy("date").agg(
        count("*").alias("n_members"),
        total_cap.alias("total_cap"),
        (total(cap * col("return")) / total_cap).alias("bmk_return"),
        try_divide(total_cap * total_cap, F.sum(cap * cap)).alias("effective_members"),
    )
    cap_rank = row_number().over(Window.partitionBy("date").orderBy(cap.desc()))
    top_ten = members.select("date", cap, cap_rank.alias("place")).filter(
        col("place") <= 10
    )
    daily = merge_summaries(
        [overall, top_ten.groupBy("date").agg(total_cap.alias("_top"))], ["date"]
    )
    return daily.withColumn("top_ten_weight", col("_top") / col("total_cap")).drop(
        "_top"
    )
