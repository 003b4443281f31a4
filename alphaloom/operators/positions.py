"""Position histories from entry to exit, computed per security."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    when,
)

from alphaloom.conventions import Columns
from alphaloom.functions.numeric import or_zero
from alphaloom.functions.windows import history, so_far
from alphaloom.operators.panel import build_calendar, with_calendar


def position_histories(
    weights: DataFrame, returns: DataFrame, by: Columns = ()
) -> DataFrame:
    """Return one row per position: consecutive portfolio dates holding a security on one side.

    A missing, null or zero weight closes a position. `contribution` is the sum of its daily P&L,
    with missing returns treated as 0. `worst_fall` is the maximum drawdown of the cumulative P&L,
    starting from 0. Inputs that are already partitioned by security need no shuffle.
    """
    position_keys = [*by, "position", "barrid"]
    daily_pnl = or_zero(col("weight") * col("return"))
    holdings = weights.filter(col("weight") != 0)
    holding_returns = holdings.join(
        returns.select("barrid", "date", "return"), ["barrid", "date"], "left"
    )
    side = when(col("weight") > 0, "long").otherwise("short")
    prev_day, prev_side = (lag(name).over(history(by)) for name in ("day", "side"))
    is_continuation = (col("day") == prev_day + 1) & (col("side") == prev_side)
    peak = greatest(F.max("earned").over(so_far(position_keys)), lit(0.0))
    return (
        with_calendar(holding_returns, build_calendar(weights, by))
        .withColumns({"side": side, "gain": daily_pnl})
        .withColumn("opens", ~coalesce(is_continuation, lit(False)))
        .withColumn("position", count_if("opens").over(so_far([*by, "barrid"])))
        .withColumn("earned", F.sum("gain").over(so_far(position_keys)))
        .withColumn("fall", peak - col("earned"))
        .groupBy(*by, "barrid", "position", "side")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("n_days"),
            bool_or(col("next_date").isNull()).alias("still_open"),
            F.sum("gain").alias("contribution"),
            F.max("fall").alias("worst_fall"),
        )
        .select(
            *(*by, "barrid", "start_date", "end_date", "n_days"),
            *("side", "still_open", "contribution", "worst_fall"),
        )
    )
