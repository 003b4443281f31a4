"""Value at risk by historical simulation, applying past returns to each date's holdings.

Joining every holding to a year of returns would multiply the row count by 250. Instead, the losses
are computed as a matrix product that sums over securities: securities are hash-partitioned into
blocks of bounded size, each block computes a partial product, and the partial results are summed.
"""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from alphaloom.conventions import HISTORY_END, HISTORY_START, PANEL_KEY, Columns
from alphaloom.errors import SettingError
from alphaloom.functions.numeric import sum_columns, or_zero
from alphaloom.operators.exposures import distinct_dates
from alphaloom.operators.panel import drop_missing
from alphaloom.plans.batches import (
    VECTOR,
    sum_block_vectors,
    codes,
    extended,
    group_ids,
    group_start_indices,
    schema_with,
    spans,
    to_vectors,
)
from alphaloom.plans.groups import BLOCK
from alphaloom.plans.sizing import rows_per_task

SCENARIOS = 250
TAIL_SCENARIOS = 3

# A loss is a breach only if it exceeds the value at risk by more than rounding error.
_BREACH_MARGIN = 1e-9
_PORTFOLIOS_PER_BATCH = 256
_CELLS_PER_ROW = 8


def value_at_risk(
    weights: DataFrame,
    returns: DataFrame,
    scenarios: int = SCENARIOS,
    tail: int = TAIL_SCENARIOS,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    by: Columns = (),
) -> DataFrame:
    """Compute `value_at_risk`, `expected_shortfall`, `realised_loss` and a `breach` flag per date.

    A date's scenarios are the most recent prior dates in `returns`, from `start` through `end`;
    dates with too few scenarios are omitted. The value at risk is the smallest of the `tail`
    largest losses, and the expected shortfall is their mean. Returns are decimals. Null or missing
    weights and returns are treated as 0.
    """
    if not 1 <= tail <= scenarios:
        raise SettingError("tail must be from 1 to the number of scenarios")
    keys = [*by, "date"]
    calendar = np.array(distinct_dates(returns), "datetime64[D]")
    start_idx, stop_idx = np.searchsorted(
        calendar, [np.datetime64(start), np.datetime64(end) + 1]
    )

    def simulate_losses(holdings: pa.Table, block_returns: pa.Table) -> pa.Table:
        if not len(holdings):
            return pa.table({})
        holdings = holdings.sort_by([(key, "ascending") for key in reversed(keys)])
        security_idx, securities = codes(holdings["barrid"])
        return_matrix = _history(block_returns, calendar, securities)
        starts = group_start_indices(holdings, keys)
        portfolio_idx = group_ids(starts, len(holdings))
        weight = np.asarray(holdings["weight"])
        dates = np.asarray(holdings["date"])[starts]
        window_ends = np.searchsorted(calendar[:stop_idx], dates)
        date_idx = np.where(
            np.isin(dates, calendar), np.searchsorted(calendar, dates), -1
        )

        pnl = np.empty((len(starts), 1 + scenarios))
        for span in spans(starts[::_PORTFOLIOS_PER_BATCH], len(holdings)):
            batch = slice(portfolio_idx[span][0], portfolio_idx[span][-1] + 1)
            weight_matrix = np.zeros((batch.stop - batch.start, len(securities)))
            weight_matrix[portfolio_idx[span] - batch.start, security_idx[span]] = (
                weight[span]
            )
            scenario_pnl = (
                weight_matrix
                @ return_matrix[
                    window_ends[batch][0] - scenarios : window_ends[batch][-1]
                ].T
            )
            scenario_idx = (window_ends[batch] - window_ends[batch][0])[
                :, None
            ] + np.arange(scenarios)
            pnl[batch, 0] = np.einsum(
                "ij,ij->i", weight_matrix, return_matrix[date_idx[batch]]
            )
            pnl[batch, 1:] = np.take_along_axis(scenario_pnl, scenario_idx, axis=1)
        return extended(holdings.select(keys).take(starts), losses=to_vectors(0 - pnl))

    has_history = lit(False)
    if stop_idx - start_idx >= scenarios:
        has_history = col("date") > calendar[start_idx + scenarios - 1].item()
    holdings_df = weights.filter(has_history).select(
        *keys, "barrid", or_zero("weight").alias("weight")
    )
    returns_df = drop_missing(returns, "return").select(*PANEL_KEY, "return")
    block_id = pmod(
        xxhash64("barrid"), lit(_n_blocks(holdings_df, returns_df, len(calendar)))
    )
    left, right = (
        df.withColumn(BLOCK, block_id).groupBy(BLOCK)
        for df in (holdings_df, returns_df)
    )
    partial_losses = left.cogroup(right).applyInArrow(
        simulate_losses, schema_with(holdings_df, keys, losses=VECTOR)
    )

    sorted_losses = sort_array(F.slice("losses", 2, scenarios), asc=False)
    total_losses = sum_block_vectors(partial_losses, keys, "losses").withColumn(
        "worst", sorted_losses
    )
    var_threshold = col("worst")[tail - 1]
    realised_loss = col("losses")[0]
    return total_losses.select(
        *keys,
        var_threshold.alias("value_at_risk"),
        (sum_columns(col("worst")[i] for i in range(tail)) / tail).alias(
            "expected_shortfall"
        ),
        realised_loss.alias("realised_loss"),
        (realised_loss - var_threshold > _BREACH_MARGIN).alias("breach"),
    )


def _n_blocks(holdings: DataFrame, returns: DataFrame, n_dates: int) -> int:
    """Return the block count needed for each block's rows and dense matrix to fit in one task."""
    securities = holdings.select("barrid").union(returns.select("barrid"))
    n_rows, n_securities = securities.agg(
        count("*"), approx_count_distinct("barrid")
    ).first()
    effective_rows = max(
        n_rows, n_securities * max(n_dates, _PORTFOLIOS_PER_BATCH) / _CELLS_PER_ROW, 1
    )
    return math.ceil(effective_rows / rows_per_task(holdings.sparkSession))


def _history(
    returns: pa.Table, calendar: np.ndarray, securities: pa.Array
) -> np.ndarray:
    """Pivot returns into a date-by-security matrix, with a final zero row for missing dates."""
    returns = returns.filter(pc.is_in(returns["barrid"], securities))
    return_matrix = np.zeros((len(calendar) + 1, len(securities)))
    security_idx = np.asarray(pc.index_in(returns["barrid"], securities))
    return_matrix[np.searchsorted(calendar, returns["date"]), security_idx] = returns[
        "return"
    ]
    return return_matrix
