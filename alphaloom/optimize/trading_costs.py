"""Unconstrained portfolio weights under proportional transaction costs.

The cost creates a no-trade band around the optimal weight: a position inside the band is unchanged,
and one outside moves to the nearest edge. Each weight depends only on the same security's previous
weight, so securities are processed in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from alphaloom.conventions import GAMMA, PANEL_KEY, TRADING_COST, Columns
from alphaloom.errors import SettingError
from alphaloom.optimize.problem import validate_settings, filter_optimisable_rows
from alphaloom.plans.batches import extended, map_groups, schema_with
from alphaloom.sources.tables import double_types


def no_trade_band_weights(
    signal: DataFrame,
    gamma: float = GAMMA,
    cost: float = TRADING_COST,
    by: Columns = (),
) -> DataFrame:
    """Return the `weight` and `trade` for each optimisable row.

    The trade is the change from the security's previous weight, which is initially 0.
    """
    validate_settings(gamma)
    if cost < 0:
        raise SettingError(f"cost must not be negative, not {cost}")
    key_cols = [*by, *PANEL_KEY]
    alpha_scale = col("precision") / gamma
    bands = filter_optimisable_rows(signal).select(
        *key_cols,
        ((col("alpha") - cost) * alpha_scale).alias("low"),
        ((col("alpha") + cost) * alpha_scale).alias("high"),
    )

    def compute_weights(table: pa.Table, starts: np.ndarray) -> pa.Table:
        weight = _cumulative_clip(
            np.asarray(table["low"]), np.asarray(table["high"]), starts
        )
        prev_weight = np.roll(weight, 1)
        prev_weight[starts] = 0.0
        return extended(
            table.select(key_cols), weight=weight, trade=weight - prev_weight
        )

    schema = schema_with(bands, key_cols, **double_types("weight", "trade"))
    return map_groups(bands, [*by, "barrid"], compute_weights, schema, order=["date"])


def _cumulative_clip(
    low: np.ndarray, high: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Clip a running value to each band in turn, restarting from 0 for each group.

    The composition of two clips is itself a clip, so this runs as a prefix scan with offsets
    1, 2, 4, ... Each group's first band is collapsed to a point, which prevents values from
    propagating across group boundaries.
    """
    low, high = low.copy(), high.copy()
    low[starts] = high[starts] = np.clip(0.0, low[starts], high[starts])
    offset = 1
    max_group_size = np.diff(starts, append=len(low)).max()
    while offset < max_group_size:
        bounds = low[offset:], high[offset:]
        low[offset:], high[offset:] = np.clip(low[:-offset], *bounds), np.clip(
            high[:-offset], *bounds
        )
        offset *= 2
    return low
