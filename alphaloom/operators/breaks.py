"""Detect changepoints in a signal's predictive power. Each signal's daily ICs go to one task."""

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType

from alphaloom.conventions import Columns
from alphaloom.errors import SettingError
from alphaloom.operators.panel import drop_missing
from alphaloom.plans.batches import extended, schema_with
from alphaloom.sources.tables import DATE, DOUBLE, LONG, STRING

MIN_SEGMENT_DATES = 21

# Penalty per changepoint at each level, as a multiple of the IC variance times log(number of ICs).
PENALTIES = {"strict": 2.0, "sensitive": 0.5}


def detect_ic_breaks(
    ics: DataFrame,
    penalties: Mapping[str, float] = PENALTIES,
    min_dates: int = MIN_SEGMENT_DATES,
    by: Columns = (),
) -> DataFrame:
    """Split each IC series into segments of constant mean, once per penalty `level`.

    Each `segment` is numbered from 1 in date order and has a `start_date`, `end_date`, `n_dates`
    and `mean_ic`. Null ICs are skipped. A series that is constant or too short to split yields a
    single segment.
    """
    if min_dates < 1 or not penalties or min(penalties.values()) <= 0:
        raise SettingError("min_dates and the penalties must be positive")
    by = list(by)

    def segment_series(series: pa.Table, level: str) -> pa.Table:
        values = np.asarray(series["ic"])
        bounds = np.array([0, len(values)])
        if np.ptp(values) > 0:
            penalty = penalties[level] * values.var(ddof=1) * math.log(len(values))
            bounds = find_changepoints(values, penalty, min_dates)
        return extended(
            series.select(by).take(bounds[:-1]),
            level=[level] * (len(bounds) - 1),
            segment=np.arange(1, len(bounds), dtype=np.int32),
            start_date=series["date"].take(bounds[:-1]),
            end_date=series["date"].take(bounds[1:] - 1),
            n_dates=np.diff(bounds),
            mean_ic=[values[start:stop].mean() for start, stop in pairwise(bounds)],
        )

    def segment_all_levels(series: pa.Table) -> pa.Table:
        return pa.concat_tables(
            segment_series(series.sort_by("date"), level) for level in penalties
        )

    segment_fields = {
        "level": STRING,
        "segment": IntegerType(),
        "start_date": DATE,
        "end_date": DATE,
    }
    schema = schema_with(ics, by, **segment_fields, n_dates=LONG, mean_ic=DOUBLE)
    valid_ics = drop_missing(ics.select(*by, "date", "ic"), "ic")
    return valid_ics.groupBy(*by).applyInArrow(segment_all_levels, schema)


def find_changepoints(
    values: np.ndarray, penalty: float, min_length: int
) -> np.ndarray:
    """Return the segment bounds that minimise within-segment squared error plus penalties.

    Implements PELT (Killick, Fearnhead and Eckley 2012). A candidate start that costs more than
    splitting at some point is pruned, but only once a minimum-length segment fits after that point.
    """
    n = len(values)
    prefix_sums = np.concatenate([[0], np.cumsum(values - values.mean())])
    # The sum of squares is the same for every segmentation, so it is omitted from the costs.
    min_cost = np.zeros(n + 1)
    last_start = np.zeros(n + 1, int)
    starts = np.array([0])
    prune_at = np.full(n + 1, n + 1)
    for stop in range(min_length, n + 1):
        if stop >= 2 * min_length:
            starts = np.append(starts[prune_at[starts] > stop], stop - min_length)
        costs = min_cost[starts] - (prefix_sums[stop] - prefix_sums[starts]) ** 2 / (
            stop - starts
        )
        min_cost[stop], last_start[stop] = costs.min() + penalty, starts[costs.argmin()]
        dominated = starts[costs > min_cost[stop]]
        prune_at[dominated] = np.minimum(prune_at[dominated], stop + min_length)
    bounds = [n]
    while bounds[-1]:
        bounds.append(last_start[bounds[-1]])
    return np.array(bounds[::-1])
