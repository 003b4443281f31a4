"""Compute exact quantiles for groups of any size without sorting them or holding them in memory.

A fixed-size sketch finds a bracket guaranteed to contain each quantile. Further passes narrow the
brackets until their values fit in one task. The final pass clamps every value outside the brackets
to a bracket bound, which leaves the quantiles unchanged, and counts the remaining distinct values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    sort_array,
    try_divide,
    when,
)

from alphaloom.conventions import Columns
from alphaloom.functions.numeric import double_array, or_zero
from alphaloom.functions.windows import group_window
from alphaloom.plans import sizing
from alphaloom.plans.groups import join_group_stats
from alphaloom.plans.workspace import materialize

ACCURACY = 1_000

# Half-width of the bracket around each quantile, in multiples of the sketch's rank error.
_MARGIN = 2


class QuantileSelector:
    """Compute linearly interpolated quantiles of a non-null column, plus other `aggregates`."""

    def __init__(
        self,
        keys: Columns,
        column: str,
        probabilities: dict[str, float],
        aggregates: dict[str, Column],
        accuracy: int = ACCURACY,
    ):
        self._keys = keys
        self._column = column
        self._accuracy = accuracy
        self._probabilities = probabilities
        self._ascending = sorted(probabilities.values())
        self._figures = {"n_obs": count("*"), **aggregates}
        self._carried = [first(name).alias(name) for name in self._figures]

    def counts(self, df: DataFrame, **extra_keys: Column) -> DataFrame:
        """Reduce `df` to a frequency table of clamped values, their `count` and group aggregates.

        Rows are also grouped by any `extra_keys`, which may reference those aggregates.
        """
        summary, n_groups = self._bracketed(df)
        value, lows, highs = map(col, (self._column, "_lows", "_highs"))
        # Overlapping brackets are narrowed independently, so their bounds may be out of order.
        summary = summary.withColumns(
            {"_lows": sort_array(lows), "_highs": sort_array(highs)}
        )
        clamped = least(value, element_at(highs, -1))
        for i in reversed(range(len(self._ascending))):
            clamped = when(value <= highs[i], greatest(value, lows[i])).otherwise(
                clamped
            )
        group_cols = {**extra_keys, self._column: clamped}
        return (
            self._with_summary(df, summary, n_groups)
            .groupBy(
                *self._keys,
                *(column.alias(name) for name, column in group_cols.items()),
            )
            .agg(count("*").alias("count"), *self._carried)
        )

    def summary(self, counts_df: DataFrame) -> DataFrame:
        """Return `n_obs`, the aggregates and the quantiles for each group in `counts_df`."""
        value = col(self._column)
        cumulative_count = col("_reached")

        def interpolate_quantile(probability: float) -> Column:
            rank = probability * (col("n_obs") - 1)
            lower = F.min(when(cumulative_count > floor(rank), value))
            upper = F.min(when(cumulative_count > ceil(rank), value))
            return lower + F.max(rank - floor(rank)) * (upper - lower)

        quantiles = (
            interpolate_quantile(p).alias(name)
            for name, p in self._probabilities.items()
        )
        value_window = group_window(self._keys).orderBy(value)
        ranked_df = counts_df.withColumn("_reached", F.sum("count").over(value_window))
        return ranked_df.groupBy(*self._keys).agg(*self._carried, *quantiles)

    def _bracketed(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return per-group aggregates and bounds (`_lows`, `_highs`), and the number of groups."""
        n = len(self._ascending)
        margin = _MARGIN / self._accuracy
        probs = [
            min(max(p + step, 0.0), 1.0)
            for step in (-margin, margin)
            for p in self._ascending
        ]
        sketch = percentile_approx(self._column, probs, self._accuracy)
        # In a small group, a bracket could exclude the adjacent value needed for interpolation.
        bounds = when(count("*") > 4 * self._accuracy, sketch)
        summary = df.groupBy(*self._keys).agg(
            F.slice(bounds, 1, n).alias("_lows"),
            F.slice(bounds, n + 1, n).alias("_highs"),
            *(aggregate.alias(name) for name, aggregate in self._figures.items()),
        )
        summary = materialize(summary, "brackets")
        n_groups, bracket_size = summary.agg(
            count("*"), or_zero(F.max("n_obs"))
        ).first()
        shrink_factor = (2 * _MARGIN + 4) / self._accuracy
        max_bracket_size = max(
            sizing.rows_per_task(df.sparkSession) / n, 4 * self._accuracy
        )
        while (bracket_size := bracket_size * shrink_factor) > max_bracket_size:
            narrowed_df = self._narrowed(self._with_summary(df, summary, n_groups))
            summary = materialize(narrowed_df, "brackets")
        return summary, n_groups

    def _narrowed(self, df: DataFrame) -> DataFrame:
        """Tighten each bracket around its quantile by sketching the values strictly inside it."""
        value = col(self._column)
        accuracy = self._accuracy
        grid = double_array(step / accuracy for step in range(accuracy + 1))
        lows, highs = [], []
        for i, probability in enumerate(self._ascending):
            low, high = col("_lows")[i], col("_highs")[i]
            interior_value = when((low < value) & (value < high), value)
            is_large = count(interior_value) > 4 * accuracy
            sketch = when(is_large, percentile_approx(interior_value, grid, accuracy))
            rank = probability * (count("*") - 1) - count_if(value <= low)
            step = try_divide(accuracy * rank, count(interior_value))
            # A quantile among values tied at a bound falls outside the grid, so that bound is kept.
            low_idx = least(greatest(floor(step) - _MARGIN, lit(-1)), lit(accuracy))
            high_idx = greatest(least(ceil(step) + _MARGIN, lit(accuracy + 1)), lit(0))
            lows.append(coalesce(get(sketch, low_idx.cast("int")), first(low)))
            highs.append(coalesce(get(sketch, high_idx.cast("int")), first(high)))
        bounds = array(*lows).alias("_lows"), array(*highs).alias("_highs")
        return df.groupBy(*self._keys).agg(*bounds, *self._carried)

    def _with_summary(
        self, df: DataFrame, summary: DataFrame, n_groups: int
    ) -> DataFrame:
        n_values = n_groups * (len(summary.columns) + 2 * len(self._ascending))
        use_broadcast = self._keys and sizing.can_broadcast(df.sparkSession, n_values)
        return join_group_stats(
            df, broadcast(summary) if use_broadcast else summary, self._keys
        )
