"""Exact ranks and lags for groups of any size.

A group that fits in one task is sorted by a window. A larger one is range-partitioned at sampled
boundaries into slices that are sorted independently; a row's rank is its rank within the slice plus
the row count of all lower slices. Rows equal to a boundary form their own slice, which needs no
sorting and is salted across many tasks, so even a value shared by a third of the rows is not a
bottleneck. The boundaries affect only load balancing, never the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lag,
    lit,
    max_by,
    pmod,
    rank,
    row_number,
    sort_array,
    spark_partition_id,
    try_element_at,
    when,
)

from alphaloom.conventions import PANEL_KEY, Columns
from alphaloom.functions.numeric import or_zero
from alphaloom.functions.windows import group_window
from alphaloom.plans import sizing
from alphaloom.plans.groups import join_group_stats, split_skewed_groups
from alphaloom.plans.workspace import materialize

# Boundaries sampled per task's worth of rows. Oversampling compensates for uneven slice sizes.
_CUTS_PER_LIMIT = 4


@dataclass(frozen=True)
class _RangeBounds:
    """One row per skewed group, with `_parts` and at most `longest` sorted boundaries per column.

    Regardless of data size, the total number of boundaries is at most a small multiple of
    `sizing.MAX_SPLITS`. That bounds this table and the slice size table, so both are broadcast.
    """

    table: DataFrame
    longest: int


def with_ranks(panel: DataFrame, keys: Columns, columns: Columns) -> DataFrame:
    """Rank each column's non-null values, ascending from 1, within the groups of `keys`.

    Adds `<column>_rank` and `<column>_last_rank`, the minimum and maximum rank among tied values,
    and `<column>_count`, the number of ranked values. All are null for a null value.
    """
    bounds = _find_range_bounds(panel, keys, columns)
    if bounds is None:
        return _rank_unsliced(panel, keys, columns)
    if not keys:
        return _rank_sliced(panel, keys, columns, bounds)
    unskewed_df, skewed_df = split_skewed_groups(panel, bounds.table, keys)
    ranked_skewed_df = _rank_sliced(skewed_df, keys, columns, bounds)
    return _rank_unsliced(unskewed_df, keys, columns).unionByName(ranked_skewed_df)


def _rank_unsliced(panel: DataFrame, keys: Columns, columns: Columns) -> DataFrame:
    """Rank with windows, limiting partition size because a task holds a sorted copy per column."""
    if keys and not sizing.groups_known_to_fit(panel, keys):
        n_partitions = sizing.estimate_shuffle_partitions(panel)
        panel = panel.repartition(n_partitions, *keys) if n_partitions else panel
    for column in columns:
        panel = panel.withColumns(_local_ranks(keys, column))
    return panel


def _rank_sliced(
    panel: DataFrame, keys: Columns, columns: Columns, bounds: _RangeBounds
) -> DataFrame:
    sliced = ranked = _with_slice_ids(panel, keys, columns, bounds)
    for column in columns:
        slice_keys = [*keys, f"_{column}_slice"]
        ranked = ranked.withColumns(_local_ranks([_salt(column), *slice_keys], column))
        ranked = join_group_stats(
            ranked, broadcast(_slice_sizes(sliced, keys, column)), slice_keys
        )
        ranked = ranked.withColumns(_global_ranks(column))
        ranked = ranked.drop(f"_{column}_slice", "_below", "_size", "_count")
    return ranked.drop("_parts")


def with_previous(df: DataFrame, order: str, column: str, name: str) -> DataFrame:
    """Add the previous row's `column` as `name`, ordering by `order`, which must be unique.

    The table is range-partitioned, with one task per range. Only the last row of each range goes
    through a single task, to supply the lagged value for the first row of the next range.
    """
    partitioned_df = df.repartitionByRange(order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    boundary_values = (
        partitioned_df.groupBy("_range")
        .agg(max_by(column, order).alias("_last"))
        .select(
            "_range", lag("_last").over(Window.orderBy("_range")).alias("_handed_over")
        )
    )
    range_window = Window.partitionBy("_range").orderBy(order)
    previous = when(
        row_number().over(range_window) == 1, col("_handed_over")
    ).otherwise(lag(column).over(range_window))
    return partitioned_df.join(broadcast(boundary_values), "_range").select(
        *df.columns, previous.alias(name)
    )


def _find_range_bounds(
    panel: DataFrame, keys: Columns, columns: Columns
) -> _RangeBounds | None:
    """Sample boundaries for groups too large for a shuffle partition; return None if all fit."""
    if sizing.groups_known_to_fit(panel, keys):
        return None
    max_group_size, row_limit = sizing.estimate_largest_group(
        *sizing.sample_by_key(panel), keys
    )
    if max_group_size <= row_limit:
        return None
    sample, _ = sizing.sample_by_key(panel, stride=max(1, row_limit // _CUTS_PER_LIMIT))
    boundary_aggs = (
        sort_array(collect_set(name)).alias(f"_{name}_cuts") for name in columns
    )
    groups = sample.groupBy(*keys).agg(count("*").alias("_parts"), *boundary_aggs)
    bounds_df = materialize(groups.filter(col("_parts") > _CUTS_PER_LIMIT), "cuts")
    return _RangeBounds(
        bounds_df, longest=bounds_df.agg(or_zero(F.max("_parts"))).first()[0]
    )


def _with_slice_ids(
    panel: DataFrame, keys: Columns, columns: Columns, bounds: _RangeBounds
) -> DataFrame:
    """Assign each value a slice ID: even between boundaries, odd on a boundary, and -1 for null."""
    sliced = join_group_stats(panel, broadcast(bounds.table), keys)
    for column in columns:
        value = col(column)
        boundaries = col(f"_{column}_cuts")
        position = col("_passed")
        sliced = sliced.withColumn("_passed", lit(0))
        # Binary search for the number of boundaries less than or equal to the value.
        for bit in reversed(range(bounds.longest.bit_length())):
            candidate = position + (1 << bit)
            next_position = when(
                try_element_at(boundaries, candidate) <= value, candidate
            ).otherwise(position)
            sliced = sliced.withColumn("_passed", next_position)
        is_boundary = get(boundaries, position - 1).eqNullSafe(value)
        # Exploding a one-element array acts as an optimiser barrier. Otherwise Catalyst would
        # inline the search steps into each other when it traces the join key, at exponential cost.
        slice_id = explode(array(2 * position - is_boundary.cast("int")))
        sliced = sliced.withColumn(f"_{column}_slice", slice_id).drop(
            "_passed", f"_{column}_cuts"
        )
    return sliced


def _is_tie_slice(column: str) -> Column:
    return col("_parts").isNotNull() & (pmod(f"_{column}_slice", lit(2)) == 1)


def _salt(column: str) -> Column:
    return when(_is_tie_slice(column), pmod(F.hash(*PANEL_KEY), "_parts")).otherwise(0)


def _slice_sizes(sliced: DataFrame, keys: Columns, column: str) -> DataFrame:
    """Count non-null values in each slice of a skewed group, in lower slices, and in the group."""
    ordered_window = Window.partitionBy(*keys).orderBy(f"_{column}_slice")
    return (
        sliced.filter(col("_parts").isNotNull())
        .groupBy(*keys, f"_{column}_slice")
        .agg(count(column).alias("_size"))
        .withColumn("_below", F.sum("_size").over(ordered_window) - col("_size"))
        .withColumn("_count", F.sum("_size").over(Window.partitionBy(*keys)))
    )


def _local_ranks(
    partition_by: list[Column | str] | Columns, column: str
) -> dict[str, Column]:
    ordered_window = group_window(partition_by).orderBy(asc_nulls_last(column))
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_not_null = col(column).isNotNull()
    return {
        f"{column}_rank": when(is_not_null, rank().over(ordered_window).cast("long")),
        f"{column}_last_rank": when(is_not_null, count(column).over(ordered_window)),
        f"{column}_count": when(is_not_null, count(column).over(unbounded_window)),
    }


def _global_ranks(column: str) -> dict[str, Column]:
    rank_offset = or_zero("_below")
    is_not_null = col(column).isNotNull()
    local_last_rank = when(_is_tie_slice(column), col("_size")).otherwise(
        col(f"{column}_last_rank")
    )
    return {
        f"{column}_rank": rank_offset + col(f"{column}_rank"),
        f"{column}_last_rank": when(is_not_null, rank_offset + local_last_rank),
        f"{column}_count": when(is_not_null, coalesce("_count", f"{column}_count")),
    }
