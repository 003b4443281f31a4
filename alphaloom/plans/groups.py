"""Skew-aware group operations that avoid processing a large group in a single task.

A cross-section (one signal on one date) grows with the number of securities, so it is only shuffled
to a single task once a size check shows that it fits. Otherwise it is either aggregated, using
Spark's map-side partial aggregation, and joined back to its rows, or it is split into blocks.

A security's history, by contrast, has at most one row per date. Time-series windows are therefore
bounded by the calendar, as are tables with one row per date.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    first,
    lit,
    pmod,
    struct,
    xxhash64,
)

from alphaloom.conventions import Columns
from alphaloom.functions.windows import group_window
from alphaloom.plans import sizing
from alphaloom.plans.workspace import materialize

BLOCK = "_block"


def deduplicate(
    df: DataFrame, cluster_by: Columns = (), n_partitions: int | None = None
) -> DataFrame:
    """Remove duplicate rows. Distinct rows must differ in at least one non-double column.

    `cluster_by` names the keys of the caller's next window or join. If those keys are not skewed,
    one shuffle and sort serves both operations. If they are, whether from duplicates or from a
    large group, duplicates are dropped map-side and the remaining rows are spread over all tasks.
    """
    if not cluster_by or sizing.has_skewed_group(df, cluster_by):
        return df.distinct()
    return deduplicate_sorted(df, cluster_by, n_partitions)


def deduplicate_sorted(
    df: DataFrame, cluster_by: Columns, n_partitions: int | None = None
) -> DataFrame:
    """Like `deduplicate`, for unskewed data. Output is partitioned and sorted by `cluster_by`."""
    measure_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    key_cols = dict.fromkeys(
        name for name in [*cluster_by, *df.columns] if name not in measure_cols
    )
    repartition_args = [n_partitions, *cluster_by] if n_partitions else cluster_by
    # Spark aggregates a struct by sorting rather than hashing, and the next step reuses the order.
    grouped = df.repartition(*repartition_args).groupBy(*key_cols)
    deduplicated_df = grouped.agg(first(struct(*measure_cols)).alias("_measures"))
    return deduplicated_df.select(*key_cols, "_measures.*").select(*df.columns)


def join_group_stats(
    df: DataFrame, stats: DataFrame, keys: Columns, how: str = "left"
) -> DataFrame:
    """Join `stats`, which has one or a few rows per group, to the rows of each group.

    Spark broadcasts `stats` if it is small and shuffles otherwise. The null-safe join condition
    gives each side its own shuffle, which adaptive query execution needs in order to split a skewed
    group across tasks.
    """
    if not keys:
        global_stats = stats.select(struct("*")).scalar()
        return df.withColumn("_figures", global_stats).select(*df.columns, "_figures.*")
    if list(keys) == ["date"]:
        return df.join(broadcast(stats), "date", how)
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(stats.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    stats: DataFrame, df: DataFrame, keys: Columns, n_values: int
) -> DataFrame:
    """Add a broadcast hint to `stats` if `n_values` values per group of `df` are known to fit.

    Spark cannot predict the size of an aggregate, and would shuffle `df` before finding it out.
    """
    return (
        broadcast(stats)
        if keys and _has_broadcastable_groups(df, keys, n_values)
        else stats
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from broadcasting an unbounded table just because its files compress well."""
    return df.hint("shuffle_hash" if sizing.fits_one_task(df) else "merge")


def _has_broadcastable_groups(df: DataFrame, keys: Columns, n_values: int) -> bool:
    is_bounded = list(keys) == ["date"] or sizing.fits_one_task(df)
    return is_bounded or sizing.has_few_groups(df, keys, n_values)


def with_aggregates(
    df: DataFrame, keys: Columns, *passes: dict[str, Column]
) -> DataFrame:
    """Add group-level aggregates as columns. Each pass may reference the results of earlier passes.

    Groups known to fit in one task use a window. Others are aggregated and joined back, which never
    sends a whole group to one task but costs an extra scan per pass. With multiple passes, only the
    skewed groups therefore use the join.
    """
    if sizing.groups_known_to_fit(df, keys):
        return _aggregate_with_windows(df, keys, passes)
    if len(passes) == 1:
        return _aggregate_with_joins(df, keys, passes)
    if (skewed_groups := wide_groups(df, keys)) is None:
        return _aggregate_with_windows(df, keys, passes)
    unskewed_df, skewed_df = split_skewed_groups(df, skewed_groups, keys)
    return _aggregate_with_windows(unskewed_df, keys, passes).unionByName(
        _aggregate_with_joins(skewed_df, keys, passes)
    )


def _aggregate_with_windows(
    df: DataFrame, keys: Columns, passes: Sequence[dict[str, Column]]
) -> DataFrame:
    for aggregates in passes:
        df = df.withColumns(
            {name: expr.over(group_window(keys)) for name, expr in aggregates.items()}
        )
    return df


def _aggregate_with_joins(
    df: DataFrame, keys: Columns, passes: Sequence[dict[str, Column]]
) -> DataFrame:
    should_broadcast = _has_broadcastable_groups(df, keys, sum(map(len, passes)))
    result, prior_aggs = df, {}
    for aggregates in passes:
        stats = result.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in (prior_aggs | aggregates).items())
        )
        # Broadcasting and materializing both ensure a retried task sees the same values as others.
        stats = (
            broadcast(stats) if should_broadcast else materialize(stats, "aggregates")
        )
        result = join_group_stats(df, stats, keys)
        prior_aggs |= {name: first(name) for name in aggregates}
    return result


def materialize_for_aggregates(df: DataFrame, keys: Columns, label: str) -> DataFrame:
    """Materialize an expensive DataFrame if `with_aggregates` would otherwise compute it twice."""
    return df if sizing.groups_known_to_fit(df, keys) else materialize(df, label)


def merge_summaries(summaries: list[DataFrame], keys: Columns) -> DataFrame:
    """Merge summaries with one row per group into one wide row per group, in a single shuffle."""
    unioned_df = union_by_name(summaries)
    stat_cols = [name for name in unioned_df.columns if name not in keys]
    return unioned_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in stat_cols)
    )


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def wide_groups(panel: DataFrame, keys: Columns) -> DataFrame | None:
    """Return groups too large for one task and the `n_blocks` each needs, or None if all fit."""
    if sizing.fits_one_task(panel):
        return None
    sample, n_rows = sizing.sample_by_key(panel)
    n_blocks = ceil(n_rows / sizing.rows_per_task(panel.sparkSession))
    sizes = sample.groupBy(*keys).agg(n_blocks.alias("n_blocks"))
    skewed_groups = materialize(sizes.filter(col("n_blocks") > 1), "wide-groups")
    return None if skewed_groups.isEmpty() else skewed_groups


def split_skewed_groups(
    df: DataFrame, skewed_groups: DataFrame, keys: Columns
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (unskewed, skewed) rows, materializing the latter for their longer plan.

    Each skewed group exceeds one task's capacity, so there are few enough keys to broadcast.
    """
    skewed_keys = broadcast(skewed_groups.select(*keys))
    skewed_df = materialize(
        join_group_stats(df, skewed_keys, keys, "left_semi").select(*df.columns),
        "wide-rows",
    )
    return (
        join_group_stats(df, skewed_keys, keys, "left_anti").select(*df.columns),
        skewed_df,
    )


def with_block_id(panel: DataFrame, skewed_groups: DataFrame | None) -> DataFrame:
    """Add a salt column that hashes the securities of any `wide_groups` into blocks."""
    if skewed_groups is None:
        return panel
    keys = [name for name in skewed_groups.columns if name != "n_blocks"]
    block_id = pmod(xxhash64("barrid"), coalesce("n_blocks", lit(1))).cast("int")
    return (
        join_group_stats(panel, skewed_groups, keys)
        .withColumn(BLOCK, block_id)
        .drop("n_blocks")
    )
