"""Split ordered rows into contiguous shards while minimising the size of the largest shard.

Rows are range-sorted, and a distributed prefix sum gives each group a start and stop offset. A
binary search then finds the minimum capacity at which greedily filled shards fit all groups. The
greedy check only looks up groups by offset, so it reads just the groups near shard boundaries.

The range sort spreads even one huge group over many tasks. No Python runs on the executors.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, monotonically_increasing_id

from alphaloom.errors import SettingError
from alphaloom.llm.rows import constant, unwrap_row, wrap_row
from alphaloom.llm.scratch import Scratch, store
from alphaloom.llm.sorting import range_sort

# Each fetch loads roughly this many groups per expected boundary, for this many boundaries.
_GROUPS_PER_BOUNDARY = 128
_PREFETCH_BOUNDARIES = 64

# Small pages let Parquet skip more of a sorted table when range filters are pushed down.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 4 * _GROUPS_PER_BOUNDARY}


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's consecutive zero-based index in its shard.

    Rows are ordered by `group`, then `order`, and groups are never split. Among the boundaries that
    minimise the largest total `size`, those that best balance the remaining shards are chosen.

    Null groups form one group and sort first. A null size or one below 1 counts as 1. Tied and
    duplicate rows each get a slot. Shards are empty only if there are fewer groups than shards.
    """
    if n_shards < 1:
        raise SettingError("n_shards must be positive")
    sized_df = wrap_row(
        df,
        size=greatest(size, lit(1)).cast("long"),
        group=group,
        order=order,
        tiebreak=monotonically_increasing_id(),
    )
    with Scratch() as scratch:
        # Materialise before sorting so that retried tasks break ties the same way.
        sorted_df = range_sort(
            scratch.store(sized_df, "sized-rows"), "group", "order", "tiebreak"
        )
        sorted_df = store(sorted_df.drop("order", "tiebreak"), "ordered-rows")

    totals = sorted_df.groupBy("part").agg(count("*"), F.sum("size")).collect()
    totals_by_part = {part: (n_rows, part_size) for part, n_rows, part_size in totals}
    part_totals = [
        totals_by_part.get(part, (0, 0))
        for part in range(max(totals_by_part, default=0) + 1)
    ]
    row_offsets, size_offsets = (
        [0, *accumulate(values)] for values in zip(*part_totals)
    )
    rank = constant(row_offsets, "array<long>")[col("part")] + col("place")

    cumulative_window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    stop = constant(size_offsets, "array<long>")[col("part")] + F.sum("size").over(
        cumulative_window
    )
    groups_df = (
        sorted_df.select("group", "size", stop.alias("stop"), rank.alias("rank"))
        .groupBy("group")
        .agg(
            F.sum("size").alias("size"),
            F.max("stop").alias("stop"),
            F.min("rank").alias("rank"),
        )
        .select((col("stop") - col("size")).alias("start"), "stop", "rank")
    )
    with Scratch() as scratch:
        groups_df = scratch.store(
            groups_df.orderBy("start"), "groups", _SMALL_PAGE_OPTIONS
        )
        group_index = _GroupIndex(groups_df, size_offsets[-1], row_offsets[-1])
        shard_starts = _find_shard_starts(
            group_index, n_shards, _find_min_capacity(group_index, n_shards)
        )

    # Each range partition only needs its first shard and the few boundaries that fall inside it.
    first_shards = [bisect_right(shard_starts, offset) - 1 for offset in row_offsets]
    boundaries_by_part = [
        shard_starts[low + 1 : high + 1] for low, high in pairwise(first_shards)
    ]
    part_boundaries = constant(boundaries_by_part, "array<array<long>>")[col("part")]
    shard_offset = F.size(F.filter(part_boundaries, lambda boundary: boundary <= rank))
    first_shard = constant(first_shards, "array<int>")[col("part")]
    sharded_df = sorted_df.withColumn("shard", first_shard + shard_offset)
    slot = rank - constant(shard_starts, "array<long>")[col("shard")]
    return unwrap_row(sharded_df, shard=col("shard"), slot=slot)


def write_shards(sharded_df: DataFrame, out_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    A large shard is written by several tasks. Reading its files in name order gives `slot` order.
    Rows are written unchanged, including nulls and duplicates. Empty shards get no subdirectory,
    so an empty DataFrame produces none.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(out_dir)


class _Group(NamedTuple):
    start: int
    stop: int
    first_row: int


class _GroupIndex:
    """Looks up groups by cumulative size offset, caching only the most recently fetched batch."""

    def __init__(self, groups_df: DataFrame, length: int, n_rows: int):
        self._groups, self.length = groups_df, length
        self._end = _Group(length, length, n_rows)
        n_groups, max_group_size = groups_df.agg(
            count("*"), F.max(col("stop") - col("start"))
        ).first()
        self.largest = max_group_size or 0
        self._reach = _GROUPS_PER_BOUNDARY // 2 * length // max(n_groups, 1) + 1
        self._fetched: list[_Group] = []

    def at(self, offset: int, stride: int) -> _Group:
        """Return the group containing `offset`, prefetching for later lookups `stride` apart."""
        offset = max(offset, 0)
        if offset >= self.length:
            return self._end
        while True:
            idx = bisect_right(self._fetched, offset, key=lambda group: group.start) - 1
            if idx >= 0 and offset < self._fetched[idx].stop:
                return self._fetched[idx]
            self._fetch(offset, max(stride, 2 * self._reach))

    def _fetch(self, offset: int, stride: int) -> None:
        expected_boundaries = range(
            offset - _PREFETCH_BOUNDARIES * stride,
            offset + _PREFETCH_BOUNDARIES * stride,
            stride,
        )
        range_predicate = " OR ".join(
            f"start <= {boundary + self._reach} AND stop > {boundary - self._reach}"
            for boundary in expected_boundaries
            if -self._reach < boundary < self.length + self._reach
        )
        distance = greatest(col("start") - offset, offset + 1 - col("stop"))
        nearest_df = self._groups.filter(range_predicate).orderBy(distance)
        rows = nearest_df.limit(
            4 * _PREFETCH_BOUNDARIES * _GROUPS_PER_BOUNDARY
        ).collect()
        self._fetched = sorted(_Group(*row) for row in rows)


def _find_min_capacity(group_index: _GroupIndex, n_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        boundary = 0
        for _ in range(n_shards):
            boundary = group_index.at(boundary + capacity, capacity).start
        return boundary == group_index.length

    # A greedy shard wastes less than one group, so the mean size plus the largest group is feasible.
    mean_size = -(-group_index.length // n_shards)
    lower_bound = max(mean_size, group_index.largest)
    if is_feasible(lower_bound):
        return lower_bound
    return lower_bound + bisect_left(
        range(lower_bound, mean_size + group_index.largest), True, key=is_feasible
    )


def _find_shard_starts(
    group_index: _GroupIndex, n_shards: int, capacity: int
) -> list[int]:
    """Return the rank of each shard's first row, balancing shard sizes within `capacity`.

    Greedy filling would leave all the spare capacity in the last shard.
    """
    # With n shards remaining, the data after a boundary must fit in them and give each a group.
    earliest = [group_index.length]
    latest = [group_index.length]
    for _ in range(n_shards - 1):
        overflow = earliest[-1] - capacity
        earliest.append(
            group_index.at(overflow - 1, capacity).stop if overflow > 0 else 0
        )
    for _ in range(n_shards - 1):
        latest.append(group_index.at(latest[-1] - 1, 1).start)

    boundary, shard_starts = 0, [0]
    for n_remaining in range(n_shards - 1, 0, -1):
        target_size = (group_index.length - boundary) // (n_remaining + 1)
        target_group = group_index.at(boundary + target_size, target_size)
        nearest_edge = min(
            target_group.start,
            target_group.stop,
            key=lambda edge: abs(edge - boundary - target_size),
        )
        candidate = max(
            nearest_edge,
            earliest[n_remaining],
            group_index.at(boundary, target_size).stop,
        )
        boundary, _, first_row = group_index.at(
            min(candidate, boundary + capacity, latest[n_remaining]), target_size
        )
        shard_starts.append(first_row)
    return shard_starts
