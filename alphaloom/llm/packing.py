"""Bulk-synchronous best-fit bin packing of pieces into fixed-capacity sequences.

Each pass range-sorts the unassigned pieces together with the gaps (free space in each sequence) by
descending size, and sweeps through them in that order. Each gap is pushed onto a stack. Each piece
pops the top gap, which is the tightest fit not already taken by a higher-ranked piece. The gaps
then shrink, and unmatched pieces carry over to the next pass.

The stack is never materialized. Its height is a prefix sum, which each range partition computes for
its own rows from per-size counts. A piece's gap is then the preceding row at the same height. The
number of rows per height and per sequence is bounded, so many equal-length pieces cause no skew.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from alphaloom.errors import SettingError
from alphaloom.llm.rows import alias_columns, unwrap_row, wrap_row
from alphaloom.llm.scratch import Scratch, store
from alphaloom.llm.sorting import range_sort

SEQUENCE_TOKENS = 4_096

_NEW_SEQUENCES = -1


class _Run(NamedTuple):
    """Consecutive rows in one range partition with the same size and type (piece or gap)."""

    size: int
    is_gap: bool
    part: int
    first_place: int
    n_rows: int


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack pieces into a small number of sequences, adding `sequence_id` and `offset` columns.

    A sequence's pieces are contiguous from offset 0, and their total `length` is at most `capacity`.
    Pieces whose length is null, below 1 or above the capacity get nulls in both columns. Ties in
    length are broken by input order, and duplicate rows are packed separately.
    """
    if capacity < 1:
        raise SettingError("capacity must be positive")
    size = col("length").cast("long")
    pieces_with_id = store(
        wrap_row(pieces, size=size, id=monotonically_increasing_id()), "pieces"
    )
    null_long = lit(None).cast("long")
    items = pieces_with_id.filter(col("size").between(1, capacity)).select(
        "size",
        "id",
        *alias_columns(
            {"is_gap": lit(False), "sequence_id": null_long, "offset": null_long}
        ),
    )

    with Scratch() as scratch:
        pass_assignments, n_sequences = [], 0
        while True:
            sorted_items = range_sort(items, desc("size"), desc("is_gap"), "id")
            sorted_items = scratch.store(sorted_items, "packing")
            pass_assignments.append(
                sorted_items.dropna(subset="offset").select(
                    "id", "sequence_id", "offset"
                )
            )
            items = sorted_items.filter(col("offset").isNull()).drop(
                "sequence_id", "offset"
            )
            runs = _runs(items)
            if not runs:
                break
            if n_new := _min_additional_sequences(runs, capacity):
                items = items.unionByName(
                    _empty_sequences(items, n_sequences, n_new, capacity)
                )
                runs.insert(0, _Run(capacity, True, _NEW_SEQUENCES, n_sequences, n_new))
                n_sequences += n_new
            items = _fill_gaps(_match_pieces_to_gaps(items, runs), capacity)
        assignments = store(reduce(DataFrame.unionByName, pass_assignments), "places")

    packed = pieces_with_id.join(assignments, "id", "left")
    return unwrap_row(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def _runs(items: DataFrame) -> list[_Run]:
    """Collect the runs in sort order, dropping gaps too small for any piece.

    There are at most two runs per size, plus one per range partition.
    """
    run_stats = items.groupBy("size", "is_gap", "part").agg(F.min("place"), count("*"))
    runs = [_Run(*row) for row in run_stats.collect()]
    runs.sort(key=lambda run: (-run.size, not run.is_gap, run.part))
    while runs and runs[-1].is_gap:
        runs.pop()
    return runs


def _min_additional_sequences(runs: list[_Run], capacity: int) -> int:
    """Return a lower bound on the new sequences required, so that none is opened unnecessarily.

    For each size, pieces at least that large need both enough total space and enough slots in gaps
    at least that large. Only pieces longer than a third of the longest are counted. Shorter ones
    are deferred to later passes, and meanwhile remain available to fill gaps exactly.
    """
    sizes = np.arange(capacity + 1)
    max_piece_size = max(run.size for run in runs if not run.is_gap)
    piece_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    for run in runs:
        if 3 * run.size > max_piece_size:
            (gap_counts if run.is_gap else piece_counts)[run.size] += run.n_rows
    piece_suffix_sums, gap_suffix_sums, excess_suffix_sums = (
        np.cumsum(values[::-1])[::-1]
        for values in (piece_counts, gap_counts, (piece_counts - gap_counts) * sizes)
    )
    space_bound = -(-excess_suffix_sums.max() // capacity)
    slot_bounds = (
        -(
            (gap_suffix_sums[size::size].sum() - piece_suffix_sums[size])
            // (capacity // size)
        )
        for size in np.flatnonzero(piece_counts)
    )
    return int(max(0, space_bound, *slot_bounds))


def _empty_sequences(
    items: DataFrame, first_id: int, n_sequences: int, capacity: int
) -> DataFrame:
    constants = {
        "size": lit(capacity),
        "is_gap": lit(True),
        "part": lit(_NEW_SEQUENCES),
    }
    ids = items.sparkSession.range(first_id, first_id + n_sequences)
    return ids.select("id", col("id").alias("place"), *alias_columns(constants))


def _sweep_runs(runs: list[_Run]) -> pa.Table:
    """Return the runs with their sweep order (`turn`), starting stack `height` and `n_slots` per row.

    A gap that fits the longest piece several times is pushed that many times, so small pieces do
    not each need their own pass. Slots below `floor` are never popped.
    """
    table = pa.table(list(zip(*runs)), names=_Run._fields)
    sizes, is_gap, n_rows = (
        np.asarray(table[name]) for name in ("size", "is_gap", "n_rows")
    )
    n_slots = np.maximum(1, sizes // sizes[~is_gap].max())
    height_deltas = np.where(is_gap, n_slots, -1) * n_rows
    heights = np.cumsum(height_deltas)
    sweep_columns = {
        "turn": np.arange(len(runs)),
        "n_slots": n_slots,
        "height": heights - height_deltas,
        "floor": np.minimum.accumulate(heights[::-1])[::-1],
    }
    return pa.table({**dict(zip(table.column_names, table.columns)), **sweep_columns})


def _match_pieces_to_gaps(items: DataFrame, runs: list[_Run]) -> DataFrame:
    """Return the pieces and gaps with their `sequence_id`, which is null for unmatched pieces."""
    sweep_df = items.sparkSession.createDataFrame(_sweep_runs(runs))
    is_gap = col("is_gap")
    rank = col("place") - col("first_place")
    stack_top = col("height") + when(is_gap, (rank + 1) * col("n_slots")).otherwise(
        -rank
    )
    n_reachable = greatest(lit(1), least("n_slots", stack_top - col("floor")))
    slots = items.join(broadcast(sweep_df), ["size", "is_gap", "part"]).select(
        *("size", "is_gap", "id", "turn"),
        posexplode(sequence(stack_top - n_reachable + 1, stack_top)).alias(
            "slot", "height"
        ),
    )
    gap_id = when(is_gap, col("id"))
    previous_gap_id = lag(gap_id).over(Window.partitionBy("height").orderBy("turn"))
    matched = slots.withColumn("sequence_id", coalesce(gap_id, previous_gap_id))
    return matched.filter(col("slot") == 0).select(
        "size", "is_gap", "id", "sequence_id"
    )


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign each matched piece its `offset`, and shrink each gap by the total size of its pieces."""
    is_gap = col("is_gap")
    size = col("size")
    is_unmatched = col("sequence_id").isNull()
    sequence_window = Window.partitionBy("sequence_id", when(is_unmatched, col("id")))
    sequence_window = sequence_window.orderBy(is_gap.desc(), size.desc(), "id")
    free_space = F.sum(when(is_gap, size).otherwise(-size))
    free_space_before = free_space.over(
        sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_size = when(is_gap, free_space.over(unbounded_window)).otherwise(size)
    updated_columns = {"size": new_size, "offset": capacity - free_space_before}
    return matched.withColumns(updated_columns).filter(size > 0)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: `sequence_id`, unpadded `ids` and `pieces`.

    `pieces` lists each piece's `offset`, `length`, `doc_id` and `piece`, so that a trainer can mask
    attention across documents. Null ids and duplicate pieces are listed like any others, and
    unassigned pieces are dropped. The sequence capacity bounds the size of each aggregated row.
    """
    piece_struct = struct(
        struct("offset", "length", "doc_id", "piece").alias("place"), "ids"
    )
    assigned = packed.filter(col("sequence_id").isNotNull())
    sequences = assigned.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("parts")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.place").alias("pieces")
    )
