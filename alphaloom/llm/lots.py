"""Batched broadcast joins of small per-row metadata onto file scans, to avoid shuffling the files.

The metadata grows with the corpus, so it cannot be broadcast all at once. It is split by file range
into size-limited batches, and each batch runs as one job that reads only the files in its range.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, lit, xxhash64

from alphaloom.llm.arrays import bounded_slices
from alphaloom.plans.workspace import temporary_path

MAX_BATCH_ROWS = 2_000_000


def plan_file_batches(
    splits: DataFrame, max_size: int
) -> list[tuple[Column, list[str]]]:
    """Partition all files into ranges; return each range's predicate and its files in `splits`.

    `splits` gives the metadata `size` for each `file`, or for each part of a file starting at `row`.
    The sizes in a batch add up to at most `max_size`; a larger split gets a batch of its own.
    """
    sorted_splits = splits.orderBy(*splits.drop("size").columns).collect()
    batch_slices = list(
        bounded_slices(np.array([split.size for split in sorted_splits]), max_size)
    ) or [slice(0, 0)]
    lower_bounds = [
        lit(True),
        *(
            _at_or_after(sorted_splits[batch_slice.start])
            for batch_slice in batch_slices[1:]
        ),
        lit(False),
    ]
    return [
        (
            lower_bound & ~next_lower_bound,
            sorted({split.file for split in sorted_splits[batch_slice]}),
        )
        for batch_slice, lower_bound, next_lower_bound in zip(
            batch_slices, lower_bounds, lower_bounds[1:]
        )
    ]


def _at_or_after(split: Row) -> Column:
    file = col("file")
    if "row" not in split:
        return file >= split.file
    return (file >= split.file) & ((file > split.file) | (col("row") >= split.row))


def rows_at(
    rows: DataFrame, places: DataFrame, lot_rows: int = MAX_BATCH_ROWS
) -> DataFrame:
    """Return the rows at the (`file`, `row`) locations in `places`, reading only those files.

    Locations are matched by hash, so collisions may add a few extra rows.
    """
    return _filter_by_location(rows, places, lot_rows, "left_semi")


def exclude_rows_at(
    rows: DataFrame, places: DataFrame, lot_rows: int = MAX_BATCH_ROWS
) -> DataFrame:
    """Return exactly the rows that `rows_at` does not return."""
    return _filter_by_location(rows, places, lot_rows, "left_anti")


def _filter_by_location(
    rows: DataFrame, places: DataFrame, lot_rows: int, how: str
) -> DataFrame:
    splits = places.groupBy("file", floor(col("row") / lot_rows).alias("part"))
    splits = splits.agg(F.min("row").alias("row"), count("*").alias("size")).drop(
        "part"
    )
    join_key = xxhash64("file", "row")
    filtered_batches = []
    for batch, files in plan_file_batches(splits, lot_rows):
        batch_keys = broadcast(places.filter(batch).select(join_key.alias("place_key")))
        in_batch_files = col("file").isin(files)
        candidates = rows.filter(
            batch & in_batch_files if how == "left_semi" else batch
        )
        filtered_batches.append(
            candidates.join(
                batch_keys, in_batch_files & (join_key == col("place_key")), how
            )
        )
    if len(filtered_batches) == 1:
        return filtered_batches[0]
    # Write each batch separately, since a single plan would hold every broadcast in memory at once.
    path = temporary_path(rows.sparkSession, "sifted-rows")
    for batch in filtered_batches:
        batch.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
