"""Run NumPy on Arrow batches or bounded groups, for recurrences and matrix math that SQL lacks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from alphaloom.conventions import Columns
from alphaloom.plans.groups import BLOCK

VECTOR = ArrayType(DoubleType())

# Takes a table of complete, contiguous groups and the start index of each group.
Kernel = Callable[[pa.Table, np.ndarray], pa.Table]


def map_rows(
    df: DataFrame,
    kept: Columns,
    compute: Callable[[pa.RecordBatch], dict],
    **added_types: DataType
) -> DataFrame:
    """Return the `kept` columns plus the new columns that `compute` returns for each batch."""
    kept = list(kept)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from extended(batch.select(kept), **compute(batch)).to_batches()

    return df.mapInArrow(process_partition, schema_with(df, kept, **added_types))


def map_groups(
    df: DataFrame,
    keys: Columns,
    kernel: Kernel,
    schema: StructType,
    order: Columns = (),
) -> DataFrame:
    """Like applyInArrow, but pass `kernel` many groups at once to reduce per-group overhead.

    Keys must be non-null and groups must be bounded in size: either each group is one security's
    history, or `df` comes from `with_block_id`, in which case each block is treated as a group.
    """
    keys = group_partition_keys(df, keys)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, keys):
            yield from kernel(table, group_start_indices(table, keys)).to_batches()

    partitioned_df = df.repartition(*keys) if keys else df.repartition(1)
    return partitioned_df.sortWithinPartitions(*keys, *order).mapInArrow(
        process_partition, schema
    )


def group_partition_keys(df: DataFrame, keys: Columns) -> list[str]:
    """Return the columns that `map_groups` partitions and sorts by.

    Input that already has this layout is not shuffled again.
    """
    return _with_block_key(df, keys)[::-1]


def _with_block_key(df: DataFrame, keys: Columns) -> list[str]:
    return [*keys, BLOCK] if BLOCK in df.columns else list(keys)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group is split across batches."""
    buffer = []
    for batch in batches:
        last_start = group_start_indices(batch, keys)[-1]
        starts_new_group = buffer and not buffer[0].select(keys)[:1].equals(
            batch.select(keys)[:1]
        )
        if last_start > 0 or starts_new_group:
            yield pa.Table.from_batches([*buffer, batch[:last_start]])
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def group_start_indices(table: pa.Table | pa.RecordBatch, keys: Columns) -> np.ndarray:
    """Return the index of each group's first row in a sorted, non-empty table."""
    is_start = np.zeros(table.num_rows, dtype=bool)
    is_start[0] = True
    for key in keys:
        is_start[1:] |= np.asarray(
            pc.not_equal(table[key][1:], table[key][:-1]), dtype=bool
        )
    return np.flatnonzero(is_start)


def spans(starts: np.ndarray, n_rows: int) -> list[slice]:
    """Return the row slice for each group."""
    return [slice(start, end) for start, end in pairwise([*starts, n_rows])]


def group_ids(starts: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the zero-based group index of each row."""
    return np.repeat(np.arange(len(starts)), np.diff(starts, append=n_rows))


def to_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert an array column of equal-length vectors to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert `matrix` to an array column, flattening each entry along its first axis."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (matrix.size // len(matrix))
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def codes(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode a column, returning each row's index and the sorted distinct values."""
    values = pc.unique(column).sort()
    return np.asarray(pc.index_in(column, values)), values


def extended(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Return the table with the given columns added or replaced."""
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})


def schema_with(df: DataFrame, kept: Columns, **added_types: DataType) -> StructType:
    """Build a kernel's output schema from the `kept` columns of `df` and the added columns."""
    fields = [(name, df.schema[name].dataType) for name in kept] + list(
        added_types.items()
    )
    return StructType([StructField(name, data_type) for name, data_type in fields])


def vector_sum(column: str) -> Column:
    """Aggregate an array column by element-wise sum, with map-side combining in the JVM."""
    return vector_to_array(Summarizer.sum(array_to_vector(column)))


def sum_block_vectors(partial_sums: DataFrame, keys: Columns, column: str) -> DataFrame:
    """Sum the per-block arrays of each group element-wise."""
    return partial_sums.groupBy(*keys).agg(vector_sum(column).alias(column))


def gram_matrices(
    df: DataFrame, keys: Columns, vector_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's Gram matrix `gram`, the flattened sum of weight * vector * vector'.

    Each block of a group is one matrix product in one task; the partial results are then summed.
    """
    keys = list(keys)

    def compute_gram(table: pa.Table, starts: np.ndarray) -> pa.Table:
        matrix = to_matrix(table[vector_col])
        weighted = matrix * np.asarray(table[weight_col])[:, None]
        products = np.stack(
            [weighted[span].T @ matrix[span] for span in spans(starts, len(matrix))]
        )
        return extended(table.select(keys).take(starts), gram=to_vectors(products))

    input_df = df.select(*_with_block_key(df, keys), vector_col, weight_col)
    partial_sums = map_groups(
        input_df, keys, compute_gram, schema_with(input_df, keys, gram=VECTOR)
    )
    return (
        sum_block_vectors(partial_sums, keys, "gram")
        if BLOCK in input_df.columns
        else partial_sums
    )
