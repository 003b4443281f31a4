"""Estimate table size and skew to choose an execution plan. Estimates never affect results."""

from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, pmod, xxhash64
from pyspark.sql.types import StructType

from alphaloom.conventions import PANEL_KEY, Columns
from alphaloom.functions.numeric import or_zero
from alphaloom.sources.folders import escape_glob

ROWS_PER_TASK_SETTING = "spark.alphaloom.rowsPerTask"
ROWS_PER_PARTITION_SETTING = "spark.alphaloom.rowsPerPartition"
BROADCAST_VALUES_SETTING = "spark.alphaloom.maxBroadcastValues"

# A group with less than 1 / MAX_SPLITS of all rows is never considered too large to sort.
MAX_SPLITS = 50_000

_DEFAULTS = {
    ROWS_PER_TASK_SETTING: 500_000,
    ROWS_PER_PARTITION_SETTING: 1_000_000,
    BROADCAST_VALUES_SETTING: 4_000_000,
}
_STORED_BYTES_PER_ROW = 16
_SAMPLED_ROWS_PER_TASK = 256


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task may hold in memory."""
    return _get_int_setting(spark, ROWS_PER_TASK_SETTING)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the entire table fits in a single task.

    Spark's size estimate can only rule this out, since heavily duplicated data compresses to
    almost nothing. If the estimate is small, the underlying rows are counted.
    """
    limit = rows_per_task(df.sparkSession)
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if n_bytes > limit * _STORED_BYTES_PER_ROW:
        return False
    files = _parquet_files(df)
    return (
        _count_parquet_rows(df.sparkSession, files) if files else df.count()
    ) <= limit


def estimate_shuffle_partitions(df: DataFrame) -> int | None:
    """Return the shuffle partition count for `df`'s source rows, or None if one per core is enough.

    Spark sizes partitions by compressed bytes, which for narrow rows are a small fraction of the
    memory needed to sort or hash them.
    """
    spark, files = df.sparkSession, _parquet_files(df)
    n_rows = _count_parquet_rows(spark, files) if files else 0
    n_partitions = -(-n_rows // _get_int_setting(spark, ROWS_PER_PARTITION_SETTING))
    return (
        n_partitions if n_partitions > spark.sparkContext.defaultParallelism else None
    )


def _parquet_files(df: DataFrame) -> tuple[str, ...]:
    """Return the input files of `df`, or an empty tuple if any of them is not Parquet."""
    files = tuple(sorted(df.inputFiles()))
    return files if all(name.endswith(".parquet") for name in files) else ()


@lru_cache(maxsize=64)
def _count_parquet_rows(spark: SparkSession, uris: tuple[str, ...]) -> int:
    """Count the rows in Parquet files, using an empty schema so that only the footers are read."""
    paths = (escape_glob(unquote(uri)) for uri in uris)
    return spark.read.schema(StructType()).parquet(*paths).count()


def groups_known_to_fit(df: DataFrame, keys: Columns) -> bool:
    """Return whether every group is known to fit in a task without sampling.

    This holds if `df` is already partitioned by a subset of the keys, or if the table is small.
    """
    partition_cols = _partition_columns(df)
    return (bool(partition_cols) and partition_cols <= set(keys)) or fits_one_task(df)


def _partition_columns(df: DataFrame) -> set[str | None]:
    """Return the hash partitioning columns of `df`, with None for any non-column expression."""
    partitioning = df._jdf.queryExecution().sparkPlan().outputPartitioning()
    if partitioning.getClass().getSimpleName() != "HashPartitioning":
        return set()
    keys = [
        partitioning.expressions().apply(i)
        for i in range(partitioning.expressions().size())
    ]
    return {
        key.name() if key.nodeName() == "AttributeReference" else None for key in keys
    }


def can_broadcast(spark: SparkSession, n_values: int) -> bool:
    """Return whether `n_values` is within the broadcast limit."""
    return n_values <= _get_int_setting(spark, BROADCAST_VALUES_SETTING)


def has_few_groups(df: DataFrame, keys: Columns, values_per_group: int) -> bool:
    """Return whether a table with one row per group can be broadcast, using an exact count."""
    n_groups = df.select(*keys).distinct().count()
    return can_broadcast(df.sparkSession, n_groups * (len(keys) + values_per_group))


def sample_by_key(
    panel: DataFrame, stride: int | None = None
) -> tuple[DataFrame, Column]:
    """Return a 1-in-`stride` sample of a deduplicated panel and an aggregate estimating group size.

    The sample only determines where to split work; results are always computed from all rows.
    Spark pushes the filter down to the scan, so sampling shuffles very little data.
    """
    stride = stride or _sample_stride(panel.sparkSession)
    return panel.filter(pmod(xxhash64(*PANEL_KEY), stride) == 0), count("*") * stride


def has_skewed_group(df: DataFrame, keys: Columns) -> bool:
    """Return whether any group of a raw scan, including duplicates, would skew a shuffle."""
    if fits_one_task(df):
        return False
    max_group_size, skew_threshold = _largest_group_with_duplicates(df, keys)
    return max_group_size > skew_threshold


def groups_fit_tasks(df: DataFrame, keys: Columns) -> bool:
    """Return whether every group of a raw scan, including duplicates, fits in a task's memory."""
    limit = rows_per_task(df.sparkSession)
    return fits_one_task(df) or _largest_group_with_duplicates(df, keys)[0] <= limit


def _largest_group_with_duplicates(df: DataFrame, keys: Columns) -> tuple[int, int]:
    stride = _sample_stride(df.sparkSession)
    return estimate_largest_group(
        df.sample(1 / stride, seed=0), count("*") * stride, keys
    )


def estimate_largest_group(
    sample: DataFrame, n_rows: Column, keys: Columns
) -> tuple[int, int]:
    """Return the largest group's estimated row count and the threshold for shuffle skew."""
    spark = sample.sparkSession
    sizes = sample.groupBy(*keys).agg(n_rows.alias("n_rows"))
    max_rows, total_rows = sizes.agg(
        or_zero(F.max("n_rows")), or_zero(F.sum("n_rows"))
    ).first()
    n_splits = min(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SPLITS)
    return max_rows, max(rows_per_task(spark), total_rows // n_splits)


def _sample_stride(spark: SparkSession) -> int:
    return max(1, rows_per_task(spark) // _SAMPLED_ROWS_PER_TASK)


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))
