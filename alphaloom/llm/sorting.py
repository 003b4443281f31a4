"""Global row ordering without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

_ROW_INDEX_BITS = 33


def range_sort(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort by `keys`, adding the range partition id (`part`) and row index within it (`place`).

    Range boundaries are sampled, so materialise the result before reading it more than once.
    """
    row_index = monotonically_increasing_id().bitwiseAND(2**_ROW_INDEX_BITS - 1)
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return sorted_df.withColumns({"part": spark_partition_id(), "place": row_index})
