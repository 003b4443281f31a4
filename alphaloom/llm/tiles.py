"""Split the pairwise comparisons in an oversized bucket into tasks of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)


def bucket_slices(members_df: DataFrame, group_col: str, slice_rows: int) -> DataFrame:
    """Return each `bucket` with its `n_rows`, largest group (`main`) and slice counts.

    `n_inner` and `n_outer` count the slices inside and outside the main group. Members of a group
    are already known to be connected. `group_col` may be null, but a null group is never main.
    """
    group_sizes_df = members_df.groupBy("bucket", group_col).agg(count("*").alias("n"))
    largest_group = F.max(when(col(group_col).isNotNull(), struct("n", group_col)))
    buckets_df = group_sizes_df.groupBy("bucket").agg(
        F.sum("n").alias("n_rows"), largest_group.alias("top")
    )
    n_main_rows = coalesce("top.n", lit(0))
    return buckets_df.select(
        "bucket",
        "n_rows",
        col("top")[group_col].alias("main"),
        ceil(n_main_rows / slice_rows).alias("n_inner"),
        ceil((col("n_rows") - n_main_rows) / slice_rows).alias("n_outer"),
    )


def explode_to_tiles(members_df: DataFrame, group: Column) -> DataFrame:
    """Hash each member to a `slice` and emit one row for each tile that includes that slice.

    `members_df` must already be joined with its `bucket_slices`. A tile is a pair of slices, `low`
    and `high`, which may be equal. Inner slices are numbered last and need not be compared with
    each other.
    """
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    in_main_group = group == col("main")
    node_hash = xxhash64("node")
    slice_id = when(in_main_group, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    n_partners = when(in_main_group, n_outer).otherwise(n_outer + n_inner)
    partner_slices = when(n_partners > 0, sequence(lit(0), n_partners - 1))
    paired_df = members_df.select(
        "*", slice_id.alias("slice"), explode(partner_slices).alias("partner")
    )
    tile_columns = {
        "low": least("slice", "partner"),
        "high": greatest("slice", "partner"),
    }
    return paired_df.withColumns(tile_columns).drop(
        "partner", "n_rows", "main", "n_inner", "n_outer"
    )
