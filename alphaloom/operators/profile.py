"""Data profiling: table coverage and signal distributions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from alphaloom.conventions import HISTOGRAM_BINS, IN_SAMPLE_END, Columns
from alphaloom.functions.aggregates import precise_mean
from alphaloom.functions.calendar import (
    explode_sample_labels,
    month_label,
    sample_label,
    year_label,
)
from alphaloom.functions.numeric import or_zero
from alphaloom.operators.panel import drop_missing
from alphaloom.plans.groups import join_group_stats, broadcast_if_small, merge_summaries
from alphaloom.plans.selection import QuantileSelector
from alphaloom.plans.workspace import materialize

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
_STATS = ("n_obs", "mean_value", "std_value", "min_value", *_QUARTILES, "max_value")

# Values up to this many bin widths below a bin edge are treated as equal to the edge.
_EDGE_TOLERANCE = 1e-7

# 2**14 registers give a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def date_coverage(df: DataFrame, by: Columns = ()) -> DataFrame:
    """Return the first date, the last date and the exact number of trading days."""
    distinct_dates = df.select(*by, "date").distinct()
    return distinct_dates.groupBy(*by).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("n_days"),
    )


def sample_coverage(
    df: DataFrame, cutoff: date = IN_SAMPLE_END, by: Columns = ()
) -> DataFrame:
    """Return `date_coverage` plus exact security and row counts for each sample period."""
    keys = [*by, "sample"]
    daily_counts = (
        df.groupBy(*by, "date")
        .count()
        .withColumn("sample", explode_sample_labels(cutoff))
    )
    row_counts = daily_counts.groupBy(*keys).agg(F.sum("count").alias("n_rows"))
    sample_labels = array(
        sample_label(cutoff, "first"), sample_label(cutoff, "last"), lit("full")
    )
    security_counts = (
        df.groupBy(*by, "barrid")
        .agg(F.min("date").alias("first"), F.max("date").alias("last"))
        .withColumn("sample", explode(array_distinct(sample_labels)))
        .groupBy(*keys)
        .agg(count("*").alias("n_securities"))
    )
    return merge_summaries(
        [date_coverage(daily_counts, keys), security_counts, row_counts], keys
    )


def signal_stats(df: DataFrame, column: str = "signal", by: Columns = ()) -> DataFrame:
    """Compute a column's count, mean, stddev, min, max and exact quartiles across all dates."""
    selector = _quartile_selector(column, by)
    return selector.summary(selector.counts(drop_missing(df, column))).select(
        *by, *_STATS
    )


def signal_histogram(
    df: DataFrame, column: str = "signal", bins: int = HISTOGRAM_BINS, by: Columns = ()
) -> DataFrame:
    """Count values in `bins` equal-width bins from the min to the max, including empty bins.

    The last bin includes its upper edge. A constant column is given a range of 1.
    """
    values = drop_missing(df, column)
    min_max_aggs = F.min(column).alias("min_value"), F.max(column).alias("max_value")
    ranges = materialize(values.groupBy(*by).agg(*min_max_aggs), "ranges")
    joined = join_group_stats(
        values, broadcast_if_small(ranges, ranges, by, len(min_max_aggs)), by
    )
    counts = joined.groupBy(
        *by, "min_value", "max_value", _bin_index(column, bins).alias("bin")
    ).count()
    return _fill_empty_bins(counts, bins, by)


def signal_profile(
    df: DataFrame, column: str = "signal", bins: int = HISTOGRAM_BINS, by: Columns = ()
) -> dict[str, DataFrame]:
    """Return the `signal_stats` and `histogram` tables, with no extra scan for the histogram."""
    selector = _quartile_selector(column, by)
    counts = selector.counts(drop_missing(df, column), bin=_bin_index(column, bins))
    counts = materialize(counts, "value-counts")
    bin_counts = counts.groupBy(*by, "min_value", "max_value", "bin").agg(
        F.sum("count").alias("count")
    )
    return {
        "signal_stats": selector.summary(counts).select(*by, *_STATS),
        "histogram": _fill_empty_bins(bin_counts, bins, by),
    }


def _quartile_selector(column: str, by: Columns) -> QuantileSelector:
    summary_aggs = {
        "mean_value": precise_mean(column),
        "std_value": stddev_samp(column),
        "min_value": F.min(column),
        "max_value": F.max(column),
    }
    return QuantileSelector(by, column, _QUARTILES, summary_aggs)


def _bin_scale(bins: int) -> tuple[Column, Column]:
    """Return the lower edge of the first bin and the bin width."""
    margin = when(col("max_value") > col("min_value"), 0.0).otherwise(0.5)
    low = col("min_value") - margin
    high = col("max_value") + margin
    return low, (high - low) / bins


def _bin_index(column: str, bins: int) -> Column:
    low, width = _bin_scale(bins)
    raw_index = floor(try_divide(col(column) - low, width) + _EDGE_TOLERANCE) + 1
    return least(raw_index, lit(bins)).cast("int")


def _fill_empty_bins(counts: DataFrame, bins: int, by: Columns) -> DataFrame:
    (low, width), bin_index = _bin_scale(bins), col("bin")
    return (
        counts.groupBy(*by, "min_value", "max_value")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .select(
            *by,
            "bin",
            (low + (bin_index - 1) * width).alias("bin_low"),
            (low + bin_index * width).alias("bin_high"),
            or_zero(try_element_at("counts", "bin")).alias("n_obs"),
        )
    )


def approx_percentiles(
    df: DataFrame,
    column: str = "signal",
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 4000,
    by: Columns = (),
) -> DataFrame:
    """Estimate each percentile `pct` without sorting; rank error is at most n_obs / accuracy."""
    sketch = percentile_approx(column, [pct / 100 for pct in percents], accuracy)
    return (
        drop_missing(df, column)
        .groupBy(*by)
        .agg(count("*").alias("n_obs"), sketch.alias("estimate"))
        .withColumn("pct", lit(list(percents)))
        .select(*by, "n_obs", inline(arrays_zip("pct", "estimate")))
        .select(*by, "pct", "n_obs", "estimate")
    )


def approx_coverage(df: DataFrame, by: Columns = ()) -> DataFrame:
    """Return the exact date range and estimated `n_securities` for each month, year and 'all'.

    The rows are read once into monthly HyperLogLog sketches, which are merged for longer periods.
    Duplicates do not affect the result, so `df` need not be deduplicated.
    """
    periods = array(month_label("month"), year_label("month"), lit("all"))
    return (
        df.groupBy(*by, trunc("date", "month").alias("month"))
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            # Hash first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("barrid"), _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("period", explode(periods))
        .groupBy(*by, "period")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_securities"),
        )
    )
