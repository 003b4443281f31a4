"""Load only as much history per series as is needed to process its new rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, least, percentile_approx

from alphaloom.plans.groups import union_by_name
from alphaloom.plans.workspace import compact, materialize
from alphaloom.sources.dated_table import DatedTable

# Size of the initial lookback window, padded to allow for weekends and holidays in daily data.
_DAYS_PER_ROW = 1.6
_LOOKBACK_BUFFER_DAYS = 14
_LOOKBACK_GROWTH_FACTOR = 4


def load_recent_histories(
    table: DatedTable,
    changes: DataFrame,
    lead_in: int | None,
    count_condition: Column | str = "true",
) -> DataFrame:
    """Load the stored rows of each changed series, starting `lead_in` rows before its `since`.

    `changes` is the output of `earliest_changes`. Only rows that satisfy `count_condition` count
    towards `lead_in`. Most series have enough rows in the partitions near the batch, and new series
    are known to have no history. The lookback window is widened only for the rest: sparse series
    and those with late corrections. If `lead_in` is None, full histories are loaded.

    Call this for every change to the table, so that the first-date index stays up to date.
    """
    keys = [name for name in changes.columns if name != "since"]

    def filter_to_series(series: DataFrame, df: DataFrame) -> DataFrame:
        return df.join(series, keys, "left_semi").select(*table.schema.names)

    pending_series = _with_first_dates(table, changes, keys)
    first_period = table.first_period()
    if lead_in is None or first_period is None:
        return filter_to_series(pending_series, table.read())
    median_since: date = (
        pending_series.agg(percentile_approx("since", 0.5)).first()[0] or date.max
    )
    lookback_days = int(_DAYS_PER_ROW * lead_in) + _LOOKBACK_BUFFER_DAYS
    scan_end = None
    chunks = []
    while True:
        scan_start = date.fromordinal(
            max(median_since.toordinal() - lookback_days, first_period.toordinal())
        )
        chunks.append(
            filter_to_series(pending_series, table.read(scan_start, scan_end))
        )
        if scan_start == first_period:
            return union_by_name(chunks)
        complete_series = (
            union_by_name(chunks)
            .filter(count_condition)
            .join(pending_series, keys)
            .filter(col("date") < col("since"))
            .groupBy(*keys)
            .agg(count_distinct("date").alias("n_rows"))
            .filter(col("n_rows") >= lead_in)
        )
        incomplete_series = pending_series.filter(col("first_date") < scan_start).join(
            complete_series, keys, "left_anti"
        )
        pending_series = materialize(incomplete_series, "uncovered")
        if pending_series.isEmpty():
            return union_by_name(chunks)
        lookback_days = _LOOKBACK_GROWTH_FACTOR * lookback_days
        scan_end = scan_start


def _with_first_dates(
    table: DatedTable, changes: DataFrame, keys: list[str]
) -> DataFrame:
    """Add each series' `first_date` from a sidecar index, appending new or earlier dates to it."""
    index = table.beside("first_dates")
    first_date = col("first_date")
    if not index.data_names():
        initial_entries = (
            table.read().groupBy(*keys).agg(F.min("date").alias("first_date"))
        )
        initial_entries.write.mode("append").parquet(index.path)
    existing_entries = table.spark.read.parquet(index.path).join(
        changes, keys, "left_semi"
    )
    merged = union_by_name([changes, existing_entries]).groupBy(*keys)
    merged = merged.agg(
        F.min("since").alias("since"), F.min(first_date).alias("_listed")
    )
    series = materialize(
        merged.withColumn("first_date", least("since", "_listed")), "series"
    )
    new_entries = series.filter(~first_date.eqNullSafe(col("_listed"))).select(
        *keys, first_date
    )
    if not new_entries.isEmpty():
        compact(new_entries).write.mode("append").parquet(index.path)
    return series.drop("_listed")
