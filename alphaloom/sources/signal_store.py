"""Read and write signal tables."""

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import CROSS_SECTION_KEY, Columns
from alphaloom.errors import MissingInputError
from alphaloom.plans.groups import deduplicate
from alphaloom.plans.workspace import save
from alphaloom.sources.tables import (
    SIGNAL,
    SIGNALS,
    Table,
    filter_or_assign_signal_name,
    require_non_empty,
    read_stored_schema,
)

_NAMED_SIGNAL = Table("signal", SIGNALS.key, SIGNALS.types | SIGNAL.types)


def write_signal(signal_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet signal table at `path` and return a DataFrame that reads it back."""
    return save(signal_df, path)


def scan_signal(
    spark: SparkSession,
    path: str,
    columns: Columns | None = None,
    signal_name: str | None = None,
) -> DataFrame:
    """Read a signal table without deduplicating it.

    The result always has a signal_name column (see `filter_or_assign_signal_name`). Raises if the
    table or the requested signal is missing, or if any of `columns` is absent or has the wrong type.
    """
    try:
        stored_schema = read_stored_schema(spark, path, "signal")
    except MissingInputError as error:
        raise MissingInputError(f"{error}; create the signal first") from None
    if columns is None:
        columns = [name for name in stored_schema.names if name in SIGNAL.types]
    table = _NAMED_SIGNAL if "signal_name" in stored_schema.names else SIGNAL
    df = filter_or_assign_signal_name(
        table.scan(spark, path, columns, stored_schema), signal_name
    )
    return (
        df
        if signal_name is None
        else require_non_empty(df, f"signal {signal_name!r} at {path}")
    )


def read_signal(
    spark: SparkSession,
    path: str,
    columns: Columns | None = None,
    signal_name: str | None = None,
) -> DataFrame:
    """Return `scan_signal` output, deduplicated and partitioned for cross-sectional operations."""
    return deduplicate(
        scan_signal(spark, path, columns, signal_name), CROSS_SECTION_KEY
    )
