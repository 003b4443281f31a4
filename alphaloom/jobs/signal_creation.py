"""Step 1 of the workflow: build and write a signal table from the raw asset panel."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from alphaloom.conventions import (
    ASSUMED_IC,
    HISTORY_END,
    HISTORY_START,
    MIN_PRICE,
    Columns,
)
from alphaloom.operators.quality import signal_quality_aggs
from alphaloom.operators.signals import (
    SignalStep,
    create_signal,
    create_signals,
    trailing_return,
)
from alphaloom.plans.groups import union_by_name
from alphaloom.plans.workspace import (
    run_concurrently,
    save_with_metrics,
    temporary_tables,
)
from alphaloom.sources.assets import load_signal_inputs
from alphaloom.sources.signal_store import write_signal
from alphaloom.sources.tables import filter_or_assign_signal_name


@temporary_tables()
def run_create_signal(
    spark: SparkSession,
    assets_path: str,
    signal_path: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    signal: SignalStep = trailing_return,
    signal_name: str | None = None,
    columns: Columns = (),
    details_path: str | None = None,
    min_price: float = MIN_PRICE,
    ic: float = ASSUMED_IC,
    quality_log: str | None = None,
) -> DataFrame:
    """Compute signals, scores and alphas from the asset panel and write them to a table.

    Any extra `columns` from the panel or the table at `details_path` are passed to the signal step.
    The output overwrites the existing table and has a signal_name column if a name is given.

    If `quality_log` is set, data quality metrics are collected during the write and appended to
    that table with a timestamp, so runs can be compared without an extra scan.
    """
    assets = load_signal_inputs(spark, assets_path, start, end, columns, details_path)
    signal_df = create_signal(assets, signal, min_price, ic)
    signal_df = (
        signal_df
        if signal_name is None
        else filter_or_assign_signal_name(signal_df, signal_name)
    )
    if quality_log is None:
        return write_signal(signal_df, signal_path)
    signal_df, metrics = save_with_metrics(
        signal_df, signal_path, signal_quality_aggs()
    )
    log_entry = filter_or_assign_signal_name(metrics, signal_name).withColumn(
        "written_at", current_timestamp()
    )
    log_entry.write.mode("append").parquet(quality_log)
    return signal_df


@temporary_tables()
def run_create_signals(
    spark: SparkSession,
    assets_path: str,
    folder: str,
    signals: dict[str, SignalStep],
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    columns: Columns = (),
    details_path: str | None = None,
    min_price: float = MIN_PRICE,
    ic: float = ASSUMED_IC,
) -> DataFrame:
    """Write a named signal table, `<name>.parquet`, for each signal step and return their union."""
    assets = load_signal_inputs(spark, assets_path, start, end, columns, details_path)
    signal_dfs = dict(
        zip(signals, create_signals(assets, list(signals.values()), min_price, ic))
    )

    def write_named_signal(name: str) -> DataFrame:
        return write_signal(
            filter_or_assign_signal_name(signal_dfs[name], name),
            f"{folder}/{name}.parquet",
        )

    return union_by_name(run_concurrently(spark, write_named_signal, signals))
