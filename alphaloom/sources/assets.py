"""Loaders for the daily asset panel."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, first, lit

from alphaloom.conventions import HISTORY_END, HISTORY_START, PANEL_KEY, Columns
from alphaloom.operators.panel import percent_to_decimal
from alphaloom.plans.groups import deduplicate, disable_broadcast, union_by_name
from alphaloom.plans.sizing import has_skewed_group
from alphaloom.sources.tables import ASSET_DETAILS, ASSETS, read_stored_schema

MARKET_COLUMNS = ("ticker", "price", "return", "specific_risk", "predicted_beta")


def is_tradable(start: date = HISTORY_START, end: date = HISTORY_END) -> Column:
    """Return a predicate for in-universe rows between `start` and `end`, inclusive."""
    return col("date").between(start, end) & col("in_universe")


def load_assets(
    spark: SparkSession,
    path: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    in_universe: bool = True,
    columns: Columns | None = None,
    cluster_by: Columns = ("barrid",),
    details_path: str | None = None,
    details_through: date | None = None,
) -> DataFrame:
    """Load the key and `columns`, one row per date and security from `start` through `end`.

    Any stored column may be requested. Columns missing from the panel are joined from the table at
    `details_path`, and are null for unmatched rows and for dates after `details_through`. Raises
    if a column is in neither table or has the wrong type.

    If `in_universe` is true, only tradable rows are returned. Units are not converted, so return
    and specific_risk are in percent. By default the result is partitioned for per-security window
    functions.
    """
    output_columns = list(
        dict.fromkeys([*PANEL_KEY, *(MARKET_COLUMNS if columns is None else columns)])
    )
    stored_schema = read_stored_schema(spark, path, ASSETS.name)
    detail_columns = [
        name
        for name in output_columns
        if details_path and name not in stored_schema.names
    ]
    panel_columns = [name for name in output_columns if name not in detail_columns]
    in_range = col("date").between(start, end)
    if in_universe:
        panel_df = ASSETS.scan(
            spark, path, [*panel_columns, "in_universe"], stored_schema
        ).filter(is_tradable(start, end))
    else:
        panel_df = ASSETS.scan(spark, path, panel_columns, stored_schema).filter(
            in_range
        )
    if not detail_columns:
        return deduplicate(panel_df.select(*output_columns), cluster_by)
    details_df = ASSET_DETAILS.scan(spark, details_path, detail_columns).filter(
        in_range
    )
    if details_through:
        details_df = details_df.filter(col("date") <= details_through)
    return join_details(panel_df.select(*panel_columns), details_df, cluster_by).select(
        *output_columns
    )


def join_details(
    panel_df: DataFrame, details_df: DataFrame, cluster_by: Columns
) -> DataFrame:
    """Left join on the panel key, deduplicate both sides and cluster rows in one aggregation."""
    union_df = union_by_name([panel_df.withColumn("_listed", lit(True)), details_df])
    if cluster_by and not has_skewed_group(union_df, cluster_by):
        union_df = union_df.repartition(*cluster_by)
    agg_exprs = [
        first(name, True).alias(name)
        for name in union_df.columns
        if name not in PANEL_KEY
    ]
    return union_df.groupBy("barrid", "date").agg(*agg_exprs).filter("_listed")


def load_signal_inputs(
    spark: SparkSession,
    path: str,
    start: date,
    end: date,
    columns: Columns = (),
    details_path: str | None = None,
    details_through: date | None = None,
) -> DataFrame:
    """Load the tradable panel with the columns common to all signal tables, plus `columns`."""
    details_kwargs = {"details_path": details_path, "details_through": details_through}
    return load_assets(
        spark, path, start, end, columns=[*MARKET_COLUMNS, *columns], **details_kwargs
    )


def load_market_caps(spark: SparkSession, details_path: str) -> DataFrame:
    """Load daily market_cap values, clustered by security."""
    return ASSET_DETAILS.read(
        spark, details_path, ["market_cap"], cluster_by=["barrid"]
    )


def load_prices_and_volumes(
    spark: SparkSession, path: str, details_path: str
) -> DataFrame:
    """Load price and volume for the full panel, clustered by security."""
    volumes_df = ASSET_DETAILS.scan(spark, details_path, ["volume"])
    return join_details(ASSETS.scan(spark, path, ["price"]), volumes_df, ["barrid"])


def load_asset_values(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Load numeric columns of the full panel as a lookup table keyed by date and security.

    Percentages are converted to decimals. Rows are deduplicated by key, so a downstream join on
    the same key reuses the shuffle.
    """
    df = ASSETS.scan(spark, path, columns).dropDuplicates(PANEL_KEY)
    return disable_broadcast(percent_to_decimal(df))
