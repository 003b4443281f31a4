"""Loaders for the tables in a data directory, partitioned to suit each query's access pattern."""

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import CROSS_SECTION_KEY, HOLDING_KEY
from alphaloom.sources.assets import load_asset_values, load_assets
from alphaloom.sources.tables import ASSETS, EXPOSURES, SIGNALS, WEIGHTS


def load_tradable_panel(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load_assets(spark, ASSETS.path_in(data_dir), columns=columns or None)


def load_panel_values(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return load_asset_values(spark, ASSETS.path_in(data_dir), column)


def scan_raw_signals(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Scan signals with duplicates intact, for operators that deduplicate in their own shuffle."""
    return SIGNALS.scan(spark, SIGNALS.path_in(data_dir), columns)


def scan_raw_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return EXPOSURES.scan(spark, EXPOSURES.path_in(data_dir))


def load_signals_by_date(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return SIGNALS.load(spark, data_dir, *columns, cluster_by=CROSS_SECTION_KEY)


def load_signals_by_security(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return SIGNALS.load(spark, data_dir, *columns, cluster_by=HOLDING_KEY)


def load_weights_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return WEIGHTS.load(spark, data_dir, cluster_by=CROSS_SECTION_KEY)


def load_weights_by_security(spark: SparkSession, data_dir: str) -> DataFrame:
    return WEIGHTS.load(spark, data_dir, cluster_by=HOLDING_KEY)
