"""Queries that load, validate, filter and update the asset panel."""

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import PANEL_KEY
from alphaloom.jobs import maintenance
from alphaloom.operators import panel, quality
from alphaloom.plans.workspace import scratch_path
from alphaloom.queries.inputs import load_tradable_panel
from alphaloom.sources import assets
from alphaloom.sources.tables import ASSET_UPDATES, ASSETS


def load_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tradable universe for the default date range, without unit conversion."""
    return assets.load_assets(spark, ASSETS.path_in(data_dir))


def validate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel's total rows, rows with a null key and duplicate keys."""
    return quality.validate_panel(
        ASSETS.scan(spark, ASSETS.path_in(data_dir)), list(ASSETS.types)
    )


def validate_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per security, date and failed data quality check."""
    return quality.validate_assets(ASSETS.scan(spark, ASSETS.path_in(data_dir)))


def percent_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the tradable universe's returns and specific risks from percent to decimal."""
    return panel.percent_to_decimal(
        load_tradable_panel(spark, data_dir, "return", "specific_risk")
    )


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decimal returns and log returns for the tradable universe."""
    return panel.log_returns(
        panel.percent_to_decimal(load_tradable_panel(spark, data_dir, "return"))
    )


def price_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows with a lagged price above 5, flagging lagged prices from another security."""
    screened = panel.price_screen(
        load_tradable_panel(spark, data_dir, "price"), scope="table"
    )
    return screened.select(*PANEL_KEY, "price", "previous_price", "borrowed")


def merge_asset_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the vendor's new dates, late-arriving rows, corrections and deletes into the panel."""
    return _run_asset_merge(spark, data_dir)["assets"]


def merge_write_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the updated panel and return the row counts and quality metrics from the write."""
    return _run_asset_merge(spark, data_dir)["quality"]


def _run_asset_merge(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    paths = ASSETS.path_in(data_dir), ASSET_UPDATES.path_in(data_dir)
    return maintenance.merge_asset_updates(
        spark, *paths, scratch_path(spark, "merged-assets")
    )
