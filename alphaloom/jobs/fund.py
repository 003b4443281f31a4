"""Combine all portfolios into a single fund."""

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import SIGNAL_KEY, PANEL_KEY
from alphaloom.operators import fund
from alphaloom.operators.holdings import portfolio_returns
from alphaloom.plans.groups import deduplicate
from alphaloom.plans.workspace import compact, materialize, save, temporary_tables
from alphaloom.sources.assets import load_asset_values
from alphaloom.sources.folders import require_empty_folder
from alphaloom.sources.tables import WEIGHTS, filter_or_assign_signal_name
from alphaloom.sources.weight_store import scan_weights, write_weights


@temporary_tables()
def run_combined_fund(
    spark: SparkSession,
    weights_path: str,
    assets_path: str,
    out_dir: str,
    window: int = fund.VOL_WINDOW_DAYS,
    name: str = "fund",
) -> dict[str, DataFrame]:
    """Allocate capital across portfolios by inverse trailing volatility and net their holdings.

    Writes three tables to a new folder: `shares` (each portfolio's daily allocation), `weights`
    (the fund's weights, partitioned by year as the portfolio report expects) and `daily` (fund
    metrics, including the turnover saved by netting).
    """
    out_path = require_empty_folder(spark, out_dir).path
    weights = deduplicate(
        scan_weights(spark, weights_path).select(*WEIGHTS.types), PANEL_KEY
    )
    daily_returns = portfolio_returns(
        weights, load_asset_values(spark, assets_path, "return"), by=SIGNAL_KEY
    )
    allocations = save(
        compact(fund.inverse_volatility_allocations(daily_returns, window)),
        f"{out_path}/shares",
    )
    positions = materialize(
        fund.scale_weights_by_allocation(weights, allocations), "positions"
    )
    net_weights = write_weights(
        filter_or_assign_signal_name(fund.netted_weights(positions), name),
        f"{out_path}/weights",
        False,
    )
    daily_metrics = save(
        compact(fund.daily_fund_metrics(allocations, positions, net_weights)),
        f"{out_path}/daily",
    )
    return {"shares": allocations, "weights": net_weights, "daily": daily_metrics}
