"""The capitalisation-weighted benchmark of the tradable universe."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import HISTORY_END, HISTORY_START, PANEL_KEY
from alphaloom.operators.benchmark import (
    compute_benchmark_metrics,
    with_lagged_market_cap,
    with_cap_weight,
)
from alphaloom.operators.panel import percent_to_decimal
from alphaloom.plans.workspace import compact, materialize, save, temporary_tables
from alphaloom.sources.assets import load_assets, load_market_caps
from alphaloom.sources.tables import filter_or_assign_signal_name
from alphaloom.sources.weight_store import write_weights


@temporary_tables()
def run_benchmark(
    spark: SparkSession,
    assets_path: str,
    details_path: str,
    out_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    name: str = "benchmark",
) -> dict[str, DataFrame]:
    """Build the capitalisation-weighted benchmark of the tradable universe.

    Writes `weights`, partitioned by year as the portfolio report expects, and `daily_returns`,
    which includes size and concentration metrics and can serve as a proxy for a published index.
    """
    assets = load_assets(spark, assets_path, start, end, columns=["return"])
    constituents = with_lagged_market_cap(
        percent_to_decimal(assets), load_market_caps(spark, details_path)
    )
    constituents = materialize(constituents, "members")
    weights = filter_or_assign_signal_name(
        with_cap_weight(constituents).select(*PANEL_KEY, "weight"), name
    )
    return {
        "weights": write_weights(weights, f"{out_dir}/weights", keep_others=False),
        "daily_returns": save(
            compact(compute_benchmark_metrics(constituents)), f"{out_dir}/daily_returns"
        ),
    }
