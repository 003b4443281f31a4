"""Jobs for signal significance tests and robust factor loadings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import SIGNAL_KEY, NUM_BINS, IN_SAMPLE_END
from alphaloom.operators import breaks, quantiles, robust, significance
from alphaloom.operators.panel import percent_to_decimal, sample_split
from alphaloom.plans.workspace import (
    compact,
    materialize,
    save,
    save_all,
    temporary_tables,
)
from alphaloom.sources.folders import require_empty_folder
from alphaloom.sources.signal_store import read_signal
from alphaloom.sources.tables import ASSETS, FACTORS


@temporary_tables()
def run_signal_tests(
    spark: SparkSession,
    signal_path: str,
    out_dir: str,
    factors_path: str | None = None,
    num_bins: int = NUM_BINS,
    sample: str = "full",
    cutoff: date = IN_SAMPLE_END,
    level: float = significance.SIGNIFICANCE_LEVEL,
) -> dict[str, DataFrame]:
    """Test every signal in a table for significance, correcting for multiple testing.

    Writes `significance`, `breaks` (structural breaks in the IC) and, if factors are given,
    `joint_test` (a joint test of the quantile intercepts) to a new folder. All three are computed
    from a single pass over the signals.
    """
    out_folder = require_empty_folder(spark, out_dir)
    signals = sample_split(
        read_signal(spark, signal_path, ["alpha", "return"]), sample, cutoff
    )
    daily_metrics = materialize(
        compact(quantiles.daily_evaluation(signals, num_bins, SIGNAL_KEY)), "daily"
    )
    tables = {
        "significance": significance.signal_significance(daily_metrics, level),
        "breaks": breaks.detect_ic_breaks(daily_metrics, by=SIGNAL_KEY),
    }
    if factors_path:
        factors = FACTORS.read(spark, factors_path)
        joint_test = significance.quantile_joint_test(
            daily_metrics, factors, num_bins, by=SIGNAL_KEY
        )
        tables["joint_test"] = joint_test
    return save_all(tables, out_folder.path)


def run_robust_loadings(
    spark: SparkSession, assets_path: str, factors_path: str, out_path: str
) -> DataFrame:
    """Estimate outlier-robust factor loadings per security and write them to a new table."""
    out_folder = require_empty_folder(spark, out_path)
    factors = FACTORS.read(spark, factors_path)
    returns = percent_to_decimal(ASSETS.read(spark, assets_path, ["return"]))
    return save(robust.robust_regression(returns, factors), out_folder.path)
