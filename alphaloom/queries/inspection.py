"""Signal inspection queries run before evaluation: views, validation, coverage and distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from alphaloom.conventions import SIGNAL_KEY
from alphaloom.jobs.quantile_report import REQUIRED_COLUMNS
from alphaloom.operators import panel, profile, quality, similarity
from alphaloom.plans.groups import union_by_name
from alphaloom.plans.workspace import materialize, scratch_path
from alphaloom.sources import signal_store
from alphaloom.sources.tables import ASSETS, SIGNAL, SIGNALS, WEIGHTS, require_columns


def load_non_null_alphas(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the key, alpha and requested columns of signal rows with a non-null alpha."""
    return panel.drop_missing(SIGNALS.load(spark, data_dir, "alpha", *columns), "alpha")


def read_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated signals, replacing NaN and infinite values with null."""
    return signal_store.read_signal(spark, SIGNALS.path_in(data_dir))


def write_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned signal rows with a non-null alpha and return the stored copy."""
    valid_df = panel.drop_missing(read_signal(spark, data_dir), "alpha")
    return signal_store.write_signal(valid_df, scratch_path(spark, "signals"))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alpha view of the signals: distinct rows of the key and alpha columns."""
    raw_df = SIGNALS.scan(spark, SIGNALS.path_in(data_dir))
    return panel.select_columns(raw_df, keep=[*SIGNALS.key, "alpha"]).distinct()


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal rows with a non-null return."""
    return panel.drop_missing(SIGNALS.load(spark, data_dir, "return"), "return")


def sample_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-sample alphas."""
    return panel.sample_split(load_non_null_alphas(spark, data_dir), "out")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the asset panel, ordered by security and date."""
    return panel.preview(ASSETS.scan(spark, ASSETS.path_in(data_dir)))


def signal_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 rows of each signal, ordered by security and date."""
    raw_df = SIGNALS.scan(spark, SIGNALS.path_in(data_dir), REQUIRED_COLUMNS)
    preview_df = panel.preview(panel.drop_missing(raw_df, "alpha"), 500, by=SIGNAL_KEY)
    return preview_df.select(
        "signal_name", "row_no", "barrid", "date", "signal", "alpha", "return"
    )


def validate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal's row, duplicate key and null counts, and its validation status."""
    path = SIGNALS.path_in(data_dir)
    raw_df = signal_store.scan_signal(spark, path)
    require_columns(raw_df.schema, SIGNAL.schema(REQUIRED_COLUMNS), f"signal at {path}")
    return quality.validate_signals(raw_df)


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal's date range and number of trading days with a non-null alpha."""
    return profile.date_coverage(load_non_null_alphas(spark, data_dir), SIGNAL_KEY)


def sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize date, security and row coverage of each signal and portfolio by sample."""
    datasets = {
        "signals": load_non_null_alphas(spark, data_dir),
        "weights": WEIGHTS.load(spark, data_dir, *WEIGHTS.key),
    }
    return union_by_name(
        [
            profile.sample_coverage(df, by=SIGNAL_KEY).select(
                lit(name).alias("dataset"), "*"
            )
            for name, df in datasets.items()
        ]
    )


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each signal's distinct security count by month, by year and overall."""
    raw_df = SIGNALS.scan(spark, SIGNALS.path_in(data_dir), ["alpha"])
    return profile.approx_coverage(panel.drop_missing(raw_df, "alpha"), SIGNAL_KEY)


def signal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's count, mean, standard deviation, min, max and exact quartiles."""
    values = panel.drop_missing(
        load_non_null_alphas(spark, data_dir, "signal"), "signal"
    )
    # Materialize so deduplication runs once instead of on every pass.
    values = materialize(values.select(*SIGNAL_KEY, "signal"), "values")
    return profile.signal_stats(values, by=SIGNAL_KEY)


def approx_signal_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each signal's quartiles and tail percentiles without sorting."""
    return profile.approx_percentiles(
        load_non_null_alphas(spark, data_dir, "signal"), by=SIGNAL_KEY
    )


def signal_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each signal with 50 equal-width bins."""
    return profile.signal_histogram(
        load_non_null_alphas(spark, data_dir, "signal"), by=SIGNAL_KEY
    )


def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily cross-sectional alpha correlation for each pair of signals."""
    alphas = SIGNALS.load(spark, data_dir, "alpha", cluster_by=["date"])
    return similarity.signal_correlations(alphas)


def signal_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated signals into families (connected components)."""
    return similarity.signal_families(
        SIGNALS.load(spark, data_dir, "alpha", cluster_by=["date"])
    )
