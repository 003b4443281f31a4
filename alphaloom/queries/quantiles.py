"""Queries that evaluate signals using equal-weight quantile portfolios."""

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import SIGNAL_KEY
from alphaloom.functions.calendar import sample_label
from alphaloom.jobs.quantile_report import evaluation_tables, run_quantile_report
from alphaloom.jobs.research import run_decile_research
from alphaloom.operators import panel, quantiles, significance
from alphaloom.operators.quantiles import BENCHMARK, SPREAD
from alphaloom.plans.workspace import scratch_path
from alphaloom.queries.inputs import load_signals_by_date
from alphaloom.sources.tables import ASSETS, FACTORS, INDEX_RETURNS, SIGNALS


def load_alphas_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the signals table with the alpha and return columns needed for evaluation."""
    return load_signals_by_date(spark, data_dir, "alpha", "return")


def quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's alpha rank and quintile on each date."""
    buckets_df = quantiles.quantile_buckets(
        load_signals_by_date(spark, data_dir, "alpha"), by=SIGNAL_KEY
    )
    return buckets_df.select(*SIGNALS.key, "alpha_rank", "bucket")


def long_short_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bottom quintile, top quintile and spread returns, null for empty quintiles."""
    wide_df = quantiles.quantile_portfolios(
        load_alphas_and_returns(spark, data_dir), by=SIGNAL_KEY
    )
    return wide_df.select(*SIGNAL_KEY, "date", "p_1", "p_5", SPREAD)


def complete_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal's decile returns on dates where all ten deciles are populated."""
    wide_df = quantiles.quantile_portfolios(
        load_alphas_and_returns(spark, data_dir), 10, by=SIGNAL_KEY
    )
    return quantiles.drop_incomplete_dates(wide_df)


def quantile_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quintile, spread and equal-weight benchmark returns for complete dates."""
    wide_df = quantiles.quantile_portfolios(
        load_alphas_and_returns(spark, data_dir), by=SIGNAL_KEY
    )
    return quantiles.drop_incomplete_dates(wide_df)


def attach_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the published market index returns to the daily quintile returns."""
    index_df = INDEX_RETURNS.load(spark, data_dir)
    return quantiles.attach_benchmark(quantile_portfolios(spark, data_dir), index_df)


def unpivot_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the daily quintile, spread and benchmark returns to long format."""
    return quantiles.unpivot_portfolios(
        quantile_portfolios(spark, data_dir), SIGNAL_KEY
    )


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the daily returns of the long leg, the short leg and the spread."""
    return quantiles.select_series(
        unpivot_portfolios(spark, data_dir), ["p_1", "p_5", SPREAD]
    )


def quantile_cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative log return of each quintile, the spread and the benchmark."""
    return quantiles.quantile_cumulative_returns(
        unpivot_portfolios(spark, data_dir), SIGNAL_KEY
    )


def performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-sample return and risk metrics for each signal's quintiles and spread."""
    return quantiles.performance_metrics(
        unpivot_portfolios(spark, data_dir), by=SIGNAL_KEY
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the performance metrics by signal and quantile for reporting."""
    return panel.sort_rows(
        performance_metrics(spark, data_dir), [*SIGNAL_KEY, "quantile"]
    )


def quantile_metrics_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-sample and out-of-sample performance metrics."""
    long_df = unpivot_portfolios(spark, data_dir).withColumn("sample", sample_label())
    return quantiles.performance_metrics(long_df, by=[*SIGNAL_KEY, "sample"])


def quantile_active_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quintile with the equal-weight benchmark of the same universe."""
    return quantiles.quantile_active_returns(
        quantile_portfolios(spark, data_dir), SIGNAL_KEY
    )


def quantile_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each quintile and the spread on the five Fama-French factors."""
    wide_df = quantile_portfolios(spark, data_dir)
    factors_df = FACTORS.load(spark, data_dir)
    return quantiles.quantile_factor_regression(wide_df, factors_df, by=SIGNAL_KEY)


def quantile_joint_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the five-factor intercepts of a signal's quintiles are jointly zero."""
    wide_df = quantile_portfolios(spark, data_dir)
    factors_df = FACTORS.load(spark, data_dir)
    return significance.quantile_joint_test(wide_df, factors_df, by=SIGNAL_KEY)


def quantile_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's spread performance for bucket counts from 2 to 10."""
    return quantiles.quantile_count_sweep(
        load_alphas_and_returns(spark, data_dir), by=SIGNAL_KEY
    )


def quantile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often securities move between quintiles on consecutive dates."""
    return quantiles.quantile_transitions(
        load_signals_by_date(spark, data_dir, "alpha"), by=SIGNAL_KEY
    )


def approx_quantile_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily quintile portfolios from approximate breakpoints, for very large universes."""
    signals_df = SIGNALS.load(spark, data_dir, "alpha", "return")
    return quantiles.approx_quantile_portfolios(signals_df, by=SIGNAL_KEY)


def signal_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal's spread Sharpe ratio, spread return, mean IC and ICIR."""
    return evaluation_tables(load_alphas_and_returns(spark, data_dir), by=SIGNAL_KEY)[
        "scorecard"
    ]


def quantile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full quantile report for all signals and return its metrics table."""
    return run_quantile_report(
        spark,
        SIGNALS.path_in(data_dir),
        scratch_path(spark, "quantile-report"),
        FACTORS.path_in(data_dir),
    )["metrics"]


def decile_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploratory trailing-return analysis and return its daily decile returns."""
    tables = run_decile_research(
        spark,
        ASSETS.path_in(data_dir),
        FACTORS.path_in(data_dir),
        scratch_path(spark, "decile-research"),
    )
    return tables["decile_returns"].drop(BENCHMARK)
