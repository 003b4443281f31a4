"""Return, drawdown, leverage, turnover and risk queries for the input portfolios."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from alphaloom.conventions import SIGNAL_KEY, FIVE_FACTORS, PANEL_KEY
from alphaloom.functions.calendar import explode_sample_labels
from alphaloom.jobs.benchmark import run_benchmark
from alphaloom.jobs.fund import run_combined_fund
from alphaloom.jobs.portfolio_report import run_portfolio_report
from alphaloom.jobs.positions import run_position_histories, store_by_security
from alphaloom.jobs.research import run_workflow
from alphaloom.jobs.risk import run_stress_test, run_value_at_risk
from alphaloom.models.risk_model import cap_weighted_factor_returns
from alphaloom.operators import (
    capacity,
    characteristics,
    holdings,
    performance,
    regression,
    risk,
)
from alphaloom.operators.benchmark import with_lagged_market_cap
from alphaloom.operators.panel import percent_to_decimal
from alphaloom.plans.workspace import scratch_path
from alphaloom.queries.inputs import (
    scan_raw_exposures,
    load_panel_values,
    load_tradable_panel,
    load_weights_by_date,
    load_weights_by_security,
)
from alphaloom.sources.assets import load_market_caps, load_prices_and_volumes
from alphaloom.sources.tables import (
    ASSET_DETAILS,
    ASSETS,
    EXPOSURES,
    FACTOR_COV,
    FACTORS,
    INDEX_RETURNS,
    SIGNALS,
    WEIGHTS,
)

_BY_SAMPLE = (*SIGNAL_KEY, "sample")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's daily return."""
    return holdings.portfolio_returns(
        *_load_weights_and_panel_values(spark, data_dir, "return"), by=SIGNAL_KEY
    )


def align_weight_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join holdings to the panel's decimal returns, leaving missing returns null."""
    return holdings.align_weight_returns(
        *_load_weights_and_panel_values(spark, data_dir, "return")
    )


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns with and without a one-row execution lag; report missing returns."""
    returns = load_panel_values(spark, data_dir, "return")
    return holdings.execution_returns(
        load_weights_by_security(spark, data_dir), returns, SIGNAL_KEY
    )


def portfolio_cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and the cumulative log return."""
    return performance.cumulative_returns(daily_returns(spark, data_dir), SIGNAL_KEY)


def portfolio_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative log return and the drawdown from the running peak."""
    return performance.drawdown(daily_returns(spark, data_dir), SIGNAL_KEY).drop(
        "return"
    )


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return, cumulative log return and drawdown independently for each sample."""
    return performance.drawdown(
        _with_sample_column(daily_returns(spark, data_dir)), _BY_SAMPLE
    )


def returns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize return and risk for the in-sample, out-of-sample and full periods."""
    return performance.returns_summary(
        _with_sample_column(daily_returns(spark, data_dir)), by=_BY_SAMPLE
    )


def drawdown_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize drawdown depth and duration independently for each sample."""
    return performance.drawdown_summary(drawdown(spark, data_dir), _BY_SAMPLE)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each contiguous period in which a portfolio was below its running peak."""
    return performance.drawdown_episodes(
        portfolio_drawdown(spark, data_dir), SIGNAL_KEY
    )


def calendar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compounded return and volatility by month and by year."""
    return performance.calendar_returns(daily_returns(spark, data_dir), SIGNAL_KEY)


def rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing one-year return, volatility and Sharpe ratio."""
    return performance.rolling_performance(
        daily_returns(spark, data_dir), by=SIGNAL_KEY
    )


def active_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's performance relative to the market index."""
    index_returns = INDEX_RETURNS.load(spark, data_dir)
    return performance.active_performance(
        daily_returns(spark, data_dir), index_returns, SIGNAL_KEY
    )


def net_returns_after_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns net of a 10 bps cost on all trades, including entries and exits."""
    return holdings.net_returns(
        *_load_weights_and_panel_values(spark, data_dir, "return"), by=SIGNAL_KEY
    )


def portfolio_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each portfolio's trading that exceeds market liquidity, by fund size."""
    market_data = load_prices_and_volumes(
        spark, ASSETS.path_in(data_dir), ASSET_DETAILS.path_in(data_dir)
    )
    weights = WEIGHTS.load(spark, data_dir, cluster_by=["barrid"])
    return capacity.portfolio_capacity(weights, market_data, by=SIGNAL_KEY)


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten securities by return contribution for each year."""
    return holdings.top_contributors(
        *_load_weights_and_panel_values(spark, data_dir, "return"), by=SIGNAL_KEY
    )


def leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily gross exposure."""
    return daily_leverage(spark, data_dir).select(*SIGNAL_KEY, "date", "leverage")


def daily_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily gross, long and short exposure."""
    return holdings.leverage(load_weights_by_date(spark, data_dir), SIGNAL_KEY)


def leverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min and max of gross exposure for each sample."""
    return holdings.leverage_summary(
        _with_sample_column(leverage(spark, data_dir)), _BY_SAMPLE
    )


def weight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's weight change since the security's previous row."""
    return holdings.weight_changes(
        load_weights_by_security(spark, data_dir), SIGNAL_KEY
    )


def daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily two-sided turnover."""
    return holdings.daily_turnover(
        load_weights_by_security(spark, data_dir), SIGNAL_KEY
    )


def rolling_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily two-sided turnover and its rolling mean over the last 252 dates."""
    return holdings.rolling_turnover(daily_turnover(spark, data_dir), by=SIGNAL_KEY)


def turnover_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max of daily and rolling turnover for each sample."""
    turnover_df = holdings.turnover_by_sample(
        load_weights_by_security(spark, data_dir), by=SIGNAL_KEY
    )
    return holdings.turnover_summary(turnover_df, by=_BY_SAMPLE)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each portfolio is cash-neutral and beta-neutral on each date."""
    return holdings.constraint_audit(
        *_load_weights_and_panel_values(spark, data_dir, "predicted_beta"),
        by=SIGNAL_KEY,
    )


def portfolio_factor_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily exposures to the market, style and industry factors."""
    weights = WEIGHTS.load(spark, data_dir)
    exposures = EXPOSURES.load(spark, data_dir)
    return risk.portfolio_factor_exposures(weights, exposures, by=SIGNAL_KEY)


def portfolio_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast annualized volatility with the risk model, split into factor and specific risk."""
    return risk.portfolio_risk_forecast(
        *_load_weights_and_panel_values(spark, data_dir, "specific_risk"),
        EXPOSURES.load(spark, data_dir),
        FACTOR_COV.load(spark, data_dir),
        SIGNAL_KEY,
    )


def risk_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each portfolio's risk under the repaired vendor model and a crisis scenario."""
    paths = (
        table.path_in(data_dir) for table in (WEIGHTS, ASSETS, EXPOSURES, FACTOR_COV)
    )
    return run_stress_test(spark, *paths, scratch_path(spark, "stress-test"))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily 99% VaR and expected shortfall over the past 250 dates, with VaR breaches."""
    paths = WEIGHTS.path_in(data_dir), ASSETS.path_in(data_dir)
    return run_value_at_risk(spark, *paths, scratch_path(spark, "value-at-risk"))


def combined_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all portfolios as one fund and return its daily metrics before and after netting."""
    paths = WEIGHTS.path_in(data_dir), ASSETS.path_in(data_dir)
    return run_combined_fund(spark, *paths, scratch_path(spark, "fund"))["daily"]


def position_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel and holdings by security, then build position histories from those tables."""
    store_path = scratch_path(spark, "by-security")
    store_by_security(
        spark, ASSETS.path_in(data_dir), WEIGHTS.path_in(data_dir), store_path
    )
    return run_position_histories(spark, store_path, scratch_path(spark, "positions"))


def return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each year's return and risk to market, style, industry and security selection.

    Factor returns are estimated from the constituents of the cap-weighted benchmark.
    """
    panel = percent_to_decimal(load_tradable_panel(spark, data_dir, "return"))
    constituents = with_lagged_market_cap(
        panel, load_market_caps(spark, ASSET_DETAILS.path_in(data_dir))
    )
    factor_returns = cap_weighted_factor_returns(
        constituents, scan_raw_exposures(spark, data_dir)
    )
    weights, returns = _load_weights_and_panel_values(spark, data_dir, "return")
    exposures = EXPOSURES.load(spark, data_dir, cluster_by=PANEL_KEY)
    return risk.return_attribution(
        weights, returns, exposures, factor_returns, SIGNAL_KEY
    )


def cap_weighted_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the universe's cap-weighted benchmark and return its daily metrics."""
    paths = ASSETS.path_in(data_dir), ASSET_DETAILS.path_in(data_dir)
    return run_benchmark(spark, *paths, scratch_path(spark, "benchmark"))[
        "daily_returns"
    ]


def attach_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily portfolio returns to the published factor returns."""
    return regression.attach_factors(
        daily_returns(spark, data_dir), FACTORS.load(spark, data_dir)
    )


def factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress excess returns on the market, size and value factors (Fama and French 1993)."""
    returns = daily_returns(spark, data_dir)
    factors = FACTORS.load(spark, data_dir)
    return regression.factor_regression(
        returns, factors, FIVE_FACTORS[:3], True, SIGNAL_KEY
    )


def annualize_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualize the three-factor regression's intercept, leaving the loadings unchanged."""
    coefficients = factor_regression(spark, data_dir).select(
        *SIGNAL_KEY, "term", "coefficient"
    )
    return regression.annualize_coefficients(coefficients, terms=[regression.INTERCEPT])


def portfolio_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress daily returns on the five published factors and add annualized coefficients."""
    returns = daily_returns(spark, data_dir)
    factors = FACTORS.load(spark, data_dir)
    coefficients = regression.factor_regression(returns, factors, by=SIGNAL_KEY)
    metric_columns = [
        "coefficient",
        "annual_coefficient",
        "std_error",
        "t_stat",
        "r_squared",
        "n_obs",
    ]
    return regression.annualize_coefficients(coefficients).select(
        *SIGNAL_KEY, "term", *metric_columns
    )


def portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report for all portfolios and return its summary table."""
    return run_portfolio_report(
        spark,
        WEIGHTS.path_in(data_dir),
        SIGNALS.path_in(data_dir),
        scratch_path(spark, "portfolio-report"),
        ASSETS.path_in(data_dir),
        FACTORS.path_in(data_dir),
    )["summary"]


def research_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four-step workflow on the trailing return signal and return its summary metrics."""
    return run_workflow(
        spark,
        ASSETS.path_in(data_dir),
        scratch_path(spark, "workflow"),
        FACTORS.path_in(data_dir),
    )


def custom_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four-step workflow on a value signal with custom settings, reported out of sample."""
    return run_workflow(
        spark,
        ASSETS.path_in(data_dir),
        scratch_path(spark, "workflow"),
        FACTORS.path_in(data_dir),
        characteristics.value,
        start=date(2016, 9, 1),
        end=date(2019, 2, 28),
        columns=["market_cap", "book_equity"],
        details_path=ASSET_DETAILS.path_in(data_dir),
        min_price=10,
        ic=0.03,
        sample="out",
        cutoff=date(2017, 6, 30),
    )


def _load_weights_and_panel_values(
    spark: SparkSession, data_dir: str, column: str
) -> tuple[DataFrame, DataFrame]:
    weights = WEIGHTS.load(spark, data_dir, cluster_by=PANEL_KEY)
    return weights, load_panel_values(spark, data_dir, column)


def _with_sample_column(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumn("sample", explode_sample_labels())
