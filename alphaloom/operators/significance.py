"""Significance tests for signal performance. Each task holds one signal's daily series."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, posexplode

from alphaloom.conventions import SIGNAL_KEY, FIVE_FACTORS, NUM_BINS, Columns
from alphaloom.errors import SettingError
from alphaloom.functions.aggregates import differ
from alphaloom.functions.windows import group_window
from alphaloom.operators.exposures import distinct_dates
from alphaloom.operators.panel import drop_missing
from alphaloom.operators.quantiles import portfolio_names
from alphaloom.operators.regression import attach_factors
from alphaloom.plans.batches import VECTOR, extended, schema_with, to_vectors
from alphaloom.plans.workspace import materialize
from alphaloom.sources.tables import LONG, double_types

SIGNIFICANCE_LEVEL = 0.05
RESAMPLES = 10_000
BLOCK_DATES = 10

# A series is constant if its range is within the first tolerance. Series are collinear if the
# smallest eigenvalue of their correlation matrix is below the second.
_ZERO_VARIANCE_TOLERANCE = 1e-15
_COLLINEARITY_TOLERANCE = 1e-8


def signal_significance(
    ics: DataFrame,
    level: float = SIGNIFICANCE_LEVEL,
    resamples: int = RESAMPLES,
    block_dates: int = BLOCK_DATES,
    min_dates: int = 60,
    seed: int = 0,
    by: Columns = SIGNAL_KEY,
) -> DataFrame:
    """Return `n_dates`, `mean_ic`, `t_stat`, `adjusted_p` and a `significant` flag per signal.

    Corrects for multiple testing with the step-down procedure of Romano and Wolf (2005), which
    controls the family-wise error rate at `level`. All signals share the same block bootstrap
    resamples of dates, which accounts for both correlation between signals and autocorrelation.

    Signals with fewer than `min_dates` ICs, or with constant ICs, are excluded. The resamples
    depend only on `seed` and the number of dates.
    """
    if not by or resamples < 1 or block_dates < 1:
        raise SettingError(
            "by must name the signals, and resamples and block_dates be positive"
        )
    by, stat_cols = list(by), ["n_dates", "mean_ic", "t_stat"]
    is_eligible = (F.count("*") >= min_dates) & differ("ic")
    valid_ics = materialize(drop_missing(ics.select(*by, "date", "ic"), "ic"), "ics")
    eligible_signals = (
        valid_ics.groupBy(*by).agg(is_eligible.alias("is_tested")).filter("is_tested")
    )
    valid_ics = valid_ics.join(eligible_signals, by, "left_semi")
    calendar = np.array(distinct_dates(valid_ics), "datetime64[D]")

    def bootstrap_signal(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        values = np.asarray(series["ic"])
        mean = values.mean()
        std_error = values.std(ddof=1) / math.sqrt(len(values))
        contributions = np.zeros(len(calendar))
        contributions[np.searchsorted(calendar, series["date"])] = (values - mean) / (
            len(values) * std_error
        )
        bootstrap_stats = block_bootstrap_sums(
            contributions, block_dates, resamples, seed
        )
        observed_stats = dict(
            zip(stat_cols, ([len(values)], [mean], [mean / std_error]))
        )
        return extended(
            series.select(by)[:1],
            **observed_stats,
            drawn=to_vectors(bootstrap_stats[None]),
        )

    schema = schema_with(
        ics, by, n_dates=LONG, **double_types("mean_ic", "t_stat"), drawn=VECTOR
    )
    bootstrap_df = valid_ics.groupBy(*by).applyInArrow(bootstrap_signal, schema)
    bootstrap_df = bootstrap_df.select(
        *by, *stat_cols, posexplode("drawn").alias("resample", "statistic")
    )
    step_down_max = F.max("statistic").over(
        group_window(["resample"]).orderBy("t_stat")
    )
    p_values = (
        bootstrap_df.withColumn("is_reached", step_down_max >= col("t_stat"))
        .groupBy(*by, *stat_cols)
        .agg((count_if("is_reached") / resamples).alias("p"))
    )
    # Only one row per signal remains, so an unpartitioned window is safe.
    adjusted_p = F.max("p").over(Window.orderBy(desc("t_stat")))
    results = p_values.select(*by, *stat_cols, adjusted_p.alias("adjusted_p"))
    return results.withColumn("significant", col("adjusted_p") <= level)


def block_bootstrap_sums(
    values: np.ndarray, block_size: int, resamples: int, seed: int
) -> np.ndarray:
    """Return the sum of each circular block bootstrap resample (Politis and Romano 1992).

    Each resample is truncated to the length of `values`.
    """
    n, rng = len(values), np.random.default_rng(seed)
    prefix_sums = np.concatenate([[0], np.cumsum(np.resize(values, n + block_size))])
    sums = np.zeros(resamples)
    for n_drawn in range(0, n, block_size):
        starts = rng.integers(n, size=resamples)
        sums += prefix_sums[starts + min(block_size, n - n_drawn)] - prefix_sums[starts]
    return sums


def quantile_joint_test(
    quantile_returns: DataFrame,
    factors: DataFrame,
    num_bins: int = NUM_BINS,
    factor_cols: Columns = FIVE_FACTORS,
    by: Columns = (),
) -> DataFrame:
    """Test whether each signal's quantile portfolio intercepts are jointly zero.

    Runs the test of Gibbons, Ross and Shanken (1989) on the dates where all wide-format quantile
    returns and factors are present, and returns `n_obs`, `f_stat` and `p_value`. The last two are
    null if there are no more dates than series, a series is constant, or the series are collinear.
    """
    by, portfolio_cols = list(by), portfolio_names(num_bins)
    series_cols = [*portfolio_cols, *factor_cols]
    observations = drop_missing(
        attach_factors(quantile_returns, factors), *series_cols, "rf"
    )
    observations = observations.withColumns(
        {name: col(name) - col("rf") for name in portfolio_cols}
    )

    def run_grs_test(table: pa.Table) -> pa.Table:
        returns = np.column_stack(table.sort_by("date").select(series_cols).columns)
        f_stat = _grs_statistic(returns, num_bins)
        p_value = (
            None
            if f_stat is None
            else f_survival_function(f_stat, num_bins, len(table) - len(series_cols))
        )
        stats = {"f_stat": f_stat, "p_value": p_value}
        stats = {name: pa.array([value], pa.float64()) for name, value in stats.items()}
        return extended(table.select(by)[:1], n_obs=[len(table)], **stats)

    schema = schema_with(
        quantile_returns, by, n_obs=LONG, **double_types("f_stat", "p_value")
    )
    return (
        observations.select(*by, "date", *series_cols)
        .groupBy(*by)
        .applyInArrow(run_grs_test, schema)
    )


def _grs_statistic(returns: np.ndarray, n_portfolios: int) -> float | None:
    """Compute the GRS F statistic from daily excess returns, with portfolios before factors."""
    n_obs, n_series = returns.shape
    if n_obs <= n_series or np.ptp(returns, axis=0).min() <= _ZERO_VARIANCE_TOLERANCE:
        return None
    scaled = returns / np.abs(returns).max(axis=0)
    correlations = np.corrcoef(scaled.T)
    sharpe_ratios = scaled.mean(axis=0) / scaled.std(axis=0)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return None
    # With the factors ordered first, whitening gives the factor means and then the residual means.
    whitened = np.linalg.solve(
        np.linalg.cholesky(correlations[::-1, ::-1]), sharpe_ratios[::-1]
    )
    factor_terms, residual_terms = np.split(whitened**2, [n_series - n_portfolios])
    return (
        (n_obs - n_series)
        / n_portfolios
        * residual_terms.sum()
        / (1 + factor_terms.sum())
    )


def f_survival_function(
    value: float, numerator_dof: int, denominator_dof: int
) -> float:
    """Return the probability that an F-distributed variable exceeds `value`."""
    x = denominator_dof / (denominator_dof + numerator_dof * value)
    return _incomplete_beta(x, denominator_dof / 2, numerator_dof / 2)


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function by series, using symmetry for speed."""
    if x > (a + 1) / (a + b + 2) + _ZERO_VARIANCE_TOLERANCE:
        return 1 - _incomplete_beta(1 - x, b, a)
    if x <= 0:
        return 0.0
    total = term = 1.0
    for n in count():
        term *= x * (a + b + n) / (a + 1 + n)
        if total + term == total:
            break
        total += term
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return total / a * math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta)
